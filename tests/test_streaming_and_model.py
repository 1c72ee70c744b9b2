"""Streaming restarts and the purchase classifier."""

import pytest
from pyspark.sql import functions as F

import frames
from shelfwise.sources.landing import RawTables
from shelfwise.streaming.trends import run_interaction_trends


def land_files(spark, small_dir, landing, parts):
    """Write the event table as several landed files, one per group of source files."""
    events = RawTables(spark, small_dir).shop_events
    files = sorted(r[0] for r in events.select("source_file").distinct().collect())
    groups = [files[i::parts] for i in range(parts)]
    for i, group in enumerate(groups):
        events.filter(F.col("source_file").isin(group)).coalesce(1).write.parquet(f"{landing}/batch{i}")
    return events


def test_streaming_trends_survive_restart_and_equal_batch(spark, small_dir, scratch):
    land_files(spark, small_dir, f"{scratch}/landing", 1)
    state = f"{scratch}/state"
    landing_first = f"{scratch}/landing/batch0"
    run_interaction_trends(spark, landing_first, state)
    land_files(spark, small_dir, f"{scratch}/landing_more", 1)
    import os
    import shutil
    for name in os.listdir(f"{scratch}/landing_more/batch0"):
        if name.endswith(".parquet"):
            shutil.copy(f"{scratch}/landing_more/batch0/{name}", f"{scratch}/landing/batch0/again_{name}")
    trends = run_interaction_trends(spark, landing_first, state)
    doubled = RawTables(spark, small_dir).shop_events
    doubled = doubled.unionByName(doubled)
    from shelfwise.streaming.trends import current_trends, customer_counts, event_counts, KEYS
    want = event_counts(doubled).join(customer_counts(doubled), KEYS, "left")
    assert sorted(map(tuple, trends.collect())) == sorted(
        map(tuple, want.select(*KEYS, "events", F.coalesce("customers", F.lit(0)).cast("bigint")).collect()))
    assert current_trends(spark, state).count() == trends.count()
