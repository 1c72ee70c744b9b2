"""Tables as known at an earlier time: nothing that came later may show in them."""

import random

import pytest
from pyspark.sql import functions as F

import frames
from shelfwise.config import DEFAULT_SETTINGS
from shelfwise.operators import drift
from shelfwise.plans import point_in_time
from shelfwise.plans.medallion import Medallion
from shelfwise.schemas import FEATURE_COLUMNS
CUTOFF = DEFAULT_SETTINGS.valid_cutoff


def land(spark, small_dir, folder, events=None, products=None):
    """A landing folder with the small tables and, if given, further rows."""
    for name, more in (("shopper_feed", None), ("catalog_feed", products), ("shop_events", events)):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.unionByName(more) if more is not None else rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_later_rows_never_change_features(spark, small_dir, scratch):
    events = spark.read.parquet(f"{small_dir}/shop_events.parquet").filter(F.col("EventTime") < F.lit(CUTOFF).cast("timestamp_ntz"))
    bought = events.withColumn("InteractionType", F.lit("purchase"))
    landed_late = bought.withColumn("landed_at", F.lit(CUTOFF).cast("timestamp_ntz"))
    dated_ahead = bought.withColumn("EventTime", F.lit(CUTOFF).cast("timestamp_ntz"))
    products = spark.read.parquet(f"{small_dir}/catalog_feed.parquet").withColumns(
        {"LastUpdated": F.lit(CUTOFF).cast("timestamp_ntz"), "Rating": F.lit(1.0), "Category": F.lit("Renamed")})
    before = land(spark, small_dir, f"{scratch}/before")
    after = land(spark, small_dir, f"{scratch}/after", landed_late.unionByName(dated_ahead), products)
    one, two = (point_in_time.features_known_at(Medallion(spark, folder), CUTOFF) for folder in (before, after))
    assert one.count() > 0 and one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_drift_covers_every_model_input(spark, small_dir):
    rows = point_in_time.feature_drift(spark, small_dir).collect()
    assert sorted(row["feature_name"] for row in rows) == sorted(FEATURE_COLUMNS)
    assert all(0 <= row["distance"] <= 1 for row in rows)


def test_distance_is_the_largest_gap_of_cumulative_shares(spark):
    rng = random.Random(5)
    one = [(rng.gauss(0, 1), 1.0, float(rng.randrange(3))) for _ in range(700)]
    two = [(rng.gauss(0.5, 2), 2.0, float(rng.randrange(3))) for _ in range(400)]
    names = ["spread", "apart", "few"]
    left, right = (spark.createDataFrame(rows, names) for rows in (one, two))
    got = {r["feature_name"]: r for r in drift.distances(drift.value_counts(left, right, names), names).collect()}
    for i, name in enumerate(names):
        a, b = [row[i] for row in one], [row[i] for row in two]
        want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in set(a + b))
        assert got[name]["distance"] == pytest.approx(want) and got[name]["training_mean"] == pytest.approx(sum(a) / len(a))
    assert got["apart"]["distance"] == 1
    alone = drift.distances(drift.value_counts(left, right.limit(0), names), names).collect()
    assert len(alone) == 3 and all(r["distance"] is None and r["serving_mean"] is None for r in alone)
