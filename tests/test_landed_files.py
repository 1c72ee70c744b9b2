"""Landed files: exact CSV text, headers, and files that lack a column."""

import glob
import os
import re
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.plans import landing_reports, refresh
from shelfwise.plans.medallion import Medallion
from shelfwise.schemas import SALES_FEED
from shelfwise.sources.inference import infer_types
from shelfwise.sources.landing import ROWS_PER_CSV_FILE, SchemaMismatch, read_landed_text, read_source, write_csv_landing

# Made-up texts that CSV readers tend to change.
TEXTS = ["a,b", 'say "hi"', '"', '""', "\\", "\\\"", "line\nbreak", "line\r\nbreak", "\r", "  outer ", "\ttab\t", "", None, "ünïcödé 漢字 🙂",
         "null", "NULL", "NaN", "#comment", "'", "a\n\n\"b\",\n", " ", "\n", ","]


def tricky_events(spark):
    rows = []
    for n, text in enumerate(TEXTS):
        other = TEXTS[-n]
        rows.append((other, 2 ** 62 + n, None if n % 3 else -n, text, other, text, text, n, 0.1 + n / 3, other,
                     datetime(2025, 12, 1, 0, 0, 0, n), text, datetime(2026, 1, 1)))
    rows += rows[:4] + [tuple([None] * 13), ("x", 1, 1, "y", "z", "a", "b", 1, float("inf"), "c", None, "f", datetime(1999, 1, 1))]
    return spark.createDataFrame(rows, SALES_FEED)


def same_rows(one, two):
    return sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))


@pytest.mark.parametrize("lacking_first", [True, False])
def test_a_file_that_lacks_a_column_fails_the_ingest(spark, small_dir, scratch, lacking_first):
    for feed, column, ingest in (("shopper_feed", "Location", refresh.ingest_bronze_customers),
                                 ("catalog_feed", "Stock", refresh.ingest_bronze_products)):
        rows = spark.read.parquet(f"{small_dir}/{feed}.parquet")
        os.makedirs(f"{scratch}/{feed}.parquet")

        def deliver(part, name):
            part.coalesce(1).write.parquet(f"{scratch}/{feed}-{name}")
            shutil.copy(glob.glob(f"{scratch}/{feed}-{name}/*.parquet")[0], f"{scratch}/{feed}.parquet/{name}.parquet")

        deliver(rows, "m")
        assert ingest(spark, scratch).count() == rows.count()
        deliver(rows.limit(5).drop(column), "a" if lacking_first else "z")
        with pytest.raises(SchemaMismatch):
            ingest(spark, scratch)


def plain_type(values):
    """The narrowest type of a list of texts, by Python's own parsing."""
    values = [v.strip(" \t\r\n") for v in values if v is not None and v.strip(" \t\r\n")]

    def all_fit(form, check=lambda v: True):
        return bool(values) and all(re.fullmatch(form, v, re.A) and check(v) for v in values)

    if all_fit(r"[+-]?\d+", lambda v: -2 ** 63 <= int(v) < 2 ** 63):
        return "bigint", len(values)
    if all_fit(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"):
        return "double", len(values)
    if all_fit(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?"):
        return "timestamp", len(values)
    return "string", len(values)


def test_types_are_inferred_from_every_value(spark):
    columns = {
        "whole": ["1", " -2\t", "+3", "", None, "9223372036854775807"], "too_large": ["1", "9223372036854775808"], "misfit": ["1"] * 500 + ["abc"],
        "part": ["1.5", "2", "-3e-4", ".5", "6.", "NaN", "Infinity", "-Infinity"], "time": ["2025-12-01 00:00:00", "2025-12-01 10:11:12.123456\n"],
        "date": ["2025-12-01"], "mixed": ["2025-12-01 00:00:00", "5"], "blank": [" ", None, "\t\n"], "dotted.name": ["1", "1.0"], "point": ["."], "wide": ["１２"]}
    size = max(map(len, columns.values()))
    rows = list(zip(*[values + [None] * (size - len(values)) for values in columns.values()]))
    found = infer_types(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)).repartition(5))
    assert {r["column_name"]: (r["inferred_type"], r["filled_values"]) for r in found.collect()} == {c: plain_type(v) for c, v in columns.items()}
    nothing = infer_types(spark.createDataFrame([], "a string, b string")).collect()
    assert [tuple(r) for r in nothing] == [("a", "string", 0), ("b", "string", 0)]


def test_landed_types_are_the_same_for_parquet_and_csv(spark, small_dir, scratch):
    found = landing_reports.infer_landed_types(spark, small_dir)
    assert found.columns == ["feed", "column_name", "inferred_type", "filled_values"]
    rows = {tuple(r) for r in found.collect()}
    text = {feed: read_landed_text(spark, small_dir, feed).toPandas() for feed in landing_reports.FEEDS}
    assert rows == {(feed, c, *plain_type(list(table[c]))) for feed, table in text.items() for c in table.columns}
    for feed in landing_reports.FEEDS:
        write_csv_landing(read_source(spark, small_dir, feed), f"{scratch}/{feed}")
    assert {tuple(r) for r in landing_reports.infer_landed_types(spark, scratch).collect()} == rows


def test_rejected_rows_are_set_aside_unchanged(spark, data_root):
    odd = f"{data_root}/odd"
    account = landing_reports.account_for_landed_rows(spark, odd)
    store = Medallion(spark, odd).store
    for feed, required in cleaning.REQUIRED.items():
        landed = read_source(spark, odd, feed)
        rejected = landed.filter(" or ".join(f"{c} is null" for c in required))
        assert same_rows(store.read(f"quarantine_{feed}"), rejected)
        assert account.filter(F.col("feed") == feed).agg(F.sum("landed_rows")).first()[0] == landed.count()


def test_no_csv_file_grows_too_large_for_one_task(spark, scratch):
    write_csv_landing(spark.range(0, ROWS_PER_CSV_FILE + 1, 1, 1), f"{scratch}/numbers")
    assert len(glob.glob(f"{scratch}/numbers/*.csv")) == 2
