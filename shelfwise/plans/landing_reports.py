"""What became of the landed files: the types of their columns, and an account of every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.plans.medallion import Medallion
from shelfwise.sources.inference import infer_types
from shelfwise.sources.landing import read_landed_text

FEEDS = ["shopper_feed", "catalog_feed", "shop_events"]


class UnaccountedRows(ValueError):
    """Raised when the rows kept per file don't add up to the stored silver table."""


def infer_landed_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type that each landed column's text fits, to see which columns need a declared one."""
    tables = [infer_types(read_landed_text(spark, source_dir, feed)).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS]
    return reduce(DataFrame.unionByName, tables)


def account_for_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and delivery file: landed rows, and how many were rejected, replaced and kept by the silver tables.

    Rejected rows are written unchanged to the table `quarantine_<feed>`, of which each run
    makes a new version. The kept rows must add up to the stored silver tables, or the job fails.
    """
    m = Medallion(spark, source_dir)
    kept = {"shopper_feed": (cleaning.current_customers(cleaning.clean_customers(m.raw.shopper_feed)), m.silver_customers),
            "catalog_feed": (cleaning.current_products(cleaning.clean_products(m.raw.catalog_feed)), m.silver_products),
            "shop_events": (m.event_history, m.stored("silver_sales", lambda: cleaning.attach_product_names(m.event_history, m.silver_products)))}
    parts = []
    for feed in FEEDS:
        landed, (taken, _) = getattr(m.raw, feed), kept[feed]
        m.store.overwrite(f"quarantine_{feed}", landed.filter(~cleaning.is_complete(feed)))
        counts = landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("landed_rows"),
                                                   F.count_if(~cleaning.is_complete(feed)).alias("rejected_rows"))
        counts = counts.withColumn("kept_rows", F.lit(0).cast("bigint")).unionByName(
            taken.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows")), allowMissingColumns=True)
        parts.append(counts.groupBy(F.lit(feed).alias("feed"), "source_file").agg(
            *[F.sum(c).alias(c) for c in ("landed_rows", "rejected_rows", "kept_rows")]))
    account = m.store.overwrite("landing_file_audit", reduce(DataFrame.unionByName, parts).select(
        "feed", "source_file", "landed_rows", "rejected_rows",
        (F.col("landed_rows") - F.col("rejected_rows") - F.col("kept_rows")).alias("replaced_rows"), "kept_rows"))
    sums = {row["feed"]: row["kept"] for row in account.groupBy("feed").agg(F.sum("kept_rows").alias("kept")).collect()}
    for feed, (_, silver) in kept.items():
        if sums.get(feed, 0) != silver.count():
            raise UnaccountedRows(f"{feed}: {sums.get(feed, 0)} rows kept by file, {silver.count()} in the silver table")
    return account
