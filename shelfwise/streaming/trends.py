"""Continuously maintained daily interaction counts over the raw event stream.

Two stateful streaming aggregations run side by side, without watermarks so that
no late row is ever dropped: one counts every event per (day, type); the other
deduplicates (day, type, customer) in the state store and counts the distinct
customers. State is partitioned by key across the cluster and lies in RocksDB, on the
executors' disks rather than in their memory; both queries keep it in their checkpoints,
so a restart resumes where they stopped. Each trigger
rewrites the complete result tables, which are then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_spaces
from shelfwise.sources.tables import table_exists
from shelfwise.streaming.ingest import landed_sales_stream

KEYS = ["event_date", "interaction_type"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_keys(events: DataFrame) -> DataFrame:
    """Rows with an event time and a type, keyed by day and normalised type."""
    return (events.filter(F.col("EventTime").isNotNull() & F.col("InteractionType").isNotNull())
            .select(F.to_date("EventTime").alias("event_date"),
                    F.lower(trim_spaces("InteractionType")).alias("interaction_type"), "CustomerID"))


def event_counts(events: DataFrame) -> DataFrame:
    return daily_keys(events).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("events"))


def customer_counts(events: DataFrame) -> DataFrame:
    keyed = daily_keys(events).filter(F.col("CustomerID").isNotNull())
    return keyed.dropDuplicates([*KEYS, "CustomerID"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("customers"))


def _complete_to_table(result: DataFrame, table: str, checkpoint: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (result.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_interaction_trends(spark: SparkSession, landing_dir: str, state_dir: str,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available landed files and return the current daily trends."""
    events = landed_sales_stream(spark, landing_dir, fmt, max_files_per_trigger)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it started with
    try:
        queries = [
            _complete_to_table(event_counts(events), f"{state_dir}/events", f"{state_dir}/_checkpoint_events"),
            _complete_to_table(customer_counts(events), f"{state_dir}/customers", f"{state_dir}/_checkpoint_customers"),
        ]
    finally:
        spark.conf.set(STATE_STORE, before)
    for query in queries:
        query.awaitTermination()
    return current_trends(spark, state_dir)


TRENDS_SCHEMA = "event_date date, interaction_type string, events bigint, customers bigint"


def current_trends(spark: SparkSession, state_dir: str) -> DataFrame:
    if not table_exists(spark, f"{state_dir}/events"):
        return spark.createDataFrame([], TRENDS_SCHEMA)
    events = spark.read.parquet(f"{state_dir}/events")
    customers = spark.read.parquet(f"{state_dir}/customers")
    return (events.join(customers, KEYS, "left")
            .select(*KEYS, "events", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))
