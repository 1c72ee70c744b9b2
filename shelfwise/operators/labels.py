"""Labels, training/validation splits and snapshot stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import ts
from shelfwise.operators.marts import purchases
from shelfwise.operators.candidates import by_customer
from shelfwise.schemas import PAIR


def purchase_labels(sales: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """Distinct pairs purchased in [start, end) with label 1."""
    window = F.col("EventTime") >= ts(start)
    if end is not None:
        window = window & (F.col("EventTime") < ts(end))
    return purchases(sales).filter(window).select(*PAIR).distinct().withColumn("label", F.lit(1))


def labeled_candidates(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Every feature row with label 1 when its pair is a positive, else 0.

    Features partitioned by customer are not shuffled again."""
    positives = by_customer(labels.select(*PAIR, F.col("label").alias("_label")))
    return (features.join(positives, PAIR, "left")
            .withColumn("label", F.coalesce(F.col("_label"), F.lit(0)).cast("int")).drop("_label"))


def label_distribution(df: DataFrame) -> DataFrame:
    return df.groupBy("label").agg(F.count(F.lit(1)).alias("count"))


def stamp_snapshot(df: DataFrame, snapshot_id: str, as_of: datetime, feature_cutoff: datetime,
                   valid_cutoff: datetime, split: str) -> DataFrame:
    fmt = "%Y-%m-%d %H:%M:%S"
    return df.withColumns({
        "snapshot_id": F.lit(snapshot_id),
        "snapshot_ts": ts(as_of),
        "feature_cutoff": F.lit(feature_cutoff.strftime(fmt)),
        "valid_cutoff": F.lit(valid_cutoff.strftime(fmt)),
        "split": F.lit(split),
    })


def relative_cutoffs(sales: DataFrame, label_days: int = 30, valid_days: int = 7) -> DataFrame:
    """Cutoffs counted back, in exact 24-hour days, from the latest event time."""
    latest = sales.agg(F.max("EventTime").alias("max_event_ts"))
    return latest.select(
        "max_event_ts",
        (F.col("max_event_ts") - F.make_dt_interval(F.lit(label_days))).alias("feature_cutoff"),
        (F.col("max_event_ts") - F.make_dt_interval(F.lit(valid_days))).alias("valid_cutoff"))


def split_by_last_activity(labeled: DataFrame, sales: DataFrame, valid_cutoff: datetime) -> DataFrame:
    """Customers last active at or after the cutoff go to 'valid', all others to 'train'."""
    last = sales.groupBy("CustomerID").agg(F.max("EventTime").alias("_last"))
    split = F.when(F.col("_last") >= ts(valid_cutoff), F.lit("valid")).otherwise(F.lit("train"))
    return labeled.join(last, "CustomerID", "left").withColumn("split", split).select(*labeled.columns, "split")


def users_with_positives(train: DataFrame) -> DataFrame:
    return train.filter(F.col("label") == 1).select("CustomerID").distinct()


def keep_users_with_positives(train: DataFrame, positive_users: DataFrame | None = None) -> DataFrame:
    """Rows of customers that have at least one positive row.

    These customers are few. If they come as a stored table, Spark knows its size and need not shuffle the wide rows."""
    return train.join(users_with_positives(train) if positive_users is None else positive_users, "CustomerID", "left_semi")
