"""How far the distributions of columns in two sets of rows lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMITS = [i / 100 for i in range(1, 100)]


def value_counts(training: DataFrame, serving: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value of each column occurs on either side: feature_name, value, training, serving.

    The counts combine before the shuffle, so only distinct values travel.
    """
    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        values = rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "feature_name", "value")
        counts = values.groupBy("feature_name", "value").agg(F.count(F.lit(1)).alias(name))
        return counts.withColumn(other, F.lit(0).cast("bigint"))

    both = side(training, "training", "serving").unionByName(side(serving, "serving", "training"))
    return both.groupBy("feature_name", "value").agg(F.sum("training").alias("training"), F.sum("serving").alias("serving"))


def distances(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Means of both sides and the greatest difference of their cumulative shares, exactly, for every column.

    Running counts are summed within ranges of values, then over the ranges, so a column of
    many distinct values doesn't land in one task. A null value counts as a row without a place.
    """
    def mean(side: str):
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(F.when(F.col("value").isNotNull(), F.col(side))))

    totals = counts.groupBy("feature_name").agg(
        mean("training").alias("training_mean"), mean("serving").alias("serving_mean"), F.sum("training").alias("all_training"),
        F.sum("serving").alias("all_serving"), F.percentile_approx("value", LIMITS).alias("limits"))
    placed = (counts.filter(F.col("value").isNotNull()).join(F.broadcast(totals.select("feature_name", "limits")), "feature_name")
              .withColumn("range", F.size(F.filter("limits", lambda limit: limit < F.col("value")))).drop("limits"))
    sides = ("training", "serving")
    before = Window.partitionBy("feature_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("feature_name", "range").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "feature_name", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides])
    up_to = Window.partitionBy("feature_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.join(F.broadcast(ranges), ["feature_name", "range"]).select(
        "feature_name", *[(F.sum(s).over(up_to) + F.col(f"{s}_before")).alias(s) for s in sides])
    apart = F.abs(F.try_divide("training", "all_training") - F.try_divide("serving", "all_serving"))
    distance = running.join(F.broadcast(totals), "feature_name").groupBy("feature_name").agg(F.max(apart).alias("distance"))
    names = counts.sparkSession.createDataFrame([(c,) for c in columns], "feature_name string")
    return (names.join(totals, "feature_name", "left").join(distance, "feature_name", "left")
            .select("feature_name", "training_mean", "serving_mean", "distance"))
