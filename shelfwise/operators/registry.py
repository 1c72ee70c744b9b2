"""Registered model versions and the metrics of their training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("auc", "recall_at_10", "precision_at_10", "hit_rate_at_10")
NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def versions_with_metrics(registry: DataFrame, run_items: DataFrame) -> DataFrame:
    """Every registered version with its run's metrics.

    Of several evaluations the latest usable value counts, at equal times the greatest;
    values that are no finite numbers are passed over.
    """
    value = F.when(F.col("value").rlike(NUMBER), F.expr("try_cast(value as double)"))
    usable = (run_items.filter((F.col("kind") == "metric") & F.col("name").isin(*METRICS))
              .withColumn("number", value).filter(F.abs("number") < float("inf")))
    latest = [F.max(F.when(F.col("name") == m, F.struct("logged_at", "number")))["number"].alias(m) for m in METRICS]
    metrics = usable.groupBy("run_id").agg(*latest)
    return registry.join(metrics, "run_id", "left").select(
        "model_id", "landing_folder", "version", "run_id", "alias", "registered_at", *METRICS)
