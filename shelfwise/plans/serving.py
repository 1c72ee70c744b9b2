"""Serving jobs: scores, explanations, batch and incremental recommendations, the
recommendation log and its reports.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_SETTINGS, Settings, tables_folder
from shelfwise.functions.calendar import ts
from shelfwise.functions.scoring import batch_reason, incremental_reason, rule_score
from shelfwise.operators import model, ranking, reports
from shelfwise.operators.candidates import active_users
from shelfwise.plans.medallion import Medallion
from shelfwise.plans.training import TrainingPlan, trained_model
from shelfwise.schemas import PAIR
from shelfwise.sources.landing import RawTables, table_path
from shelfwise.sources.tables import TableStore, table_exists

log = logging.getLogger(__name__)


def _serving(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS):
    plan = TrainingPlan(spark, source_dir, settings)
    return plan, plan.publish_serving_features()


def serving_rule_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    _, feats = _serving(spark, source_dir)
    return feats.select(*PAIR, rule_score().alias("rule_score"))


def batch_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    _, feats = _serving(spark, source_dir)
    return feats.select(*PAIR, batch_reason().alias("reason"))


def incremental_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    _, feats = _serving(spark, source_dir)
    return feats.select(*PAIR, incremental_reason().alias("reason"))


def score_serving_features(spark: SparkSession, source_dir: str, mode: str = "probability") -> DataFrame:
    """Score the serving feature table with the newest saved model and its feature order."""
    path = trained_model(spark, source_dir)
    fitted, _ = model.load_model(path)
    _, feats = _serving(spark, source_dir)
    return model.score(fitted, feats, mode)


def batch_recommendations(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Blend model class and rule score for every serving candidate, keep each
    customer's explained top k, overwrite the batch table and export its JSON layout."""
    fitted, _ = model.load_model(trained_model(spark, source_dir, settings))
    plan, feats = _serving(spark, source_dir, settings)
    scored = model.score(fitted, feats, "label", feats.columns)
    nested = ranking.ranked_recommendations(scored, plan.m.product_features, batch_reason(),
                                            settings.top_k, 5)
    table = plan.store.overwrite("user_recommendations", nested.withColumn("generated_at", ts(settings.as_of)))
    export = table.select(F.col("CustomerID").alias("customer_id"),
                          F.to_json("recommendations").alias("recommendations"), "generated_at")
    plan.store.create_if_absent("user_recommendations_json", export)
    return table


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).rec_log


def landed_log(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The landed recommendation log, or None before the first run."""
    return _log(spark, source_dir) if table_exists(spark, table_path(source_dir, "rec_log")) else None


def lookup(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return reports.lookup_recommendations(raw.lookup_requests, raw.rec_log, k)


def export_recommendations_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stored list per customer as JSON text; created only if absent."""
    store = TableStore(spark, tables_folder(spark, source_dir))
    return store.create_if_absent("recommendations_json", reports.recommendations_json(_log(spark, source_dir)))


def inference_run_start(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    start = reports.run_start(landed_log(spark, source_dir), settings.as_of, settings.inference_start)
    return spark.range(1).select(start.alias("run_start"))


class InferenceSegments:
    """Customer segments of an incremental run."""

    def __init__(self, m: Medallion, run_log: DataFrame | None, settings: Settings):
        self.m, self.settings = m, settings
        self.start = reports.run_start(run_log, settings.as_of, settings.inference_start)

    def new(self) -> DataFrame:
        return ranking.new_active_users(self.m.sales_enriched, self.start)

    def recent(self) -> DataFrame:
        s = self.settings
        return ranking.recent_active_users(self.m.sales_enriched, s.as_of, s.inference_start, s.recent_days)

    def cold(self) -> DataFrame:
        return ranking.cold_users(self.m.silver_customers, self.m.sales_enriched)

    def to_score(self) -> DataFrame:
        return ranking.users_to_score(self.new(), self.recent())


def _segments(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> InferenceSegments:
    m = Medallion(spark, source_dir, settings)
    return InferenceSegments(m, landed_log(spark, source_dir), settings)


def new_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segments(spark, source_dir).new()


def recent_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segments(spark, source_dir).recent()


def cold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segments(spark, source_dir).cold()


def customers_to_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segments(spark, source_dir).to_score()


def cold_start(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    seg = _segments(spark, source_dir, settings)
    return ranking.cold_start_recommendations(seg.cold(), seg.m.product_features, settings.top_k)


def browsing_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The top `k` of every customer who has events but never bought; other jobs serve buyers and customers without events."""
    m = Medallion(spark, source_dir)
    seen = m.sales_enriched.select(*PAIR).distinct().join(active_users(m.user_product_interactions), "CustomerID", "left_anti")
    return ranking.choices_for_browsers(seen, m.frequently_bought_together, ranking.popular_list(m.product_features, k), k)


RUN_LOG = "recommendation_runs"


def run_table(run_time: datetime) -> str:
    """The table of the rows that the run at `run_time` appended to the log."""
    return f"{RUN_LOG}/{run_time:%Y%m%dT%H%M%S}"


def logged_runs(store: TableStore) -> DataFrame | None:
    """All rows that runs have appended to the log in `store`, each run once; None before the first."""
    locations = [store.location(f"{RUN_LOG}/{run}") for run in store.names(RUN_LOG)]
    return store.spark.read.parquet(*filter(None, locations)) if any(locations) else None


def appended_runs(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """All rows that incremental runs have appended, each run once; None before the first."""
    return logged_runs(TableStore(spark, tables_folder(spark, source_dir)))


def run_rows(segments: InferenceSegments, cold: DataFrame, fitted: PipelineModel, features: DataFrame) -> DataFrame:
    """The log rows of one run: explained lists for the customers in `features`, the popular list for `cold` ones."""
    settings, products = segments.settings, segments.m.product_features
    scored = model.score(fitted, features, "label", features.columns)
    active = (ranking.ranked_recommendations(scored, products, incremental_reason(), settings.top_k, 6)
              .withColumn("recommendation_type", F.lit(ranking.HYBRID)))
    cold_rows = ranking.cold_start_recommendations(cold, products, settings.top_k)
    return ranking.stamp_run(active.unionByName(cold_rows), settings.as_of, settings.model_version, segments.start)


def run_incremental_inference(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
                              plan: TrainingPlan | None = None, serving_features: DataFrame | None = None) -> DataFrame:
    """Refresh new and recent customers, give cold customers the popular list, and
    append the stamped rows to the recommendation log. Returns the appended rows.

    The log is the landed one, if there is one, and the runs appended here, one table
    per run time; repeating a run replaces its rows. A caller that already built the
    gold tables and serving features passes them as `plan` and `serving_features`.
    """
    fitted, _ = model.load_model(trained_model(spark, source_dir, settings, plan))
    if plan is None or serving_features is None:
        plan, feats = _serving(spark, source_dir, settings)
    else:
        feats = serving_features
    logs = [log_rows.select("run_ts") for log_rows in (landed_log(spark, source_dir), appended_runs(spark, source_dir)) if log_rows is not None]
    seg = InferenceSegments(plan.m, reduce(DataFrame.unionByName, logs) if logs else None, settings)
    users = seg.to_score()
    cold = seg.cold()
    counts = users.agg(F.sum("is_new").alias("new"), F.sum("is_recent").alias("recent"),
                       F.count(F.lit(1)).alias("to_score")).first()
    log.info("incremental run at %s: new=%s recent=%s to_score=%s cold=%s", settings.as_of, counts["new"],
             counts["recent"], counts["to_score"], cold.count())
    chosen = feats.join(users.select("CustomerID"), "CustomerID", "left_semi")
    return plan.store.overwrite(run_table(settings.as_of), run_rows(seg, cold, fitted, chosen))


# Reports over the recommendation log.

def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_log(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


coverage_by_type = _report(reports.coverage_by_type)
daily_recommended_users = _report(reports.daily_recommended_users)
top_recommended_products = _report(reports.top_recommended_products)
reason_distribution = _report(reports.reason_distribution)
latest_recommendations = _report(reports.latest_recommendations)
report_totals = _report(reports.all_report_totals)
latest_snapshot_rows = _report(reports.latest_snapshot_rows)


def monthly_recommended_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_recommended_users(reports.daily_recommended_users(_log(spark, source_dir)))


def filtered_recommendations(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    return reports.filter_recommendations(reports.latest_recommendations(_log(spark, source_dir)), **selections)


def recommendation_facets(spark: SparkSession, source_dir: str, **selections) -> DataFrame:
    return reports.facet_counts(reports.latest_recommendations(_log(spark, source_dir)), **selections)


def purchase_followup(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    m = Medallion(spark, source_dir)
    return reports.purchase_followup(m.raw.rec_log, m.sales_enriched, days)


def recommendation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue coverage and brand diversity of every logged run."""
    m = Medallion(spark, source_dir)
    return reports.recommendation_coverage(m.raw.rec_log, m.silver_products)
