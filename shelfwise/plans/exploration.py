"""Exploration and data-health jobs over the gold tables and the raw event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT_SETTINGS
from shelfwise.operators import exploration as ex
from shelfwise.plans.medallion import Medallion
from shelfwise.plans.serving import landed_log


def _gold(spark: SparkSession, source_dir: str) -> Medallion:
    return Medallion(spark, source_dir)


def sample_events(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return ex.sample_sales(_gold(spark, source_dir).sales_enriched, fraction, seed)


def interaction_type_counts(spark: SparkSession, source_dir: str, fraction: float = 0.2) -> DataFrame:
    return ex.interaction_type_distribution(_gold(spark, source_dir).sales_enriched, fraction)


def user_activity_histogram(spark: SparkSession, source_dir: str, bins: int = 50) -> DataFrame:
    return ex.user_activity_histogram(_gold(spark, source_dir).user_product_interactions, bins)


def product_popularity(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    return ex.product_popularity(_gold(spark, source_dir).sales_enriched, n)


def recency_score_histogram(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    return ex.recency_score_histogram(_gold(spark, source_dir).weighted_interactions, bins)


def price_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.price_band_distribution(_gold(spark, source_dir).product_price_bands)


def purchases_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.purchases_by_age_group(_gold(spark, source_dir).agegroup_popular_products)


def hybrid_score_histogram(spark: SparkSession, source_dir: str, bins: int = 50, fraction: float = 0.1) -> DataFrame:
    return ex.hybrid_score_histogram(_gold(spark, source_dir).hybrid_scores, bins, fraction)


def user_recency_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _gold(spark, source_dir)
    return ex.user_recency_volume(m.weighted_interactions, m.settings.as_of)


def interaction_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.interaction_trends(_gold(spark, source_dir).sales_enriched)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _gold(spark, source_dir)
    return ex.data_freshness(m.clean_events, m.raw.shop_events, landed_log(spark, source_dir), DEFAULT_SETTINGS.as_of)


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.late_event_report(_gold(spark, source_dir).raw.shop_events)
