"""Table-refresh jobs: bronze ingest, silver cleaning and the gold tables.

Each job takes a session and the landing folder, writes its table(s) under the
session's shared folder and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.config import DEFAULT_SETTINGS, Settings, tables_folder
from shelfwise.operators import candidates as cand
from shelfwise.operators import cleaning
from shelfwise.operators.collaborative import similar_buyers_choices
from shelfwise.plans.candidates import CandidatePlan
from shelfwise.plans.medallion import GOLD_TABLES, Medallion, refresh_report
from shelfwise.sources import bronze
from shelfwise.sources.tables import TableStore


def _tables(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, tables_folder(spark, source_dir))


def ingest_bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every landed customer row, unchanged, into the bronze customer table."""
    return bronze.ingest_customers(spark, source_dir, _tables(spark, source_dir))


def ingest_bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every landed product revision, unchanged, into the bronze product table."""
    return bronze.ingest_products(spark, source_dir, _tables(spark, source_dir))


def refresh_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir, rebuild=True).silver_customers


def refresh_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir, rebuild=True).silver_products


def refresh_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return m.store.overwrite("silver_sales", m.silver_sales)


def _gold(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        m = Medallion(spark, source_dir, rebuild=name == "sales_enriched")
        if name == "sales_enriched":
            return m.sales_enriched
        return m.store.overwrite(name, getattr(m, name))
    job.__name__ = f"refresh_{name}"
    job.__doc__ = f"Build and write the gold table `{name}` from the landed tables."
    return job


refresh_customers_with_age_group = _gold("customers_with_age_group")
refresh_sales_enriched = _gold("sales_enriched")
refresh_user_product_interactions = _gold("user_product_interactions")
refresh_product_features = _gold("product_features")
refresh_frequently_bought_together = _gold("frequently_bought_together")
refresh_trending_products = _gold("trending_products")
refresh_user_category_preferences = _gold("user_category_preferences")
refresh_user_price_profile = _gold("user_price_profile")
refresh_product_price_bands = _gold("product_price_bands")
refresh_agegroup_popular_products = _gold("agegroup_popular_products")
refresh_weighted_interactions = _gold("weighted_interactions")
refresh_hybrid_scores = _gold("hybrid_scores")


def refresh_medallion(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bronze, the three silver tables and the twelve gold tables, in dependency order.

    Returns one row per written table with its row count.
    """
    m = Medallion(spark, source_dir, settings, rebuild=True)
    store = m.store
    bronze.ingest_customers(spark, source_dir, store)
    bronze.ingest_products(spark, source_dir, store)
    bronze.ingest_sales_batch(spark, source_dir, store)
    m.silver_customers, m.silver_products
    m.clean_events = cleaning.attach_product_names(m.clean_events, m.silver_products)
    m.clean_events = m.silver_sales = store.overwrite("silver_sales", m.clean_events)
    m.store_gold()
    names = (["bronze_customers", "bronze_products", "bronze_sales", "silver_customers", "silver_products",
              "silver_sales"] + GOLD_TABLES)
    return refresh_report(store, names)


# Candidate sources and the final candidate set.

def _candidates(spark: SparkSession, source_dir: str) -> CandidatePlan:
    return CandidatePlan(Medallion(spark, source_dir))


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).users


def user_history_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).user_history()


def same_category_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).same_category()


def brand_affinity_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).brand_affinity()


def bought_together_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).fbt()


def age_group_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).age_group()


def trending_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).trending()


def discount_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).discount()


def location_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).location()


def candidate_source_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).union_counts()


def generate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the candidate set and the tables it reads, and overwrite the stored ones."""
    return CandidatePlan(Medallion(spark, source_dir, rebuild=True)).stored


def candidates_with_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every final candidate with a flag for each source that proposes it."""
    plan = _candidates(spark, source_dir)
    return cand.all_source_flags(plan.proposals(), plan.settings.candidate_cap)


def candidate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources supply the candidates of each age group, to tune the candidate cap."""
    plan = _candidates(spark, source_dir)
    return cand.coverage_by_source(plan.stored, plan.m.customers_with_age_group)


def collaborative_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The `k` products that similar buyers' purchases suggest for each customer."""
    return similar_buyers_choices(Medallion(spark, source_dir).user_product_interactions, k)
