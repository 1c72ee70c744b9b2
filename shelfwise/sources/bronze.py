"""Bronze ingest: landed rows copied unchanged under a declared schema.

Nothing is trimmed, parsed or deduplicated here; that is the silver layer's job. A file
whose columns differ from the declared ones fails the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.landing import read_source
from shelfwise.sources.tables import TableStore


def ingest_customers(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Overwrite `bronze_customers` with every landed customer row."""
    return store.overwrite("bronze_customers", read_source(spark, source_dir, "shopper_feed", every_file=True))


def ingest_products(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Overwrite `bronze_products` with every product revision row."""
    return store.overwrite("bronze_products", read_source(spark, source_dir, "catalog_feed", every_file=True))


def ingest_sales_batch(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Overwrite `bronze_sales` with every landed event row (batch form of the stream)."""
    return store.overwrite("bronze_sales", read_source(spark, source_dir, "shop_events", every_file=True))
