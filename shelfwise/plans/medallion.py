"""The bronze -> silver -> gold chain over one landing folder.

`Medallion` exposes every table as a DataFrame. The silver dimensions and the enriched
event fact are stored under the landing folder's own tables. Refresh jobs always build them
anew, other jobs only when the files they come from have changed; the other tables are
plans on top of them.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_SETTINGS, Settings, tables_folder
from shelfwise.operators import cleaning, marts
from shelfwise.sources.landing import RawTables, landed_path
from shelfwise.sources.tables import TableStore, input_state

GOLD_TABLES = ["customers_with_age_group", "sales_enriched", "user_product_interactions", "product_features",
               "frequently_bought_together", "trending_products", "user_category_preferences",
               "user_price_profile", "product_price_bands", "agegroup_popular_products",
               "weighted_interactions", "hybrid_scores"]


class Medallion:
    """Silver and gold tables of one landing folder, and the store that keeps its tables."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
                 rebuild: bool = False, store: TableStore | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawTables(spark, source_dir)
        self.store = store or TableStore(spark, tables_folder(spark, source_dir))
        self.settings = settings
        self.rebuild = rebuild
        self.replaced_feeds: set[str] = set()
        self._feed_states: dict[str, str] = {}

    def replace_feed(self, feed: str, rows: DataFrame) -> None:
        """Read `rows` instead of the landed files of `feed`."""
        self.raw.__dict__[feed] = rows
        self.replaced_feeds.add(feed)

    def stored(self, name: str, build, feeds: tuple[str, ...] = ("shopper_feed", "catalog_feed", "shop_events")) -> DataFrame:
        """The stored table `name`, built by `build` in refresh jobs and whenever one of the landed `feeds` has changed."""
        if self.replaced_feeds.intersection(feeds):
            return self.store.overwrite(name, build())
        keep = self.store.rebuilt if self.rebuild else self.store.refreshed
        for feed in feeds:
            if feed not in self._feed_states:
                self._feed_states[feed] = input_state(self.spark, [landed_path(self.spark, self.source_dir, feed)])
        state = hashlib.sha256(" ".join(self._feed_states[feed] for feed in feeds).encode()).hexdigest()
        return keep(name, [], build, state)

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.stored("silver_customers", lambda: cleaning.silver_customers(
            cleaning.clean_customers(self.raw.shopper_feed)), ("shopper_feed",))

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.stored("silver_products", lambda: cleaning.silver_products(
            cleaning.clean_products(self.raw.catalog_feed)), ("catalog_feed",))

    @cached_property
    def clean_events(self) -> DataFrame:
        """Clean, deduplicated events without product names."""
        return cleaning.dedup_sales(cleaning.clean_sales(self.raw.shop_events))

    @cached_property
    def event_history(self) -> DataFrame:
        """The clean events as a stored table, with landed_at and source_file.

        Of repeated events the one that landed first stays, so the rows with landed_at before
        a time are exactly what cleaning the files that had landed by then gives.
        """
        return self.stored("event_history", lambda: self.clean_events, ("shop_events",))

    @cached_property
    def silver_sales(self) -> DataFrame:
        return cleaning.attach_product_names(self.clean_events, self.silver_products)

    # gold
    @cached_property
    def customers_with_age_group(self) -> DataFrame:
        return marts.customers_with_age_group(self.silver_customers)

    @cached_property
    def sales_enriched(self) -> DataFrame:
        return self.stored("sales_enriched", lambda: marts.sales_enriched(
            self.clean_events, self.customers_with_age_group, self.silver_products))

    @cached_property
    def user_product_interactions(self) -> DataFrame:
        return marts.user_product_interactions(self.sales_enriched)

    @cached_property
    def product_features(self) -> DataFrame:
        return marts.product_features(self.sales_enriched)

    @cached_property
    def frequently_bought_together(self) -> DataFrame:
        return marts.frequently_bought_together(self.sales_enriched)

    @cached_property
    def trending_products(self) -> DataFrame:
        return marts.trending_products(self.sales_enriched, self.settings.as_of, self.settings.trending_days)

    @cached_property
    def user_category_preferences(self) -> DataFrame:
        return marts.user_category_preferences(self.sales_enriched)

    @cached_property
    def user_price_profile(self) -> DataFrame:
        return marts.user_price_profile(self.sales_enriched)

    @cached_property
    def product_price_bands(self) -> DataFrame:
        return marts.product_price_bands(self.product_features)

    @cached_property
    def agegroup_popular_products(self) -> DataFrame:
        return marts.agegroup_popular_products(self.sales_enriched)

    @cached_property
    def weighted_interactions(self) -> DataFrame:
        return marts.weighted_interactions(self.sales_enriched, self.settings.as_of, self.settings.recency_decay)

    @cached_property
    def hybrid_scores(self) -> DataFrame:
        return marts.hybrid_scores(self.user_product_interactions, self.weighted_interactions,
                                   self.product_features, self.silver_products)

    def store_gold(self) -> None:
        """Write all gold tables. Whatever is built from them afterwards reads the stored rows."""
        for name in GOLD_TABLES:
            df = getattr(self, name)
            if name != "sales_enriched":
                setattr(self, name, self.store.overwrite(name, df))


def refresh_report(store: TableStore, names: list[str]) -> DataFrame:
    """One row per stored table: its name and row count (from Parquet footers)."""
    parts = [store.read(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
