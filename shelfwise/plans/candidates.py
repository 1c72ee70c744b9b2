"""Candidate sets built from the gold tables of a `Medallion`."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import candidates as cand
from shelfwise.plans.medallion import Medallion


class CandidatePlan:
    """The eight candidate sources and the final capped candidate set, for all buyers or those among `customers`."""

    def __init__(self, medallion: Medallion, customers: DataFrame | None = None):
        self.m = medallion
        self.settings = medallion.settings
        self.customers = customers

    def _chosen(self, rows: DataFrame) -> DataFrame:
        return rows if self.customers is None else rows.join(self.customers.select("CustomerID"), "CustomerID", "left_semi")

    @cached_property
    def interactions(self) -> DataFrame:
        return self._chosen(self.m.user_product_interactions)

    @cached_property
    def users(self) -> DataFrame:
        return cand.active_users(self.interactions)

    def user_history(self) -> DataFrame:
        return cand.candidates_user_history(self.interactions)

    def same_category(self, cap: int | None = None) -> DataFrame:
        return cand.candidates_same_category(self._chosen(self.m.user_category_preferences), self.m.product_features, cap)

    def brand_affinity(self, cap: int | None = None) -> DataFrame:
        return cand.candidates_brand_affinity(self.m.sales_enriched, self.users, self.m.product_features, cap)

    def fbt(self, symmetric: bool = False, cap: int | None = None) -> DataFrame:
        return cand.candidates_fbt(self.interactions, self.m.frequently_bought_together, symmetric, cap)

    def age_group(self, cap: int | None = None) -> DataFrame:
        return cand.candidates_age_group(self.m.customers_with_age_group, self.users,
                                         self.m.agegroup_popular_products, cap)

    def trending(self, n: int | None = None) -> DataFrame:
        return cand.candidates_trending(self.users, self.m.trending_products, n or self.settings.top_list_size)

    def discount(self, n: int | None = None) -> DataFrame:
        return cand.candidates_discount(self.users, self.m.product_features, n or self.settings.top_list_size)

    def location(self, cap: int | None = None) -> DataFrame:
        return cand.candidates_location(self.m.sales_enriched, self.m.customers_with_age_group, self.users, cap)

    def sources(self, cap: int | None = None) -> list[DataFrame]:
        """All eight sources in priority order; segment lists trimmed to `cap` if given."""
        return [self.user_history(), self.same_category(cap), self.brand_affinity(cap), self.fbt(cap=cap),
                self.age_group(cap), self.trending(), self.discount(), self.location(cap)]

    def final(self) -> DataFrame:
        """One row per pair, first source wins, each customer's lowest ids up to the cap."""
        return cand.first_sources(self.proposals())

    def proposals(self) -> DataFrame:
        """The pairs of the final set, once for every source and list that proposes them."""
        m, users, n, cap = self.m, self.users, self.settings.top_list_size, self.settings.candidate_cap
        lists = m.store.overwrite("segment_lists", cand.segment_lists({
            "same_category": cand.category_products(m.product_features), "brand_affinity": cand.brand_products(m.product_features),
            "age_group": cand.age_group_products(m.agegroup_popular_products), "location": cand.location_products(m.sales_enriched)}, cap))
        segments = {"same_category": self._chosen(m.user_category_preferences).select("CustomerID", "Category"),
                    "brand_affinity": cand.customer_brands(m.sales_enriched, users),
                    "age_group": cand.customer_age_groups(m.customers_with_age_group, users),
                    "location": cand.customer_locations(m.customers_with_age_group, users)}
        members = reduce(DataFrame.unionByName, [df.select("CustomerID", F.lit(source).alias("candidate_source"), F.col(df.columns[1]).alias("segment"))
                                                 for source, df in segments.items()])
        offered = {"trending": cand.trending_ids(m.trending_products, n), "discount": cand.discount_ids(m.product_features, n)}
        near = m.store.overwrite("nearest_segments", cand.nearest_segments(self.interactions, members, lists, cap))
        return cand.nearest_proposals(near, lists, m.frequently_bought_together, offered, cap)

    @cached_property
    def stored(self) -> DataFrame:
        """The final set, kept with the landing folder's tables."""
        return self.m.stored(f"candidates_{self.settings_key}", self.final)

    @property
    def settings_key(self) -> str:
        """The settings that shape the final set, for the names of tables."""
        s = self.settings
        return f"{s.as_of:%Y%m%dT%H%M%S%f}_{s.trending_days}_{s.top_list_size}_{s.candidate_cap}"

    def union_counts(self) -> DataFrame:
        """Rows and distinct pairs per source in the uncapped bag union.

        Every source except fbt is keyed by pair by construction (one segment per
        customer-segment row, one segment per product), so its rows equal its
        distinct pairs and are summed from per-segment product counts without
        building the customers x products fan-out. fbt repeats pairs, so only its
        distinct pairs are built; its rows are summed in the same way.
        """
        m, n = self.m, self.settings.top_list_size
        users = self.users

        def sized(customer_segments: DataFrame, segment_products: DataFrame, key: str, source: str):
            sizes = segment_products.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            total = customer_segments.join(sizes, key).agg(F.sum("_n").alias("rows"))
            return total.select(F.lit(source).alias("candidate_source"),
                                F.coalesce("rows", F.lit(0)).cast("bigint").alias("candidate_rows"),
                                F.coalesce("rows", F.lit(0)).cast("bigint").alias("distinct_pairs"))

        def broadcast_list(ids: Column, source: str):
            return users.agg(F.count(F.lit(1)).alias("u")).select(
                F.lit(source).alias("candidate_source"),
                (F.col("u") * F.size(ids)).cast("bigint").alias("candidate_rows"),
                (F.col("u") * F.size(ids)).cast("bigint").alias("distinct_pairs"))

        history = m.user_product_interactions.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("user_history").alias("candidate_source"), F.col("rows").alias("candidate_rows"),
            F.col("rows").alias("distinct_pairs"))
        together = m.frequently_bought_together.select(F.col("ProductID_A").alias("ProductID"))
        fbt = sized(self.interactions.select("CustomerID", "ProductID"), together, "ProductID", "fbt").withColumn(
            "distinct_pairs", cand.distinct_fbt_pairs(self.interactions, m.frequently_bought_together).scalar())
        parts = [
            history,
            sized(m.user_category_preferences.select("CustomerID", "Category"),
                  cand.category_products(m.product_features), "Category", "same_category"),
            sized(cand.customer_brands(m.sales_enriched, users), cand.brand_products(m.product_features),
                  "Brand", "brand_affinity"),
            fbt,
            sized(cand.customer_age_groups(m.customers_with_age_group, users),
                  cand.age_group_products(m.agegroup_popular_products), "AgeGroup", "age_group"),
            broadcast_list(cand.trending_ids(m.trending_products, n), "trending"),
            broadcast_list(cand.discount_ids(m.product_features, n), "discount"),
            sized(cand.customer_locations(m.customers_with_age_group, users),
                  cand.location_products(m.sales_enriched), "Location", "location"),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.filter(F.col("candidate_rows") > 0)
