"""The 18 model inputs of every candidate pair.

Events are aggregated per pair *before* they meet the candidates, so the join sees
one row per pair on each side rather than every raw event. Pairs are joined within
their customer's partition, as a customer has few of them: one shuffle of the
candidates then serves all joins on the customer or the pair, those of labels included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day, ts
from shelfwise.functions.segments import age_group_code
from shelfwise.operators.candidates import by_customer
from shelfwise.schemas import FEATURE_COLUMNS, PAIR

FLAG_SOURCES = ["same_category", "brand_affinity", "fbt", "trending", "age_group", "location"]

FEATURE_TYPES = {
    "src_same_category": "int", "src_brand_affinity": "int", "src_fbt": "int", "src_trending": "int",
    "src_age_group": "int", "src_location": "int", "user_views": "bigint", "user_carts": "bigint",
    "user_purchases": "bigint", "recent_7d_interaction": "int", "ProductRating": "double",
    "ReviewsCount": "int", "DiscountPercent": "double", "log_reviews": "double", "is_discounted": "int",
    "AvgReviewRating": "double", "age_group_encoded": "int", "num_sources": "int",
}


def source_flags() -> dict[str, Column]:
    """One-hot flags of the candidate source (user_history and discount have none)."""
    return {f"src_{s}": F.when(F.col("candidate_source") == s, F.lit(1)).otherwise(F.lit(0)) for s in FLAG_SOURCES}


def interaction_counts(sales: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Per pair: views, carts and purchases, and the latest event of any type,
    over events before `cutoff` (all events when it is None)."""
    events = sales if cutoff is None else sales.filter(F.col("EventTime") < ts(cutoff))
    kind = F.lower(F.col("InteractionType"))
    return events.groupBy(*PAIR).agg(
        F.count_if(kind == "view").alias("user_views"),
        F.count_if(kind == "add_to_cart").alias("user_carts"),
        F.count_if(kind == "purchase").alias("user_purchases"),
        F.max("EventTime").alias("last_interaction_ts"))


def recency_flag(last_event: str, anchor: datetime, days: int = 7):
    """1 when the calendar-day gap from the last event to the anchor is at most `days`."""
    gap = F.datediff(day(anchor), F.to_date(F.col(last_event)))
    return F.when(gap <= days, F.lit(1)).otherwise(F.lit(0))


def product_signals() -> dict[str, Column]:
    """Inputs that follow from the product's own columns."""
    return {"log_reviews": F.log1p(F.col("ReviewsCount").cast("double")),
            "is_discounted": F.when(F.col("DiscountPercent") > 0, F.lit(1)).otherwise(F.lit(0))}


def user_signals(customers: DataFrame) -> DataFrame:
    return customers.select("CustomerID", "AvgReviewRating", age_group_code("AgeGroup").alias("age_group_encoded"))


def build_features(candidates: DataFrame, sales: DataFrame, product_features: DataFrame,
                   customers: DataFrame, cutoff: datetime | None, anchor: datetime,
                   recent_days: int = 7) -> DataFrame:
    """Pair + the 18 inputs. Interaction counts use events before `cutoff` (all when
    None); recency is measured to date(anchor); every numeric null becomes 0. What follows
    from other columns is added after the candidates have moved to their customer's task."""
    counts = by_customer(interaction_counts(sales, cutoff))
    products = product_features.select("ProductID", "ProductRating", "ReviewsCount", "DiscountPercent")
    moved = by_customer(candidates.select(*PAIR, "candidate_source").join(products, "ProductID", "left"))
    joined = (moved.withColumns(source_flags() | product_signals())
              .join(counts, PAIR, "left")
              .join(user_signals(customers), "CustomerID", "left"))
    num_sources = sum((F.col(f"src_{s}") for s in FLAG_SOURCES), F.lit(0))
    out = joined.withColumns({
        "recent_7d_interaction": recency_flag("last_interaction_ts", anchor, recent_days),
        "num_sources": num_sources,
    })
    typed = [F.coalesce(F.col(c), F.lit(0)).cast(FEATURE_TYPES[c]).alias(c) for c in FEATURE_COLUMNS]
    return out.select(*PAIR, *typed)


def training_features(candidates: DataFrame, sales: DataFrame, product_features: DataFrame,
                      customers: DataFrame, cutoff: datetime, recent_days: int = 7) -> DataFrame:
    return build_features(candidates, sales, product_features, customers, cutoff, cutoff, recent_days)


def serving_features(candidates: DataFrame, sales: DataFrame, product_features: DataFrame,
                     customers: DataFrame, as_of: datetime, recent_days: int = 7) -> DataFrame:
    return build_features(candidates, sales, product_features, customers, None, as_of, recent_days)
