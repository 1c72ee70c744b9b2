"""Gold layer: the enriched event fact and the analytic tables built on it.

All aggregates here are algebraic (count, sum, min, max) or exact distinct counts,
so Spark combines them map-side before the shuffle; a customer holding a large
share of all events therefore costs one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day, midnight_days_before, ts
from shelfwise.functions.segments import age_group, price_band
from shelfwise.operators.cleaning import SALES_KEY

PURCHASE = "purchase"

# Event weights of the recency-weighted score, by lower-cased interaction type;
# any other type weighs OTHER_EVENT_WEIGHT.
EVENT_WEIGHTS = {"purchase": 5.0, "add_to_cart": 3.0, "view": 1.0}
OTHER_EVENT_WEIGHT = 0.5

CUSTOMER_GOLD_COLUMNS = ["CustomerID", "CustomerName", "Age", "Gender", "Location", "SubscriptionStatus",
                         "FrequencyOfPurchases", "PreferredSeason", "AvgReviewRating"]

SALES_ENRICHED_COLUMNS = ["OrderID", "CustomerID", "CustomerName", "Age", "Gender", "CustomerLocation",
                          "AgeGroup", "ProductID", "ProductName", "Category", "Brand", "CurrentProductPrice",
                          "PriceAtPurchase", "DiscountPercent", "Stock", "ProductRating", "ReviewsCount",
                          "InteractionType", "Quantity", "Season", "EventTime"]


def is_type(name: str):
    return F.lower(F.col("InteractionType")) == F.lit(name)


def purchases(sales: DataFrame) -> DataFrame:
    """Purchase rows: lower-cased InteractionType equals 'purchase' exactly."""
    return sales.filter(is_type(PURCHASE))


def customers_with_age_group(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_GOLD_COLUMNS, age_group("Age").alias("AgeGroup"))


def sales_enriched(sales: DataFrame, customers: DataFrame, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each clean event with its customer and current product, and its own columns `keep`; unmatched sides are null.

    Both joins are left equi-joins on the dimension key: small dimensions are
    broadcast by size statistics, large ones sort-merge, and adaptive execution
    splits the partition of a customer with outsized activity.
    """
    c = customers.select("CustomerID", "CustomerName", "Age", "Gender",
                         F.col("Location").alias("CustomerLocation"), "AgeGroup")
    p = products.select("ProductID", F.col("ProductName").alias("_name"), F.col("Category").alias("_category"),
                        F.col("Brand").alias("_brand"), F.col("Price").alias("CurrentProductPrice"),
                        "DiscountPercent", "Stock", F.col("Rating").alias("ProductRating"), "ReviewsCount")
    s = sales.select("OrderID", "CustomerID", "ProductID", "PriceAtPurchase", "InteractionType", "Quantity",
                     "Season", "EventTime", *keep)
    joined = (s.join(c, "CustomerID", "left").join(p, "ProductID", "left")
              .withColumnsRenamed({"_name": "ProductName", "_category": "Category", "_brand": "Brand"}))
    return joined.select(*SALES_ENRICHED_COLUMNS, *keep)


def with_product_history(sales: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each clean event with the product revision in force at its time; events before any revision get nulls.

    `revisions` says from when to when each revision held (LastUpdated null: from the
    beginning). A product has few of them, so the join on ProductID meets few rows per
    event, and adaptive execution can split the events of a popular product.
    """
    r = revisions.select("ProductID", "ProductName", "Category", "Brand", "MRP", "Price", "DiscountPercent", "Stock", "Rating",
                         "ReviewsCount", "LastUpdated", "replaced_at").alias("r")
    s = sales.select("OrderID", "CustomerID", "ProductID", "InteractionType", "Quantity", "PriceAtPurchase", "EventTime").alias("s")
    in_force = ((F.col("r.LastUpdated").isNull() | (F.col("r.LastUpdated") <= F.col("s.EventTime")))
                & (F.col("r.replaced_at").isNull() | (F.col("s.EventTime") < F.col("r.replaced_at"))))
    joined = s.join(r, (F.col("s.ProductID") == F.col("r.ProductID")) & in_force, "left")
    return joined.select("s.*", *[f"r.{c}" for c in r.columns if c not in ("ProductID", "replaced_at")])


def user_product_interactions(sales: DataFrame) -> DataFrame:
    return (purchases(sales).groupBy("CustomerID", "ProductID")
            .agg(F.sum(F.coalesce(F.col("Quantity"), F.lit(1))).cast("bigint").alias("interaction_score"),
                 F.count(F.lit(1)).alias("interaction_events"),
                 F.max("EventTime").alias("last_interaction_ts")))


def product_features(sales: DataFrame) -> DataFrame:
    """Attributes of every product with at least one event (max ignores nulls)."""
    attrs = ["ProductName", "Category", "Brand", "CurrentProductPrice", "DiscountPercent", "Stock",
             "ProductRating", "ReviewsCount"]
    return sales.groupBy("ProductID").agg(*[F.max(a).alias(a) for a in attrs])


def order_items(sales: DataFrame) -> DataFrame:
    """Distinct (OrderID, ProductID) of purchases with an order id."""
    return (purchases(sales).filter(F.col("OrderID").isNotNull())
            .select("OrderID", "ProductID").distinct())


def frequently_bought_together(sales: DataFrame, min_orders: int = 1) -> DataFrame:
    """Pairs A < B bought in one order, with the number of distinct orders holding both.

    The order items are made distinct first, so the self-join on OrderID emits each
    order's n(n-1)/2 pairs exactly once; the count then combines map-side.
    """
    items = order_items(sales)
    a = items.select("OrderID", F.col("ProductID").alias("ProductID_A"))
    b = items.select("OrderID", F.col("ProductID").alias("ProductID_B"))
    pairs = a.join(b, "OrderID").filter(F.col("ProductID_A") < F.col("ProductID_B"))
    counted = pairs.groupBy("ProductID_A", "ProductID_B").agg(F.count(F.lit(1)).alias("together_orders"))
    return counted.filter(F.col("together_orders") >= min_orders)


def newly_bought_together(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What the purchases `new` add to `frequently_bought_together` over `earlier` ones.

    An order's lines can arrive on different days, so new products also pair with the
    products that the same orders held before.
    """
    if earlier is None:
        return frequently_bought_together(new)
    items = order_items(new)
    known = order_items(earlier).join(items.select("OrderID").distinct(), "OrderID", "left_semi")
    added = items.join(known, ["OrderID", "ProductID"], "left_anti").withColumn("is_new", F.lit(True))
    both = added.unionByName(known.withColumn("is_new", F.lit(False)))
    a = both.select("OrderID", F.col("ProductID").alias("ProductID_A"), F.col("is_new").alias("new_a"))
    b = both.select("OrderID", F.col("ProductID").alias("ProductID_B"), F.col("is_new").alias("new_b"))
    pairs = a.join(b, "OrderID").filter((F.col("ProductID_A") < F.col("ProductID_B")) & (F.col("new_a") | F.col("new_b")))
    return pairs.groupBy("ProductID_A", "ProductID_B").agg(F.count(F.lit(1)).alias("together_orders"))


def without_known_events(sales: DataFrame, known: DataFrame) -> DataFrame:
    """The clean events whose key is not in `known`. Null order ids match each other."""
    same = F.lit(True)
    for key in SALES_KEY:
        same = same & F.col(f"new.{key}").eqNullSafe(F.col(f"known.{key}"))
    return sales.alias("new").join(known.select(*SALES_KEY).alias("known"), same, "left_anti")


def add_up(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """One aggregate table from the aggregates of two separate sets of events: latest times, and sums of all else."""
    values = [c for c in current.columns if c not in keys]
    return current.unionByName(updates).groupBy(*keys).agg(
        *[(F.max(c) if c.endswith("_ts") else F.sum(c)).alias(c) for c in values])


def trending_products(sales: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Purchases since midnight of date(as_of) - days (no upper bound), per product."""
    since = midnight_days_before(as_of, days)
    recent = purchases(sales).filter(F.col("EventTime") >= ts(since))
    return recent.groupBy("ProductID").agg(
        F.max("ProductName").alias("ProductName"), F.max("Category").alias("Category"),
        F.max("Brand").alias("Brand"), F.count(F.lit(1)).alias("purchase_count"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.max("EventTime").alias("last_purchase_ts"))


def user_category_preferences(sales: DataFrame) -> DataFrame:
    return (purchases(sales).filter(F.col("Category").isNotNull())
            .groupBy("CustomerID", "Category")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("Quantity").cast("bigint").alias("total_quantity"),
                 F.max("EventTime").alias("last_purchase_ts")))


def user_price_profile(sales: DataFrame) -> DataFrame:
    return purchases(sales).groupBy("CustomerID").agg(
        F.avg("PriceAtPurchase").alias("avg_price_paid"),
        F.min("PriceAtPurchase").alias("min_price_paid"),
        F.max("PriceAtPurchase").alias("max_price_paid"),
        F.sum(F.col("PriceAtPurchase") * F.col("Quantity")).alias("total_spent"),
        F.count(F.lit(1)).alias("total_orders"))


def product_price_bands(features: DataFrame) -> DataFrame:
    return features.select("ProductID", "ProductName", "Category", "Brand", "CurrentProductPrice",
                           price_band("CurrentProductPrice").alias("price_band"))


def agegroup_popular_products(sales: DataFrame) -> DataFrame:
    """Purchases per (AgeGroup, ProductID); customers unknown to the dimension form a
    null group. No top-N."""
    return purchases(sales).groupBy("AgeGroup", "ProductID").agg(
        F.max("ProductName").alias("ProductName"), F.max("Category").alias("Category"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"))


def event_weight():
    t = F.lower(F.col("InteractionType"))
    expr = F.lit(OTHER_EVENT_WEIGHT)
    for name, weight in reversed(list(EVENT_WEIGHTS.items())):
        expr = F.when(t == name, F.lit(weight)).otherwise(expr)
    return expr


def weighted_interactions(sales: DataFrame, as_of: datetime, decay: float = 0.1) -> DataFrame:
    """All events per pair, weighted by type and decayed by calendar days before as_of."""
    days_ago = F.datediff(day(as_of), F.to_date("EventTime"))
    weighted = event_weight() * F.exp(F.lit(-decay) * days_ago)
    return sales.groupBy("CustomerID", "ProductID").agg(
        F.sum(weighted).alias("recency_weighted_score"),
        F.count(F.lit(1)).alias("interaction_events"),
        F.max("EventTime").alias("last_interaction_ts"))


def hybrid_scores(interactions: DataFrame, weighted: DataFrame, features: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Blend of purchase strength, recency and content match per purchased pair.

    Content match compares a product's gold attributes with its own silver row, so it
    depends on the product only: it is computed once per product and joined by key.
    """
    f = features.select("ProductID", F.col("Brand").alias("f_brand"), F.col("Category").alias("f_category"))
    p = products.select("ProductID", F.col("Brand").alias("p_brand"), F.col("Category").alias("p_category"))
    content = (f.join(p, "ProductID", "left")
               .select("ProductID",
                       (F.lit(0.2) * F.when(F.col("f_brand") == F.col("p_brand"), F.lit(1.0))
                        .when(F.col("f_category") == F.col("p_category"), F.lit(0.7))
                        .otherwise(F.lit(0.2))).alias("content_similarity_score")))
    w = weighted.select("CustomerID", "ProductID", F.col("recency_weighted_score").alias("_recency"))
    joined = (interactions.join(w, ["CustomerID", "ProductID"], "left")
              .join(content, "ProductID", "left"))
    cf = F.lit(0.5) * F.col("interaction_score").cast("double")
    recency = F.lit(0.3) * F.coalesce(F.col("_recency"), F.lit(0.0))
    content_score = F.coalesce(F.col("content_similarity_score"), F.lit(0.04))
    return joined.select("CustomerID", "ProductID", cf.alias("cf_weighted_score"),
                         recency.alias("recency_weighted_score"),
                         content_score.alias("content_similarity_score"),
                         (cf + recency + content_score).alias("hybrid_score"))
