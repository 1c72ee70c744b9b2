"""Silver layer: clean the landed rows and keep one current row per key.

"Keep one row per key" is a `row_number` window filtered to 1; Spark plans it with a
partial per-partition group limit before the shuffle, so even a key repeated
millions of times sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import season
from shelfwise.functions.text import parse_int, trim_spaces

CUSTOMER_TEXT = ["CustomerName", "Gender", "Location", "SubscriptionStatus", "PaymentMethod",
                 "FrequencyOfPurchases", "PreferredSeason"]
CUSTOMER_COLUMNS = ["CustomerID", "CustomerName", "ContactNumber", "Age", "Gender", "Location",
                    "SubscriptionStatus", "PaymentMethod", "PreviousPurchases", "FrequencyOfPurchases",
                    "PreferredSeason", "AvgReviewRating"]

PRODUCT_TEXT = ["ProductName", "Category", "Brand", "AvailableColors", "AvailableSizes", "AvailableStorage"]
PRODUCT_COLUMNS = ["ProductID", "ProductName", "Category", "Brand", "AvailableColors", "AvailableSizes",
                   "AvailableStorage", "MRP", "Price", "DiscountPercent", "Stock", "Rating", "ReviewsCount",
                   "LastUpdated"]

SALES_KEY = ["OrderID", "ProductID", "InteractionType", "EventTime"]
SALES_COLUMNS = ["OrderID", "CustomerID", "ProductID", "ProductName", "Category", "Brand", "InteractionType",
                 "Quantity", "PriceAtPurchase", "Season", "EventTime"]
SALES_TIE_BREAK = ["landed_at", "CustomerID", "Quantity", "PriceAtPurchase", "Category", "Brand", "source_file"]


# Columns without which a landed row of each feed is rejected.
REQUIRED = {"shopper_feed": ["CustomerID"], "catalog_feed": ["ProductID"],
            "shop_events": ["CustomerID", "ProductID", "InteractionType", "EventTime"]}


def is_complete(feed: str) -> Column:
    """Whether a landed row of `feed` has all required columns."""
    complete = F.lit(True)
    for column in REQUIRED[feed]:
        complete = complete & F.col(column).isNotNull()
    return complete


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key by `order` (a deterministic SCD type-1 pick)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Drop rows without CustomerID, trim text, parse Age and PreviousPurchases."""
    cols = {c: trim_spaces(c) for c in CUSTOMER_TEXT}
    cols["Age"] = parse_int("Age")
    cols["PreviousPurchases"] = F.coalesce(parse_int("PreviousPurchases"), F.lit(0))
    return bronze.filter(is_complete("shopper_feed")).withColumns(cols)


def current_customers(cleaned: DataFrame) -> DataFrame:
    """One row per customer: from the newest landing file, then the smallest row; with source_file."""
    order = [F.col("source_file").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS]
    return first_per_key(cleaned, ["CustomerID"], order)


def silver_customers(cleaned: DataFrame) -> DataFrame:
    return current_customers(cleaned).select(*CUSTOMER_COLUMNS)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Drop rows without ProductID and trim text; numbers and lists stay as they are."""
    return (bronze.filter(is_complete("catalog_feed"))
            .withColumns({c: trim_spaces(c) for c in PRODUCT_TEXT}))


def _newest_revision_first() -> list[Column]:
    return ([F.col("LastUpdated").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in PRODUCT_COLUMNS])


def current_products(cleaned: DataFrame) -> DataFrame:
    """One row per product: latest LastUpdated (null oldest), newest file, smallest row; with source_file."""
    return first_per_key(cleaned, ["ProductID"], _newest_revision_first())


def product_revisions(cleaned: DataFrame) -> DataFrame:
    """One row per product and LastUpdated, with replaced_at: the time of the product's next revision, null for the last."""
    revisions = first_per_key(cleaned, ["ProductID", "LastUpdated"], _newest_revision_first())
    in_order = Window.partitionBy("ProductID").orderBy(F.col("LastUpdated").asc_nulls_first())
    return revisions.select(*PRODUCT_COLUMNS, F.lead("LastUpdated").over(in_order).alias("replaced_at"))


def silver_products(cleaned: DataFrame) -> DataFrame:
    return current_products(cleaned).select(*PRODUCT_COLUMNS)


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Require the event keys, trim Category, Brand and InteractionType (case kept),
    and derive Season from the event month; the incoming Season and name are dropped."""
    return (bronze.filter(is_complete("shop_events"))
            .withColumns({"Category": trim_spaces("Category"), "Brand": trim_spaces("Brand"),
                          "InteractionType": trim_spaces("InteractionType"),
                          "Season": season("EventTime")})
            .drop("ProductName"))


def dedup_sales(cleaned: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per event key (null OrderIDs match each other); earliest landing wins."""
    order = [F.col(c).asc_nulls_last() for c in SALES_TIE_BREAK]
    return first_per_key(cleaned, keys or SALES_KEY, order)


def attach_product_names(deduped: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's current name; events of unknown products stay."""
    names = products.select("ProductID", "ProductName")
    return deduped.join(names, "ProductID", "left").select(*SALES_COLUMNS)


def silver_sales(bronze_sales: DataFrame, products: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return attach_product_names(dedup_sales(clean_sales(bronze_sales), keys), products)
