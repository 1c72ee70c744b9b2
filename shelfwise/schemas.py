"""Declared schemas of the landed inputs and of the nested recommendation lists.

Inputs are never read with type inference: a declared schema keeps text columns
such as Age as text (cleaning parses them) and makes drifted files fail loudly.
"""

from pyspark.sql import types as T

CUSTOMER_FEED = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("CustomerName", T.StringType()),
    T.StructField("ContactNumber", T.StringType()),
    T.StructField("Age", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("SubscriptionStatus", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("PreviousPurchases", T.StringType()),
    T.StructField("FrequencyOfPurchases", T.StringType()),
    T.StructField("PreferredSeason", T.StringType()),
    T.StructField("AvgReviewRating", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("ProductID", T.LongType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Brand", T.StringType()),
    T.StructField("AvailableColors", T.StringType()),
    T.StructField("AvailableSizes", T.StringType()),
    T.StructField("AvailableStorage", T.StringType()),
    T.StructField("MRP", T.DoubleType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("DiscountPercent", T.DoubleType()),
    T.StructField("Stock", T.IntegerType()),
    T.StructField("Rating", T.DoubleType()),
    T.StructField("ReviewsCount", T.IntegerType()),
    T.StructField("LastUpdated", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

SALES_FEED = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("ProductID", T.LongType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Brand", T.StringType()),
    T.StructField("InteractionType", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("PriceAtPurchase", T.DoubleType()),
    T.StructField("Season", T.StringType()),
    T.StructField("EventTime", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

CATALOG_CHANGES = T.StructType([
    T.StructField("ProductID", T.LongType()),
    T.StructField("price_factor", T.DoubleType()),
    T.StructField("stock_delta", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

RECOMMENDATION_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

RECOMMENDATION_LIST = T.ArrayType(RECOMMENDATION_ITEM)

RECOMMENDATION_LOG = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("recommendations", RECOMMENDATION_LIST),
    T.StructField("recommendation_type", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("data_cutoff_ts", T.TimestampNTZType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# The 18 model inputs, in the order the model consumes them.
FEATURE_COLUMNS = [
    "src_same_category", "src_brand_affinity", "src_fbt", "src_trending",
    "src_age_group", "src_location", "user_views", "user_carts", "user_purchases",
    "recent_7d_interaction", "ProductRating", "ReviewsCount", "DiscountPercent",
    "log_reviews", "is_discounted", "AvgReviewRating", "age_group_encoded", "num_sources",
]

PAIR = ["CustomerID", "ProductID"]
