"""Monitoring reports over the recommendation snapshot log.

"Latest run" filters use scalar subqueries (computed once, then applied as a
literal) or a per-customer window, so the log is never collected to the driver.
"""

from __future__ import annotations

from functools import reduce
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day, ts


def latest_run(log: DataFrame) -> DataFrame:
    """Rows of the run with the greatest run_ts."""
    newest = log.agg(F.max("run_ts")).scalar()
    return log.filter(F.col("run_ts") == newest)


def items(log: DataFrame) -> DataFrame:
    """One row per list item, with its position (1-based) and the row's columns."""
    return log.select("CustomerID", "run_ts", "recommendation_type",
                      F.posexplode("recommendations").alias("pos", "item"))


def coverage_by_type(log: DataFrame) -> DataFrame:
    return latest_run(log).groupBy("recommendation_type").agg(F.count(F.lit(1)).alias("user_count"))


def daily_recommended_users(log: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    dated = log.select(F.to_date("run_ts").alias("run_date"))
    if start is not None:
        dated = dated.filter(F.col("run_date") >= day(start))
    if end is not None:
        dated = dated.filter(F.col("run_date") <= day(end))
    return dated.groupBy("run_date").agg(F.count(F.lit(1)).alias("total_users_recommended"))


def monthly_recommended_users(daily: DataFrame) -> DataFrame:
    month = F.trunc("run_date", "month").alias("month")
    return (daily.groupBy(month)
            .agg(F.sum("total_users_recommended").cast("bigint").alias("total_users_recommended")))


def top_recommended_products(log: DataFrame, n: int = 10) -> DataFrame:
    counted = (items(latest_run(log)).groupBy(F.col("item.product_name").alias("product"))
               .agg(F.count(F.lit(1)).alias("recommendation_count")))
    return counted.orderBy(F.col("recommendation_count").desc(), F.col("product").asc_nulls_last()).limit(n)


def reason_distribution(log: DataFrame) -> DataFrame:
    return (items(latest_run(log)).groupBy(F.col("item.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("count")))


def latest_recommendations(log: DataFrame) -> DataFrame:
    """Each customer's items from that customer's own latest run."""
    w = Window.partitionBy("CustomerID")
    latest = (log.select("CustomerID", "run_ts", "recommendations")
              .withColumn("_latest", F.max("run_ts").over(w))
              .filter(F.col("run_ts") == F.col("_latest")))
    return latest.select("CustomerID", F.explode("recommendations").alias("item"), "run_ts").select(
        "CustomerID", F.col("item.product_name").alias("product_name"), F.col("item.reason").alias("reason"),
        "run_ts")


def _conditions(run_ts_set=None, from_ts: datetime | None = None, to_ts: datetime | None = None,
                reason: str | None = None, customer_id: int | None = None) -> dict:
    """Filter predicates per control; run_ts_set and the range both belong to run_ts."""
    run_ts = []
    if run_ts_set is not None:
        run_ts.append(F.col("run_ts").isin([ts(v) for v in run_ts_set]) if run_ts_set else F.lit(False))
    if from_ts is not None:
        run_ts.append(F.col("run_ts") >= ts(from_ts))
    if to_ts is not None:
        run_ts.append(F.col("run_ts") <= ts(to_ts))
    conditions = {}
    if run_ts:
        cond = run_ts[0]
        for c in run_ts[1:]:
            cond = cond & c
        conditions["run_ts"] = cond
    if reason is not None:
        conditions["reason"] = F.col("reason") == F.lit(reason)
    if customer_id is not None:
        conditions["customer"] = F.col("CustomerID") == F.lit(customer_id).cast("bigint")
    return conditions


def _all(conditions) -> F.Column:
    cond = F.lit(True)
    for c in conditions:
        cond = cond & F.coalesce(c, F.lit(False))
    return cond


def filter_recommendations(latest: DataFrame, **selections) -> DataFrame:
    """Rows passing every given control (run times, range, reason, customer)."""
    return latest.filter(_all(_conditions(**selections).values()))


def facet_values() -> dict:
    """Text form of each control's values."""
    return {
        "run_ts": F.date_format("run_ts", "yyyy-MM-dd HH:mm:ss"),
        "reason": F.col("reason"),
        "customer": F.col("CustomerID").cast("string"),
    }


def facet_counts(latest: DataFrame, **selections) -> DataFrame:
    """For each control, the rows each of its values would show under the others."""
    conditions = _conditions(**selections)
    parts = []
    for facet, value in facet_values().items():
        others = [c for name, c in conditions.items() if name != facet]
        parts.append(latest.groupBy(value.alias("value")).agg(F.count_if(_all(others)).alias("rows"))
                     .select(F.lit(facet).alias("facet"), "value", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_totals(report: DataFrame, key: str, measure: str) -> DataFrame:
    """Re-sum a report's measure by its label column."""
    return report.groupBy(key).agg(F.sum(measure).cast("bigint").alias(measure))


def all_report_totals(log: DataFrame) -> DataFrame:
    """(report, label, total) of the four monitoring reports over one state of the log."""
    reports = [("coverage_by_type", coverage_by_type(log), "recommendation_type", "user_count"),
               ("monthly_recommended_users", monthly_recommended_users(daily_recommended_users(log)), "month",
                "total_users_recommended"),
               ("top_recommended_products", top_recommended_products(log), "product", "recommendation_count"),
               ("reason_distribution", reason_distribution(log), "reason", "count")]
    parts = [report_totals(report, key, measure).select(F.lit(name).alias("report"), F.col(key).cast("string").alias("label"),
                                                        F.col(measure).alias("total"))
             for name, report, key, measure in reports]
    return reduce(DataFrame.unionByName, parts)


def recommendation_coverage(log: DataFrame, products: DataFrame) -> DataFrame:
    """Per run: customers, distinct products recommended, their share of the current
    catalogue, and the mean number of distinct non-null brands per list."""
    catalogue = products.agg(F.count(F.lit(1))).scalar()
    brands = F.size(F.array_compact(F.array_distinct(F.transform("recommendations", lambda x: x["brand"]))))
    rows = log.groupBy("run_ts").agg(F.count(F.lit(1)).alias("customers"),
                                     F.avg(brands).alias("avg_distinct_brands"))
    listed = (log.select("run_ts", F.explode(F.transform("recommendations", lambda x: x["product_id"]))
                         .alias("product_id"))
              .groupBy("run_ts").agg(F.count_distinct("product_id").alias("distinct_products")))
    distinct = F.coalesce(F.col("distinct_products"), F.lit(0)).cast("bigint")
    return rows.join(listed, "run_ts", "left").select(
        "run_ts", "customers", distinct.alias("distinct_products"),
        (distinct / catalogue).cast("double").alias("catalog_share"), "avg_distinct_brands")


def latest_snapshot_rows(log: DataFrame, n: int = 5) -> DataFrame:
    return log.orderBy(F.col("run_ts").desc(), F.col("CustomerID").asc()).limit(n)


def latest_row_per_customer(log: DataFrame) -> DataFrame:
    """Each customer's log row with the greatest run_ts (rows of one run are unique)."""
    w = Window.partitionBy("CustomerID").orderBy(F.col("run_ts").desc())
    return log.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def items_json(list_column: str = "recommendations", k: int | None = None) -> F.Column:
    """JSON text of a recommendation list (null fields omitted, empty list as [])."""
    items_col = F.col(list_column) if k is None else F.slice(F.col(list_column), 1, k)
    return F.to_json(F.coalesce(items_col, F.array().cast("array<struct<product_id:bigint>>")))


NO_RECOMMENDATIONS = "No recommendations available for this user"


def lookup_recommendations(requests: DataFrame, log: DataFrame, k: int = 10) -> DataFrame:
    """JSON answer per request with the first k stored items of the customer's
    latest row; unknown or null customers get [] and a message."""
    store = latest_row_per_customer(log).select("CustomerID", F.slice("recommendations", 1, k).alias("_recs"),
                                                F.lit(True).alias("_known"))
    joined = requests.join(store, "CustomerID", "left")
    customer = F.coalesce(F.col("CustomerID").cast("string"), F.lit("null"))
    known = F.concat(F.lit('{"customer_id":'), customer, F.lit(',"recommendations":'),
                     F.to_json(F.col("_recs")), F.lit("}"))
    unknown = F.concat(F.lit('{"customer_id":'), customer,
                       F.lit(f',"recommendations":[],"message":"{NO_RECOMMENDATIONS}"}}'))
    response = F.when(F.col("_known"), known).otherwise(unknown)
    return joined.select("request_id", "CustomerID", response.alias("response"))


def recommendations_json(log: DataFrame) -> DataFrame:
    """Each customer's latest stored list in the JSON-text layout."""
    latest = latest_row_per_customer(log)
    return latest.select(F.col("CustomerID").alias("customer_id"),
                         F.to_json("recommendations").alias("recommendations"),
                         F.col("run_ts").alias("generated_at"))


def run_start(log: DataFrame | None, as_of: datetime, inference_start: datetime) -> F.Column:
    """High-water mark: the greatest logged run before as_of, else inference_start."""
    if log is None:
        return ts(inference_start)
    last = log.filter(F.col("run_ts") < ts(as_of)).agg(F.max("run_ts")).scalar()
    return F.coalesce(last, ts(inference_start))


def purchase_followup(log: DataFrame, sales: DataFrame, days: int = 7) -> DataFrame:
    """Per run and type: rows, items, items bought within `days` after the run,
    customers with such an item, and their share."""
    rows = log.groupBy("run_ts", "recommendation_type").agg(F.count(F.lit(1)).alias("customers"))
    listed = log.select("CustomerID", "run_ts", "recommendation_type",
                        F.posexplode("recommendations").alias("pos", "item")).select(
        "CustomerID", "run_ts", "recommendation_type", "pos", F.col("item.product_id").alias("ProductID"))
    bought = (sales.filter(F.lower("InteractionType") == "purchase")
              .select("CustomerID", "ProductID", "EventTime"))
    hits = (listed.join(bought, ["CustomerID", "ProductID"], "inner")
            .filter((F.col("EventTime") > F.col("run_ts"))
                    & (F.col("EventTime") <= F.col("run_ts") + F.make_dt_interval(F.lit(days))))
            .select("CustomerID", "run_ts", "recommendation_type", "pos").distinct())
    per_row = hits.groupBy("CustomerID", "run_ts", "recommendation_type").agg(F.count(F.lit(1)).alias("_hits"))
    per_run = per_row.groupBy("run_ts", "recommendation_type").agg(
        F.sum("_hits").alias("purchased_items"), F.count(F.lit(1)).alias("customers_with_purchase"))
    item_counts = listed.groupBy("run_ts", "recommendation_type").agg(F.count(F.lit(1)).alias("items"))
    out = (rows.join(item_counts, ["run_ts", "recommendation_type"], "left")
           .join(per_run, ["run_ts", "recommendation_type"], "left"))
    return out.select(
        "run_ts", "recommendation_type", "customers",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("purchased_items", F.lit(0)).cast("bigint").alias("purchased_items"),
        F.coalesce("customers_with_purchase", F.lit(0)).cast("bigint").alias("customers_with_purchase"),
        (F.coalesce("customers_with_purchase", F.lit(0)) / F.col("customers")).cast("double").alias("hit_rate"))
