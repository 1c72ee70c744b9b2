"""Candidate generation: eight sources of (CustomerID, ProductID) pairs, then one row
per pair and at most `cap` pairs per customer.

Scale notes. The category, brand, age-group and location sources each approach
customers x products, which is far too large to materialise on a big catalogue.
Because the final cap keeps each customer's *lowest* ProductIDs, a product that is
not among the lowest `cap` of its segment list can never survive: the `cap` lower
products of that list reach the same customer. So `candidate_generation` trims every
segment list, and each product's list of products bought with it, to its lowest `cap`
ids *before* joining it to customers, which bounds
the fan-out by segments x cap and is exact, source tags included. The standalone
source functions keep their full, uncapped output, and `candidate_union_counts`
derives the sizes of the full union from per-segment counts instead of
materialising it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate sources in priority order: the first source proposing a pair tags it.
SOURCE_ORDER = ["user_history", "same_category", "brand_affinity", "fbt", "age_group", "trending",
                "discount", "location"]

CANDIDATE_COLUMNS = ["CustomerID", "ProductID", "candidate_source"]


def _tag(df: DataFrame, source: str) -> DataFrame:
    return df.select("CustomerID", "ProductID", F.lit(source).alias("candidate_source"))


CUSTOMER_BLOCKS = 512  # blocks of customers per segment
PRODUCT_COPIES = 32  # tasks that may share one segment


def every_pair(members: DataFrame, products: DataFrame, source: str) -> DataFrame:
    """Each customer in `members` (CustomerID, segment) with each of its segment's `products` (segment, ProductID).

    That is nearly customers x products, so the rows come in an order that columnar files
    store in little space: a product for a whole block of customers, then the next one for
    the same block. A large segment is shared out among many tasks.
    """
    segment = next(c for c in members.columns if c != "CustomerID")
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("CustomerID"), F.lit(CUSTOMER_BLOCKS)).alias("_block")
    blocks = (members.groupBy(segment, block).agg(F.collect_list("CustomerID").alias("_customers"))
              .withColumn("_copy", F.pmod("_block", F.lit(PRODUCT_COPIES)).cast("int")).repartition(tasks, segment, "_copy"))
    part = F.pmod(F.xxhash64("ProductID"), F.lit(CUSTOMER_BLOCKS))
    lists = (products.groupBy(segment, part).agg(F.collect_list("ProductID").alias("_products"))
             .select(segment, "_products", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_COPIES - 1))).alias("_copy"))
             .repartition(tasks, segment, "_copy"))
    met = blocks.join(lists, [segment, "_copy"]).select("_customers", F.explode("_products").alias("ProductID"))
    return _tag(met.select(F.explode("_customers").alias("CustomerID"), "ProductID"), source)


def by_customer(rows: DataFrame) -> DataFrame:
    """`rows` dealt by customer to as many tasks as a shuffle may have.

    A customer's lists are small in bytes but much work to merge and score, so they must not be gathered in few tasks by size.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "CustomerID")


def lowest_ids(df: DataFrame, segment: str, cap: int | None) -> DataFrame:
    """Keep each segment's `cap` lowest ProductIDs (rows are distinct per segment)."""
    if cap is None:
        return df
    w = Window.partitionBy(segment).orderBy("ProductID")
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= cap).drop("_rank")


def top_list(ranked: DataFrame, order: list[Column], n: int) -> Column:
    """The ids of the first `n` rows by `order`, as an array-valued scalar subquery.

    The list holds at most `n` ids whatever the data size, so attaching it to every
    customer needs neither a join nor a broadcast of anything larger.
    """
    top = ranked.orderBy(*order).limit(n)
    return top.agg(F.collect_list("ProductID").alias("ids")).scalar()


def active_users(interactions: DataFrame) -> DataFrame:
    """Customers with at least one purchase at any time."""
    return interactions.select("CustomerID").distinct()


def candidates_user_history(interactions: DataFrame) -> DataFrame:
    return _tag(interactions, "user_history")


def category_products(product_features: DataFrame) -> DataFrame:
    return product_features.filter(F.col("Category").isNotNull()).select("Category", "ProductID")


def candidates_same_category(preferences: DataFrame, product_features: DataFrame,
                             cap: int | None = None) -> DataFrame:
    products = lowest_ids(category_products(product_features), "Category", cap)
    return every_pair(preferences.select("CustomerID", "Category"), products, "same_category")


def customer_brands(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (CustomerID, Brand) over events of any type, for active customers."""
    return (sales.filter(F.col("Brand").isNotNull()).select("CustomerID", "Brand").distinct()
            .join(users, "CustomerID", "left_semi"))


def brand_products(product_features: DataFrame) -> DataFrame:
    return product_features.filter(F.col("Brand").isNotNull()).select("Brand", "ProductID")


def candidates_brand_affinity(sales: DataFrame, users: DataFrame, product_features: DataFrame,
                              cap: int | None = None) -> DataFrame:
    products = lowest_ids(brand_products(product_features), "Brand", cap)
    return every_pair(customer_brands(sales, users), products, "brand_affinity")


def candidates_fbt(interactions: DataFrame, fbt: DataFrame, symmetric: bool = False, cap: int | None = None) -> DataFrame:
    """Products bought together with a purchased product, lower id to higher; rows
    repeat once per purchased product that reaches them. With `cap`, each product
    leads to its `cap` lowest partners only."""
    edges = fbt.select(F.col("ProductID_A").alias("ProductID"), F.col("ProductID_B").alias("_next"))
    if symmetric:
        edges = edges.unionByName(fbt.select(F.col("ProductID_B").alias("ProductID"),
                                             F.col("ProductID_A").alias("_next")))
    if cap is not None:
        nearest = Window.partitionBy("ProductID").orderBy("_next")
        edges = edges.withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= cap).drop("_rank")
    reached = interactions.select("CustomerID", "ProductID").join(edges, "ProductID")
    return _tag(reached.select("CustomerID", F.col("_next").alias("ProductID")), "fbt")


ROWS_PER_CELL = 4_000_000  # rows that one task joins and groups


def partners_in_cells(pairs: DataFrame, partners: DataFrame) -> DataFrame:
    """Each customer in `pairs` (CustomerID, ProductID) with the rows of `partners` (ProductID, partner, ...) for its products.

    A popular product has many customers and many partners, so these rows are far more than both
    inputs and must not be shuffled. Blocks of customers meet parts of the partners instead, each such
    `cell` in one task: what is grouped by cell, customer and partner stays there. The inputs are
    copied once per block or part, whose number grows with the square root of the rows.
    """
    sizes = partners.groupBy("ProductID").agg(F.count(F.lit(1)).alias("n"))
    rows = pairs.join(sizes, "ProductID").agg(F.sum("n").alias("rows")).first()["rows"] or 0
    side = max(1, math.ceil(math.sqrt(rows / ROWS_PER_CELL)))

    def own(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(side)).cast("int")

    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    customers = (pairs.select("CustomerID", "ProductID", own("CustomerID").alias("block"), every.alias("part"))
                 .select("CustomerID", "ProductID", (F.col("block") * side + F.col("part")).alias("cell")))
    others = (partners.select("*", own("partner").alias("part"), every.alias("block"))
              .select(*partners.columns, (F.col("block") * side + F.col("part")).alias("cell")))
    return customers.repartitionById(side * side, "cell").join(others.repartitionById(side * side, "cell"), ["cell", "ProductID"])


def distinct_fbt_pairs(interactions: DataFrame, fbt: DataFrame) -> DataFrame:
    """One row `pairs`: how many distinct pairs `candidates_fbt` has."""
    partners = fbt.select(F.col("ProductID_A").alias("ProductID"), F.col("ProductID_B").alias("partner"))
    met = partners_in_cells(interactions.select("CustomerID", "ProductID"), partners)
    return met.select("cell", "CustomerID", "partner").distinct().agg(F.count(F.lit(1)).alias("pairs"))


def customer_age_groups(customers: DataFrame, users: DataFrame) -> DataFrame:
    return customers.select("CustomerID", "AgeGroup").join(users, "CustomerID", "left_semi")


def age_group_products(popular: DataFrame) -> DataFrame:
    return popular.filter(F.col("AgeGroup").isNotNull()).select("AgeGroup", "ProductID")


def candidates_age_group(customers: DataFrame, users: DataFrame, popular: DataFrame,
                         cap: int | None = None) -> DataFrame:
    products = lowest_ids(age_group_products(popular), "AgeGroup", cap)
    return every_pair(customer_age_groups(customers, users), products, "age_group")


def trending_ids(trending: DataFrame, n: int) -> Column:
    return top_list(trending, [F.col("purchase_count").desc(), F.col("ProductID").asc()], n)


def discount_ids(product_features: DataFrame, n: int) -> Column:
    discounted = product_features.filter(F.col("DiscountPercent") > 0)
    return top_list(discounted, [F.col("DiscountPercent").desc(), F.col("ProductID").asc()], n)


def candidates_trending(users: DataFrame, trending: DataFrame, n: int = 50) -> DataFrame:
    """The n most purchased recent products (ties by lower id) for every active customer."""
    return users.select("CustomerID", F.explode(trending_ids(trending, n)).alias("ProductID"),
                        F.lit("trending").alias("candidate_source"))


def candidates_discount(users: DataFrame, product_features: DataFrame, n: int = 50) -> DataFrame:
    """The n most discounted products (above 0, ties by lower id) for every active customer."""
    return users.select("CustomerID", F.explode(discount_ids(product_features, n)).alias("ProductID"),
                        F.lit("discount").alias("candidate_source"))


def location_products(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("CustomerLocation").isNotNull())
            .select(F.col("CustomerLocation").alias("Location"), "ProductID").distinct())


def customer_locations(customers: DataFrame, users: DataFrame) -> DataFrame:
    return (customers.filter(F.col("Location").isNotNull()).select("CustomerID", "Location")
            .join(users, "CustomerID", "left_semi"))


def candidates_location(sales: DataFrame, customers: DataFrame, users: DataFrame,
                        cap: int | None = None) -> DataFrame:
    products = lowest_ids(location_products(sales), "Location", cap)
    return every_pair(customer_locations(customers, users), products, "location")


def union_candidates(*sources: DataFrame) -> DataFrame:
    """Bag union of candidate sources."""
    out = sources[0].select(*CANDIDATE_COLUMNS)
    for source in sources[1:]:
        out = out.unionByName(source.select(*CANDIDATE_COLUMNS))
    return out


def source_priority(column: str = "candidate_source") -> Column:
    expr = F.lit(len(SOURCE_ORDER))
    for i, name in reversed(list(enumerate(SOURCE_ORDER))):
        expr = F.when(F.col(column) == name, F.lit(i)).otherwise(expr)
    return expr


def candidate_products(candidates: DataFrame, cap: int = 200) -> DataFrame:
    """One row per pair tagged with its first source, then each customer's `cap`
    lowest ProductIDs.

    A `dense_rank` over ProductID within the customer keeps every source row of the
    lowest `cap` products; Spark trims it map-side before the single shuffle on
    CustomerID, and the pair-level pick then runs inside that partitioning.
    """
    w = Window.partitionBy("CustomerID").orderBy("ProductID")
    ranked = candidates.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= cap)
    return first_sources(ranked)


def first_sources(candidates: DataFrame) -> DataFrame:
    """One row per pair, tagged with the first source that proposes it."""
    picked = candidates.groupBy("CustomerID", "ProductID").agg(F.min(source_priority()).alias("_priority"))
    names = F.array(*[F.lit(s) for s in SOURCE_ORDER])
    return picked.select("CustomerID", "ProductID", F.element_at(names, F.col("_priority") + 1)
                         .alias("candidate_source"))


def segment_lists(products: dict[str, DataFrame], cap: int) -> DataFrame:
    """(candidate_source, segment, ids): the `cap` lowest products of every segment of each source, as one list.

    `products` maps a source to its rows (segment, ProductID), each distinct, whatever the first column's name.
    """
    rows = [df.select(F.lit(source).alias("candidate_source"), F.col(df.columns[0]).alias("segment"), "ProductID") for source, df in products.items()]
    lowest = Window.partitionBy("candidate_source", "segment").orderBy("ProductID")
    ranked = reduce(DataFrame.unionByName, rows).withColumn("_rank", F.row_number().over(lowest)).filter(F.col("_rank") <= cap)
    return ranked.groupBy("candidate_source", "segment").agg(F.array_sort(F.collect_list("ProductID")).alias("ids"))


def nearest_segments(purchases: DataFrame, members: DataFrame, lists: DataFrame, cap: int) -> DataFrame:
    """The segments and purchases of each buyer that can hold one of the `cap` lowest candidates.

    `members` (CustomerID, candidate_source, segment) says whose segments `lists` serve. `first` is the
    lowest product of a segment, or the purchased one. A segment with `cap` products bounds what can
    matter to its customers by its last one, the `limit`; and of lists without common products only the
    `cap` with the lowest first ids can matter. So the lists themselves need not be moved to find out.
    """
    ends = lists.select("candidate_source", "segment", F.col("ids")[0].alias("first"), F.get("ids", F.lit(cap - 1)).alias("last"))
    bought = purchases.select("CustomerID", F.lit("user_history").alias("candidate_source"), F.lit(None).cast("string").alias("segment"),
                              F.col("ProductID").alias("first"), F.lit(None).cast("bigint").alias("last"))
    by_first = Window.partitionBy("CustomerID", "candidate_source").orderBy("first")
    ranked = (members.join(ends, ["candidate_source", "segment"]).unionByName(bought)
              .withColumn("limit", F.min("last").over(Window.partitionBy("CustomerID")))
              .withColumn("_rank", F.row_number().over(by_first)))
    return ranked.filter((F.col("_rank") <= cap) & (F.col("limit").isNull() | (F.col("first") <= F.col("limit")))).drop("_rank", "last")


def nearest_proposals(near: DataFrame, lists: DataFrame, fbt: DataFrame, offered: dict[str, Column], cap: int) -> DataFrame:
    """Each buyer's `cap` lowest candidates, one row for every source and list that proposes them.

    `near` are the `nearest_segments`, and `offered` holds the lists that every buyer gets. A product
    bought together with another has a higher id than it, so it matters only for the lowest purchases.
    Lists are cut at the customer's limit before they are moved, and the result is partitioned by customer.
    """
    within = F.filter("ids", lambda i: F.col("limit").isNull() | (i <= F.col("limit"))).alias("ids")
    bought = near.filter(F.col("candidate_source") == "user_history")
    partners = segment_lists({"fbt": fbt.select("ProductID_A", F.col("ProductID_B").alias("ProductID"))}, cap).select(
        F.col("segment").alias("first"), "ids")
    found = (bought.select("CustomerID", "candidate_source", F.array("first").alias("ids"))
             .unionByName(bought.join(partners, "first").select("CustomerID", F.lit("fbt").alias("candidate_source"), within))
             .unionByName(near.join(lists, ["candidate_source", "segment"]).select("CustomerID", "candidate_source", within)))
    common = F.array(*[F.struct(F.lit(source).alias("candidate_source"), ids.alias("ids")) for source, ids in offered.items()])
    gathered = (by_customer(found.filter(F.size("ids") > 0)).groupBy("CustomerID")
                .agg(F.collect_list(F.struct("candidate_source", "ids")).alias("found"))
                .select("CustomerID", F.concat("found", common).alias("found")))
    lowest = F.slice(F.sort_array(F.array_distinct(F.flatten("found.ids"))), 1, cap)
    proposed = gathered.withColumn("limit", F.element_at(lowest, -1)).select("CustomerID", "limit", F.inline("found"))
    return proposed.select("CustomerID", F.explode(within).alias("ProductID"), "candidate_source")


# Sources whose number is a model input; a customer's own purchases and discounts are not.
COUNTED_SOURCES = [s for s in SOURCE_ORDER if s not in ("user_history", "discount")]


def all_source_flags(union: DataFrame, cap: int) -> DataFrame:
    """Each customer's `cap` lowest pairs with a flag for every source that proposes them, and how many count.

    `union` may come from segment lists trimmed to `cap`: a pair that survives the cap
    is among the lowest `cap` of every list that holds it.
    """
    flags = [F.max((F.col("candidate_source") == s).cast("int")).alias(f"src_{s}") for s in SOURCE_ORDER]
    pairs = lowest_ids(union.groupBy("CustomerID", "ProductID").agg(*flags), "CustomerID", cap)
    return pairs.withColumn("num_sources", sum(F.col(f"src_{s}") for s in COUNTED_SOURCES))


def coverage_by_source(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer age group and source: candidates, customers and the share of the group's candidates.

    Customers without a customer row form a group of their own, with a null AgeGroup.
    """
    counted = (candidates.join(customers.select("CustomerID", "AgeGroup"), "CustomerID", "left")
               .groupBy("AgeGroup", "candidate_source")
               .agg(F.count(F.lit(1)).alias("candidates"), F.count_distinct("CustomerID").alias("customers")))
    return counted.withColumn("share", F.col("candidates") / F.sum("candidates").over(Window.partitionBy("AgeGroup")))
