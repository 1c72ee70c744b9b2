"""Boundary cases on small hand-built tables (the rows are made up for the tests)."""

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.calendar import season
from shelfwise.functions.segments import age_group, age_group_code, price_band
from shelfwise.operators import candidates as cand
from shelfwise.operators import cleaning, features, labels, marts, reports
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.tables import DuplicateKeyError, TableStore

T = datetime


def customer_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_FEED)


def sales_rows(spark, rows):
    full = [dict(OrderID=None, CustomerID=1, ProductID=1, ProductName=None, Category="C", Brand="B",
                 InteractionType="view", Quantity=1, PriceAtPurchase=10.0, Season=None,
                 EventTime=T(2025, 12, 1), source_file="f1", landed_at=T(2025, 12, 2)) | r for r in rows]
    return spark.createDataFrame(full, schemas.SALES_FEED)


def test_clean_customers_drops_bad_ids_and_parses_numbers(spark):
    base = ("x", "6000000000", None, "M", " Pune ", "Prime", "UPI", None, "Low", "Winter", 4.0, "c1.csv")
    rows = [(None,) + base, (7,) + ("x", "6", " 42 ", "M", "\tPune ", "Prime", "UPI", "3.0", "Low", "Winter",
                                    4.0, "c1.csv")]
    out = cleaning.clean_customers(customer_rows(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["Age"] == 42 and out[0]["PreviousPurchases"] == 0
    assert out[0]["Location"] == "\tPune"


def test_parse_int_rejects_fractions_and_overflow(spark):
    df = spark.createDataFrame([("12",), ("-1",), ("+5",), ("3.0",), ("abc",), ("",), ("99999999999",), (None,)],
                               "t string")
    from shelfwise.functions.text import parse_int
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [12, -1, 5, None, None, None, None, None]


def test_silver_customers_prefers_newest_file(spark):
    rows = [(1, "a", "6", "30", "M", "Pune", "Prime", "UPI", "1", "Low", "Winter", 4.0, "customers_1.csv"),
            (1, "a", "6", "30", "M", "Delhi", "Prime", "UPI", "1", "Low", "Winter", 4.0, "customers_2.csv"),
            (1, "a", "6", "30", "M", "Delhi", "Prime", "UPI", "1", "Low", "Winter", 4.0, "customers_2.csv")]
    out = cleaning.silver_customers(cleaning.clean_customers(customer_rows(spark, rows))).collect()
    assert len(out) == 1 and out[0]["Location"] == "Delhi"


def test_silver_products_latest_revision_null_date_oldest(spark):
    def row(price, updated):
        return (5, "P", "Cat", "Br", None, None, None, 100.0, price, 0.0, 10, 4.0, 10, updated, "p.csv")
    df = spark.createDataFrame([row(1.0, T(2025, 9, 1)), row(2.0, T(2025, 10, 1)), row(3.0, None)],
                               schemas.PRODUCT_FEED)
    out = cleaning.silver_products(cleaning.clean_products(df)).collect()
    assert [r["Price"] for r in out] == [2.0]


@pytest.mark.parametrize("month,expected", [(1, "Winter"), (2, "Festive"), (3, "Summer"), (6, "Monsoon"),
                                            (9, "Festive"), (11, "Winter")])
def test_season_of_month(spark, month, expected):
    df = spark.createDataFrame([(T(2025, month, 15),)], "t timestamp_ntz")
    assert df.select(season("t")).first()[0] == expected


def test_dedup_collapses_views_of_different_customers(spark):
    df = sales_rows(spark, [dict(CustomerID=1), dict(CustomerID=2)])
    assert cleaning.dedup_sales(cleaning.clean_sales(df)).count() == 1
    keys = ["OrderID", "ProductID", "InteractionType", "EventTime", "CustomerID"]
    assert cleaning.dedup_sales(cleaning.clean_sales(df), keys).count() == 2


def test_dedup_keeps_earliest_landing(spark):
    df = sales_rows(spark, [dict(CustomerID=2, landed_at=T(2025, 12, 3)), dict(CustomerID=3, landed_at=T(2025, 12, 2))])
    assert cleaning.dedup_sales(cleaning.clean_sales(df)).first()["CustomerID"] == 3


@pytest.mark.parametrize("age,group,code", [(None, "Unknown", 0), (17, "Under 18", 0), (18, "18-24", 1),
                                            (64, "55-64", 5), (65, "65+", 0), (-1, "Under 18", 0)])
def test_age_groups_and_codes(spark, age, group, code):
    df = spark.createDataFrame([(age,)], "a int").select(age_group("a").alias("g"))
    assert df.select("g", age_group_code("g")).first() == (group, code)


@pytest.mark.parametrize("price,band", [(499.99, "Low"), (500.0, "Mid"), (2000.0, "Mid"), (5000.0, "High"),
                                        (5000.01, "Premium"), (None, "Premium")])
def test_price_bands(spark, price, band):
    assert spark.createDataFrame([(price,)], "p double").select(price_band("p")).first()[0] == band


def enriched(spark, rows):
    cols = marts.SALES_ENRICHED_COLUMNS
    base = {c: None for c in cols} | {"InteractionType": "purchase", "EventTime": T(2025, 12, 1)}
    schema = ("OrderID string, CustomerID bigint, CustomerName string, Age int, Gender string, "
              "CustomerLocation string, AgeGroup string, ProductID bigint, ProductName string, Category string, "
              "Brand string, CurrentProductPrice double, PriceAtPurchase double, DiscountPercent double, Stock int, "
              "ProductRating double, ReviewsCount int, InteractionType string, Quantity int, Season string, "
              "EventTime timestamp_ntz")
    return spark.createDataFrame([tuple((base | r)[c] for c in cols) for r in rows], schema)


def test_purchase_score_counts_null_quantity_as_one(spark):
    df = enriched(spark, [dict(CustomerID=1, ProductID=1, InteractionType="PURCHASE", PriceAtPurchase=5.0)])
    row = marts.user_product_interactions(df).first()
    assert row["interaction_score"] == 1 and row["interaction_events"] == 1
    assert marts.user_price_profile(df).first()["total_spent"] is None


def test_type_with_tab_is_not_a_purchase(spark):
    df = enriched(spark, [dict(CustomerID=1, ProductID=1, InteractionType="purchase\t")])
    assert marts.user_product_interactions(df).count() == 0


def test_frequently_bought_together_counts_distinct_orders(spark):
    rows = [dict(OrderID=o, CustomerID=c, ProductID=p) for o, c, p in
            [("o1", 1, 1), ("o1", 1, 2), ("o1", 1, 2), ("o2", 1, 1), ("o2", 1, 2), ("o2", 1, 3), ("o3", 2, 3),
             (None, 3, 1), (None, 3, 2)]]
    pairs = {(r[0], r[1]): r[2] for r in marts.frequently_bought_together(enriched(spark, rows)).collect()}
    assert pairs == {(1, 2): 2, (1, 3): 1, (2, 3): 1}


def test_large_basket_yields_all_pairs(spark):
    rows = [dict(OrderID="big", CustomerID=1, ProductID=p) for p in range(1, 151)]
    assert marts.frequently_bought_together(enriched(spark, rows)).count() == 150 * 149 // 2


def test_trending_window_starts_at_midnight(spark):
    rows = [dict(CustomerID=1, ProductID=1, EventTime=T(2025, 12, 12, 23, 59, 59)),
            dict(CustomerID=1, ProductID=2, EventTime=T(2025, 12, 13))]
    got = [r["ProductID"] for r in marts.trending_products(enriched(spark, rows), T(2026, 1, 12)).collect()]
    assert got == [2]


def test_weighted_score_example(spark):
    rows = [dict(CustomerID=1, ProductID=1, EventTime=T(2026, 1, 12, 8)),
            dict(CustomerID=1, ProductID=1, InteractionType="view", EventTime=T(2026, 1, 2))]
    score = marts.weighted_interactions(enriched(spark, rows), T(2026, 1, 12)).first()["recency_weighted_score"]
    assert math.isclose(score, 5 + math.exp(-1), rel_tol=1e-12)


def test_content_score_of_unknown_product(spark):
    rows = [dict(CustomerID=1, ProductID=9, Quantity=2)]
    df = enriched(spark, rows)
    products = spark.createDataFrame([], "ProductID bigint, Brand string, Category string")
    hybrid = marts.hybrid_scores(marts.user_product_interactions(df), marts.weighted_interactions(df, T(2026, 1, 12)),
                                 marts.product_features(df), products).first()
    assert math.isclose(hybrid["content_similarity_score"], 0.04)
    assert math.isclose(hybrid["cf_weighted_score"], 1.0)


def test_candidate_cap_keeps_lowest_ids_and_first_source(spark):
    rows = [(1, p, "same_category") for p in range(1, 251)] + [(1, 7, "fbt"), (1, 7, "trending")]
    df = spark.createDataFrame(rows, "CustomerID bigint, ProductID bigint, candidate_source string")
    out = cand.candidate_products(df, 200)
    ids = sorted(r["ProductID"] for r in out.collect())
    assert ids == list(range(1, 201))
    assert out.filter("ProductID = 7").first()["candidate_source"] == "same_category"


def test_trimmed_segments_give_the_same_candidates(spark):
    prefs = spark.createDataFrame([(c, k) for c in range(1, 6) for k in ("a", "b")],
                                  "CustomerID bigint, Category string")
    products = spark.createDataFrame([(p, "a" if p % 3 else "b") for p in range(1, 60)],
                                     "ProductID bigint, Category string")
    full = cand.candidate_products(cand.candidates_same_category(prefs, products), 10)
    trimmed = cand.candidate_products(cand.candidates_same_category(prefs, products, cap=10), 10)
    assert sorted(full.collect()) == sorted(trimmed.collect())


@pytest.mark.parametrize("source", ["brand_affinity", "location", "age_group", "same_category"])
def test_uncapped_pairs_come_in_runs_of_one_product(spark, source):
    members = spark.range(3000).selectExpr("id CustomerID", "if(id % 10 = 0, 'b', 'a') segment")
    products = spark.range(60).selectExpr("if(id % 3 = 0, 'b', 'a') segment", "id ProductID")
    users, sales = members.select("CustomerID"), members.selectExpr("CustomerID", "segment Brand")
    pairs = {
        "brand_affinity": lambda: cand.candidates_brand_affinity(sales, users, products.withColumnRenamed("segment", "Brand")),
        "location": lambda: cand.candidates_location(products.withColumnRenamed("segment", "CustomerLocation"),
                                                     members.withColumnRenamed("segment", "Location"), users),
        "age_group": lambda: cand.candidates_age_group(members.withColumnRenamed("segment", "AgeGroup"), users,
                                                       products.withColumnRenamed("segment", "AgeGroup")),
        "same_category": lambda: cand.candidates_same_category(members.withColumnRenamed("segment", "Category"),
                                                               products.withColumnRenamed("segment", "Category")),
    }[source]().collect()
    expected = members.join(products, "segment").select("CustomerID", "ProductID", F.lit(source)).collect()
    assert sorted(pairs) == sorted(expected)
    changes = sum(a["ProductID"] != b["ProductID"] for a, b in zip(pairs, pairs[1:]))
    assert changes < len(pairs) / 3


def test_nearest_proposals_give_what_all_sources_give(spark):
    import random
    rnd = random.Random(3)
    cap, pair = 12, "CustomerID bigint, ProductID bigint"
    bought = spark.createDataFrame(sorted({(c, rnd.randint(1, 90)) for c in range(30) for _ in range(1 + c)}), pair)
    members = spark.createDataFrame([(c, "same_category", str(k)) for c in range(30) for k in range(8) if rnd.random() < 0.3],
                                    "CustomerID bigint, candidate_source string, segment string")
    products = spark.createDataFrame([(str(min(p % 11, 7)), p) for p in range(5, 150)], "segment string, ProductID bigint")
    fbt = spark.createDataFrame([(a, b) for a in range(1, 90) for b in range(a + 1, 95) if rnd.random() < 0.1], "ProductID_A bigint, ProductID_B bigint")
    lists = cand.segment_lists({"same_category": products}, cap)
    near = cand.nearest_segments(bought, members, lists, cap)
    proposals = cand.nearest_proposals(near, lists, fbt, {"trending": F.array(F.lit(3).cast("bigint"), F.lit(80).cast("bigint"))}, cap)
    every = cand.union_candidates(
        cand.candidates_user_history(bought), cand.candidates_fbt(bought, fbt),
        members.join(products, "segment").select("CustomerID", "ProductID", "candidate_source"),
        bought.select("CustomerID").distinct().select("CustomerID", F.explode(F.array(F.lit(3).cast("bigint"), F.lit(80).cast("bigint"))).alias("ProductID"),
                                                      F.lit("trending").alias("candidate_source")))
    assert sorted(cand.first_sources(proposals).collect()) == sorted(cand.candidate_products(every, cap).collect())
    assert sorted(cand.all_source_flags(proposals, cap).collect()) == sorted(cand.all_source_flags(every, cap).collect())
    assert near.count() < members.count() + bought.count()


FBT = "ProductID_A bigint, ProductID_B bigint, together_orders bigint"


def popular_product_rows():
    """(customer, product) and (product, product, orders), where product 1 goes with every customer and product."""
    rnd = random.Random(5)
    pairs = sorted({(c, p) for c in range(40) for p in (1, rnd.randrange(2, 30), rnd.randrange(2, 30))})
    return pairs, [(a, b, a % 3 + 1) for a in range(1, 30) for b in range(a + 1, 40) if a == 1 or rnd.random() < 0.2]


def shuffles_partners(df):
    return re.search(r"hashpartitioning\([^)]*partner#", df._jdf.queryExecution().executedPlan().toString()) is not None


def test_partners_of_popular_products_meet_in_cells(spark, monkeypatch):
    """Customers and partners of a product are counted where they meet; their pairs are never shuffled."""
    monkeypatch.setattr(cand, "ROWS_PER_CELL", 100)
    bought, sold = popular_product_rows()
    interactions = spark.createDataFrame([(None, 1), *bought], "CustomerID bigint, ProductID bigint")
    fbt = spark.createDataFrame(sold, FBT)
    reached = {(c, b) for c, p in [(None, 1), *bought] for a, b, _ in sold if a == p}
    counted = cand.distinct_fbt_pairs(interactions, fbt)
    assert counted.first()["pairs"] == len(reached)
    cells = cand.partners_in_cells(interactions, fbt.select(F.col("ProductID_A").alias("ProductID"), F.col("ProductID_B").alias("partner")))
    assert cells.select("cell").distinct().count() > 4
    assert not shuffles_partners(counted)


def test_stored_users_with_positives_spare_the_shuffle_of_their_rows(spark, scratch):
    train = spark.createDataFrame([(1, 1, 0), (1, 2, 1), (2, 1, 0), (None, 1, 1)], "CustomerID bigint, ProductID bigint, label int")
    users = TableStore(spark, scratch).overwrite("users", labels.users_with_positives(train))
    kept = labels.keep_users_with_positives(train, users)
    assert sorted(tuple(row) for row in kept.collect()) == [(1, 1, 0), (1, 2, 1)]
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_fbt_candidates_follow_lower_to_higher(spark):
    interactions = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "CustomerID bigint, ProductID bigint")
    fbt = spark.createDataFrame([(1, 2, 2), (1, 3, 1), (2, 3, 1)],
                                "ProductID_A bigint, ProductID_B bigint, together_orders bigint")
    got = sorted((r[0], r[1]) for r in cand.candidates_fbt(interactions, fbt).collect())
    assert got == [(1, 2), (1, 3), (1, 3)]
    both = cand.candidates_fbt(interactions, fbt, symmetric=True)
    assert (2, 1) in [(r[0], r[1]) for r in both.collect()]


def test_features_exclude_events_at_cutoff(spark):
    cutoff = T(2025, 12, 1)
    rows = [dict(CustomerID=1, ProductID=1, EventTime=cutoff),
            dict(CustomerID=1, ProductID=1, InteractionType="view", EventTime=T(2025, 11, 24))]
    df = enriched(spark, rows)
    cands = spark.createDataFrame([(1, 1, "user_history")], "CustomerID bigint, ProductID bigint, candidate_source string")
    f = features.training_features(cands, df, marts.product_features(df), spark.createDataFrame(
        [], "CustomerID bigint, AvgReviewRating double, AgeGroup string"), cutoff).first()
    assert f["user_purchases"] == 0 and f["user_views"] == 1 and f["recent_7d_interaction"] == 1
    assert f["num_sources"] == 0 and f["age_group_encoded"] == 0


def test_candidates_are_dealt_to_all_tasks_however_few_bytes_they_take(spark):
    df = enriched(spark, [dict(CustomerID=c, ProductID=1, EventTime=T(2025, 11, 1)) for c in range(40)])
    cands = df.select("CustomerID", "ProductID", F.lit("trending").alias("candidate_source"))
    f = features.training_features(cands, df, marts.product_features(df), spark.createDataFrame(
        [], "CustomerID bigint, AvgReviewRating double, AgeGroup string"), T(2025, 12, 1))
    tasks = f.select("CustomerID", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 40 and len({r["task"] for r in tasks}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_labels_boundaries(spark):
    rows = [dict(CustomerID=1, ProductID=1, EventTime=T(2025, 12, 1)),
            dict(CustomerID=1, ProductID=2, EventTime=T(2025, 12, 20))]
    df = enriched(spark, rows)
    train = {(r[0], r[1]) for r in labels.purchase_labels(df, T(2025, 12, 1), T(2025, 12, 20)).collect()}
    valid = {(r[0], r[1]) for r in labels.purchase_labels(df, T(2025, 12, 20)).collect()}
    assert train == {(1, 1)} and valid == {(1, 2)}


def feature_row(spark, **flags):
    cols = ["src_same_category", "src_brand_affinity", "src_fbt", "src_trending", "src_age_group",
            "src_location", "is_discounted", "num_sources", "recent_7d_interaction"]
    return spark.createDataFrame([tuple(flags.get(c, 0) for c in cols)], ", ".join(f"{c} int" for c in cols))


def test_upsert_replaces_adds_and_is_idempotent(spark, scratch):
    table = KeyedTable(TableStore(spark, scratch), "t", ["k"])
    table.replace(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"))
    updates = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    once = table.upsert(updates).collect()
    twice = table.upsert(updates).collect()
    assert sorted(once) == sorted(twice) == [("a", 1), ("b", 2), ("c", 2)]
    assert table.replace(updates).count() == 2 and table.replace(updates.limit(0)).collect() == []


def test_keyed_table_rejects_null_and_repeated_keys(spark, scratch):
    for rows in ([("a", 1), ("a", 2)], [(None, 1)]):
        with pytest.raises(DuplicateKeyError):
            KeyedTable(TableStore(spark, scratch), "t", ["k"]).replace(spark.createDataFrame(rows, "k string, v int"))


def test_an_upsert_of_few_keys_leaves_the_other_files_alone(spark, scratch):
    table = KeyedTable(TableStore(spark, scratch), "t", ["k"])
    before = set(table.replace(spark.range(1000).selectExpr("id k", "0 v")).inputFiles())
    changed = table.upsert(spark.createDataFrame([(7, 1), (2000, 1)], "k bigint, v int"))
    assert len(before - set(changed.inputFiles())) <= 2 < 14 <= len(before & set(changed.inputFiles()))
    assert (changed.count(), changed.filter("v = 1").count()) == (1001, 2)


def test_a_failed_upsert_leaves_the_table_as_it_was(spark, scratch):
    table = KeyedTable(TableStore(spark, scratch), "t", ["k"])
    table.replace(spark.range(50).selectExpr("id k", "0 v"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.createDataFrame([(7, 1)], "k bigint, v int"),
                    lambda current, updates: current.selectExpr("k", "if(k >= 0, raise_error('stopped'), v) v"))
    assert table.read().filter("v = 0").count() == 50
    assert table.upsert(spark.createDataFrame([(7, 1)], "k bigint, v int")).count() == 50


def log_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RECOMMENDATION_LOG)


def item(pid, name, reason="r"):
    return (pid, name, "B", 0.5, reason)


def test_top_products_group_names_and_latest_per_customer(spark):
    log = log_rows(spark, [
        (1, [item(1, "same"), item(2, "same")], "ML_HYBRID", T(2026, 1, 12), "v2", T(2026, 1, 9)),
        (2, [item(3, "other")], "ML_HYBRID", T(2026, 1, 9), "v2", T(2026, 1, 6)),
    ])
    top = reports.top_recommended_products(log).collect()
    assert [tuple(r) for r in top] == [("same", 2)]
    latest = reports.latest_recommendations(log).collect()
    assert sorted((r["CustomerID"], r["run_ts"]) for r in latest) == [(1, T(2026, 1, 12)), (1, T(2026, 1, 12)),
                                                                    (2, T(2026, 1, 9))]


def test_lookup_unknown_and_known(spark):
    import json
    log = log_rows(spark, [(1, [item(1, None)], "ML_HYBRID", T(2026, 1, 12), "v2", T(2026, 1, 9))])
    requests = spark.createDataFrame([(10, 1, T(2026, 1, 13)), (11, 2, T(2026, 1, 13)), (12, None, T(2026, 1, 13))],
                                     schemas.LOOKUP_REQUESTS)
    got = {r[0]: json.loads(r[2]) for r in reports.lookup_recommendations(requests, log).collect()}
    assert got[10]["recommendations"] == [{"product_id": 1, "brand": "B", "score": 0.5, "reason": "r"}]
    assert got[11] == {"customer_id": 2, "recommendations": [],
                       "message": "No recommendations available for this user"}
    assert got[12]["customer_id"] is None and got[12]["recommendations"] == []


def test_report_totals_resum_by_label(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "reason string, count bigint")
    assert sorted(map(tuple, reports.report_totals(df, "reason", "count").collect())) == [("a", 3), ("b", 5)]


def test_preview_csv_infers_types(spark, scratch):
    from shelfwise.sources.landing import preview_csv
    folder = f"{scratch}/customers"
    import os
    os.makedirs(folder)
    with open(f"{folder}/customers_1.csv", "w") as fh:
        fh.write('CustomerID,CustomerName,Colors\n1,"Made Up Name","Black,White"\n2,Other,Red\n')
    df = preview_csv(spark, folder, limit=1)
    assert df.count() == 1 and dict(df.dtypes)["CustomerID"] == "int"
    assert preview_csv(spark, folder).collect()[0]["Colors"] == "Black,White"


def test_landed_csv_with_swapped_columns_fails(spark, scratch):
    from shelfwise.sources.landing import read_csv_landing
    import os
    folder = f"{scratch}/changes"
    os.makedirs(folder)
    with open(f"{folder}/changes_1.csv", "w") as fh:
        fh.write("price_factor,ProductID,stock_delta,changed_at\n1.05,7,3,2026-01-10 00:00:00\n")
    with pytest.raises(Exception):
        read_csv_landing(spark, folder, schemas.CATALOG_CHANGES).collect()


def test_parquet_with_other_columns_is_rejected(spark, scratch):
    from shelfwise.sources.landing import SchemaMismatch, read_parquet_table
    spark.createDataFrame([(1, 2.0)], "ProductID bigint, price double").write.parquet(f"{scratch}/p")
    with pytest.raises(SchemaMismatch):
        read_parquet_table(spark, f"{scratch}/p", schemas.CATALOG_CHANGES, "catalog_changes")


def test_filters_and_facets_follow_the_other_controls(spark):
    r1, r2 = T(2026, 1, 9, 2), T(2026, 1, 12, 2)
    log = log_rows(spark, [
        (1, [item(1, "a", "x"), item(2, "b", "y")], "ML_HYBRID", r2, "v2", r1),
        (2, [item(3, "c", "x")], "ML_HYBRID", r1, "v2", T(2026, 1, 6)),
    ])
    latest = reports.latest_recommendations(log)
    kept = reports.filter_recommendations(latest, reason="x", from_ts=r2)
    assert [(r["CustomerID"], r["product_name"]) for r in kept.collect()] == [(1, "a")]
    assert reports.filter_recommendations(latest, run_ts_set=[]).count() == 0
    facets = {(r["facet"], r["value"]): r["rows"] for r in reports.facet_counts(latest, reason="x").collect()}
    assert facets[("reason", "x")] == 2 and facets[("reason", "y")] == 1
    assert facets[("customer", "1")] == 1 and facets[("customer", "2")] == 1
    assert facets[("run_ts", "2026-01-12 02:00:00")] == 1


def test_daily_counts_with_date_range_and_monthly_sum(spark):
    from datetime import date
    log = log_rows(spark, [(c, [], "ML_HYBRID", t, "v2", T(2026, 1, 6)) for c, t in
                           [(1, T(2026, 1, 9, 2)), (1, T(2026, 1, 9, 14)), (2, T(2026, 1, 12)), (3, T(2026, 2, 1))]])
    daily = reports.daily_recommended_users(log, start=date(2026, 1, 9), end=date(2026, 1, 12))
    assert sorted(map(tuple, daily.collect())) == [(date(2026, 1, 9), 2), (date(2026, 1, 12), 1)]
    monthly = reports.monthly_recommended_users(reports.daily_recommended_users(log))
    assert sorted(map(tuple, monthly.collect())) == [(date(2026, 1, 1), 3), (date(2026, 2, 1), 1)]


def test_stored_tables_are_rebuilt_when_an_input_changes(spark, scratch):
    import time
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/tables")
    frame = spark.createDataFrame([(1,)], "x int").coalesce(1)
    frame.write.parquet(landing)
    time.sleep(0.05)

    builds = []

    def table():
        return store.refreshed("t", [landing], lambda: builds.append(1) or spark.read.parquet(landing)).count()

    assert table() == table() == 1 and len(builds) == 1
    time.sleep(0.05)
    frame.write.mode("append").parquet(landing)
    assert table() == table() == 2 and len(builds) == 2


def test_stored_tables_follow_corrections_of_the_same_size(spark, scratch):
    import os
    os.mkdir(f"{scratch}/landing")
    store, file = TableStore(spark, f"{scratch}/tables"), f"{scratch}/landing/prices.csv"

    def price_after_writing(price, time=None):
        with open(file, "w") as out:
            out.write(price)
        if time is not None:
            os.utime(file, (time, time))
        return store.refreshed("t", [f"{scratch}/landing"], lambda: spark.read.csv(file)).first()[0]

    assert [price_after_writing(p) for p in ("100", "200")] == ["100", "200"]
    assert [price_after_writing(p, 0) for p in ("300", "400")] == ["300", "400"]


def test_three_upserts_keep_all_keys(spark, scratch):
    for key in ("a", "b", "c"):
        table = KeyedTable(TableStore(spark, scratch), "t", ["k"])
        stored = table.upsert(spark.createDataFrame([(key, 1)], "k string, v int"))
    assert sorted(r["k"] for r in stored.collect()) == ["a", "b", "c"]
    with pytest.raises(DuplicateKeyError):
        table.upsert(spark.createDataFrame([("d", 1), ("d", 2)], "k string, v int"))
