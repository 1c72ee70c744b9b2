"""Jobs that keep state: every run goes on from the tables that earlier runs left."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_SETTINGS, tables_folder
from shelfwise.operators import  labels, marts
from shelfwise.plans import refresh, serving, training
from shelfwise.plans.medallion import GOLD_TABLES, Medallion
from shelfwise.sources.landing import SchemaMismatch
from shelfwise.sources.tables import TableStore


@pytest.fixture
def landing(small_dir, scratch):
    """A landing folder of this test's own, so that its tables start empty."""
    for name in ("shopper_feed", "catalog_feed", "shop_events", "rec_log"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_one_drifted_file_among_many_fails_the_ingest(spark, small_dir, scratch):
    customers = spark.read.parquet(f"{small_dir}/shopper_feed.parquet")
    path = f"{scratch}/shopper_feed.parquet"
    customers.repartition(3).write.parquet(path)
    assert refresh.ingest_bronze_customers(spark, scratch).count() == customers.count()
    customers.limit(3).withColumnRenamed("Location", "City").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        refresh.ingest_bronze_customers(spark, scratch)


def test_snapshots_and_exports_stay_from_run_to_run(spark, landing):
    first, second = training.build_snapshots(spark, landing), training.build_snapshots(spark, landing)
    assert first.count() == second.count() == first.select("CustomerID", "ProductID", "split").distinct().count()
    kept = TableStore(spark, training.tables_folder(spark, landing)).read("train_snapshots")
    assert kept.select("snapshot_id").distinct().count() == 2
    export = serving.export_recommendations_json(spark, landing)
    log = spark.read.parquet(f"{landing}/rec_log.parquet")
    log.limit(0).write.parquet(f"{landing}/empty")
    shutil.move(f"{landing}/rec_log.parquet", f"{landing}/old_log.parquet")
    shutil.move(f"{landing}/empty", f"{landing}/rec_log.parquet")
    assert serving.export_recommendations_json(spark, landing).count() == export.count() > 0


def test_refresh_jobs_overwrite_their_table(spark, landing):
    store = TableStore(spark, training.tables_folder(spark, landing))
    first = refresh.refresh_silver_customers(spark, landing).count()
    written = store.location("silver_customers")
    assert refresh.refresh_silver_customers(spark, landing).count() == first == store.read("silver_customers").count()
    assert written and store.location("silver_customers") != written


def test_training_features_follow_the_candidate_cap(spark, landing):
    few, more = (training.TrainingPlan(spark, landing, DEFAULT_SETTINGS.with_(candidate_cap=cap)).stored_training_features
                 .groupBy("CustomerID").count().agg(F.max("count")).first()[0] for cap in (3, 8))
    assert (few, more) == (3, 8)


def test_hybrid_score_adds_purchases_recency_and_content(spark):
    day = datetime(2026, 1, 12)
    interactions = spark.createDataFrame([(1, 10, 4), (1, 11, 1), (2, 12, 2)], "CustomerID bigint, ProductID bigint, interaction_score bigint")
    weighted = spark.createDataFrame([(1, 10, 5.0, day), (1, 11, 1.0, day)],
                                     "CustomerID bigint, ProductID bigint, recency_weighted_score double, last timestamp_ntz")
    features = spark.createDataFrame([(10, "a", "x"), (11, "b", "x")], "ProductID bigint, Brand string, Category string")
    products = spark.createDataFrame([(10, "a", "x"), (11, "c", "x")], "ProductID bigint, Brand string, Category string")
    rows = marts.hybrid_scores(interactions, weighted, features, products).orderBy("ProductID").collect()
    assert [r["hybrid_score"] for r in rows] == pytest.approx([2 + 1.5 + 0.2, 0.5 + 0.3 + 0.14, 1 + 0 + 0.04])


def test_snapshot_matrix_holds_one_snapshot(spark, landing):
    first = training.snapshot_matrix(spark, landing)
    training.build_snapshots(spark, landing)
    again = training.snapshot_matrix(spark, landing)
    assert first.count() == again.count() == again.select("CustomerID", "ProductID", "split").distinct().count() > 0
    assert again.filter("size(features) != 18 or exists(features, x -> x is null)").count() == 0


def test_similar_buyers_get_each_others_products(spark):
    rows = [(c, p, 3) for c in range(40) for p in range(12) if p % 2 == c % 2 and (c + p) % 5]
    table = spark.createDataFrame(rows + [(99, 0, 0)], "CustomerID bigint, ProductID bigint, interaction_score bigint")
    found = refresh.similar_buyers_choices(table, 5).collect()
    assert len(found) == 40 * 5 and len({(r["CustomerID"], r["ProductID"]) for r in found}) == 200
    assert sum(r["ProductID"] % 2 == r["CustomerID"] % 2 for r in found) > 190
    ranked = {(r["CustomerID"], r["rank"]): r["score"] for r in found}
    assert all(ranked[c, n] >= ranked[c, n + 1] for c in range(40) for n in range(1, 5))


def test_files_without_times_are_read_once_and_reports_add_no_snapshots(spark, landing):
    import os
    for name in ("shopper_feed", "catalog_feed", "shop_events"):
        os.utime(f"{landing}/{name}.parquet", (0, 0))
    store = TableStore(spark, training.tables_folder(spark, landing))
    for _ in range(2):
        refresh.refresh_weighted_interactions(spark, landing)
        training.positive_class_weight(spark, landing).collect()
        training.training_rows_with_positives(spark, landing).count()
    assert store.location("sales_enriched").endswith("version-000001")
    assert store.read("train_snapshots").select("snapshot_id").distinct().count() == 1


def test_tables_built_after_the_gold_tables_read_the_stored_ones(spark, landing):
    m = Medallion(spark, landing)
    m.store_gold()
    for name in GOLD_TABLES:
        assert all(f"/{name}/version-" in file for file in getattr(m, name).inputFiles()), name


def test_features_are_labelled_and_split_without_another_shuffle(spark, landing, capsys):
    plan = training.TrainingPlan(spark, landing)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        def shuffles(rows):
            capsys.readouterr()
            rows.explain()
            return capsys.readouterr().out.count("Exchange hashpartitioning")

        bought = labels.purchase_labels(plan.m.sales_enriched, plan.settings.feature_cutoff)
        features, both = plan.training_features(), plan.labelled()
        # Labels are made distinct and then partitioned by customer.
        assert shuffles(both) == shuffles(features) + shuffles(bought) + 1
        last = labels.split_by_last_activity(both, plan.m.sales_enriched, plan.settings.valid_cutoff)
        assert shuffles(last) == shuffles(both) + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
