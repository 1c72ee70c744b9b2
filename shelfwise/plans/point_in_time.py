"""Jobs that see the shop as it was known at an earlier time.

An event has two clocks: when it happened and when its file landed. A table as known at a
time uses only events that had happened and landed by then, and the catalogue revisions
made by then. `evaluate_without_leaks` trains and tests the ranker on such tables;
`replay_runs` makes up for missed daily recommendation runs, each on what had landed.
Point-in-time tables have folders of their own, so they never replace current ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_SETTINGS, Settings
from shelfwise.functions.calendar import ts
from shelfwise.functions.scoring import rule_score
from shelfwise.operators import cleaning, drift, evaluation, features, labels, marts, model, ranking
from shelfwise.operators.collaborative import similar_buyers_choices
from shelfwise.plans.candidates import CandidatePlan
from shelfwise.plans.medallion import Medallion
from shelfwise.plans.serving import InferenceSegments, logged_runs, run_rows, run_table
from shelfwise.plans.training import TrainingPlan, trained_model
from shelfwise.schemas import FEATURE_COLUMNS, PAIR
from shelfwise.sources.tables import TableStore


def events_known_at(events: DataFrame, time: datetime) -> DataFrame:
    """Events that had happened and landed before `time`."""
    return events.filter((F.col("EventTime") < ts(time)) & (F.col("landed_at") < ts(time)))


def _earlier(m: Medallion, time: datetime, folder: str) -> Medallion:
    """An empty set of tables for `time`, in a folder beside those of `m`. Customer files carry no time, so all count."""
    past = Medallion(m.spark, m.source_dir, m.settings.with_(as_of=time, feature_cutoff=time),
                     store=TableStore(m.spark, f"{m.store.root}/{folder}/{time:%Y%m%dT%H%M%S%f}"))
    past.silver_customers = m.silver_customers
    return past


def known_at(m: Medallion, time: datetime) -> Medallion:
    """All tables of `m` as known at `time`. Products without a revision time count as always known."""
    past = _earlier(m, time, "known-at")
    past.clean_events = events_known_at(m.event_history, time)
    revised = F.col("LastUpdated")
    past.raw.catalog_feed = m.raw.catalog_feed.filter(revised.isNull() | (revised < ts(time)))
    return past


def features_known_at(m: Medallion, time: datetime) -> DataFrame:
    """The model inputs of every candidate pair as known at `time`. Later input never changes them."""
    past = known_at(m, time)
    return TrainingPlan(m.spark, m.source_dir, past.settings, medallion=past).training_features()


class LeakFreeTest(NamedTuple):
    """The ranker's labelled rows as of both cutoffs, the purchases to foresee and its scores, all stored."""

    train: DataFrame
    valid: DataFrame
    later: DataFrame
    scores: DataFrame


def _test_without_leaks(m: Medallion, params: model.RankerParams) -> LeakFreeTest:
    """Train on what was known at the feature cutoff and score what was known at the validation cutoff."""
    store = TableStore(m.spark, f"{m.store.root}/leak-free-evaluation")
    events, cutoff, valid_cutoff = m.event_history, m.settings.feature_cutoff, m.settings.valid_cutoff
    bought = labels.purchase_labels(events_known_at(events, valid_cutoff), cutoff)
    train = store.overwrite("train", labels.labeled_candidates(features_known_at(m, cutoff), bought))
    later = store.overwrite("later_purchases", labels.purchase_labels(events, valid_cutoff))
    valid = store.overwrite("valid", labels.labeled_candidates(features_known_at(m, valid_cutoff), later))
    fitted, _ = model.train_ranker(train, params)
    return LeakFreeTest(train, valid, later, store.overwrite("scores", model.score(fitted, valid, "probability", ["label"])))


def evaluate_without_leaks(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
                           params: model.RankerParams = model.RankerParams()) -> DataFrame:
    """Train the ranker as of the feature cutoff and test it as of the validation cutoff; one row of counts and metrics.

    Training labels are purchases after the feature cutoff, as known at the validation
    cutoff; validation labels are all later purchases. candidate_recall is the share of
    those that the candidates held at all. Training rows of a single class are refused.
    """
    test = _test_without_leaks(Medallion(spark, source_dir, settings), params)

    def size(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.count(F.lit(1)).alias(f"{name}_rows"), F.count_if(F.col("label") == 1).alias(f"{name}_positives"))

    n = {**size(test.train, "train").first().asDict(), **size(test.valid, "valid").first().asDict()}
    recall = F.try_divide(F.lit(float(n["valid_positives"])), F.lit(float(test.later.count())))
    return evaluation.quality_report(test.scores).select(
        *[F.lit(count).cast("bigint").alias(name) for name, count in n.items()], recall.alias("candidate_recall"), "customers", "auc",
        "recall_at_10", "precision_at_10", "hit_rate_at_10")


def compare_recommenders(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
                         params: model.RankerParams = model.RankerParams()) -> DataFrame:
    """How well four recommenders foresee the purchases after the validation cutoff, to choose what to serve.

    Each gives a customer up to `top_k` products from what was known at that cutoff: the ranker,
    the rule score, the choices of similar buyers, and the popular list that is the same for everyone.
    """
    m, k = Medallion(spark, source_dir, settings), settings.top_k
    test, past = _test_without_leaks(m, params), known_at(m, settings.valid_cutoff)
    by_rule = test.valid.select(*PAIR, rule_score().alias("rule_score"))
    listed = {
        "model": ranking.top_k_per_user(test.scores, k, "prediction_score"),
        "rule_score": ranking.top_k_per_user(by_rule, k, "rule_score"),
        "collaborative": similar_buyers_choices(past.user_product_interactions, k),
    }
    hits = {name: test.later.join(pairs.select(*PAIR), PAIR, "left_semi") for name, pairs in listed.items()}
    popular = ranking.popular_list(past.product_features, k)["product_id"]
    hits["popular"] = test.later.filter(F.array_contains(popular, F.col("ProductID")))
    return evaluation.compare_hits(test.later, hits, k)


def feature_drift(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How far each model input has moved between the rows that train the ranker and those it serves.

    Training rows are as known at the feature cutoff, serving rows use all events.
    """
    m = Medallion(spark, source_dir, settings)
    counts = m.store.overwrite("feature_values", drift.value_counts(
        features_known_at(m, settings.feature_cutoff), TrainingPlan(spark, source_dir, settings, medallion=m).serving_features(), FEATURE_COLUMNS))
    return drift.distances(counts, FEATURE_COLUMNS)


def sales_with_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean event with its product's name, price and rating as they were then."""
    m = Medallion(spark, source_dir)
    return marts.with_product_history(m.event_history, cleaning.product_revisions(cleaning.clean_products(m.raw.catalog_feed)))


def daily_runs(settings: Settings = DEFAULT_SETTINGS) -> list[datetime]:
    """Every midnight after the start of inference, up to `as_of`."""
    days = (settings.as_of - settings.inference_start).days
    return [settings.inference_start + timedelta(days=n) for n in range(1, days + 1)]


def replay_runs(spark: SparkSession, source_dir: str, run_times: list[datetime] | None = None,
                settings: Settings = DEFAULT_SETTINGS, log_name: str = "replayed_log") -> DataFrame:
    """Carry out missed recommendation runs in order, by default the `daily_runs`; one row of counts per run.

    Every run sees the events that had landed before it and the log that earlier replayed
    runs left, which starts empty. Its rows are written as one table of the log and its counts after
    them; a run with counts is complete and is not carried out again, so a stopped replay goes on
    where it stopped. Another `log_name` starts anew.
    """
    times = sorted(set(daily_runs(settings) if run_times is None else run_times))
    m = Medallion(spark, source_dir, settings)
    log = TableStore(spark, f"{m.store.root}/{log_name}")
    missing = [time for time in times if log.location(_counts_table(time)) is None]
    if missing:
        fitted, _ = model.load_model(trained_model(spark, source_dir, settings))
        landed = m.stored("landed_sales", lambda: marts.sales_enriched(
            m.event_history, m.customers_with_age_group, m.silver_products, keep=("landed_at",)))
        for time in missing:
            _replay_run(m, landed, log, fitted, time)
    counts = [log.read(_counts_table(time)) for time in times]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], RUN_COUNTS)


RUN_COUNTS = ("run_ts timestamp_ntz, data_cutoff_ts timestamp_ntz, new_customers bigint, recent_customers bigint, "
              "ml_customers bigint, cold_customers bigint")


def _counts_table(time: datetime) -> str:
    return f"run_counts/{time:%Y%m%dT%H%M%S}"


def _replay_run(m: Medallion, landed: DataFrame, log: TableStore, fitted: PipelineModel, time: datetime) -> None:
    """One run at `time`. Candidates and features are built for the customers it refreshes only."""
    past = _earlier(m, time, "landed-by")
    past.silver_products = m.silver_products
    past.sales_enriched = landed.filter(F.col("landed_at") < ts(time)).drop("landed_at")
    past.product_features = past.store.overwrite("product_features", past.product_features)
    segments = InferenceSegments(past, logged_runs(log), past.settings)
    users = past.store.overwrite("users_to_score", segments.to_score())
    candidates = CandidatePlan(past, users).final()
    chosen = features.serving_features(candidates, past.sales_enriched.join(users, "CustomerID", "left_semi"), past.product_features,
                                       past.customers_with_age_group, time, past.settings.recent_days)
    rows = log.overwrite(run_table(time), run_rows(segments, segments.cold(), fitted, chosen))
    members = users.agg(F.count_if(F.col("is_new") == 1).alias("new"), F.count_if(F.col("is_recent") == 1).alias("recent")).first()
    log.overwrite(_counts_table(time), rows.agg(
        ts(time).alias("run_ts"), segments.start.alias("data_cutoff_ts"), F.lit(members["new"]).cast("bigint").alias("new_customers"),
        F.lit(members["recent"]).cast("bigint").alias("recent_customers"),
        F.count_if(F.col("recommendation_type") == ranking.HYBRID).alias("ml_customers"),
        F.count_if(F.col("recommendation_type") == ranking.COLD).alias("cold_customers")))
