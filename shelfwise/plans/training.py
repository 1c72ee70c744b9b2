"""Feature, label and model-training jobs.

Candidates are built once per run and written. Training features get their labels in the
same pass, and the two stamped snapshots are copied from those labelled rows. Training
features and serving features live in separate tables.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT_SETTINGS, Settings, join_pairs_by_customer, tables_folder
from shelfwise.functions.calendar import ts
from shelfwise.functions.scoring import rule_score
from shelfwise.operators import evaluation, features, labels, model, registry
from shelfwise.plans.candidates import CandidatePlan
from shelfwise.plans.medallion import Medallion
from shelfwise.schemas import FEATURE_COLUMNS, PAIR
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.landing import table_path
from shelfwise.sources.tables import newest_complete

ROWS_PER_GROUP = 100_000  # rows among which one task exchanges values
SNAPSHOT_COLUMNS = ["snapshot_id", "snapshot_ts", "feature_cutoff", "valid_cutoff", "split"]


class TrainingPlan:
    """Candidates, features, labels and snapshots of one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS,
                 rebuild: bool = False, medallion: Medallion | None = None):
        join_pairs_by_customer(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings
        self.m = medallion or Medallion(spark, source_dir, settings, rebuild)
        self.store = self.m.store

    @cached_property
    def candidates(self) -> DataFrame:
        return CandidatePlan(self.m).stored

    def training_features(self, cutoff: datetime | None = None) -> DataFrame:
        s = self.settings
        return features.training_features(self.candidates, self.m.sales_enriched, self.m.product_features,
                                          self.m.customers_with_age_group, cutoff or s.feature_cutoff,
                                          s.recent_days)

    @cached_property
    def stored_training_features(self) -> DataFrame:
        return self.m.stored(f"training_features_{self._features_key}", self.training_features)

    @property
    def _features_key(self) -> str:
        """The settings that shape training features, for the names of tables."""
        s = self.settings
        return f"{s.feature_cutoff:%Y%m%dT%H%M%S%f}_{s.recent_days}_{CandidatePlan(self.m).settings_key}"

    @property
    def _labels_key(self) -> str:
        """The settings that shape the labelled features of both splits, for the names of tables."""
        return f"{self.settings.valid_cutoff:%Y%m%dT%H%M%S%f}_{self._features_key}"

    def serving_features(self, as_of: datetime | None = None) -> DataFrame:
        s = self.settings
        return features.serving_features(self.candidates, self.m.sales_enriched, self.m.product_features,
                                         self.m.customers_with_age_group, as_of or s.as_of, s.recent_days)

    def publish_serving_features(self) -> DataFrame:
        """Create the keyed serving feature table, or upsert into the existing one; returns the whole table."""
        return KeyedTable(self.store, "serving_features", PAIR).upsert(self.serving_features())

    def labelled(self, cutoff: datetime | None = None) -> DataFrame:
        cutoff = cutoff or self.settings.feature_cutoff
        return labels.labeled_candidates(self.training_features(), labels.purchase_labels(self.m.sales_enriched, cutoff))

    def _labelled_for_both_splits(self) -> DataFrame:
        """Training features with train_label and valid_label."""
        s, rows = self.settings, self.training_features()
        for name, period in {"train_label": (s.feature_cutoff, s.valid_cutoff), "valid_label": (s.valid_cutoff,)}.items():
            bought = labels.purchase_labels(self.m.sales_enriched, *period)
            rows = labels.labeled_candidates(rows, bought).withColumnRenamed("label", name)
        return rows

    def _append_snapshots(self) -> str:
        """Append train and validation snapshots of the same rows under one new id, and return it."""
        s = self.settings
        snapshot_id = uuid.uuid4().hex
        labelled = self.m.stored(f"labelled_features_{self._labels_key}", self._labelled_for_both_splits)
        train, valid = (labelled.select(*PAIR, *FEATURE_COLUMNS, F.col(name).alias("label")) for name in ("train_label", "valid_label"))
        stamp = dict(snapshot_id=snapshot_id, as_of=s.as_of, feature_cutoff=s.feature_cutoff,
                     valid_cutoff=s.valid_cutoff)
        self.store.append("train_snapshots", labels.stamp_snapshot(train, split="train", **stamp),
                          partition_by=["snapshot_id"])
        self.store.append("valid_snapshots", labels.stamp_snapshot(valid, split="valid", **stamp),
                          partition_by=["snapshot_id"])
        return snapshot_id

    def _snapshot(self, snapshot_id: str) -> DataFrame:
        columns = [*PAIR, *FEATURE_COLUMNS, "label", *SNAPSHOT_COLUMNS]
        pick = F.col("snapshot_id") == snapshot_id
        return (self.store.read("train_snapshots").filter(pick).select(*columns)
                .unionByName(self.store.read("valid_snapshots").filter(pick).select(*columns)))

    @cached_property
    def new_snapshots(self) -> DataFrame:
        return self._snapshot(self._append_snapshots())

    @cached_property
    def current_snapshots(self) -> DataFrame:
        """The snapshots of the landed files as they are; appended only if this job finds none."""
        name = f"current_snapshot_{self._labels_key}"
        found = self.m.stored(name, lambda: self.spark.createDataFrame([(self._append_snapshots(),)], "snapshot_id string"))
        return self._snapshot(found.first()["snapshot_id"])

    def split(self, name: str) -> DataFrame:
        return self.current_snapshots.filter(F.col("split") == name)


# Model registry: fitted pipelines per landing folder, newest version last.

def registry_root(spark: SparkSession, source_dir: str, settings: Settings) -> str:
    return (f"{tables_folder(spark, source_dir)}/models/"
            f"{settings.feature_cutoff:%Y%m%dT%H%M}-{settings.valid_cutoff:%Y%m%dT%H%M}")


def latest_model_path(spark: SparkSession, root: str) -> str | None:
    """The model that was completely saved last."""
    return newest_complete(spark, root, "meta/_SUCCESS")


class TrainingRun:
    """Fit, evaluate, save and record one model."""

    def __init__(self, plan: TrainingPlan, params: model.RankerParams = model.RankerParams()):
        self.plan = plan
        self.params = params

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.plan.split("train")

    @cached_property
    def valid_rows(self) -> DataFrame:
        return self.plan.split("valid")

    @cached_property
    def fitted(self):
        return model.train_ranker(self.train_rows, self.params)

    @cached_property
    def validation_scores(self) -> DataFrame:
        """Pair, label and score of every validation row, written once for all metrics."""
        fitted, _ = self.fitted
        return self.plan.store.overwrite("validation_scores",
                                         model.score(fitted, self.valid_rows, "probability", ["label"]))

    @cached_property
    def metrics(self) -> DataFrame:
        return evaluation.quality_report(self.validation_scores)

    def save(self) -> str:
        spark, s = self.plan.spark, self.plan.settings
        version = datetime.now(UTC).strftime("%Y%m%d%H%M%S%f")
        path = f"{registry_root(spark, self.plan.source_dir, s)}/{version}"
        fitted, weight = self.fitted
        model.save_model(fitted, path, {"positive_weight": weight})
        return path

    def record(self, run_id: str | None = None) -> DataFrame:
        """Metrics, parameters and the feature list as (run_id, kind, name, value)."""
        run_id = run_id or uuid.uuid4().hex
        s, p = self.plan.settings, self.params
        _, weight = self.fitted
        metric_row = self.metrics.first()
        fmt = "%Y-%m-%d %H:%M:%S"
        entries = [("metric", name, repr(float(metric_row[name])) if metric_row[name] is not None else None)
                   for name in ("auc", "recall_at_10", "precision_at_10", "hit_rate_at_10")]
        params = {"n_rounds": p.n_rounds, "max_depth": p.max_depth, "learning_rate": p.learning_rate,
                  "row_sample": p.row_sample, "feature_sample": p.feature_sample,
                  "min_rows_per_leaf": p.min_rows_per_leaf, "seed": p.seed, "positive_weight": weight,
                  "feature_cutoff": s.feature_cutoff.strftime(fmt), "valid_cutoff": s.valid_cutoff.strftime(fmt),
                  "train_rows": self.train_rows.count(), "valid_rows": self.valid_rows.count()}
        entries += [("param", k, str(v)) for k, v in params.items()]
        entries += [("feature", name, str(i)) for i, name in enumerate(FEATURE_COLUMNS, start=1)]
        rows = [(run_id, kind, name, value) for kind, name, value in entries]
        record = self.plan.spark.createDataFrame(rows, "run_id string, kind string, name string, value string")
        return self.plan.store.append("training_runs", record).filter(F.col("run_id") == run_id)


def trained_model(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, plan: TrainingPlan | None = None) -> str:
    """Path of the newest registered model for this landing folder, training one if none exists.

    A caller that already built the tables passes its `plan`, so that training doesn't build them again.
    """
    path = latest_model_path(spark, registry_root(spark, source_dir, settings))
    if path:
        return path
    run = TrainingRun(plan or TrainingPlan(spark, source_dir, settings))
    run.record()
    return run.save()


# Jobs

def build_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the training features and the tables they read, and overwrite the stored ones."""
    return TrainingPlan(spark, source_dir, rebuild=True).stored_training_features


def build_serving_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving features over all events in a keyed table (created, or upserted)."""
    return TrainingPlan(spark, source_dir).publish_serving_features()


def refresh_recent_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert features computed at the validation cutoff, for customers active since
    the feature cutoff, into the stored features of the feature cutoff."""
    plan = TrainingPlan(spark, source_dir)
    s = plan.settings
    table = KeyedTable(plan.store, "recent_features", PAIR)
    table.replace(plan.training_features(s.feature_cutoff))
    active = (plan.m.sales_enriched
              .filter((F.col("EventTime") >= ts(s.feature_cutoff)) & (F.col("EventTime") < ts(s.valid_cutoff)))
              .select("CustomerID").distinct())
    updates = plan.training_features(s.valid_cutoff).join(active, "CustomerID", "left_semi")
    return table.upsert(updates)


def positive_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return labels.purchase_labels(m.sales_enriched, m.settings.feature_cutoff)


def generate_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every training feature row and overwrite the labelled-candidates table."""
    plan = TrainingPlan(spark, source_dir)
    return plan.store.overwrite("labeled_candidates", plan.labelled())


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.label_distribution(generate_labels(spark, source_dir))


def build_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label the same features for training and validation, and append both as a new snapshot."""
    return TrainingPlan(spark, source_dir).new_snapshots


def cutoffs_from_latest_event(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return labels.relative_cutoffs(m.silver_sales)


def split_labelled_by_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every training feature row and overwrite the labelled-candidates table, here with each row's split."""
    plan = TrainingPlan(spark, source_dir)
    return plan.store.overwrite("labeled_candidates", labels.split_by_last_activity(
        plan.labelled(), plan.m.sales_enriched, plan.settings.valid_cutoff))


def training_rows_with_positives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows of the customers with a positive label, who are listed in a table of their own first."""
    plan = TrainingPlan(spark, source_dir)
    train = plan.split("train")
    return labels.keep_users_with_positives(train, plan.store.overwrite("users_with_positives", labels.users_with_positives(train)))


def positive_class_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.class_weight(TrainingPlan(spark, source_dir).split("train"))


def fit_and_score_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the training snapshot, save the model, score the validation rows."""
    run = TrainingRun(TrainingPlan(spark, source_dir))
    run.save()
    return run.validation_scores.drop("label")


def run_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, evaluate, save the model and append the run record; returns the record."""
    run = TrainingRun(TrainingPlan(spark, source_dir))
    record = run.record()
    run.save()
    return record


def model_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the newest saved model on the validation rows."""
    fitted, _ = model.load_model(trained_model(spark, source_dir))
    plan = TrainingPlan(spark, source_dir)
    scores = model.score(fitted, plan.split("valid"), "probability", ["label"])
    return evaluation.quality_report(plan.store.overwrite("validation_scores", scores))


def feature_importance(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How much ROC AUC the newest saved model loses on the validation rows when one input's values are exchanged at random.

    An input without loss is of no use to the model; one with a very large loss may give the label away.
    """
    fitted, _ = model.load_model(trained_model(spark, source_dir, settings))
    plan = TrainingPlan(spark, source_dir, settings)
    valid = plan.split("valid")
    levels = valid.select(*PAIR, "label", *model.input_levels(fitted).values())
    copies = evaluation.exchanged_inputs(levels, FEATURE_COLUMNS, 1 + valid.count() // ROWS_PER_GROUP)
    alike = evaluation.alike_rows(copies, ["exchanged", *FEATURE_COLUMNS])
    scores = (model.score(fitted, alike, "probability", ["exchanged", "pos", "neg"])
              .groupBy("exchanged", F.col("prediction_score").alias("s")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    stored = plan.store.overwrite("exchanged_scores", scores)

    def auc(name: str) -> float | None:
        return evaluation.counted_auc(stored.filter(F.col("exchanged") == name)).first()["auc"]

    whole = auc(evaluation.UNCHANGED) if valid.limit(1).count() else None
    rows = [(name, whole, auc(name) if whole is not None else None) for name in FEATURE_COLUMNS]
    return spark.createDataFrame(rows, "feature_name string, auc double, shuffled_auc double").withColumn(
        "importance", F.col("auc") - F.col("shuffled_auc"))


def rule_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall, precision, hit rate at 10 and AUC of the rule score on validation rows."""
    valid = TrainingPlan(spark, source_dir).split("valid")
    scored = valid.select(*PAIR, "label", F.round(rule_score(), 9).alias("rule_score"))
    return evaluation.quality_report(scored, "rule_score")


def snapshot_matrix(spark: SparkSession, source_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Label and feature vector of every row of one stored snapshot, by default the latest.

    Without any stored snapshot, one is built first."""
    plan = TrainingPlan(spark, source_dir)
    if plan.store.location("valid_snapshots") is None:
        plan.current_snapshots
    stored = plan.store.read("train_snapshots").unionByName(plan.store.read("valid_snapshots"))
    chosen = F.lit(snapshot_id) if snapshot_id else stored.agg(
        F.max(F.struct("snapshot_ts", "snapshot_id"))["snapshot_id"]).scalar()
    features = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return stored.filter(F.col("snapshot_id") == chosen).select(*PAIR, "split", "label", features.alias("features"))


def registered_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All registered model versions with their metrics, to pick the serving model."""
    return registry.versions_with_metrics(*(spark.read.parquet(table_path(source_dir, name))
                                            for name in ("model_registry", "model_run_items")))
