"""Pipeline settings, session tuning and the shared working folder.

Every date the pipeline depends on is a setting rather than a clock reading, so a
run can be replayed exactly: `as_of` stands in for "now" everywhere.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Business dates and knobs shared by the pipeline stages."""

    as_of: datetime = datetime(2026, 1, 12)
    feature_cutoff: datetime = datetime(2025, 12, 1)
    valid_cutoff: datetime = datetime(2025, 12, 20)
    inference_start: datetime = datetime(2026, 1, 6)
    trending_days: int = 30
    recency_decay: float = 0.1
    recent_days: int = 7
    candidate_cap: int = 200
    top_list_size: int = 50
    top_k: int = 10
    model_version: str = "v2"
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT_SETTINGS = Settings()

# Runtime SQL settings that matter at scale: adaptive execution re-plans joins and
# shuffle sizes from real statistics, splits skewed join partitions (one customer
# holds a large share of all events) and coalesces small post-shuffle partitions.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_SQL_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tune_session(spark: SparkSession) -> None:
    """Apply the recommended runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def join_pairs_by_customer(spark: SparkSession) -> None:
    """Let joins on customer and product use rows that are partitioned by customer alone, instead of shuffling them again."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts, intermediate tables and models.

    It is the folder the session names in `spark.checkpoint.dir`, which a cluster
    points at shared storage; when only a checkpoint folder was set on the context,
    that folder is used. A session without either is refused: intermediate tables
    must never land on one machine's local disk.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


# Part of every stored table's folder. Raise it when a change of the code changes stored tables.
TABLES_VERSION = 3


def tables_folder(spark: SparkSession, source_dir: str) -> str:
    """The lasting folder for all tables built from one landing folder."""
    landing = source_dir.rstrip("/")
    key = hashlib.sha1(landing.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/shelfwise/tables-{TABLES_VERSION}/{landing.rsplit('/', 1)[-1]}-{key}"
