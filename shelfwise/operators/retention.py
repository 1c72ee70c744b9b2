"""Which files of stored tables are still needed, and how much space each table takes.

Rows are (landing_folder, table_name, file_id, version, bytes, written_at), one for each file that a
table version refers to; repeated rows change nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import ts

TABLE = ["landing_folder", "table_name"]
FILE = [*TABLE, "file_id"]


def listed_files(versions: DataFrame) -> DataFrame:
    """One row per file: the highest version that refers to it and the greatest size listed for it."""
    return versions.groupBy(*FILE).agg(F.max("version").alias("last_version"), F.max("bytes").alias("bytes"))


def expired_files(versions: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Files that only obsolete versions refer to.

    A version is obsolete once a higher one was written at least `days` x 24 hours before
    `as_of`, so the highest version of a table keeps its files, however old it is.
    """
    settled = F.col("written_at") <= ts(as_of) - F.make_dt_interval(F.lit(days))
    kept_from = versions.filter(settled).groupBy(*TABLE).agg(F.max("version").alias("kept_from"))
    return (listed_files(versions).join(kept_from, TABLE).filter(F.col("last_version") < F.col("kept_from"))
            .select(*FILE, "last_version", "bytes"))


def table_growth(versions: DataFrame) -> DataFrame:
    """versions, files and bytes per table; a file that versions share counts once, one of unknown size as 0 bytes."""
    files = listed_files(versions).groupBy(*TABLE).agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    numbers = versions.groupBy(*TABLE).agg(F.count_distinct("version").alias("versions"))
    return numbers.join(files, TABLE).select(*TABLE, "versions", "files", "bytes")
