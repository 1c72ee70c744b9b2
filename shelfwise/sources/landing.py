"""Readers for the landed raw tables.

Each raw table lives in a landing folder as Parquet (`<name>.parquet`, one file or a
folder of part files) or as CSV files with a header. Reads always use the declared
schema; a table whose columns differ by name, order or type is rejected instead of
having its values bound by position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.sources.tables import table_exists

DECLARED = {
    "shopper_feed": schemas.CUSTOMER_FEED,
    "catalog_feed": schemas.PRODUCT_FEED,
    "shop_events": schemas.SALES_FEED,
    "catalog_changes": schemas.CATALOG_CHANGES,
    "rec_log": schemas.RECOMMENDATION_LOG,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
}


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """Raised when landed data does not carry the declared columns."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    return dtype


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless `actual` has the declared column names, order and types."""
    if _strip_nullability(actual) != _strip_nullability(declared):
        got = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in actual.fields)
        want = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in declared.fields)
        raise SchemaMismatch(f"{what}: columns [{got}] differ from the declared [{want}]")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet with a declared schema after checking the columns of all files.

    The footers are read and merged by the executors, so one file with a renamed, added or
    retyped column among many is enough to fail the read.
    """
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except PySparkException as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error) or "Failed merging schema" in str(error):
            raise SchemaMismatch(f"{what}: files differ in the type of a column") from error
        raise
    check_schema(df.schema, schema, what)
    return df


# How landed CSV text is written, so that every value can be told from every other: a
# quote within a quoted field is doubled, an empty field is null and "" an empty text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Reading checks each file's header against the declared columns and fails on a value that
# doesn't fit its column's type. Quoted fields may hold line breaks, so one task reads a
# file from end to end. No text holds the null mark, a code point that is not a character.
CSV_READ_OPTIONS = {**CSV_FORMAT, "enforceSchema": False, "mode": "FAILFAST", "multiLine": True, "emptyValue": "", "nullValue": "\uffff"}
ROWS_PER_CSV_FILE = 500_000  # so that no task has to read a very large file alone
CSV_WRITE_OPTIONS = {**CSV_FORMAT, "emptyValue": '""', "nullValue": "", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                     "maxRecordsPerFile": ROWS_PER_CSV_FILE}


def read_csv_landing(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every landed CSV file of a folder with a declared schema, without changing a value.

    A file with renamed, reordered, missing or further columns fails the read.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def write_csv_landing(df: DataFrame, folder: str) -> None:
    """Add `df` to a folder of CSV files that `read_csv_landing` returns exactly."""
    df.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(folder)


def read_landed_text(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Raw table `name` with every value as the text that a CSV file holds for it."""
    path = landed_path(spark, source_dir, name)
    if path.endswith(".parquet"):
        rows = spark.read.parquet(path)
        return rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns])
    return read_csv_landing(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in DECLARED[name].fields]))


def check_every_file(rows: DataFrame, schema: T.StructType, what: str) -> None:
    """Fail unless every single Parquet file behind `rows` has the declared columns.

    Merged columns hide a file that lacks one, so each file's own footer is read; the
    reads run side by side.
    """
    def check(path: str) -> None:
        check_schema(rows.sparkSession.read.parquet(path).schema, schema, f"{what}, {path}")

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as readers:
        for _ in readers.map(check, rows.inputFiles()):
            pass


def landed_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where raw table `name` lies: `<name>.parquet` (a file or a folder of files) or the CSV folder `<name>`."""
    for path in (table_path(source_dir, name), f"{source_dir.rstrip('/')}/{name}"):
        if table_exists(spark, path):
            return path
    raise FileNotFoundError(f"no landed files for {name} in {source_dir}")


def read_source(spark: SparkSession, source_dir: str, name: str, every_file: bool = False) -> DataFrame:
    """Read raw table `name` from a landing folder, Parquet or CSV.

    `every_file` also refuses a Parquet file that merely lacks a column which others have.
    """
    schema = DECLARED[name]
    try:
        rows = read_parquet_table(spark, table_path(source_dir, name), schema, name)
    except AnalysisException as parquet_error:
        if "PATH_NOT_FOUND" not in str(parquet_error):
            raise
        return read_csv_landing(spark, f"{source_dir.rstrip('/')}/{name}", schema)
    if every_file:
        check_every_file(rows, schema, name)
    return rows


@dataclass
class RawTables:
    """Lazy handles on the raw inputs of one landing folder."""

    spark: SparkSession
    source_dir: str

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def shopper_feed(self) -> DataFrame:
        return self.read("shopper_feed")

    @cached_property
    def catalog_feed(self) -> DataFrame:
        return self.read("catalog_feed")

    @cached_property
    def shop_events(self) -> DataFrame:
        return self.read("shop_events")

    @cached_property
    def catalog_changes(self) -> DataFrame:
        return self.read("catalog_changes")

    @cached_property
    def rec_log(self) -> DataFrame:
        return self.read("rec_log")

    @cached_property
    def lookup_requests(self) -> DataFrame:
        return self.read("lookup_requests")


def preview_csv(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Quick look at a landing folder with inferred column types, optionally the
    first `limit` rows only. For exploration; pipelines read with declared schemas."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(folder)
    return df.limit(limit) if limit is not None else df
