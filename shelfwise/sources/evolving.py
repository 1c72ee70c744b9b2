"""Ingest of batches whose columns were added, dropped or reordered.

Each batch is appended to one Parquet table as it is; reading the table with schema
merging matches columns by name, never by position. A column missing from a batch
reads as null for that batch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def merged_columns(batches: list[DataFrame]) -> list[str]:
    """All column names in first-seen order across the batches."""
    seen: list[str] = []
    for batch in batches:
        seen += [c for c in batch.columns if c not in seen]
    return seen


def check_compatible(batches: list[DataFrame]) -> None:
    """A column must keep its type in every batch that carries it."""
    types: dict[str, T.DataType] = {}
    for batch in batches:
        for field in batch.schema.fields:
            if field.name in types and types[field.name] != field.dataType:
                raise ValueError(f"column {field.name} changes type: {types[field.name]} -> {field.dataType}")
            types[field.name] = field.dataType


def append_batch(batch: DataFrame, table: str) -> None:
    batch.write.mode("append").parquet(table)


def ingest_batches(spark: SparkSession, batches: list[DataFrame], table: str,
                   column_order: list[str] | None = None) -> DataFrame:
    """Append every batch to `table`, then read it back matched by column name."""
    check_compatible(batches)
    for batch in batches:
        append_batch(batch, table)
    merged = spark.read.option("mergeSchema", "true").parquet(table)
    return merged.select(*(column_order or merged_columns(batches)))
