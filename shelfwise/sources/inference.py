"""Infers column types from text.

For each column one aggregate counts the values that fit each type. Such counts merge
across tasks, so all rows of all files take part in one pass, and a single misfit
anywhere changes the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Types from narrow to wide with the text form of their values; any other text is a string.
TEXT_FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$",
}
OUTER_BLANKS = " \t\r\n"


def fits(value: Column, type_name: str) -> Column:
    """Whether text has the type's form and, for numbers and times in a limited range, lies within it."""
    formed = value.rlike(TEXT_FORMS[type_name])
    if type_name == "double":
        return formed
    return formed & value.try_cast("timestamp_ntz" if type_name == "timestamp" else type_name).isNotNull()


def infer_types(rows: DataFrame) -> DataFrame:
    """column_name, inferred_type and filled_values of each column of a table of text.

    Values are read without outer blanks; null and empty ones are ignored. A column
    without any other value is a string.
    """
    trimmed = rows.select(*[F.nullif(F.btrim(F.col(f"`{c}`"), F.lit(OUTER_BLANKS)), F.lit("")).alias(f"c{n}") for n, c in enumerate(rows.columns)])
    counts = trimmed.agg(*[F.struct(F.count(f"c{n}").alias("filled"), *[F.count_if(fits(F.col(f"c{n}"), t)).alias(t) for t in TEXT_FORMS])
                           .alias(f"c{n}") for n in range(len(rows.columns))])
    listed = counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{n}").alias("found"))
                                               for n, c in enumerate(rows.columns)])).alias("c")).select("c.*")
    inferred = F.lit("string")
    for type_name in reversed(TEXT_FORMS):
        inferred = F.when(F.col(f"found.{type_name}") == F.col("found.filled"), type_name).otherwise(inferred)
    return listed.select("column_name", F.when(F.col("found.filled") == 0, "string").otherwise(inferred).alias("inferred_type"),
                         F.col("found.filled").alias("filled_values"))
