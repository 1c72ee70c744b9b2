"""Column functions that run a Python function over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

SLICE_ROWS = 256
SLICE_BYTES = 2_000_000


def array_udf(prepare: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str | DataType) -> Callable[..., Column]:
    """A column function of one column.

    `prepare()` runs once per task and returns the function that maps an array of
    values to an array of results of the same length. Values are handed over in slices
    of at most `SLICE_ROWS` rows and about `SLICE_BYTES` bytes, so a task holds the working
    data of one slice only. Spark never evaluates the function twice for one row.
    """
    spark_type = _parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            rows = max(1, min(SLICE_ROWS, len(batch) * SLICE_BYTES // max(batch.nbytes, 1)))
            for start in range(0, len(batch), rows):
                yield compute(batch.slice(start, rows)).cast(arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, spark_type).asNondeterministic()


def batch_udf(prepare: Callable[[], Callable[[list], list]], return_type: str | DataType) -> Callable[..., Column]:
    """As `array_udf`, for functions from lists to lists; nulls are None."""
    spark_type = _parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    arrow_type = to_arrow_type(spark_type)

    def prepare_arrays():
        compute = prepare()
        return lambda values: pa.array(compute(values.to_pylist()), arrow_type)

    return array_udf(prepare_arrays, spark_type)


def with_results(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """`df` with the fields `names` of the struct column `result` as columns.

    A column of `df` that has one of these names (in any case) is replaced.
    """
    taken = {name.lower() for name in names}
    kept = [F.col(f"`{name}`") for name in df.columns if name.lower() not in taken]
    held = df.select(*kept, result.alias("__result"))
    return held.select(*[F.col(f"`{c}`") for c in held.columns[:-1]], *[F.col(f"__result.{n}").alias(n) for n in names])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
