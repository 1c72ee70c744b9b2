"""Ways to move less between tasks: a filter ahead of joins, and pairs of blocks dealt out evenly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf

FILTER_BITS = 1 << 26


def store(df: DataFrame, path: str) -> DataFrame:
    """Writes `df` as a new Parquet table and reads it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class KeyFilter:
    """A set of keys that may hold more than was put in, never less, in FILTER_BITS bits whatever its size.

    It keeps most rows without a match out of a shuffle. A filter that is too small for
    its keys lets more rows pass, and the join after it still decides.
    """

    def __init__(self, keys: DataFrame):
        column = F.col(keys.columns[0])
        bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        rows = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
        self.bits = keys.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, column: Column) -> Column:
        """Condition on a column of the keys' type."""
        bits = self.bits
        found = batch_udf(lambda: lambda places: (bits.value[np.array(places) // 64] >> (np.array(places) % 64) & 1 == 1).tolist(),
                          "boolean")
        return found(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)))


def deal_pairs(pairs: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """One row (first, second, parts) for each pair of block keys, parts being the rows of `blocks` as structs.

    A pair of a block with itself has one part, others two, in any order. Pairs are
    spread over all tasks, however many of them one block takes part in.
    """
    sides = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias(key))
    held = sides.join(blocks.select(F.col(key), F.struct(*blocks.columns).alias("part")), key)
    return held.groupBy("first", "second").agg(F.collect_list("part").alias("parts"))
