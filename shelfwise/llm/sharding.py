"""Placement of documents into training shards through a shared lookup table.

Every shard has its own preference order over the slots of a table of prime size,
given by an offset and a stride. The shards take turns; each turn a shard claims the
first free slot of its order. All shards end up with equally many slots (one more or
less), and adding or removing a shard moves few of the others' slots. A document is
hashed to a slot, so placing it is one look-up in a broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import read_table

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:05d}" for n in range(64))


def claim_slots(shards: list[str] | tuple[str, ...], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it.

    `table_size` must be prime, so that every stride visits every slot, and at least
    the number of shards. The work depends on `table_size` alone, never on the data.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if table_size < max(3, len(shards)) or any(table_size % d == 0 for d in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError("table_size must be a prime of at least the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % table_size for d in digests]
    stride = [int.from_bytes(d[8:16], "big") % (table_size - 1) + 1 for d in digests]
    owner = [-1] * table_size
    for claimed in range(table_size):
        shard = claimed % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + stride[shard]) % table_size
        owner[position[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: list[str] | tuple[str, ...] = SHARDS,
               table_size: int = TABLE_SIZE) -> DataFrame:
    """The look-up table (slot int, shard string), `table_size` rows."""
    owners = ",".join(map(str, claim_slots(shards, table_size)))
    return (spark.range(1, numPartitions=1)
            .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
            .select("slot", F.element_at(F.split(F.lit("\n".join(shards)), "\n"), F.col("owner").cast("int") + 1)
                    .alias("shard")))


def assign_shards(df: DataFrame, key_columns: list[str], shards: list[str] | tuple[str, ...] = SHARDS,
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """`df` with the columns slot and shard; columns of those names are replaced.

    Rows with equal keys share a shard. Nulls are ordinary key values, so give enough
    key columns to tell rows apart: an id alone would put all rows without id in one
    shard. The table is broadcast; it has `table_size` rows however large `df` is.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("slot", "shard")]
    slot = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in key_columns]), F.lit(table_size)).cast("int")
    placed = df.select(*kept, slot.alias("slot"))
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, table_size)), "slot").select(
        *[F.col(f"`{c}`") for c in placed.columns], "shard")


def write_shards(placed: DataFrame, folder: str, files_per_shard: int = 8) -> None:
    """Write one folder per shard. Each shard's rows are spread over `files_per_shard` tasks."""
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in placed.columns if c != "shard"]), F.lit(files_per_shard))
    (placed.withColumn("__spread", spread).repartition("shard", "__spread").drop("__spread")
     .write.partitionBy("shard").parquet(folder))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, placed by id and text: doc_id, slot, shard."""
    return assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"),
                         ["doc_id", "text"]).select("doc_id", "slot", "shard")
