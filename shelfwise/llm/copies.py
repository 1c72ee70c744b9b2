"""Finds documents with equal texts and keeps one of each.

Texts are compared by the SHA-256 digest of their characters, white space left out if
wished. A first pass over the digests sets, for each, a few bits of a Bloom filter and notes
in a second filter which bits were set more than once. A digest that occurs twice has all
of its bits in the second filter, so the second pass sends only rows found there through a
shuffle, to be grouped by the whole digest. All other rows have no copy and stay where they
are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import run_folder
from shelfwise.llm.columns import array_udf, read_table
from shelfwise.llm.exchange import store

SPACES = b" \t\n\x0b\x0c\r"
BITS_PER_ROW = 16
BITS_PER_DIGEST = 4
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 30
FILTER_BUILDERS = 4_096
_PART_BYTES = 1 << 16


def text_digest(text: Column, ignore: bytes = b"") -> Column:
    """The SHA-256 digest of a text without the ASCII characters `ignore`; null counts as the empty text."""
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([sha256(t.translate(None, ignore)).digest() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return array_udf(lambda: digests, "binary")(F.coalesce(text, F.lit("")))


def _bit_places(digests: pa.Array, filter_bits: int) -> np.ndarray:
    """The bits of each digest, one row per digest."""
    numbers = np.frombuffer(b"".join(digests.to_pylist()), ">u8").reshape(len(digests), -1)
    return (numbers[:, :BITS_PER_DIGEST] % np.uint64(filter_bits)).astype(np.int64)


class RepeatFilter:
    """Tells which digests may occur more than once in a column; those that do are never missed.

    The filter has BITS_PER_ROW bits per row, up to MAX_FILTER_BITS (128 MB). In tables of
    more than about 60 million rows the share of single rows that it lets pass grows; the
    grouping after it decides, so results stay the same.
    """

    def __init__(self, digests: DataFrame):
        wanted = max(MIN_FILTER_BITS, digests.count() * BITS_PER_ROW)
        bits = self.bits = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
            for batch in batches:
                places, times = np.unique(_bit_places(batch.column(0), bits), return_counts=True)
                for chosen, target in ((places[times > 1], twice), (places, once)):
                    in_byte, at = np.unique(chosen >> 3, return_index=True)
                    if len(at):
                        new = np.bitwise_or.reduceat(np.left_shift(1, chosen & 7).astype(np.uint8), at)
                        if target is once:
                            twice[in_byte] |= once[in_byte] & new
                        target[in_byte] |= new
            yield from _parts({n: (once[a:a + _PART_BYTES], twice[a:a + _PART_BYTES])
                               for n, a in enumerate(range(0, bits // 8, _PART_BYTES)) if once[a:a + _PART_BYTES].any()})

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for part, once, twice in zip(*[column.to_pylist() for column in batch.columns]):
                    once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                    before = merged.get(part, (np.zeros_like(once), np.zeros_like(twice)))
                    merged[part] = before[0] | once, before[1] | twice | before[0] & once
            yield from _parts(merged)

        schema = "part int, once binary, twice binary"
        parts = (digests.coalesce(FILTER_BUILDERS).mapInArrow(set_bits, schema)
                 .repartition("part").mapInArrow(merge, schema).select("part", "twice").toArrow())
        repeated = np.zeros(bits // 8, np.uint8)
        for part, twice in zip(parts["part"].to_pylist(), parts["twice"]):
            repeated[part * _PART_BYTES:(part + 1) * _PART_BYTES] = np.frombuffer(twice.as_buffer(), np.uint8)
        self.repeated = digests.sparkSession.sparkContext.broadcast(repeated)

    def may_repeat(self, digest: Column) -> Column:
        repeated, bits = self.repeated, self.bits

        def found(digests: pa.Array) -> pa.Array:
            places = _bit_places(digests, bits)
            return pa.array((repeated.value[places >> 3] >> (places & 7) & 1).all(axis=1))

        return array_udf(lambda: found, "boolean")(digest)


def _parts(filters: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One batch per part of a pair of filters, so that no batch grows with their size."""
    for part, (once, twice) in filters.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([once.tobytes()], pa.binary()),
                                          pa.array([twice.tobytes()], pa.binary())], ["part", "once", "twice"])


def with_first_copy(prints: DataFrame, folder: str) -> DataFrame:
    """`prints` with the columns first, the smallest `rank` among rows of the same digest, and group_size.

    `prints` is a stored table with the columns digest and rank, which is of a type that can be
    ordered. One row per repeated digest is written to `folder`: as a table of its own it
    leaves Spark free to split the rows of a text that makes up much of the corpus.
    """
    repeats = RepeatFilter(prints.select("digest"))
    maybe = repeats.may_repeat(F.col("digest"))
    groups = store(prints.filter(maybe).groupBy("digest")
                   .agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size"))
                   .filter(F.col("group_size") > 1), folder)
    single = prints.filter(~maybe).select("*", F.col("rank").alias("first"), F.lit(1).cast("bigint").alias("group_size"))
    grouped = prints.filter(maybe).join(groups, "digest", "left").select(
        *prints.columns, F.coalesce("first", "rank").alias("first"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return single.unionByName(grouped)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ignore: bytes = SPACES) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are after all characters `ignore` are deleted; null, empty and blank
    texts are therefore one group. Of equal texts the longest as it was given stays, then the
    smallest id, null last; keep_id is its id. Rows that are equal in id and length as well
    share the decision: `keep_one_copy` leaves exactly one.
    """
    folder = run_folder(docs.sparkSession, "copies")
    text, doc_id = F.col(f"`{text_column}`"), F.col(f"`{id_column}`")
    prints = store(docs.select(F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("shorter"), doc_id.isNull().alias("no_id"),
                                        doc_id.alias("id")).alias("rank"),
                               text_digest(text, ignore).alias("digest")), f"{folder}/digests")
    return with_first_copy(prints, f"{folder}/groups").select(
        F.col("rank.id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
        F.col("rank").eqNullSafe(F.col("first")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one_copy(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ignore: bytes = SPACES) -> DataFrame:
    """The rows of `docs` without copies, whole; which copy stays is as in `find_copies`, then the smallest row.

    Rows whose text occurs once are passed on without a shuffle. Of others each task sends
    its best row per text. All columns must be of types that can be ordered.
    """
    text, doc_id = F.col(f"`{text_column}`"), F.col(f"`{id_column}`")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    held = docs.select(F.struct((-F.coalesce(F.length(text), F.lit(0))).alias("shorter"), doc_id.isNull().alias("no_id"),
                                doc_id.alias("id"), F.struct(*columns).alias("row")).alias("held"),
                       text_digest(text, ignore).alias("digest"))
    maybe = RepeatFilter(held.select("digest")).may_repeat(F.col("digest"))
    best = held.filter(maybe).groupBy("digest").agg(F.min("held").alias("held"))
    return held.filter(~maybe).select("held.row.*").unionByName(best.select("held.row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of each group stays."""
    return find_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
