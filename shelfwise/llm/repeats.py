"""Removes long passages that occur more than once in a collection of texts.

A passage counts from 200 bytes on. Sorting every byte position by the text that follows
it would show all repeats, but needs many times the space of the texts. So the suffix
arrays here are sparse. Every 200-byte window names one anchor: the 64-byte string in it
with the smallest hash, which is the same wherever the window occurs. The suffixes that
start at anchors are kept in order of the hash of their first 64 bytes. A growing
collection is covered by a family of such arrays of doubling size: a new batch is merged
with the arrays of its own size, and scanned against the larger ones.

Consecutive windows with one anchor form a segment. Where an anchor occurs twice, whole
segments are compared, then blocks of sixteen windows, then single windows; each step
looks only at what the one before left open. A text's result depends on its bytes
alone, so equal texts share one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import run_folder
from shelfwise.llm.columns import batch_udf, read_table, with_results
from shelfwise.llm.exchange import KeyFilter, store
from shelfwise.llm.shingles import mix

WINDOW = 200
ANCHOR = 64
BATCHES = 2
BLOCK_WINDOWS = 16
SCAN_BYTES = 1_000_000

_STARTS = WINDOW - ANCHOR + 1
_PLACE_BITS = np.uint64(30)
_SEGMENT = {"doc": pa.int64(), "anchor": pa.int64(), "span": pa.int64(), "first": pa.int32(), "windows": pa.int16(),
            "place": pa.int16()}
_SEGMENT_DDL = "doc bigint, anchor bigint, span bigint, first int, windows smallint, place smallint"
_BLOCK = {"span": pa.int64(), "weight": pa.int64(), "block": pa.int16(), "low": pa.int16(),
          "high": pa.int16(), "core": pa.int64(), "content": pa.int64()}
_BLOCK_DDL = "span bigint, weight bigint, block smallint, low smallint, high smallint, core bigint, content bigint"


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 64-byte and of the 128-byte strings that start at each position."""
    padded = np.concatenate([data, np.zeros(128, np.uint8)])
    size = 8
    value = mix(np.ndarray((len(padded) - 7,), "<u8", padded.tobytes(), 0, (1,)) + np.uint64(1))
    while size < 128:
        if size == ANCHOR:
            anchors = value
        value = value[:-size] * np.uint64(0x9E3779B97F4A7C15) + value[size:]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(29)
        size *= 2
    return anchors[:len(data)], value[:len(data)]


def stretch_hash(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of strings of 128 to 384 bytes, from the 128-byte hashes at their start, middle and end."""
    last = size - 128
    return mix(hashes[start] * np.uint64(3) + hashes[start + last // 2] * np.uint64(5) + hashes[start + last] * np.uint64(7)
               + size.astype(np.uint64))


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All segments: text number, anchor, hash of all bytes of the segment's windows, first window, number of windows,
    and the anchor's distance from the first window."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    n_windows = len(data) - WINDOW + 1
    if n_windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchors, long = string_hashes(data)
    lowest = (anchors >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width * 2 <= _STARTS:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (_STARTS - width)], lowest[_STARTS - width:])[:n_windows]
    anchor = (lowest & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:n_windows]
    inside = np.arange(n_windows) + WINDOW <= ends[text]
    new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n_windows))
    first, count = first[inside[first]], count[inside[first]]
    place = anchor[first] - first
    span = mix(stretch_hash(long, first, count + WINDOW - 1) + place.astype(np.uint64))
    starts = ends - [len(t) for t in texts]
    return (text[first], anchors[anchor[first]].view(np.int64), span.view(np.int64), first - starts[text[first]], count, place)


def window_blocks(contexts: list[bytes], places: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cuts segments into blocks of up to `size` windows, which lie alike around their anchors.

    `contexts` are the bytes of each segment's windows. Returns segment number, block, the
    smallest and largest distance from window to anchor, the hash of the bytes that all
    windows of the whole block share, and the hash of all bytes of the block's windows.
    """
    sizes = np.array([len(c) for c in contexts])
    starts = np.cumsum(sizes) - sizes
    long = string_hashes(np.frombuffer(b"".join(contexts), np.uint8))[1]
    smallest = places - (sizes - WINDOW)
    n_blocks = places // size - smallest // size + 1
    owner = np.repeat(np.arange(len(contexts)), n_blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks) + (smallest // size)[owner]
    low, high = np.maximum(block * size, smallest[owner]), np.minimum(block * size + size - 1, places[owner])
    origin = starts[owner] + places[owner]
    core = stretch_hash(long, origin - block * size, np.full(len(owner), WINDOW - size + 1))
    content = stretch_hash(long, origin - high, high - low + WINDOW)
    return (owner, block, low, high, mix(core + block.astype(np.uint64)).view(np.int64),
            mix(content + (high - block * size).astype(np.uint64)).view(np.int64))


class SuffixFamily:
    """Sparse suffix arrays of doubling size: array n covers 2 ** n batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.arrays: dict[int, DataFrame] = {}
        self.batches = 0

    def add(self, anchors: DataFrame) -> DataFrame:
        """Takes in the anchors of a new batch; returns those known to occur more than once."""
        merged, size = anchors.select("anchor", F.lit(1).alias("n")), 0
        while size in self.arrays:
            merged, size = merged.unionByName(self.arrays.pop(size)), size + 1
        path = f"{self.folder}/array-{size}-{self.batches}"
        (merged.groupBy("anchor").agg(F.least(F.sum("n"), F.lit(2)).cast("int").alias("n"))
         .sortWithinPartitions("anchor").write.parquet(path))
        self.batches += 1
        own = self.arrays[size] = self.spark.read.parquet(path)
        repeated = own.filter("n > 1").select("anchor")
        for larger, array in self.arrays.items():
            if larger > size:
                repeated = repeated.unionByName(own.select("anchor").join(array.select("anchor"), "anchor"))
        return repeated


def _rows(arrays: dict, types: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(arrays[name], kind) for name, kind in types.items()})


def text_segments(texts: DataFrame) -> DataFrame:
    """The segments of each row (doc, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, held, size = [], [], 0
            for row in range(len(batch)):
                docs.append(batch["doc"][row].as_py())
                held.append((batch["text"][row].as_py() or "").encode("utf-8", "replace"))
                size += len(held[-1])
                if size >= SCAN_BYTES or row == len(batch) - 1:
                    owner, *values = segments(held)
                    yield _rows(dict(zip(_SEGMENT, [np.array(docs, np.int64)[owner], *values])), _SEGMENT)
                    docs, held, size = [], [], 0

    return texts.mapInArrow(scan, _SEGMENT_DDL)


def _kinds(rows: DataFrame, whole: str, part: str, first: list[Column]) -> DataFrame:
    """For each (part, whole) of repeated parts: n rows by weight, and whether the part has other wholes too."""
    counted = rows.groupBy(part, whole).agg(F.sum("weight").alias("n"), *first)
    parts = counted.groupBy(part).agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total"))
    return (counted.join(parts.filter("total > 1"), part)
            .withColumn("repeated", F.col("n") > 1).withColumn("mixed", F.col("kinds") > 1).drop("kinds", "total"))


def _cut(contexts: DataFrame, size: int) -> DataFrame:
    """Blocks of `size` windows of each context (span, weight, place, bytes, blocks).

    blocks has a bit for each block of BLOCK_WINDOWS whose windows are wanted.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2_000):
                batch = whole.slice(start, 2_000)
                owner, block, low, high, core, content = window_blocks(
                    batch["bytes"].to_pylist(), batch["place"].to_numpy().astype(np.int64), size)
                wanted = batch["blocks"].to_numpy()[owner] >> (low // BLOCK_WINDOWS) & 1 == 1
                own = {name: batch[name].to_numpy()[owner] for name in ("span", "weight")}
                values = own | {"block": block, "low": low, "high": high, "core": core, "content": content}
                yield _rows({name: value[wanted] for name, value in values.items()}, _BLOCK)

    return contexts.select("span", "weight", "place", "bytes", "blocks").mapInArrow(cut, _BLOCK_DDL)


def _contexts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of one occurrence of each wanted segment (span, weight, doc, first, windows, place)."""
    held = wanted.groupBy("doc").agg(F.collect_list(F.struct("span", "weight", "first", "windows", "place")).alias("parts"))
    cut = batch_udf(lambda: lambda rows: [_slices(r["text"], r["parts"]) for r in rows],
                    "array<struct<span:bigint,weight:bigint,place:smallint,bytes:binary>>")
    found = (texts.filter(KeyFilter(held.select("doc")).may_hold(F.col("doc"))).join(held, "doc")
             .select(F.explode(cut(F.struct("text", "parts"))).alias("c")).select("c.*"))
    return found.dropDuplicates(["span"]).withColumn("blocks", F.lit(-1).cast("bigint"))


def _slices(text: str, parts: list[dict]) -> list[tuple]:
    data = text.encode("utf-8", "replace")
    return [(p["span"], p["weight"], p["place"], data[p["first"]:p["first"] + p["windows"] + WINDOW - 1])
            for p in parts]


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc, runs): for each text key the runs (first, last) of windows that also occur elsewhere.

    `texts` has the rows (doc, text), doc being the text's hash; repeated rows count as
    often as they occur.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "repeats")
    family = SuffixFamily(spark, folder)
    batch = F.pmod(F.col("doc"), F.lit(BATCHES))
    repeated = None
    for number in range(BATCHES):
        more = family.add(text_segments(texts.filter(batch == number)).select("anchor"))
        repeated = more if repeated is None else repeated.unionByName(more)
    repeated = repeated.distinct()
    found = text_segments(texts)
    found = store(found.filter(KeyFilter(repeated).may_hold(F.col("anchor"))).join(repeated, "anchor"), f"{folder}/segments")

    # A span's hash covers all bytes of its segment, so it stands for the segment from here on.
    one = F.min(F.struct("doc", "first", "windows", "place")).alias("one")
    spans = store(_kinds(found.withColumn("weight", F.lit(1).cast("bigint")), "span", "anchor", [one]), f"{folder}/spans")
    wanted = spans.filter("mixed").select("span", F.col("n").alias("weight"), "one.*")
    contexts = store(_contexts(texts, wanted), f"{folder}/contexts")
    blocks = store(_cut(contexts, BLOCK_WINDOWS), f"{folder}/blocks")
    kinds = store(_kinds(blocks, "content", "core", []).select("content", "repeated", "mixed"), f"{folder}/kinds")
    open_blocks = (blocks.join(kinds.filter("mixed"), "content").groupBy("span")
                   .agg(F.expr("bit_or(shiftleft(1L, cast(block as int)))").alias("blocks")))
    windows = store(_cut(contexts.drop("blocks").join(open_blocks, "span"), 1).select("span", "weight", "low", "core"),
                    f"{folder}/windows")
    again = windows.join(windows.groupBy("core").agg(F.sum("weight").alias("n")).filter("n > 1").select("core"), "core")
    once = spans.filter("not repeated").select("span")
    parts = (blocks.join(kinds.filter("repeated"), "content").select("span", "low", "high")
             .unionByName(again.select("span", "low", F.col("low").alias("high"))).join(once, "span")
             .groupBy("span").agg(F.collect_list(F.struct("low", "high")).alias("parts")))
    whole = found.join(spans.filter("repeated").select("span"), "span", "left_semi").select(
        "doc", "first", (F.col("first") + F.col("windows") - 1).alias("last"))
    partly = (found.join(parts, "span").select("doc", (F.col("first") + F.col("place")).alias("at"), F.explode("parts").alias("p"))
              .select("doc", (F.col("at") - F.col("p.high")).alias("first"), (F.col("at") - F.col("p.low")).alias("last")))
    return whole.unionByName(partly).distinct().groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _without(text: str | None, runs: list[dict] | None) -> tuple[int, list[tuple[int, int]], bytes]:
    data, spans = (text or "").encode("utf-8", "replace"), []
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + WINDOW))
        else:
            spans.append((first, last + WINDOW))
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return len(data), spans, b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with n_bytes, removed (byte spans, end exclusive) and kept (the remaining bytes).

    Every byte goes that is covered by a 200-byte string which also starts anywhere
    else, in the same text or another, judged on the texts as given. Cuts may split a
    character, so kept is binary. Null counts as empty. Columns of these names are replaced.
    """
    keyed = docs.withColumn("__doc", F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    texts = keyed.select(F.col("__doc").alias("doc"), F.col(text_column).alias("text")).filter(F.octet_length("text") >= WINDOW)
    runs = store(repeated_windows(texts).select(F.col("doc").alias("__doc"), F.col("runs").alias("__runs")),
                 run_folder(docs.sparkSession, "removed"))
    keyed = keyed.withColumn("__may", KeyFilter(runs.select("__doc")).may_hold(F.col("__doc")))
    touched = keyed.filter("__may").join(runs, "__doc", "left")
    others = keyed.filter("not __may").withColumn("__runs", F.lit(None).cast(runs.schema["__runs"].dataType))
    cut = batch_udf(lambda: lambda rows: [_without(r["text"], r["runs"]) for r in rows],
                    "struct<n_bytes:bigint,removed:array<struct<start:bigint,end:bigint>>,kept:binary>")
    both = touched.unionByName(others)
    result = cut(F.struct(F.col(text_column).alias("text"), F.col("__runs").alias("runs")))
    return with_results(both, result, ["n_bytes", "removed", "kept"]).drop("__doc", "__may", "__runs")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every whole document loses to passages that occur elsewhere, and a digest of what it keeps."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
