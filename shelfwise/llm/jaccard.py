"""Joins documents whose word-shingle sets have a Jaccard similarity of at least 0.8.

The distinct sets are the nodes of a graph. Signatures of minimum hashes bring sets
that may be similar into one family; two sets of similarity 0.8 share no signature
with a probability below 1 in a million. Within a family, the hashes of each set are
dealt into groups and the group counts taken as a point. Sorted runs of points are the
leaves of an R-tree, kept with their bounding boxes. The overlap of two sets cannot
exceed the sum of the smaller of their counts, and that of two leaves the sum over
their boxes' upper corners; pairs that may still reach the similarity are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table
from shelfwise.llm.components import connected_components, smallest_reachable_id
from shelfwise.llm.exchange import KeyFilter, deal_pairs
from shelfwise.llm.shingles import mix, shingle_set

SIGNATURES = 20
HASHES_PER_SIGNATURE = 3
GROUPS = 32
LEAF_SETS = 1_024
LEAF_HASHES = 250_000

_SEEDS = np.random.default_rng(7).integers(1, 2 ** 63, SIGNATURES * HASHES_PER_SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "struct<node:binary,n_shingles:bigint,signatures:array<bigint>>"
_LEAF = ("family binary, leaf binary, smallest bigint, largest bigint, upper array<int>, nodes array<binary>, "
         "sizes array<int>, hashes binary")


def similar(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether overlap / union >= 0.8, where `sizes` is the sum of both set sizes."""
    return 100 * overlap >= 80 * (sizes - overlap)


def _node(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketch(text: str | None) -> tuple | None:
    hashes = shingle_set(text)
    if not len(hashes):
        return None, 0, None
    lowest = np.array([(hashes * seed).min() for seed in _SEEDS]).reshape(SIGNATURES, HASHES_PER_SIGNATURE)
    signature = np.arange(SIGNATURES, dtype=np.uint64)
    for column in lowest.T:
        signature = mix(signature * np.uint64(0x9E3779B97F4A7C15) + column)
    return _node(hashes), len(hashes), signature.view(np.int64).tolist()


def sketch_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, node, n_shingles, signatures) of each document; documents without words have no node."""
    sketch = batch_udf(lambda: lambda texts: [_sketch(t) for t in texts], _SKETCH)
    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.node", "s.n_shingles", "s.signatures")


def candidate_families(sketches: DataFrame) -> DataFrame:
    """(node, component): nodes that share signatures, directly or through others."""
    nodes = sketches.filter(F.col("node").isNotNull()).groupBy("node").agg(F.first("signatures").alias("signatures"))
    shared = nodes.select("node", F.explode("signatures").alias("signature"))
    lowest = shared.groupBy("signature").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    links = shared.join(lowest.filter(F.col("lowest") < F.col("highest")), "signature")
    return connected_components(links.select(F.col("node").alias("a"), F.col("lowest").alias("b")))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows (family, n_shingles, node, hashes), which arrive sorted, into leaves of one family each."""
    schema = pa.schema([("family", pa.binary()), ("leaf", pa.binary()), ("smallest", pa.int64()), ("largest", pa.int64()),
                        ("upper", pa.list_(pa.int32())), ("nodes", pa.list_(pa.binary())),
                        ("sizes", pa.list_(pa.int32())), ("hashes", pa.binary())])
    family, nodes, sets, total = None, [], [], 0

    def leaf() -> pa.RecordBatch:
        sizes = [len(s) for s in sets]
        upper = np.max([group_counts(s) for s in sets], axis=0)
        row = {"family": family, "leaf": nodes[0], "smallest": min(sizes), "largest": max(sizes), "upper": upper.tolist(),
               "nodes": nodes, "sizes": sizes, "hashes": np.concatenate(sets).tobytes()}
        return pa.RecordBatch.from_pylist([row], schema)

    for batch in batches:
        for own, node, packed in zip(*(batch[c].to_pylist() for c in ("family", "node", "hashes"))):
            hashes = np.frombuffer(packed, np.uint64)
            if sets and (own != family or len(sets) >= LEAF_SETS or total + len(hashes) > LEAF_HASHES):
                yield leaf()
                nodes, sets, total = [], [], 0
            family = own
            nodes.append(node)
            sets.append(hashes)
            total += len(hashes)
    if sets:
        yield leaf()


def group_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes of a set fall into each group: the set's point."""
    return np.bincount((hashes >> np.uint64(59)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _unpack(row: dict) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array(row["sizes"])
    hashes = np.frombuffer(row["hashes"], np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * GROUPS + (hashes >> np.uint64(59)).astype(np.int64),
                         minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    return row["nodes"], sizes, hashes, counts


def links_between(one: dict, other: dict | None = None) -> list[tuple[bytes, bytes]]:
    """Edges that join all linked sets of two leaves (or within one): a spanning forest of their links."""
    nodes, sizes, hashes, counts = _unpack(one)
    n_one = len(nodes)
    if other is not None:
        more = _unpack(other)
        nodes, sizes = nodes + more[0], np.concatenate([sizes, more[1]])
        hashes, counts = np.concatenate([hashes, more[2]]), np.concatenate([counts, more[3]])
    rows, columns = np.arange(n_one), np.arange(0 if other is None else n_one, len(nodes))
    bound = np.zeros((len(rows), len(columns)), np.int64)
    for group in range(GROUPS):
        bound += np.minimum(counts[rows, group][:, None], counts[columns, group][None, :])
    both = sizes[rows][:, None] + sizes[columns][None, :]
    open_pairs = similar(bound, both) & (rows[:, None] < columns[None, :])
    if not open_pairs.any():
        return []
    owner = np.repeat(np.arange(len(nodes)), sizes)
    _, term, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    kept = seen[term] > 1
    number = np.cumsum(seen > 1) - 1
    term, owner = number[term[kept]], owner[kept]
    overlap = np.zeros(bound.shape, np.float32)
    order = np.argsort(term, kind="stable")
    term, owner = term[order], owner[order]
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, 4096):
        a, b = np.searchsorted(term, (start, start + 4096))
        has = np.zeros((len(nodes), 4096), np.float32)
        has[owner[a:b], term[a:b] - start] = 1
        overlap += has[rows] @ has[columns].T
    linked = np.argwhere(open_pairs & similar(overlap.astype(np.int64), both))
    root = list(range(len(nodes)))

    def top(n: int) -> int:
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    edges = []
    for i, j in linked.tolist():
        a, b = top(i), top(int(columns[j]))
        if a != b:
            root[b] = a
            edges.append((nodes[i], nodes[int(columns[j])]))
    return edges


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            edges = links_between(*batch["parts"][row].as_py())
            yield pa.RecordBatch.from_pydict({"a": pa.array([e[0] for e in edges], pa.binary()),
                                              "b": pa.array([e[1] for e in edges], pa.binary())})


def similar_sets(docs: DataFrame, sketches: DataFrame, families: DataFrame) -> DataFrame:
    """Edges (a, b) between nodes that join exactly the sets linked within each family.

    The text of one document per node is read again. Leaves are cut from sorted runs
    and dealt out by pairs, so a family of any size is compared by many tasks.
    """
    wanted = (sketches.join(families, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                                  F.first("component").alias("family"))
              .checkpoint())
    packed = batch_udf(lambda: lambda texts: [
        (_node(s), len(s), s.tobytes()) for s in map(shingle_set, texts)], "struct<own:binary,n:int,hashes:binary>")
    chosen = docs.select("doc_id", "text").filter(KeyFilter(wanted.select("doc_id")).may_hold(F.col("doc_id")))
    sets = (chosen.join(wanted, "doc_id").select("family", "node", packed("text").alias("s"))
            .filter(F.col("s.own") == F.col("node")).select("family", "node", "s.n", "s.hashes")
            .dropDuplicates(["node"]))
    leaves = (sets.repartitionByRange("family", "n", "node").sortWithinPartitions("family", "n", "node")
              .mapInArrow(_leaves, _LEAF).checkpoint())
    boxes = leaves.select("family", "leaf", "smallest", "largest", "upper")
    one, other = boxes.alias("one"), boxes.alias("other")
    bound = F.aggregate(F.zip_with("one.upper", "other.upper", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = one.join(other, F.col("one.family") == F.col("other.family")).filter(
        (F.col("one.leaf") <= F.col("other.leaf"))
        & (100 * F.col("one.largest") >= 80 * F.col("other.smallest"))
        & (100 * F.col("other.largest") >= 80 * F.col("one.smallest"))
        & (180 * bound >= 80 * (F.col("one.smallest") + F.col("other.smallest")))
    ).select(F.col("one.leaf").alias("first"), F.col("other.leaf").alias("second"))
    held = deal_pairs(pairs, leaves.select("leaf", "nodes", "sizes", "hashes"), "leaf")
    return held.select("parts").mapInArrow(_compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs`, which has doc_id and text.

    component_id is the smallest doc_id that links of at least 0.8 reach. Null and
    wordless texts link with nothing. Rows may repeat an id or lack it; links go by text,
    and a group without any id has a null component_id.
    """
    docs = docs.select("doc_id", "text")
    sketches = sketch_texts(docs).checkpoint()
    families = candidate_families(sketches).checkpoint()
    named = smallest_reachable_id(sketches.select(F.col("doc_id").alias("id"), "node"), similar_sets(docs, sketches, families))
    found = sketches.select("doc_id", "node", "n_shingles").join(named, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id"))
                        .otherwise(F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without those whose group has a document with a smaller id.

    Rows that share an id count as one document, which stays if any of them would.
    Rows without an id always stay.
    """
    groups = near_duplicate_groups(docs)
    dropped = (groups.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
               .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("kept")).filter(~F.col("kept")))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every whole document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
