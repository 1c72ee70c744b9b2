"""Links embeddings whose cosine is at least 0.95.

Every vector joins the cells of its nearest pivots, which are themselves vectors of the
table, so that close vectors meet in some cell. Vectors of another length have cells of
their own. A random rotation turns each vector
into one bit per dimension plus a correction factor. From these the inner product with
another vector is estimated without bias and with a known error, and only pairs whose
confidence bound reaches the threshold are computed exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table
from shelfwise.llm.components import smallest_reachable_id
from shelfwise.llm.exchange import deal_pairs

MIN_COSINE = 0.95
VECTORS_PER_CELL = 150
MAX_PIVOTS = 16_384
CELLS_PER_VECTOR = 6
BLOCK_VECTORS = 2_048
ERROR_WIDTHS = 5.0
_PAIRS_AT_ONCE = 50_000

_BLOCK = "cell int, block binary, nodes array<binary>, weights array<bigint>, cells binary, vectors binary, codes binary, factors binary"


@lru_cache(maxsize=16)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))[0]


def binary_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors as packed bits, and the product of each vector with its code."""
    turned = _unit(vectors.astype(float)) @ turn
    return np.packbits(turned > 0, axis=1), (np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def may_link(vectors: np.ndarray, turn: np.ndarray, codes: np.ndarray, factors: np.ndarray,
             min_cosine: float = MIN_COSINE) -> np.ndarray:
    """For each vector (row) and coded vector (column), whether their cosine may reach `min_cosine`.

    The estimate divides the product with the code by the correction factor. Its error
    for linked pairs shrinks with the angle between them and the number of dimensions.
    """
    dimensions = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    estimate = (_unit(vectors.astype(float)) @ turn).astype(np.float32) @ signs.T / np.sqrt(dimensions) / factors
    spread = np.sqrt((1 - min_cosine ** 2) * np.maximum(1 - factors.astype(float) ** 2, 0) / max(dimensions - 1, 1)) / factors
    return estimate >= min_cosine - ERROR_WIDTHS * spread - 1e-5


def usable_vectors(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, node, vector): node is null for vectors that link with nothing.

    Those are null, empty or zero vectors and vectors with null or non-finite components.
    """
    def check(values: list) -> list:
        checked = []
        for value in values:
            row = None if value is None or None in value else np.array(value, np.float64)
            fine = row is not None and len(row) and np.isfinite(row).all() and 0 < np.linalg.norm(row) < np.inf
            checked.append((blake2b(row.tobytes(), digest_size=16).digest(), row.tobytes()) if fine else (None, None))
        return checked

    checked = batch_udf(lambda: check, "struct<node:binary,vector:binary>")
    return embeddings.select(F.col(id_column).alias("id"), checked(vector_column).alias("v")).select("id", "v.node", "v.vector")


def choose_pivots(nodes: DataFrame, total: int, dimensions: int) -> np.ndarray:
    """Pivots for about VECTORS_PER_CELL vectors each, chosen by hash; of close ones the first stays."""
    wanted = int(np.clip(total // VECTORS_PER_CELL, 1, MAX_PIVOTS))
    if wanted == 1:
        return np.zeros((1, dimensions), np.float32)  # any pivot gives the one cell
    rows = nodes.orderBy(F.xxhash64("node"), "node").select("vector").limit(wanted).collect()
    pivots = _unit(np.frombuffer(b"".join(r[0] for r in rows), np.float64).reshape(-1, dimensions))
    kept: list[int] = []
    for n in range(len(pivots)):
        if not kept or (pivots[kept] @ pivots[n]).max() < 0.8:
            kept.append(n)
    return pivots[kept].astype(np.float32)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows (cell, node, weight, cells, vector), which arrive sorted, into blocks of one cell each."""
    cell, rows = None, []

    def block() -> pa.RecordBatch:
        vectors = np.frombuffer(b"".join(r[3] for r in rows), np.float64).reshape(len(rows), -1)
        codes, factors = binary_codes(vectors, rotation(vectors.shape[1]))
        return pa.RecordBatch.from_pydict({
            "cell": pa.array([cell], pa.int32()), "block": pa.array([cell.to_bytes(4, "big") + rows[0][0]], pa.binary()),
            "nodes": pa.array([[r[0] for r in rows]], pa.list_(pa.binary())),
            "weights": pa.array([[r[1] for r in rows]], pa.list_(pa.int64())),
            "cells": pa.array([np.array([r[2] for r in rows], np.int32).tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "codes": pa.array([codes.tobytes()], pa.binary()), "factors": pa.array([factors.tobytes()], pa.binary())})

    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("cell", "node", "weight", "cells", "vector")]
        for own, *row in zip(*columns):
            if rows and (own != cell or len(rows) >= BLOCK_VECTORS):
                yield block()
                rows = []
            cell = own
            rows.append(row)
    if rows:
        yield block()


def _linked_pairs(one: dict, other: dict) -> np.ndarray:
    """Places (i, j) of the linked vectors of two blocks that no smaller common cell compares."""
    a, b = (np.frombuffer(x["vectors"], np.float64).reshape(len(x["nodes"]), -1) for x in (one, other))
    cells_a, cells_b = (np.frombuffer(x["cells"], np.int32).reshape(len(v), -1) for x, v in ((one, a), (other, b)))
    codes = np.frombuffer(other["codes"], np.uint8).reshape(len(b), -1)
    close = may_link(a, rotation(a.shape[1]), codes, np.frombuffer(other["factors"], np.float32))
    if one["block"] == other["block"]:
        close = np.triu(close | close.T, 1)
    pairs, norms_a, norms_b = np.argwhere(close), np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    kept = []
    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        i, j = pairs[start:start + _PAIRS_AT_ONCE].T
        linked = np.einsum("nd,nd->n", a[i], b[j]) / (norms_a[i] * norms_b[j]) >= MIN_COSINE
        i, j = i[linked], j[linked]
        shared = cells_a[i][:, :, None] == cells_b[j][:, None, :]
        first = np.where(shared.any(axis=2), cells_a[i], np.iinfo(np.int32).max).min(axis=1)
        kept.append(np.column_stack([i, j])[first == one["cell"]])
    return np.concatenate(kept) if kept else np.zeros((0, 2), np.int64)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks: the links it adds to each vector, and edges that join the linked ones."""
    for batch in batches:
        for row in range(len(batch)):
            parts = batch["parts"][row].as_py()
            one, other, same = parts[0], parts[-1], len(parts) == 1
            pairs = _linked_pairs(one, other)
            nodes = one["nodes"] if same else one["nodes"] + other["nodes"]
            weights = np.array(one["weights"] if same else one["weights"] + other["weights"], np.int64)
            i, j = pairs[:, 0], pairs[:, 1] + (0 if same else len(one["nodes"]))
            links = np.zeros(len(nodes), np.int64)
            np.add.at(links, i, weights[j])
            np.add.at(links, j, weights[i])
            joined = _smallest_linked(len(nodes), i, j)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([nodes[n] for n in found], pa.binary()), "links": pa.array(links[found], pa.int64()),
                "near": pa.array([nodes[joined[n]] for n in found], pa.binary())})


def _smallest_linked(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches by the links (i, j)."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, lowest[j])
        np.minimum.at(lowest, j, lowest[i])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def link_embeddings(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) of every vector.

    n_links counts the other vectors of cosine 0.95 or more, component_id is the smallest
    id that links reach. Equal vectors are compared once and counted each. Vectors that
    are null, zero or hold null or non-finite components link with nothing, and others only
    with vectors of their own length. Two vectors at exactly 0.95 meet in a common cell with a
    probability above 0.99, closer ones more surely.
    """
    rows = usable_vectors(embeddings, id_column, vector_column).checkpoint()
    nodes = (rows.filter(F.col("node").isNotNull()).groupBy("node")
             .agg(F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")))
    lengths = nodes.groupBy(F.length("vector").alias("bytes")).count().orderBy("bytes").collect()
    if not lengths:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    cells, first = {}, 0
    for size, total in lengths:
        cells[size] = first, choose_pivots(nodes.filter(F.length("vector") == size), total, size // 8)
        first += len(cells[size][1])
    shared = embeddings.sparkSession.sparkContext.broadcast(cells)

    def nearest(vectors: list[bytes]) -> list[list[int]]:
        sizes, found = np.array([len(v) for v in vectors]), [[]] * len(vectors)
        for size in np.unique(sizes).tolist():
            places, (start, pivots) = np.flatnonzero(sizes == size), shared.value[size]
            near = _unit(np.frombuffer(b"".join(vectors[n] for n in places), np.float64).reshape(len(places), -1)).astype(np.float32) @ pivots.T
            for n, own in zip(places, (start + np.argsort(-near, axis=1, kind="stable")[:, :CELLS_PER_VECTOR]).tolist()):
                found[n] = own
        return found

    placed = nodes.withColumn("cells", batch_udf(lambda: nearest, "array<int>")("vector"))
    members = placed.select(F.explode("cells").alias("cell"), "node", "weight", "cells", "vector")
    blocks = (members.repartitionByRange("cell", "node").sortWithinPartitions("cell", "node")
              .mapInArrow(_pack_blocks, _BLOCK).checkpoint())
    one, other = blocks.select("cell", F.col("block").alias("first")), blocks.select("cell", F.col("block").alias("second"))
    pairs = one.join(other, "cell").filter(F.col("first") <= F.col("second")).select("first", "second")
    found = (deal_pairs(pairs, blocks, "block").select("parts")
             .mapInArrow(_compare_blocks, "node binary, links bigint, near binary").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = smallest_reachable_id(rows, found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    weights = nodes.select("node", "weight").join(links, "node", "left")
    counted = named.join(weights, "node", "left").withColumn(
        "n_links", F.coalesce(F.col("weight") - 1, F.lit(0)) + F.coalesce("links", F.lit(0)))
    return rows.select("id", "node").join(counted.select("node", "n_links", "component_id"), "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the one with the smallest id of each group is kept."""
    linked = link_embeddings(read_table(spark, folder, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
