"""Rates document quality by the votes of similar labelled documents.

A text becomes a vector of term shares: pairs of neighbouring character kinds, hashed
letter triples, and how much of the text repeats itself. Terms are weighted by their
rarity and reduced to a few latent dimensions, which a singular value decomposition
finds in the labelled documents, with sums over them that Spark's tasks work out. The labelled vectors are broadcast; every document is
compared with all of them by exact cosine, block by block, and its nearest neighbours
vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import run_folder
from shelfwise.llm.columns import SLICE_ROWS, array_udf, batch_udf, read_table, with_results
from shelfwise.llm.exchange import store
from shelfwise.llm.training import held_out, labelled_texts

MAX_LABELLED = 6_000
LATENT_DIMENSIONS = 48
NEIGHBOURS = 25
PREDICT_FROM = 0.5
HASHED_TRIPLES = 1_024
REPEAT_STEPS = 10
SUMMING_TASKS = 8


def _character_kinds() -> np.ndarray:
    """The kind of each byte: small, capital, digit, beyond ASCII; other ASCII characters are kinds of their own."""
    kinds = np.full(256, 3, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58] = 0, 1, 2
    rest = [b for b in range(128) if not chr(b).isalnum()]
    kinds[rest] = 4 + np.arange(len(rest))
    return kinds


_KINDS = _character_kinds()
_N_KINDS = int(_KINDS.max()) + 1
N_TERMS = _N_KINDS ** 2 + HASHED_TRIPLES + 2 * (REPEAT_STEPS + 1)


def term_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares of all terms in the whole text; zeros for null and empty texts.

    The last terms tell, in steps, which share of neighbouring words are equal and
    which share of word pairs occurred before.
    """
    shares = np.zeros(N_TERMS, np.float32)
    if not text:
        return shares
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = _KINDS[data]
    pairs = np.bincount(kinds[:-1] * _N_KINDS + kinds[1:], minlength=_N_KINDS ** 2)
    wide = data.astype(np.int64)
    triples = np.bincount((wide[:-2] * 31_337 + wide[1:-1] * 641 + wide[2:] * 7) % HASHED_TRIPLES if len(wide) > 2
                          else np.zeros(0, np.int64), minlength=HASHED_TRIPLES)
    shares[:_N_KINDS ** 2] = pairs / max(len(data), 1)
    shares[_N_KINDS ** 2:_N_KINDS ** 2 + HASHED_TRIPLES] = triples / max(len(data), 1)
    words = text.split()
    n_pairs = len(words) - 1
    if n_pairs > 0:
        twice = sum(map(eq, words, words[1:])) / n_pairs
        again = 1 - len(set(zip(words, words[1:]))) / n_pairs
        shares[-1 - round(twice * REPEAT_STEPS)] = 1
        shares[-2 - REPEAT_STEPS - round(again * REPEAT_STEPS)] = 1
    return np.sqrt(shares)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled documents as unit vectors in the latent space.

    share is the share of label 1 among them, the answer for texts that resemble none.
    """

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def embed(self, terms: np.ndarray) -> np.ndarray:
        return _unit(_unit(terms * self.rarity) @ self.basis)

    def vote(self, texts: list[str | None]) -> list[float]:
        """The similarity-weighted share of label 1 among the nearest neighbours of each text."""
        if not len(self.vectors):
            return [self.share] * len(texts)
        near = self.embed(np.stack([term_shares(t) for t in texts])) @ self.vectors.T
        n = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(-near, n - 1, axis=1)[:, :n]
        weights = np.maximum(np.take_along_axis(near, nearest, axis=1), 0).astype(float)
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        return np.clip(np.where(total > 0, votes / np.where(total > 0, total, 1), self.share), 0, 1).tolist()


def _unpacked(packed: pa.Array) -> np.ndarray:
    """Term shares, one row per text, from their stored form."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.float16).reshape(len(packed), N_TERMS).astype(np.float32)


def _summed(terms: DataFrame, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of compute(rows) over blocks of the stored terms; only the tasks' sums reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = compute(_unpacked(batch.column(0).slice(start, SLICE_ROWS))).astype(np.float32)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.shape[-1]])], ["part", "width"])

    parts = terms.select("terms").coalesce(SUMMING_TASKS).mapInArrow(run, "part binary, width bigint").collect()
    return sum(np.frombuffer(p["part"], np.float32).reshape(-1, p["width"]).astype(float) for p in parts)


def latent_basis(terms: DataFrame, rarity: np.ndarray, columns: int, dimensions: int = LATENT_DIMENSIONS, passes: int = 4) -> np.ndarray:
    """The leading right singular vectors of the weighted terms, by repeated projection of `columns` fixed random vectors."""
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((N_TERMS, columns)).astype(np.float32))[0]

    def projected(rows: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = _unit(rows * rarity)
        return rows, rows @ basis

    def pulled(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        rows, near = projected(rows, basis)
        return rows.T @ near

    def products(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        near = projected(rows, basis)[1]
        return near.T @ near

    for _ in range(passes):
        basis = np.linalg.qr(_summed(terms, partial(pulled, basis=basis)).astype(np.float32))[0]
    turned = np.linalg.eigh(_summed(terms, partial(products, basis=basis)))[1][:, ::-1]
    return (basis @ turned)[:, :dimensions].astype(np.float32)


def train_neighbour_model(sample: DataFrame) -> NeighbourModel:
    """A model from a bounded sample (text, label); label > 0 counts as 1. An empty sample rates everything 0.5.

    The terms of the sample are a table in the session's shared folder; the driver gets sums
    over them and the latent vectors.
    """
    packed = batch_udf(lambda: lambda texts: [term_shares(t).astype(np.float16).tobytes() for t in texts], "binary")
    terms = store(sample.select((F.col("label") > 0).cast("int").alias("label"), packed("text").alias("terms")),
                  f"{run_folder(sample.sparkSession, 'quality')}/terms")
    size = terms.count()
    if not size:
        return NeighbourModel(np.ones(N_TERMS, np.float32), np.zeros((N_TERMS, 1), np.float32),
                              np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    used = _summed(terms, lambda rows: np.count_nonzero(rows, axis=0)[None, :])[0]
    rarity = np.log1p(size / (1 + used)).astype(np.float32)
    basis = latent_basis(terms, rarity, min(LATENT_DIMENSIONS + 12, size))

    def embedded(packed: pa.Array) -> pa.Array:
        return pa.array([v.tobytes() for v in _unit(_unit(_unpacked(packed) * rarity) @ basis)])

    rows = terms.select("label", array_udf(lambda: embedded, "binary")("terms").alias("vector")).collect()
    labels = np.array([r["label"] for r in rows], float)
    vectors = np.frombuffer(b"".join(r["vector"] for r in rows), np.float32).reshape(len(rows), -1)
    return NeighbourModel(rarity, basis, vectors, labels, float(labels.mean()))


def quality_score(text: Column, model: NeighbourModel, spark: SparkSession) -> Column:
    """A double column, 0 to 1, higher for better texts; null and empty texts get the labelled share."""
    shared = spark.sparkContext.broadcast(model)
    return batch_udf(lambda: shared.value.vote, "double")(text)


def score_quality(docs: DataFrame, model: NeighbourModel, text_column: str = "text") -> DataFrame:
    """`docs` with the column score; a column of that name is replaced."""
    score = quality_score(F.col(text_column), model, docs.sparkSession)
    return with_results(docs, F.struct(score.alias("score")), ["score"])


def train_on_labels(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """The model of the labelled documents outside the held-out third."""
    return train_neighbour_model(labelled_texts(docs, labels, "quality", ~held_out(3, 1), MAX_LABELLED))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every whole document, by its neighbours among the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_on_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
