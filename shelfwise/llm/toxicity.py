"""Finds toxic passages and scores documents by them.

Each word gets the log-odds of standing in a toxic rather than a clean training
document, smoothed by a Dirichlet prior and lowered by its uncertainty; word beginnings
stand in for words that training has not seen. Every word also costs a little, so that
ordinary text scores below zero. A linear scan finds all maximal-scoring segments of a
document. Scores of the best segments of clean documents follow an extreme-value law,
whose fit tells how many segments of a given score chance would put into a document of
that length; the significant segments' surprise adds up to the document's evidence, and
a logistic model turns evidence into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table, with_results
from shelfwise.llm.training import fit_logistic, held_out, labelled_texts, sigmoid

BEGINNINGS = (4, 5, 6, 7)
MIN_EVIDENCE = 20.0
PRIOR_SHARE = 0.01
WORD_COST = 0.4
PREDICT_FROM = 0.7

_WORD = re.compile(r"\w+")
_RESULT = "struct<score:double,passages:array<struct<start:bigint,end:bigint,score:double,surprise:double>>>"


def word_forms(word: str) -> list[str]:
    """The word and its beginnings; a beginning ends in '*'."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class PassageModel:
    """Word scores, the extreme-value law (decay, rate) and the logistic weights."""

    scores: dict[str, float]
    decay: float = 1.0
    rate: float = 1e-6
    weights: tuple[float, float] = (0.0, 0.0)

    def scorer(self):
        """Returns segments(text) -> (number of words, [(start, end, score)]), characters of the text."""
        heads = frozenset(form[:min(BEGINNINGS)].rstrip("*") for form in self.scores)
        head, scores = min(BEGINNINGS), self.scores

        def segments(text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
            lowered = text.lower() if text else ""
            words = _WORD.findall(lowered)
            hits = [(place, best) for place, word in enumerate(words) if word[:head] in heads
                    and (best := max((scores.get(f, 0.0) for f in word_forms(word)), default=0.0)) > WORD_COST]
            found = maximal_segments(hits)
            if not found:
                return len(words), []
            # Lowering can change the length of a text; then characters are counted in the original by word.
            spans = [m.span() for m in _WORD.finditer(text if len(lowered) != len(text) else lowered)]
            top = len(spans) - 1
            return len(words), [(spans[min(a, top)][0], spans[min(b, top)][1], s) for a, b, s in found]

        return segments

    def surprise(self, n_words: int, score: float) -> float:
        """Minus the log of how many such segments chance would put into a text of this length."""
        return max(0.0, self.decay * score - float(np.log(self.rate * max(n_words, 1))))

    def probability(self, evidence: float) -> float:
        return float(sigmoid(np.array(self.weights[0] * np.log1p(evidence) + self.weights[1])))


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), by first word.

    `hits` lists the words with positive scores by place; every word costs WORD_COST.
    Each candidate keeps the running total before and after it. A new one is joined to
    the nearest earlier candidate that starts from a lower total, if it also ends higher.
    """
    found: list[tuple[int, int, float, float]] = []
    gained = 0.0
    for place, score in hits:
        before = gained - WORD_COST * place
        gained += score
        first, after = place, gained - WORD_COST * (place + 1)
        at = len(found) - 1
        while at >= 0:
            if found[at][2] >= before:
                at -= 1
            elif found[at][3] >= after:
                break
            else:
                first, before = found[at][0], found[at][2]
                del found[at:]
                at = len(found) - 1
        found.append((first, place, before, after))
    return [(first, last, after - before) for first, last, before, after in found]


def word_scores(sample: DataFrame) -> dict[str, float]:
    """Scores of the word forms that mark toxic documents, from a sample (text, label).

    A form is kept if the likelihood ratio of its document counts is at least
    MIN_EVIDENCE. The sample is bounded, and so are the forms that pass.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[int(label > 0)].update({f for w in set(_WORD.findall(text.lower())) for f in word_forms(w)})
            forms = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_pydict({"form": pa.array(forms, pa.string()),
                                              "clean": pa.array([seen[0][f] for f in forms], pa.int64()),
                                              "toxic": pa.array([seen[1][f] for f in forms], pa.int64())})

    docs = {bool(r["toxic"]): r["n"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    clean_docs, toxic_docs = docs.get(False, 0), docs.get(True, 0)
    if not clean_docs or not toxic_docs:
        return {}
    clean, toxic, both = F.col("clean"), F.col("toxic"), F.col("clean") + F.col("toxic")
    share = both / F.lit(clean_docs + toxic_docs)

    def part(seen: Column, docs: int) -> Column:
        return (F.when(seen > 0, seen * F.log(seen / (share * docs))).otherwise(0.0)
                + F.when(seen < docs, (docs - seen) * F.log((docs - seen) / ((1 - share) * docs))).otherwise(0.0))

    def odds(seen: Column, docs: int) -> Column:
        prior = PRIOR_SHARE * docs
        rate = (seen + prior * share) / F.lit(docs + prior)
        return F.log(rate / (1 - rate))

    evidence = 2 * (part(clean, clean_docs) + part(toxic, toxic_docs))
    kept = (sample.mapInArrow(count, "form string, clean bigint, toxic bigint")
            .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .filter((share < 1) & (toxic / toxic_docs > clean / clean_docs)).withColumn("evidence", evidence)
            .filter(F.col("evidence") >= MIN_EVIDENCE)
            .select("form", ((odds(toxic, toxic_docs) - odds(clean, clean_docs))
                             * (1 - 2 / F.sqrt("evidence"))).alias("score")))
    return {r["form"]: r["score"] for r in kept.collect() if r["score"] > WORD_COST}


def fit_extremes(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Decay and rate of the law P(best <= s) = exp(-rate * words * exp(-decay * s)).

    Likelihood fit over a grid of decays; texts without a positive segment count as
    best <= 0. Without any positive segment the law is a steep default.
    """
    positive = best > 0
    size = np.maximum(n_words, 1).astype(float)
    if not positive.any():
        return 1.0, 0.5 / max(size.sum(), 1.0)
    decays = np.geomspace(0.05, 5, 100)
    rates = np.array([positive.sum() / (size * np.exp(-d * best)).sum() for d in decays])
    fit = positive.sum() * np.log(rates * decays) - decays * best[positive].sum()
    at = int(np.argmax(fit))
    return float(decays[at]), float(rates[at])


def train_passage_model(sample: DataFrame) -> PassageModel:
    """A model from a bounded sample (text, label); label > 0 means toxic."""
    spark = sample.sparkSession
    sample = sample.persist()
    model = PassageModel(word_scores(sample))
    shared = spark.sparkContext.broadcast(model)

    def prepare():
        segments = shared.value.scorer()

        def best(texts):
            found = [segments(t) for t in texts]
            return [(n, max((s for *_, s in parts), default=0.0)) for n, parts in found]

        return best

    stats = sample.select("label", batch_udf(prepare, "struct<n:bigint,best:double>")("text").alias("r"))
    rows = np.array([(r[0], r[1], r[2]) for r in stats.select("label", "r.n", "r.best").collect()], float).reshape(-1, 3)
    clean = rows[:, 0] <= 0
    decay, rate = fit_extremes(rows[clean, 2], rows[clean, 1])
    model = PassageModel(model.scores, decay, rate)
    scored = sample.select("label", score_passages(F.col("text"), model, spark).alias("r"))
    evidence = F.aggregate("r.passages", F.lit(0.0), lambda total, p: total + p["surprise"])
    pairs = np.array([tuple(r) for r in scored.select("label", evidence).collect()], float).reshape(-1, 2)
    weights = fit_logistic(np.log1p(pairs[:, 1:]), (pairs[:, 0] > 0).astype(float))
    sample.unpersist()
    return PassageModel(model.scores, decay, rate, (max(0.0, float(weights[0])), float(weights[1])))


def score_passages(text: Column, model: PassageModel, spark: SparkSession) -> Column:
    """A struct column: score (0 to 1) and the significant passages, with their characters in the text.

    Null and empty texts have no passages and get the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    def prepare():
        known = shared.value
        segments = known.scorer()

        def score(texts):
            results = []
            for text in texts:
                n_words, parts = segments(text)
                passages = [(a, b, s, x) for a, b, s in parts if (x := known.surprise(n_words, s)) > 0]
                results.append((known.probability(sum(p[3] for p in passages)), passages))
            return results

        return score

    return batch_udf(prepare, _RESULT)(text)


def score_toxicity(docs: DataFrame, model: PassageModel, text_column: str = "text") -> DataFrame:
    """`docs` with score and passages; columns of these names are replaced."""
    return with_results(docs, score_passages(F.col(text_column), model, docs.sparkSession), ["score", "passages"])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every whole document, by a model of the labelled documents outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    test = held_out(3, 1)
    model = train_passage_model(labelled_texts(docs, read_table(spark, folder, "labels"), "toxic", ~test))
    return score_toxicity(docs, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
        "passages")
