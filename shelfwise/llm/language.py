"""Identifies the language of texts in two steps: language family, then language.

A text becomes the shares of its hashed letter sequences. Linear support vector
machines, one for each pair, first vote on the family and then on the languages
within the winning family, where the differences are finer.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table, with_results
from shelfwise.llm.training import held_out, sigmoid

# ISO 639-1 codes by language family. A language that is not listed is a family of its own,
# or, among many such languages, in a group of similar ones.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca co es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Indo-Aryan": "as bn gu hi mr ne or pa sd si ur",
    "Iranian": "fa ku ps tg",
    "Celtic": "br cy ga gd",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az ba kk ky tk tr tt ug uz",
    "Semitic": "am ar he mt ti",
    "Dravidian": "kn ml ta te",
    "Austronesian": "ceb id jv mg mi ms su tl",
}
UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2_000
MIN_DOCS_PER_LANGUAGE = 20
TRAINING_TEXTS = 20_000
SINGLE_FAMILIES, GROUP_LANGUAGES = 40, 16
HASHED_SEQUENCES = 4_096

_SEPARATORS = re.compile(r"[^\w]+|[\d_]+")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def group_languages(terms: np.ndarray, languages: np.ndarray) -> dict[str, str]:
    """The family of each language.

    More than SINGLE_FAMILIES languages outside the known families are put into groups of
    GROUP_LANGUAGES with similar texts, so that the pairs to tell apart don't grow with
    the square of their number.
    """
    families = {language: family_of(language) for language in sorted(set(languages.tolist()))}
    left = [language for language, family in families.items() if family == language]
    if len(left) <= SINGLE_FAMILIES:
        return families
    centres = np.stack([terms[languages == language].mean(axis=0) for language in left])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    open_places = np.arange(len(left))
    while len(open_places):
        order = np.argsort(-(centres[open_places] @ centres[open_places[0]]), kind="stable")
        for place in open_places[order[:GROUP_LANGUAGES]]:
            families[left[place]] = f"like {left[open_places[0]]}"
        open_places = np.sort(open_places[order[GROUP_LANGUAGES:]])
    return families


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def sequence_shares(text: str | None) -> np.ndarray:
    """Unit vector of the letter sequences of two, three and four bytes in the whole text."""
    data = np.frombuffer(f" {_SEPARATORS.sub(' ', text.lower())} ".encode("utf-8", "replace") if text else b"", np.uint8)
    counts = np.zeros(HASHED_SEQUENCES)
    key = data.astype(np.uint64)
    for size in (2, 3, 4):
        if len(data) < size:
            break
        key = key[:-1] * np.uint64(257) + data[size - 1:]
        mixed = (key + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        counts += np.bincount((mixed % np.uint64(HASHED_SEQUENCES)).astype(np.int64), minlength=HASHED_SEQUENCES)
    shares = np.sqrt(counts)
    return (shares / max(np.linalg.norm(shares), 1e-9)).astype(np.float32)


def train_machine(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and intercept of a linear machine that is positive for the rows marked `first`.

    Squared hinge loss, both sides weighted alike, by accelerated gradient steps.
    """
    x = np.column_stack([rows, np.ones(len(rows), np.float32)])
    sign = np.where(first, 1.0, -1.0)
    share = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1))
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        miss = np.maximum(0, 1 - sign * (x @ ahead.astype(np.float32)))
        gradient = penalty * ahead - 2 * ((share * sign * miss).astype(np.float32) @ x)
        following = ahead - gradient / 4.5
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass(frozen=True)
class Vote:
    """Pairwise machines between the classes `names`; column n decides between the pair n."""

    names: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner for each row (most votes, then margin) and how clearly it won, 0 to 1."""
        if not self.pairs:
            return np.zeros(len(rows), np.int64), np.ones(len(rows))
        margins = rows @ self.weights[:-1] + self.weights[-1]
        won = sigmoid(4.0 * margins)
        votes, support = np.zeros((len(rows), len(self.names))), np.zeros((len(rows), len(self.names)))
        for n, (a, b) in enumerate(self.pairs):
            votes[:, a] += margins[:, n] >= 0
            votes[:, b] += margins[:, n] < 0
            support[:, a] += won[:, n]
            support[:, b] += 1 - won[:, n]
        winner = np.argmax(votes + support / (len(self.pairs) + 1), axis=1)
        return winner, support[np.arange(len(rows)), winner] / (len(self.names) - 1)


def train_vote(rows: np.ndarray, classes: Sequence[str]) -> Vote:
    names, marks = tuple(sorted(set(classes))), np.array(classes)
    pairs = tuple(combinations(range(len(names)), 2))
    machines = []
    for a, b in pairs:
        either = (marks == names[a]) | (marks == names[b])
        machines.append(train_machine(rows[either], marks[either] == names[a]))
    return Vote(names, pairs, np.array(machines, np.float32).T if machines else np.zeros((0, 0), np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """A vote between families and, for each family, one between its languages."""

    families: Vote
    languages: dict[str, Vote]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        results = [(UNKNOWN, 0.0)] * len(texts)
        lettered = [n for n, text in enumerate(texts) if has_letter(text)]
        if not lettered or not self.families.names:
            return results
        rows = np.stack([sequence_shares(texts[n]) for n in lettered])
        family, sure = self.families.decide(rows)
        for number, name in enumerate(self.families.names):
            here = np.flatnonzero(family == number)
            if len(here):
                vote = self.languages[name]
                language, clear = vote.decide(rows[here])
                for at, winner, score in zip(here, language, sure[here] * clear):
                    results[lettered[at]] = (vote.names[winner], float(np.clip(score, 0, 1)))
        return results


def training_texts(docs: DataFrame, usable: Column, per_language: int = DOCS_PER_LANGUAGE,
                   max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Distinct texts (text, lang) of every language, about `per_language` each.

    With many languages there are fewer of each, so that all together are about `max_texts`,
    but not fewer than MIN_DOCS_PER_LANGUAGE. Texts are chosen by their hash, so copies are
    chosen together and then counted once; the text with the lowest hash is always among them.
    """
    steps = 1_000_000
    place = F.pmod(F.xxhash64("text"), F.lit(steps))
    known = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.min(place).alias("lowest")).collect()
    if not counts:
        return known.select("text", "lang").limit(0)
    wanted = min(per_language, max(MIN_DOCS_PER_LANGUAGE, max_texts // len(counts)))
    taken = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], max(r["lowest"] + 1, min(steps, -(-steps * wanted // r["texts"]))))])
    return known.filter(place < taken[F.col("lang")]).groupBy("text").agg(F.min("lang").alias("lang"))


def train_language_model(sample: DataFrame) -> LanguageModel:
    """A model from a bounded sample (text, lang). An empty sample gives a model that knows no language."""
    packed = batch_udf(lambda: lambda texts: [sequence_shares(t).astype(np.float16).tobytes() if has_letter(t) else None
                                              for t in texts], "binary")
    rows = [r for r in sample.select("lang", packed("text").alias("terms")).collect() if r[1] is not None]
    if not rows:
        return LanguageModel(train_vote(np.zeros((0, HASHED_SEQUENCES), np.float32), []), {})
    terms = np.frombuffer(b"".join(r[1] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    languages = np.array([r[0] for r in rows])
    family = group_languages(terms, languages)
    families = np.array([family[language] for language in languages])
    return LanguageModel(train_vote(terms, families.tolist()),
                         {name: train_vote(terms[families == name], languages[families == name].tolist())
                          for name in sorted(set(families.tolist()))})


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` with lang_pred and score (0 to 1); columns of these names are replaced.

    Null texts and texts without any letter get `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = batch_udf(lambda: shared.value.predict, "struct<lang_pred:string,score:double>")
    return with_results(docs, predict(F.col(text_column)), ["lang_pred", "score"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every whole document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    test = held_out(5, 0)
    model = train_language_model(training_texts(docs, ~test))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")
