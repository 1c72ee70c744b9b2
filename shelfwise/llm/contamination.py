"""Finds passages of benchmark questions and answers in documents.

Texts are reduced to words: A-Z become lower case, every ASCII character that is
neither letter nor digit separates words, and characters beyond ASCII belong to
words. A window is ten consecutive words of a benchmark item (a shorter item is one
window). The windows of all items go into one Aho-Corasick automaton, which reads
each document once; its matches are mapped back to words and characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table, with_results

WINDOW_WORDS = 10
MAX_AUTOMATON_CHARS = 20_000_000

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_QUESTION = r"(?s)^(.*[?\uFF1F\u061F])(.*)$"
_ANSWER_LABELS = ("", "a", "answer")

_RESULT = ("struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>,"
           "items:array<string>>")


def words_of(text: str | None) -> list[str]:
    """The normalised words of a text."""
    return _joined(text).split(" ")[1:-1] if text else []


def _joined(text: str) -> str:
    """The words of a text, each between single spaces; one space if it has none."""
    return b" ".join([b"", *text.encode("utf-8", "replace").translate(_TO_WORDS).split(), b""]).decode("utf-8")


@dataclass(frozen=True)
class BenchmarkPart:
    """Benchmark items whose windows fit one automaton of bounded size."""

    items: tuple[tuple[str | None, str], ...]

    def automaton(self, window_words: int) -> ahocorasick.Automaton:
        """Maps each window to (its number of words, the ids of the items that hold it)."""
        windows: dict[str, tuple[int, set]] = {}
        for item_id, text in self.items:
            words = words_of(text)
            size = min(window_words, len(words))
            for first in range(len(words) - size + 1 if words else 0):
                key = f" {' '.join(words[first:first + size])} "
                windows.setdefault(key, (size, set()))[1].add(item_id)
        found = ahocorasick.Automaton()
        for key, value in windows.items():
            found.add_word(key, value)
        if windows:
            found.make_automaton()
        return found


def benchmark_parts(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text",
                    window_words: int = WINDOW_WORDS, max_chars: int = MAX_AUTOMATON_CHARS) -> list[BenchmarkPart]:
    """The items, in parts whose windows hold about `max_chars` characters at most.

    A single item longer than that gets a part of its own.
    """
    parts, held, size = [], [], 0
    rows = benchmark.select(F.col(item_column).cast("string"), F.col(text_column)).filter(F.col(text_column).isNotNull())
    for item_id, text in rows.toLocalIterator():
        if held and size + len(text) * window_words > max_chars:
            parts.append(BenchmarkPart(tuple(held)))
            held, size = [], 0
        held.append((item_id, text))
        size += len(text) * window_words
    return [*parts, BenchmarkPart(tuple(held))]


def _word_spans(text: str) -> np.ndarray:
    """Start and end (exclusive) of each word in code points of the original text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = (codes >= 128) | (np.frombuffer(_TO_WORDS, np.uint8)[np.minimum(codes, 127)] != 32)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2)


def _scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple:
    if not text:
        return 0, [], []
    joined = _joined(text)
    n_words = joined.count(" ") - 1 if len(joined) > 1 else 0
    if not n_words or not len(automaton):
        return n_words, [], []
    matches = list(automaton.iter(joined))
    if not matches:
        return n_words, [], []
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    spaces = np.flatnonzero(codes == 32)
    last = np.searchsorted(spaces, np.array([end for end, _ in matches])) - 1
    first = last - np.array([size for _, (size, _) in matches]) + 1
    hit = np.zeros(n_words + 1, np.int32)
    np.add.at(hit, first, 1)
    np.add.at(hit, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit[:-1]) > 0, [0]]).astype(np.int8))).reshape(-1, 2)
    spans = _word_spans(text)
    runs = [(int(a), int(b) - 1, int(spans[a][0]), int(spans[b - 1][1])) for a, b in edges]
    items = set().union(*(ids for _, (_, ids) in matches)) - {None}
    return n_words, runs, sorted(items)


def _scan_column(part: BenchmarkPart, window_words: int, text: Column) -> Column:
    def prepare():
        automaton = part.automaton(window_words)
        return lambda texts: [_scan(automaton, t) for t in texts]

    return batch_udf(prepare, _RESULT)(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            window_words: int = WINDOW_WORDS) -> DataFrame:
    """`docs` with n_words, passages, n_hit, items and contaminated.

    passages lists the maximal runs of hit words: their first and last word and their
    characters (start, end exclusive) in the original text. Runs found by different
    parts of a very large benchmark may overlap; n_hit counts each word once. items
    holds the ids of the items with windows in the text, sorted. Null and wordless
    texts have no words and no hits; benchmark rows without text are passed over, and
    items without id mark words but are not listed. Columns of `docs` with these names
    are replaced. The benchmark is read part by part, so no automaton outgrows its
    size limit; each part is one more pass over the texts in the same task.
    """
    parts = benchmark_parts(benchmark, window_words=window_words)
    columns = [f"__part{n}" for n in range(len(parts))]
    scanned = docs
    for column, part in zip(columns, parts):
        scanned = scanned.withColumn(column, _scan_column(part, window_words, F.col(text_column)))
    passages = F.array_sort(F.flatten(F.array(*[F.col(f"{c}.hits") for c in columns])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in columns]))))
    n_hit = F.aggregate(
        passages, F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(-1).cast("bigint").alias("last")),
        lambda seen, run: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), run["last"] - F.greatest(run["first"] - 1, seen["last"]))).alias("hit"),
            F.greatest(seen["last"], run["last"]).alias("last")),
        lambda seen: seen["hit"])
    result = F.struct(F.col(f"{columns[0]}.n_words").alias("n_words"), passages.alias("passages"),
                      n_hit.alias("n_hit"), items.alias("items"), (n_hit > 0).alias("contaminated"))
    return with_results(scanned, result, ["n_words", "passages", "n_hit", "items", "contaminated"]).drop(*columns)


def telling_items(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, text) of the benchmark texts whose windows show that a document repeats the benchmark.

    Texts of `window_words` words and more stay as they are. Shorter ones, such as `yes`, occur
    anywhere; they count only as a question with its answer behind it, with or without a
    label such as `Answer:`. Both are taken from one text or from two of the same item.
    """
    texts = benchmark.select("item_id", "text", F.regexp_count("text", F.lit(_WORD)).alias("words"))
    short = texts.filter(F.col("words").between(1, window_words - 1)).select(
        "item_id", "text", F.regexp_extract("text", _QUESTION, 1).alias("question"), F.regexp_extract("text", _QUESTION, 2).alias("answer"))
    asked, has_word = short.filter(F.col("question").rlike(_WORD)), F.col("answer").rlike(_WORD)
    replies = short.filter(F.col("question") == "").select("item_id", F.col("text").alias("answer"))
    pairs = asked.filter(has_word).select("item_id", "question", "answer").unionByName(
        asked.filter(~has_word).select("item_id", "question").join(replies, "item_id"))
    labels = F.explode(F.array(*[F.lit(label) for label in _ANSWER_LABELS])).alias("label")
    answered = pairs.select("item_id", "question", "answer", labels).select(
        "item_id", F.concat_ws(" ", "question", "label", "answer").alias("text"))
    return texts.filter(F.col("words") >= window_words).select("item_id", "text").unionByName(answered)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, over whole texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "passages")
