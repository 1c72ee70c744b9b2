"""Finds passwords, tokens and keys in texts.

Three patterns find assignments of secrets, access keys and long hexadecimal strings.
A small convolutional network, written in numpy, also reads every long string of key-like
characters that they don't cover completely, together with the text around it. It learns from strings that the
patterns found, strings that they passed over, and generated ones of both kinds; with some of the surrounding words
hidden, it learns to tell keys by their characters. Its scores are calibrated on strings
kept aside, and the threshold lies halfway between the highest that still finds the required share
of the known secrets among them and the next string that is none.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from dataclasses import dataclass
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import batch_udf, read_table, with_results
from shelfwise.llm.training import fit_logistic, sigmoid

KINDS = ("assign", "access", "hex", "network")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_CANDIDATE = 12, 18, 16, 16
TRAINING_STRINGS = 4_000
GENERATED_STRINGS = 400
REQUIRED_RECALL = 0.98

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_DIGIT = re.compile(r"[0-9]")

BEFORE, HEAD, TAIL, AFTER = 24, 28, 12, 8
STRETCH = HEAD + TAIL
_WINDOWS_AT_ONCE = 2_048
_SYMBOLS = 98
_WIDTH = 5
_FILTERS = 24


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern matches, by start and kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    # Hexadecimal characters are key characters too, so long ones lie within long strings.
    found += [(*h.span(), 2) for m in _LONG.finditer(text) for h in _HEX.finditer(text, *m.span())]
    return sorted(found, key=lambda f: (f[0], f[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """All runs of at least MIN_CANDIDATE key characters with a digit among them."""
    return [m.span() for m in _LONG.finditer(text) if _DIGIT.search(text, *m.span())]


def stretches(start: int, end: int) -> list[tuple[int, int]]:
    """Parts of at most STRETCH characters that cover a string; each shares half or more with the next."""
    last = max(start, end - STRETCH)
    return [(a, a + STRETCH) for a in range(start, last, STRETCH // 2)] + [(last, end)]


def joined_spans(found: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches of text that findings, sorted by start, cover without a gap."""
    starts, ends = [], []
    for start, end, _ in found:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def encode_window(text: str, start: int, end: int) -> np.ndarray:
    """Symbols in and around a string of at most STRETCH characters: text before it, its own, text after it.

    Printable ASCII has a symbol each, other characters share one, and 0 fills gaps.
    """
    parts = ((text[max(0, start - BEFORE):start], BEFORE, True), (text[start:min(end, start + HEAD)], HEAD, False),
             (text[start + HEAD:end], TAIL, True), (text[end:end + AFTER], AFTER, False))
    symbols = np.zeros(BEFORE + HEAD + TAIL + AFTER, np.int64)
    place = 0
    for part, size, right in parts:
        codes = [c - 30 if 32 <= (c := ord(char)) < 127 else 1 for char in part]
        at = place + size - len(codes) if right else place
        symbols[at:at + len(codes)] = codes
        place += size
    return symbols


@dataclass(frozen=True)
class SecretNetwork:
    """One convolution over characters, the maximum of each filter before, within and after the string, one output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def layers(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        steps = windows.shape[1] - _WIDTH + 1
        response = self.bias + sum(self.filters[k][windows[:, k:k + steps]] for k in range(_WIDTH))
        response = np.maximum(response, 0)
        best = [np.argmax(response[:, a:b], axis=1) + a for a, b in _REGIONS]
        pooled = np.concatenate([np.take_along_axis(response, b[:, None], axis=1)[:, 0] for b in best], axis=1)
        return response, best, pooled

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self.layers(windows)[2] @ self.output[:-1] + self.output[-1]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return sigmoid(self.scale[0] * self.logits(windows) + self.scale[1])


_REGIONS = ((0, BEFORE - _WIDTH + 1), (BEFORE - 2, BEFORE + HEAD + TAIL - 2),
            (BEFORE + HEAD + TAIL - _WIDTH, BEFORE + HEAD + TAIL + AFTER - _WIDTH + 1))


def train_network(windows: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> SecretNetwork:
    """Trains, calibrates and sets the threshold; there must be strings of both kinds."""
    random = np.random.default_rng(3)
    kept_aside = np.zeros(len(labels), bool)
    for kind in (0, 1):
        kept_aside[random.permutation(np.flatnonzero(labels == kind))[::4]] = True
    x, y = windows[~kept_aside], labels[~kept_aside].astype(np.float32)
    weight = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    values = [random.normal(0, 0.1, (_WIDTH, _SYMBOLS, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32),
              np.append(random.normal(0, 0.1, 3 * _FILTERS), 0).astype(np.float32)]
    moments, step = [(np.zeros_like(v), np.zeros_like(v)) for v in values], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 64)):
            batch = x[rows].copy()
            batch[random.random(len(rows)) < 0.5, :BEFORE] = 0
            network = SecretNetwork(*values)
            response, best, pooled = network.layers(batch)
            wrong = (sigmoid(pooled @ values[2][:-1] + values[2][-1]) - y[rows]) * weight[rows] / len(rows)
            back = np.zeros_like(response)
            n, f = np.arange(len(rows))[:, None], np.arange(_FILTERS)[None, :]
            for part, at in enumerate(best):
                back[n, at, f] += wrong[:, None] * values[2][part * _FILTERS:(part + 1) * _FILTERS]
            back *= response > 0
            rising = np.zeros_like(values[0])
            rows_at, steps_at, filters_at = np.nonzero(back)
            for k in range(_WIDTH):
                np.add.at(rising[k], (batch[rows_at, steps_at + k], filters_at), back[rows_at, steps_at, filters_at])
            slopes = [rising, back.sum(axis=(0, 1)), np.append(pooled.T @ wrong, wrong.sum())]
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                slope = slope + 1e-4 * value
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    network = SecretNetwork(*values)
    aside, truth = windows[kept_aside], labels[kept_aside]
    scale = fit_logistic(network.logits(aside)[:, None], truth.astype(float))
    network = SecretNetwork(*values, (float(scale[0]), float(scale[1])))
    signals = network.scale[0] * network.logits(aside) + network.scale[1]
    known = np.sort(signals[truth > 0])
    highest = known[int((1 - REQUIRED_RECALL) * len(known))]
    below = signals[(truth == 0) & (signals < highest)]
    return SecretNetwork(*values, network.scale, float(sigmoid((highest + below.max(initial=-np.inf)) / 2 if len(below) else highest)))


def _training_strings(texts: list[str | None]) -> list[list[tuple[bytes, int]]]:
    """Each string's window and whether it touches a pattern match; long ones show one stretch, with the match if any."""
    rows = []
    for text in texts:
        starts, ends = joined_spans(pattern_findings(text or ""))
        row = []
        for a, b in candidates(text or ""):
            near = bisect_right(ends, a)
            matched = near < len(starts) and starts[near] < b
            at = starts[near] if matched else a + crc32(text[a:b].encode()) % (b - a)
            at = max(a, min(at, b - STRETCH))
            row.append((encode_window(text, at, min(b, at + STRETCH)).astype(np.uint8).tobytes(), int(matched)))
        rows.append(row)
    return rows


def generated_examples() -> tuple[list[np.ndarray], list[int]]:
    """Windows of generated keys and of ordinary long strings such as addresses, paths and dates, with labels; always the same."""
    made = Random(17)
    symbols = (string.ascii_letters + string.digits, string.hexdigits[:16], string.ascii_uppercase + string.digits,
               string.ascii_letters + string.digits + "+/")

    def word() -> str:
        return "".join(made.choice("bdfgklmnprstvz") + made.choice("aeiou") for _ in range(made.randint(1, 4)))

    def ordinary(n: int) -> str:
        number = str(made.randrange(1, 10 ** made.randint(1, 6)))
        return (f"www.{word()}{number}.{word()}.example.com", f"/{word()}/{word()}/{word()}-{number}.html",
                f"{word()}_{word()}_{word()}_{number}.txt", f"{made.randrange(1990, 2030)}-{made.randrange(10, 13)}-{word()}-{word()}-{word()}",
                f"{word()}.{word()}.{word()}={number}", "-" * made.randint(16, 40) + number)[n % 6]

    windows, labels = [], []
    for n in range(GENERATED_STRINGS):
        key = "".join(made.choices(symbols[n // 2 % len(symbols)], k=made.randint(MIN_CANDIDATE, STRETCH)))
        text = key if n % 2 else ordinary(n // 2).ljust(MIN_CANDIDATE, "0")
        before, after = f"{word()} {word()} ", f" {word()} {word()}"
        windows.append(encode_window(before + text + after, len(before), len(before) + min(len(text), STRETCH)))
        labels.append(n % 2)
    return windows, labels


def train_on_documents(docs: DataFrame) -> SecretNetwork:
    """The network, from at most TRAINING_STRINGS distinct strings of all documents, chosen by hash, and generated ones.

    Half of the documents' strings touch a pattern match and half don't, however rare either
    kind is. The generated keys and ordinary strings are always added, so a network exists
    for every corpus, even an empty one.
    """
    strings = batch_udf(lambda: _training_strings, "array<struct<window:binary,label:int>>")
    known = docs.select(F.explode(strings("text")).alias("s")).groupBy("s.window").agg(F.max("s.label").alias("label"))
    matched, others = (known.filter(F.col("label") == kind).orderBy(F.xxhash64("window"), "window").limit(TRAINING_STRINGS // 2)
                       for kind in (1, 0))
    rows = matched.unionByName(others).collect()
    windows, labels = generated_examples()
    windows += [np.frombuffer(r["window"], np.uint8).astype(np.int64) for r in rows]
    return train_network(np.stack(windows), np.array(labels + [r["label"] for r in rows], np.int64))


def find_secrets(text: str | None, network: SecretNetwork | None) -> list[tuple[int, int, int]]:
    """Pattern findings and the network's own ones, by start and kind.

    The network judges whole strings by their most suspicious stretch, so its findings may
    contain those of patterns, but are never covered by them.
    """
    if not text:
        return []
    found = pattern_findings(text)
    if network:
        starts, ends = joined_spans(found)
        reach = [(a, b, bisect_right(ends, a)) for a, b in candidates(text)]
        others = [(a, b) for a, b, near in reach if not (near < len(starts) and starts[near] <= a and b <= ends[near])]
        parts = [(n, *part) for n, span in enumerate(others) for part in stretches(*span)]
        best = np.zeros(len(others))
        for at in range(0, len(parts), _WINDOWS_AT_ONCE):
            some = parts[at:at + _WINDOWS_AT_ONCE]
            scores = network.scores(np.stack([encode_window(text, a, b) for _, a, b in some]))
            np.maximum.at(best, [n for n, _, _ in some], scores)
        found += [(a, b, 3) for (a, b), score in zip(others, best) if score >= network.threshold]
    return sorted(found, key=lambda f: (f[0], f[2]))


def secret_spans(text: Column, network: SecretNetwork | None, spark: SparkSession) -> Column:
    """Array of (kind, start, end) in code points, end exclusive; empty for null and empty texts."""
    shared = spark.sparkContext.broadcast(network)

    def prepare():
        own = shared.value
        return lambda texts: [[(KINDS[k], a, b) for a, b, k in find_secrets(t, own)] for t in texts]

    return batch_udf(prepare, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def redact_secrets(docs: DataFrame, network: SecretNetwork | None, replacement: str = "[secret]") -> DataFrame:
    """`docs` with every secret in the column text replaced, overlapping ones together; texts without secrets stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def redact(text: str | None, own: SecretNetwork | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_secrets(text, own):
            if end <= at:
                continue
            if start >= at:
                parts += [text[at:start], replacement]
            at = end
        return "".join([*parts, text[at:]]) if parts else text

    clean = batch_udf(lambda: lambda texts: [redact(t, shared.value) for t in texts], "string")
    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every whole document: counts by pattern, a digest of the pattern findings, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_results(docs, F.struct(secret_spans(F.col("text"), train_on_documents(docs), spark).alias("found")), ["found"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "network")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
