"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

The vocabulary is a tokenizer definition in JSON: text is put into composed form and
lower case, split at white space and into letters, single digits and other signs, and
each piece is encoded on its own. Pieces not seen before are encoded together: the
symbols of many pieces lie in one flat array, every round finds each piece's
lowest-ranked pair by binary search over the sorted pair keys, and merges it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import array_udf, read_table

VOCABULARY_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 150_000
_UNRANKED = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary entries.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordVocabulary:
    """Encodes texts to ids and decodes ids to text.

    Only definitions of the kind described above are accepted; others are refused
    rather than encoded wrongly.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splitters = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if (model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None
                or [s["type"] for s in splitters] != ["Split", "ByteLevel"] or not model["end_of_word_suffix"]):
            raise ValueError("not a lower-case BPE vocabulary with word ends")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.pieces = regex.compile(splitters[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or "(?!)")
        self.tokens = {i: token for token, i in [*vocab.items(), *self.special.items()]}
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.width = max(self.tokens) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        first_use = np.full(self.width, len(pairs), np.int64)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        # A merge may be done at all its places in a piece at once unless its product
        # takes part in an earlier merge, which would then have to come in between.
        self.one_by_one = first_use[self.made] < self.ranks
        self.token_strings = pa.array([self.tokens.get(i) for i in range(self.width)])
        self.is_id = np.array([i in self.tokens for i in range(self.width)] + [False, False])
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known words: word -> number, and for each number its ids in one flat array."""
        self.known: dict[str, int] = {}
        self.known_ids, self.known_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all non-empty pieces in one array, and how many each piece has."""
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        raw = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        ranks, where = self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [], []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            finished = lowest == _UNRANKED
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            kept = ~finished
            merged = self._places(np.flatnonzero((ranks == lowest) & kept), owner, where)
            symbols[merged] = self.made[where[merged]]
            kept[merged + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merged] = True
            symbols, owner, ranks, where, changed = (x[kept] for x in (symbols, owner, ranks, where, changed))
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            ranks[again], where[again] = self._pair_ranks(symbols, owner, again)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        return (symbols[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(raw)))

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pairs that start at the places `at`, and their positions among the sorted keys."""
        following = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.width + symbols[following]
        where = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[where] == keys) & (owner[at] == owner[following]) & (following > at)
        return np.where(known, self.ranks[where], _UNRANKED), where

    def _places(self, found: np.ndarray, owner: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Of all places of the lowest pairs, those to merge now, from the left without overlap."""
        run_start = np.concatenate([[True], np.diff(found) != 1])
        first = found[np.maximum.accumulate(np.where(run_start, np.arange(len(found)), 0))]
        found = found[(found - first) % 2 == 0]
        leftmost = np.concatenate([[True], owner[found[1:]] != owner[found[:-1]]])
        return found[leftmost | ~self.one_by_one[where[found]]]

    def _words(self, text: str) -> list[str]:
        """The text between special tokens, cut at white space."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return regex.findall(r"\S+", text)
        return text.split()

    def _pieces(self, word: str) -> list[str]:
        # Sigma has a second lower-case form at word ends, which a mapping letter by letter never yields.
        return self.pieces.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the table of known words."""
        split = [[w.lower()] if w.isascii() and w.isalpha() else self._pieces(w) for w in words]
        distinct = {p: n for n, p in enumerate(dict.fromkeys(p for pieces in split for p in pieces))}
        ids, sizes = self.encode_pieces(list(distinct))
        order = np.array([distinct[p] for pieces in split for p in pieces], np.int64)
        per_word = np.array([len(pieces) for pieces in split])
        ends = np.concatenate([[0], np.cumsum(sizes[order])])[np.cumsum(per_word)]
        self._add(words, _gather(ids, np.cumsum(sizes) - sizes, sizes, order), ends)

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.known_ends = np.concatenate([self.known_ends, ends + len(self.known_ids)])
        self.known_ids = np.concatenate([self.known_ids, ids])

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as one list array; null and empty texts have none."""
        cut = []
        for text in texts.to_pylist():
            parts = self.special_pattern.split(text) if text and "<|" in text else [text or ""]
            cut.append([w for p in parts if p for w in ([p] if p in self.special else self._words(p))]
                       if len(parts) > 1 else self._words(parts[0]))
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = set().union(*cut) - self.known.keys()
        special = [w for w in new if w in self.special]
        self._add(special, np.array([self.special[w] for w in special], np.int32), np.arange(1, len(special) + 1))
        if ordinary := [w for w in new if w not in self.special]:
            self._learn(ordinary)
        n_words = np.fromiter(map(len, cut), np.int64, len(cut))
        order = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, n_words.sum())
        starts, sizes = self.known_ends[:-1], np.diff(self.known_ends)
        ends = np.concatenate([[0], np.cumsum(sizes[order])])[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_gather(self.known_ids, starts, sizes, order)))

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        return self.encode_array(pa.array(texts, pa.string())).to_pylist()

    def decode_array(self, ids: pa.ListArray) -> pa.StringArray:
        """The tokens of the ids, word-end marks included, joined by spaces.

        Null and empty lists give an empty text; ids that the vocabulary lacks are left out.
        """
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        valid = self.is_id[np.clip(flat, -1, self.width)]
        counted = np.concatenate([[0], np.cumsum(valid)])
        offsets = pa.array(np.concatenate([[0], counted[ends]]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.token_strings.take(pa.array(flat[valid]))), " ")

    def decode(self, ids: list[int] | None) -> str:
        return self.decode_array(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of `values` that begin at `starts` and have `sizes`, in the given order, end to end."""
    taken = sizes[order]
    before = np.cumsum(taken) - taken
    return values[np.repeat(starts[order] - before, taken) + np.arange(taken.sum())]


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary definition; by default the word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_text(spark: SparkSession, text: Column, definition: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an empty array."""
    shared = spark.sparkContext.broadcast(definition)
    return array_udf(lambda: WordVocabulary(shared.value).encode_array, "array<int>")(text)


def decode_ids(spark: SparkSession, ids: Column, definition: str) -> Column:
    """The decoded text of a column of token ids; null and empty arrays give an empty text."""
    shared = spark.sparkContext.broadcast(definition)
    return array_udf(lambda: WordVocabulary(shared.value).decode_array, "string")(ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every whole document."""
    definition = read_vocabulary()
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_text(spark, F.col("text"), definition).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(spark, F.col("ids"), definition))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
