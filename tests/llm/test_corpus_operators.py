"""Operators for text corpora against plain Python versions, on small tables built here.

All texts, keys and passwords in this file are made up for the tests.
"""

import hashlib
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import (bpe, components, contamination, jaccard, language, neighbours, quality, repeats, secrets,
                           sharding, toxicity, training)

DOC = "doc_id bigint, text string"
WORDS = "river stone cloud window paper green seven music garden winter bridge silver morning candle forest".split()


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice(WORDS)}{rnd.randrange(400)}" for _ in range(n))


def odd_documents(spark):
    """Nulls, empty and blank texts, repeated rows and ids, one very long text."""
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, None), (3, ""), (4, "  \n\t "), (None, prose(1, 60)), (None, None),
            (5, "a" * 5_000), (6, prose(6, 20_000)), (7, "Ünïcödé wörds ¿qué? 漢字"), (5, "b")]
    return spark.createDataFrame(rows, DOC)


# Sharding

def test_slots_are_shared_evenly_and_stay_when_a_shard_leaves():
    shards = [f"s{n}" for n in range(7)]
    owners = sharding.claim_slots(shards, 1009)
    counts = np.bincount(owners)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.claim_slots(shards[:-1], 1009)
    stayed = [a == b for a, b in zip(owners, fewer) if a != 6]
    assert sum(stayed) > 0.7 * len(stayed)
    with pytest.raises(ValueError):
        sharding.claim_slots(shards, 1000)


def test_placement_keeps_all_rows_and_replaces_clashing_columns(spark):
    docs = odd_documents(spark).withColumn("Shard", F.lit("old")).withColumn("slot", F.lit("old"))
    placed = sharding.assign_shards(docs, ["doc_id", "text"], ["x", "y"], 101)
    rows = placed.collect()
    assert len(rows) == 11 and {r["shard"] for r in rows} <= {"x", "y"}
    same = {(r["doc_id"], r["text"]): r["shard"] for r in rows}
    assert all(same[r["doc_id"], r["text"]] == r["shard"] for r in rows)
    assert sharding.assign_shards(docs.limit(0), ["doc_id"], ["x"], 101).count() == 0


# Toxicity

def test_maximal_segments_match_a_search_over_all_segments():
    rnd = random.Random(4)
    for _ in range(200):
        places = sorted(rnd.sample(range(40), rnd.randrange(1, 9)))
        hits = [(p, rnd.uniform(0.5, 3)) for p in places]
        found = toxicity.maximal_segments(hits)
        value = [-toxicity.WORD_COST] * 40
        for place, score in hits:
            value[place] += score
        best = max(sum(value[a:b + 1]) for a in range(40) for b in range(a, 40))
        assert max(s for *_, s in found) == pytest.approx(best)
        assert all(s == pytest.approx(sum(value[a:b + 1])) for a, b, s in found)
        assert all(one[1] < two[0] for one, two in zip(found, found[1:]))


def test_toxic_passages_are_found_in_new_documents(spark):
    def text(n, toxic):
        return f"{prose(n, 40)} you grubblish snorkwit and {prose(n + 9999, 5)} snorkwit {prose(n + 5555, 20)}" if toxic else prose(n, 70)

    sample = spark.createDataFrame([(text(n, n % 4 == 0), int(n % 4 == 0)) for n in range(200)], "text string, label int")
    model = toxicity.train_passage_model(sample)
    docs = spark.createDataFrame([(n, text(n, n % 2 == 0)) for n in range(1000, 1020)] + [(1, None), (3, "")], DOC)
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((rows[n]["score"] >= 0.7) == (n % 2 == 0) for n in range(1000, 1020))
    passage = rows[1000]["passages"][0]
    assert "snorkwit" in text(1000, True)[passage["start"]:passage["end"]]
    assert rows[1]["score"] == rows[3]["score"] < 0.5
    untrained = toxicity.train_passage_model(sample.limit(0))
    assert toxicity.score_toxicity(docs, untrained).filter("score between 0 and 1").count() == 22


def test_training_sample_keeps_one_label_per_text(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "a"), (3, None), (4, "c"), (None, "d")], DOC)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (4, None), (None, 1)], "doc_id bigint, toxic int")
    rows = training.labelled_texts(docs, labels, "toxic", F.lit(True)).collect()
    assert sorted((r["text"], r["label"]) for r in rows) == [("", 1), ("a", 1)]


# Quality

def test_quality_follows_labelled_neighbours(spark):
    def text(n, good):
        return prose(n, 60) if good else " | ".join(prose(n, 8).upper().split() * 6)

    sample = spark.createDataFrame([(text(n, n % 3 > 0), int(n % 3 > 0)) for n in range(120)], "text string, label int")
    model = quality.train_neighbour_model(sample)
    docs = spark.createDataFrame([(n, text(n, n % 2 == 0)) for n in range(500, 530)] + [(1, None), (2, "")], DOC)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[n] >= 0.5) == (n % 2 == 0) for n in range(500, 530))
    assert scores[1] == scores[2] == pytest.approx(model.share)
    assert {r["score"] for r in quality.score_quality(docs, quality.train_neighbour_model(sample.limit(0))).collect()} == {0.5}


# Language

def test_languages_are_told_apart_within_and_between_families(spark):
    letters = {"en": "the ing and wh", "de": "sch ung ein über", "fr": "eau oux les é", "es": "ción ado los ñ"}

    def text(code, n):
        rnd = random.Random(n)
        return " ".join(rnd.choice(letters[code].split()) + rnd.choice(letters[code].split()) for _ in range(30))

    docs = spark.createDataFrame([(n, text(c, n), c) for n, c in enumerate(list(letters) * 30)], DOC + ", lang string")
    model = language.train_language_model(language.training_texts(docs, F.lit(True)))
    new = spark.createDataFrame([(n, text(c, n + 999), c) for n, c in enumerate(list(letters) * 5)]
                                + [(90, None, "und"), (91, "", "und"), (92, "12 +", "und")], DOC + ", lang string")
    rows = language.identify_languages(new, model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in rows) and len(rows) == 23
    empty = language.train_language_model(language.training_texts(docs, F.lit(False)))
    assert {r["lang_pred"] for r in language.identify_languages(new, empty).collect()} == {"und"}


def test_every_language_is_learned(spark):
    codes = [f"x{chr(97 + n // 11)}{chr(97 + n % 11)}" for n in range(110)]

    def text(code, n):
        rnd = random.Random(code)
        words = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(12)]
        return " ".join(random.Random(n).choices(words, k=40))

    docs = spark.createDataFrame([(n, text(c, n), c) for n, c in enumerate(codes * 3)], DOC + ", lang string")
    model = language.train_language_model(language.training_texts(docs, F.lit(True)))
    assert [found for found, _ in model.predict([text(c, 999) for c in codes])] == codes


# Byte-pair encoding

@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_encoding_equals_the_tokenizers_library(vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    expected = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    rnd = random.Random(2)
    signs = "aabcdeé'ſKİΣσς \n\t\x1c!?.,1½٣中́̀한하<|>sStTrR"
    texts = ["", "  ", "don't I'LL", "a" * 3000, "!?" * 500, "a<|startoftext|>b <|endoftext|><|x|>", "ΑΣ ΣΑΣ",
             *("".join(rnd.choice(signs) for _ in range(rnd.randrange(1, 80))) for _ in range(2000))]
    own = bpe.WordVocabulary(vocabulary)
    for text, ids in zip(texts, own.encode(texts)):
        known = expected.encode(text, add_special_tokens=False).ids
        assert ids == known, text
        assert own.decode(ids) == expected.decode(known, skip_special_tokens=False)


def test_merges_that_must_interleave_are_done_one_by_one(vocabulary):
    spec = json.loads(vocabulary)
    letters = bpe.byte_characters()
    tokens = [*letters, *(c + "</w>" for c in letters), "ab", "aba", "abab"]
    # The pair (ab, a) ranks before (a, b), whose product it needs.
    spec["model"] |= {"vocab": {t: n for n, t in enumerate(tokens)}, "merges": [["ab", "a"], ["a", "b"]]}
    spec["added_tokens"] = []
    own = bpe.WordVocabulary(json.dumps(spec))
    assert [own.tokens[i] for i in own.encode(["ababx"])[0]] == ["aba", "b", "x</w>"]


def test_null_and_empty_texts_have_no_ids(spark, vocabulary):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Hello hello")], DOC)
    encoded = docs.select("doc_id", bpe.encode_text(spark, F.col("text"), vocabulary).alias("ids"))
    rows = encoded.withColumn("text", bpe.decode_ids(spark, F.col("ids"), vocabulary)).orderBy("doc_id").collect()
    assert [len(r["ids"]) for r in rows] == [0, 0, 2] and [r["text"] for r in rows] == ["", "", "hello</w> hello</w>"]


# Repeated passages

def without_repeats(texts):
    counts = {}
    for text in texts:
        for at in range(len(text) - 199):
            counts[text[at:at + 200]] = counts.get(text[at:at + 200], 0) + 1
    kept = []
    for text in texts:
        covered = bytearray(len(text))
        for at in range(len(text) - 199):
            if counts[text[at:at + 200]] > 1:
                covered[at:at + 200] = b"\1" * 200
        kept.append(bytes(b for b, c in zip(text, covered) if not c))
    return kept


def test_repeated_passages_go_and_all_else_stays(spark):
    rnd = random.Random(5)
    shared, line = prose(50, 60), "made-up licence line " * 12
    texts = [None, "", "ab" * 400, "x" * 199, "y" * 201, prose(1, 90), prose(1, 90), line, line[:-1]]
    for n in range(60):
        cut = rnd.randrange(0, 250)
        texts.append(prose(n, rnd.randrange(1, 60)) + shared[cut:cut + rnd.randrange(150, 420)] + prose(n + 500, rnd.randrange(1, 40)))
    texts += ["é" * 150 + prose(70, 30) + shared[:230], prose(80, 200)[:1200] + "#" + prose(80, 200)[:700]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    for n, kept in enumerate(without_repeats(raw)):
        assert bytes(rows[n]["kept"]) == kept, n
        assert rows[n]["n_bytes"] == len(raw[n]) == len(kept) + sum(s["end"] - s["start"] for s in rows[n]["removed"])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_arrays_double_and_report_repeats_across_sizes(spark, scratch):
    family = repeats.SuffixFamily(spark, scratch)
    batches = [[1, 2], [3], [4, 4], [2, 9], [3, 11]]
    found = [{r[0] for r in family.add(spark.createDataFrame([(a,) for a in b], "anchor bigint")).collect()} for b in batches]
    assert sorted(family.arrays) == [0, 2]
    assert found == [set(), set(), {4}, {2, 4}, {3}]


# Secrets

def test_pattern_findings_follow_their_rules():
    text = ('Token = "abcdefgh1234" secret: short AKIAABCDEFGHIJKLMN AKIA123 deadbeef00112233 password=\'a.b/c+d=e_f-g\' '
            'ſecret=abcdefghijklmn API_KEY:0123456789abcdef0')
    expected = []
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    expected += [(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 12]
    expected += [(*m.span(), 1) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    expected += [(*m.span(), 2) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    assert secrets.pattern_findings(text) == sorted(expected, key=lambda f: (f[0], f[2])) and len(expected) == 6


def made_up_secrets(spark):
    rnd = random.Random(8)
    rows = []
    for n in range(400):
        key = "".join(rnd.choice("0123456789abcdef") for _ in range(32))
        host = f"www.{rnd.choice(WORDS)}{rnd.choice(WORDS)}{rnd.randrange(9)}.example.com"
        rows.append((n, f'{prose(n, 5)} token = "{key}" {prose(n + 1, 5)}' if n % 2 else f"{prose(n, 5)} at {host} {prose(n + 1, 5)}"))
    return spark.createDataFrame(rows, DOC)


def test_network_finds_keys_without_pattern_and_leaves_hosts_alone(spark):
    network = secrets.train_on_documents(made_up_secrets(spark))
    key, host = "9F8C7D6E5A4B39281706F5E4D3C2B1A0", "www.silverbridge7.example.com"
    text = f"use {key} for it, see {host} now"
    assert [text[a:b] for a, b, kind in secrets.find_secrets(text, network) if kind == 3] == [key]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "no secrets")], DOC)
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs, network).collect()}
    assert clean == {1: f"use [secret] for it, see {host} now", 2: None, 3: "", 4: "no secrets"}


def test_a_corpus_without_known_secrets_still_gets_a_network(spark):
    plain = spark.createDataFrame([(1, "see www.silverbridge7.example.com"), (2, None), (3, "")], DOC)
    for docs in (plain, plain.limit(0)):
        network = secrets.train_on_documents(docs)
        keys = [f"{random.Random(n).getrandbits(160):040X}" for n in range(20)]
        found = [secrets.find_secrets(f"take {key} along", network) for key in keys]
        assert sum(spans == [(5, 45, 3)] for spans in found) >= 18
        assert secrets.find_secrets("see www.silverbridge7.example.com and /river/stone/cloud-71.html", network) == []


def test_network_reads_long_and_partly_matched_strings_whole(spark):
    network = secrets.train_on_documents(made_up_secrets(spark))
    key, way = "9F8C7D6E5A4B39281706F5E4D3C2B1A0", "www.silverbridge7.example.com/river/stone/cloud/window"
    long, partly = f"{way}/{key}/{way}", "1234567890123456-QwErTyUiOpAsDfGhJkLz"
    assert secrets.find_secrets(f"see {long} now", network) == [(4, 4 + len(long), 3)]
    assert secrets.find_secrets(f"see {way}/{way} now", network) == []
    docs = spark.createDataFrame([(1, f"use {partly} now"), (2, f"see {long} now")], DOC)
    assert {r["text"] for r in secrets.redact_secrets(docs, network).collect()} == {"use [secret] now", "see [secret] now"}


def test_network_learns_from_rare_secrets_among_many_paths(spark):
    rnd = random.Random(12)
    paths = [(n, " ".join(f"/srv/{rnd.choice(WORDS)}/{rnd.choice(WORDS)}-{rnd.randrange(10**6)}.html" for _ in range(60))) for n in range(400)]
    keys = [(n, f'token = "{rnd.getrandbits(128):032x}"') for n in range(1000, 1020)]
    network = secrets.train_on_documents(spark.createDataFrame(paths + keys, DOC))
    assert network is not None


# Embeddings

def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, *(base[:10] + s * rng.standard_normal((10, 16)) for s in (0.05, 0.2, 0.3, 0.35)), base[:3], 2 * base[:3]])
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in neighbours.link_embeddings(frame).collect()}
    cosine = vectors @ vectors.T / np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(vectors, axis=1))
    linked = cosine >= 0.95
    lowest = np.arange(len(vectors))
    for _ in range(len(vectors)):
        lowest = np.array([lowest[row].min() for row in linked])
    assert found == {n: (int(linked[n].sum()) - 1, int(lowest[n])) for n in range(len(vectors))} | {n: (0, n) for n, _ in odd}
    assert neighbours.link_embeddings(frame.limit(0)).count() == 0


def test_embeddings_of_every_length_are_linked(spark):
    rng = np.random.default_rng(7)
    rows = []
    for size, count in ((16, 400), (8, 310), (3, 2)):
        vectors = rng.standard_normal((count, size))
        vectors[1::2] = vectors[::2] + 0.01 * vectors[1::2]
        rows += [(len(rows) + n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in neighbours.link_embeddings(frame).collect()}
    links = {n: [m for m, w in rows if len(w) == len(v) and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)] for n, v in rows}
    assert {n: f[0] for n, f in found.items()} == {n: len(near) - 1 for n, near in links.items()}
    assert all(found[n][1] == found[near[0]][1] <= near[0] for n, near in links.items())


def test_confidence_bounds_keep_linked_pairs():
    rng = np.random.default_rng(9)
    one = rng.standard_normal((2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = rng.standard_normal((2000, 64))
    side -= (side * one).sum(axis=1, keepdims=True) * one
    other = 0.951 * one + np.sqrt(1 - 0.951 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    turn = neighbours.rotation(64)
    close = neighbours.may_link(one, turn, *neighbours.binary_codes(other, turn))
    assert close.diagonal().all() and close.mean() < 0.01


# Benchmark passages

def test_benchmark_words_match_a_window_search(spark):
    items = [("b1", prose(1, 25)), ("b2", "Short one!"), ("b3", None), ("b4", "..."), (None, prose(2, 10)), ("b5", prose(1, 25))]
    texts = [prose(1, 25).upper().replace(" ", "--"), f"x {' '.join(prose(1, 25).split()[3:14])} y", "a short ONE", "short ones",
             f"é{prose(2, 10)} {prose(2, 10)}", None, "", " ".join(prose(1, 25).split()[:9]), "漢字 short\x7fone"]

    def words(text):
        return [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    docs = spark.createDataFrame(list(enumerate(texts)), DOC)
    frame = spark.createDataFrame(items, "item_id string, text string")
    rows = {r["doc_id"]: r for r in contamination.find_benchmark_passages(docs, frame).collect()}
    for n, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, content in items:
            theirs = words(content)
            size = min(10, len(theirs))
            windows = {tuple(theirs[a:a + size]) for a in range(len(theirs) - size + 1)} if theirs else set()
            for at in range(len(own)):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        row = rows[n]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(found - {None})), n
        marked = " ".join(text[p["start"]:p["end"]] for p in row["passages"]) if text else ""
        assert len(words(marked)) == len(hit)


def test_large_benchmarks_are_scanned_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, prose(1, 40) + " " + prose(2, 40)), (2, prose(9, 50))], DOC)
    frame = spark.createDataFrame([("a", prose(1, 40)), ("b", prose(2, 40)), ("c", prose(1, 40)[:200])], "item_id string, text string")
    whole = contamination.find_benchmark_passages(docs, frame)
    parts = contamination.benchmark_parts(frame, max_chars=10)
    assert len(parts) == 3
    monkeypatch.setattr(contamination, "benchmark_parts", lambda *a, **k: parts)
    split = contamination.find_benchmark_passages(docs, frame)
    columns = ["doc_id", "n_words", "n_hit", "items"]
    assert sorted(split.select(columns).collect()) == sorted(whole.select(columns).collect())


def test_short_answers_alone_do_not_reject_documents(spark, scratch):
    items = [(1, "yes"), (2, "Paris"), (3, "Capital of Peru? Lima"), (4, "Who painted it?"), (4, "Goya"), (5, prose(1, 25)), (6, None), (None, "...")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["yes, Paris is large", "Lima is the capital of Peru", "Who painted it? Nobody knows, not even Goya", None, "",
             "x capital of peru - LIMA x", "Q: Who painted it? Answer: Goya.", f"x {' '.join(prose(1, 25).split()[3:13])} y"]
    docs = spark.createDataFrame([(n, t, "en", "web", 0) for n, t in enumerate(texts)], DOC + ", lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1, 2, 3, 4]


# Near duplicates

def test_near_duplicate_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    texts = {}
    for n in range(240):
        words = prose(n % 8, 40 + n % 8 * 25).split()
        for _ in range(rnd.randrange(0, 6)):
            words[rnd.randrange(len(words))] = f"new{rnd.randrange(9999)}"
        texts[n + 10] = " ".join(words)
    texts |= {1: None, 2: "", 3: "two words", 4: "TWO  words", 5: "two word", 6: " \n"}
    docs = spark.createDataFrame(list(texts.items()), DOC).repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicate_groups(docs).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()

    sets = {n: shingles(t) for n, t in texts.items()}
    lowest = {n: n for n in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert found == {n: (len(sets[n]), lowest[n]) for n in texts}


def test_one_document_per_group_stays(spark):
    kept = jaccard.keep_one_per_group(odd_documents(spark)).collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == [0, 0, 1, 1, 2, 3, 4, 5, 5, 6, 7]
    copies = spark.createDataFrame([(n, prose(n // 3, 30)) for n in range(9)], DOC)
    assert sorted(r["doc_id"] for r in jaccard.keep_one_per_group(copies).collect()) == [0, 3, 6]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(200, 200), (None, 3)]
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.connected_components(frame).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 130)}


# Documents with odd rows pass through every operator of texts.

def test_odd_rows_keep_their_number(spark):
    docs = odd_documents(spark)
    frame = spark.createDataFrame([("b", "river stone")], "item_id string, text string")
    assert contamination.find_benchmark_passages(docs, frame).count() == 11
    assert jaccard.near_duplicate_groups(docs).count() == 11
    kept = repeats.remove_repeats(docs.withColumn("removed", F.lit(1))).collect()
    assert len(kept) == 11
    digests = {hashlib.sha256(bytes(r["kept"])).hexdigest() for r in kept if r["text"] == prose(1, 60)}
    assert digests == {hashlib.sha256(b"").hexdigest()}
