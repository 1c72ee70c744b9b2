"""Exact copies against a plain grouping. All texts in this file are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import copies


def documents():
    rnd = random.Random(8)
    words = ["ab", "a b", "a\tb", "b a", "ab ", "ä b", "äb", "", " ", "\n\r\x0b\x0c", None, "a b", "x" * 70_000]
    rows = [(n, rnd.choice(words)) for n in range(400)] + [(1_000 + n, f"only {n}") for n in range(600)]
    rows += [(2_000 + n, "a very common text ") for n in range(900)] + [(None, "ab"), (None, "no id"), (None, None)]
    return rows


def by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = []
    for bare, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(bare.encode()).hexdigest()
        want += [(m[3], best[3], len(members), m[:3] == best[:3], digest) for m in members]
    return sorted(want, key=str)


def test_copies_match_a_plain_grouping(spark, scratch):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = copies.document_copies(spark, scratch)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_one_whole_row_of_each_text_stays(spark):
    rows = documents()
    docs = (spark.createDataFrame(rows + rows[:50], "doc_id bigint, text string")
            .withColumn("digest", F.lit("own column")).withColumn("rank", F.lit(3)))
    kept = copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    want = {(doc_id, digest) for doc_id, _, _, stays, digest in by_hand(rows) if stays}
    bare = [(r["doc_id"], hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "").encode()).hexdigest()) for r in got]
    assert len(bare) == len(want) and set(bare) == want
    assert {r["digest"] for r in got} == {"own column"}


def test_the_filter_never_misses_a_repeat_and_holds_back_most_single_rows(spark, monkeypatch):
    rows = [(f"text {n % 9_000}",) for n in range(10_000)]
    digests = spark.createDataFrame(rows, "text string").repartition(6).select(copies.text_digest(F.col("text")).alias("digest")).checkpoint()
    for size, passing in ((1 << 20, 20), (1 << 15, 8_000)):
        monkeypatch.setattr(copies, "MAX_FILTER_BITS", size)
        maybe = copies.RepeatFilter(digests).may_repeat(F.col("digest"))
        found = digests.withColumn("maybe", maybe).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("maybe").alias("maybe")).collect()
        assert all(r["maybe"] for r in found if r["n"] > 1)
        assert sum(r["maybe"] for r in found if r["n"] == 1) <= passing


@pytest.mark.parametrize("job", [copies.find_copies, copies.keep_one_copy])
def test_an_empty_table_has_no_copies(spark, job):
    assert job(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
