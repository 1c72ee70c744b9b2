"""Rearranging texts for infilling, against a plain version that cuts one text at a time.

All texts in this file are made up for the tests.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infilling


def by_hand(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rnd = random.Random(5)
    letters = "ab <>PSM\n\tßé漢🙂"
    made = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(0, 60))) for _ in range(300)]
    return [*made, None, "", " ", "x", "<P>", "a<S>b", "<", "<P", "P>", "漢字" * 40_000, made[0], made[0]]


def test_documents_are_rearranged_as_one_by_one(spark, scratch):
    rows = [(n, t) for n, t in enumerate(texts())] + [(None, "some text"), (None, None), (7, "another text"), (7, "another text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("Output", F.lit("old")).withColumn("N", F.lit(0))
    filled = infilling.fill_in_middle(docs)
    assert sorted(filled.columns) == ["doc_id", "form", "middle_units", "n", "output", "prefix_units", "text"]
    got = filled.withColumn("restored", infilling.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row["n"], row["form"], row["prefix_units"], row["middle_units"], row["output"]) == by_hand(row["doc_id"], row["text"])
        assert row["restored"] == (row["text"] or "")
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}

    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    for row in infilling.infilling_documents(spark, scratch).collect():
        assert len(row["output_sha256"]) == len(row["restored_sha256"]) == 64
    digests = {(r["doc_id"], r["restored_sha256"]) for r in infilling.infilling_documents(spark, scratch).collect()}
    assert digests == {(i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, cut_after", [("word", " \n\t"), ("line", "\n")])
def test_larger_units_are_never_torn(spark, unit, cut_after):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id bigint, text string")
    got = infilling.fill_in_middle(docs, unit=unit, moved_percent=100).withColumn(
        "restored", infilling.restore_text(F.col("output"), F.col("form"))).collect()
    assert all(row["restored"] == (row["text"] or "") for row in got)
    moved = [row["output"].split("<P>")[1].split("<S>")[0].split("<M>")[0] for row in got if row["form"] != "plain"]
    whole = [row["restored"] for row in got if row["form"] != "plain"]
    assert moved and all(prefix in ("", text) or prefix[-1] in cut_after for prefix, text in zip(moved, whole))


def test_unknown_units_are_refused():
    import pyarrow as pa
    with pytest.raises(ValueError):
        infilling.split_units(pa.array(["a"]), "page")
