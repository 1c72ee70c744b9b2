"""The interaction of document filters, against a plain run of every order. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from shelfwise.llm import filter_audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def documents():
    rnd = random.Random(3)
    rows = []
    for n in range(160):
        words = [f"w{rnd.randrange(rnd.choice([40, 5_000]))}" for _ in range(rnd.choice([150, 199, 200, 260]))]
        words += rnd.choice([[], [], ["ABC" * 20], ["a|b"], ["É#"]])
        rows.append((n, rnd.choice([" ", "\n", "\t "]).join(words), rnd.choice(["en", "fr", None, ""])))
    rows += [(1_000 + n, rows[n % 7][1], "en") for n in range(60)]
    return rows + [(2_000, None, "de"), (2_001, "", "fr"), (2_002, "  ", None)]


def fails(rows):
    first = {}
    for doc_id, text, _ in sorted(rows):
        first.setdefault(text or "", doc_id)
    failing = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[doc_id] = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id}.items() if failed}
    return failing


def by_hand(rows, labels):
    failing, good, toxic = fails(rows), {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, shapley = [], Counter()
    for part in {lang or "" for *_, lang in rows}:
        members = [i for i, _, lang in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(members)
            for step, name in enumerate(order, 1):
                failed = {i for i in members if name in failing[i]}
                gone = left & failed
                left -= gone
                shapley[part, name] += len(gone)
                want.append([part, order, step, len(left), len(gone), len(failed - gone), sum(failing[i] == {name} for i in members),
                             len(gone & good), len(gone & toxic)])
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in want)


def test_every_order_matches_a_plain_run(spark, scratch):
    rows = documents()
    rnd = random.Random(1)
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i, *_ in rows[::2]] + [(None, 1, 1), (77_777, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs.withColumn("words", F.lit(0)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.document_filter_audit(spark, scratch)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == by_hand(rows, labels)


def test_repeated_and_missing_ids_share_their_failures(spark, scratch):
    docs = spark.createDataFrame([(None, "p"), (None, "p"), (1, "p"), (1, "p"), (2, "p")], "doc_id bigint, part string").select(
        "*", F.lit(True).alias("good"), F.lit(False).alias("toxic"))
    ids = {"A": [(None,), (None,)], "B": [(1,), (None,)]}
    failing = {name: spark.createDataFrame(rows, "id bigint") for name, rows in ids.items()}
    got = {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["shapley"])
           for r in filter_audit.audit_filters(docs, failing).collect()}
    assert got == {("AB", 1): (3, 2, 0, 2), ("AB", 2): (1, 2, 2, 6), ("BA", 1): (1, 4, 0, 6), ("BA", 2): (1, 0, 2, 2)}
    assert filter_audit.audit_filters(docs.limit(0), failing).count() == 0
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert all(ids.count() == 0 for ids in filter_audit.failing_ids(empty, f"{scratch}/empty").values())
