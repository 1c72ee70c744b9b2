"""Shows how document filters interact when they run one after another.

Each filter has a table of the ids that fail it. The survivors of every set of earlier
filters follow from left-anti joins with those tables, and what the next filter removes
from them from a left-semi join. An order of filters is a walk through these sets, so the
counts of all orders come from the same joins. Documents that fail nothing take no part.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import run_folder
from shelfwise.llm.columns import array_udf, read_table
from shelfwise.llm.copies import text_digest, with_first_copy
from shelfwise.llm.exchange import store

CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
MEASURES = "words bigint, distinct_words bigint, capitals bigint, marks bigint"

# When a document fails, by its measures: few words, repeated words, capitals, marks of markup, a copy of a text with a smaller id.
FAILS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 3 * characters",
    "D": "marks > 0",
    "E": "copied",
}


def text_measures(text: Column) -> Column:
    """A struct MEASURES of a text. Words end at ASCII white space and differ by case; null counts as empty."""
    def measure(texts: pa.Array) -> pa.Array:
        found = []
        for data in texts.cast(pa.binary()).to_pylist():
            words = data.split()
            found.append((len(words), len(set(words)), len(data) - len(data.translate(None, CAPITALS)),
                          len(data) - len(data.translate(None, MARKS))))
        return pa.StructArray.from_arrays([pa.array([f[n] for f in found], pa.int64()) for n in range(4)],
                                          [field.split()[0] for field in MEASURES.split(", ")])

    return array_udf(lambda: measure, MEASURES)(F.coalesce(text, F.lit("")))


def failing_ids(docs: DataFrame, folder: str) -> dict[str, DataFrame]:
    """One stored table (id) per filter of FAILS, in `folder`, for documents (doc_id, text)."""
    measured = store(docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id")).alias("rank"),
                                 text_digest(F.col("text")).alias("digest"), text_measures(F.col("text")).alias("measures"),
                                 F.coalesce(F.length("text"), F.lit(0)).alias("characters")), f"{folder}/measures")
    copied = with_first_copy(measured.select("rank", "digest"), f"{folder}/copies").select("rank", (F.col("rank") > F.col("first")).alias("copied"))
    plain = measured.select("rank", "measures.*", "characters")
    return {name: store((copied if name == "E" else plain).filter(fails).select("rank.id"), f"{folder}/fails-{name}")
            for name, fails in FAILS.items()}


def _holds(names: str | Column, name: str | Column) -> Column:
    return F.contains(F.col(names) if isinstance(names, str) else names, F.lit(name) if isinstance(name, str) else name)


def removals(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of others: part, before, filter, removed, good_lost, toxic_lost.

    before holds the names of the earlier filters in order. Combinations that remove
    nothing have no row. All joins share the documents' partitioning by id.
    """
    names = sorted(failing)
    sets = ["".join(chosen) for size in range(len(names)) for chosen in combinations(names, size)]
    failures = reduce(DataFrame.unionByName, [failing[name].select("id", F.lit(name).alias("failed")) for name in names])
    rows = docs.join(failures, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    rows = rows.withColumn("before", F.explode(F.array(*[F.lit(s) for s in sets])))
    for name in names:
        rows = rows.join(failing[name], F.col("doc_id").eqNullSafe(F.col("id")) & _holds("before", name), "left_anti")
    rows = rows.withColumn("filter", F.explode(F.array(*[F.lit(name) for name in names])))
    rows = rows.filter(~_holds("before", F.col("filter")))
    rows = rows.join(failures, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("filter") == F.col("failed")), "left_semi")
    return rows.groupBy("part", "before", "filter").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))


def audit_filters(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Per part, order of filters and step: what the step's filter does there.

    `docs` has doc_id, part (not null) and the booleans good and toxic; `failing` has a table
    (id) for each filter, whose name is one letter. All orders are listed, so their number
    grows with the factorial of the number of filters. Rows that share an id, null included, share its failures.
    Columns: kept (after the step), removed, redundant (failing, but removed earlier), unique_fails
    (failing this filter only), good_lost, toxic_lost, and shapley: removed summed over all orders.
    """
    orders = ["".join(order) for order in permutations(sorted(failing))]
    steps = (docs.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
             .withColumn("filter_order", F.explode(F.array(*[F.lit(order) for order in orders])))
             .select("*", F.posexplode(F.split("filter_order", "")).alias("earlier", "filter"))
             .withColumn("before", F.array_join(F.array_sort(F.split(F.expr("left(filter_order, earlier)"), "")), "")))
    counts = ["removed", "good_lost", "toxic_lost"]
    found = steps.join(removals(docs, failing), ["part", "before", "filter"], "left").fillna(0, counts)
    of_filter, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("earlier")
    last = len(failing) - 1
    return found.select(
        "part", "filter_order", (F.col("earlier") + 1).alias("step"),
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.max(F.when(F.col("earlier") == 0, F.col("removed"))).over(of_filter) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("earlier") == last, F.col("removed"))).over(of_filter).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(of_filter).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five document filters interact within each language; documents without one are the part ''."""
    docs = read_table(spark, folder, "documents")
    labels = (read_table(spark, folder, "labels").groupBy("doc_id")
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    labelled = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part")).join(labels, "doc_id", "left").select(
        "doc_id", "part", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    return audit_filters(labelled, failing_ids(docs.select("doc_id", "text"), run_folder(spark, "filter-audit")))
