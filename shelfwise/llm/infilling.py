"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into units: characters, words or lines. Two cuts, drawn from a hash of the
document's id, part it into prefix, middle and suffix; the middle moves to the end, behind
marks that name the parts. The work runs on whole Arrow batches: the units of all texts lie
in one list array, are flattened with the number of their text, numbered within it, picked
by part, and joined to texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import array_udf, read_table, with_results

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOVED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
RESULT = "n bigint, form string, prefix_units bigint, middle_units bigint, output string"


def _unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit starts at each byte of UTF-8 text, apart from the start of a text.

    A word keeps the white space after it and a line its line break, so that units
    joined again give the text.
    """
    if unit == "character":
        return (data & 0xC0) != 0x80
    before = np.concatenate([np.zeros(1, np.uint8), data[:-1]])
    if unit == "line":
        return before == 10
    if unit == "word":
        blank = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        return ~blank[data] & blank[before]
    raise ValueError(f"unit must be character, word or line, not {unit}")


def split_units(texts: pa.StringArray, unit: str) -> pa.ListArray:
    """The units of each text; an empty text has none. The units share the texts' own bytes."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(ends[0]), int(ends[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    starts = _unit_starts(data, unit)
    borders = ends.astype(np.int64) - first
    starts[borders[:-1][borders[:-1] < len(data)]] = True
    places = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, borders).astype(np.int32)), units)


def _joined(units: pa.StringArray, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.StringArray:
    """The chosen units of each text, joined."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parents[chosen], minlength=texts))]).astype(np.int32)
    picked = pc.filter(units, pa.array(chosen))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), picked), "")


def rearrange(batch: pa.StructArray, unit: str = "character", moved_percent: int = MOVED_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> pa.StructArray:
    """RESULT for texts without nulls and their four drawn numbers (fields text, h1 to h4)."""
    texts = batch.field("text")
    draws = [batch.field(f"h{n}").to_numpy(zero_copy_only=False) for n in (1, 2, 3, 4)]
    listed = split_units(texts, unit)
    n = pc.list_value_length(listed).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)

    marked = pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[2] % 100 >= moved_percent)
    suffix_first = draws[3] % 100 < suffix_first_percent
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))

    units = pc.list_flatten(listed)
    parents = pc.list_parent_indices(listed).to_numpy(zero_copy_only=False)
    ordinals = np.arange(len(units)) - np.repeat(np.cumsum(n) - n, n)
    role = (ordinals >= cuts[0][parents]).astype(np.int8) + (ordinals >= cuts[1][parents])
    role[plain[parents]] = -1
    prefix, middle, suffix = (_joined(units, parents, role == part, len(texts)) for part in (0, 1, 2))

    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(suffix_first), spm, psm))
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(form.astype(object), pa.string()), pa.array(cuts[0], mask=plain),
         pa.array(cuts[1] - cuts[0], mask=plain), output],
        ["n", "form", "prefix_units", "middle_units", "output"])


def drawn_numbers(doc_id: Column) -> list[Column]:
    """Four numbers below 2^32 that depend on the id alone; a null id counts as the empty text."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("bigint").alias(f"h{n + 1}") for n in range(4)]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "character",
                   moved_percent: int = MOVED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """`docs` with the columns of RESULT; columns of `docs` that have one of those names are replaced.

    n is the number of units. form tells how output is built: psm and spm have prefix,
    suffix and middle in that order or with the suffix first, plain is the text as it was.
    Null and empty texts, texts that hold one of the marks and 100 - `moved_percent` of 100
    others stay plain and have null prefix_units and middle_units; a null text becomes the
    empty one. Every row is treated alone: rows that repeat an id are cut at the same draws.
    """
    def prepare():
        return lambda batch: rearrange(batch, unit, moved_percent, suffix_first_percent)

    text = F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    result = array_udf(prepare, RESULT)(F.struct(text, *drawn_numbers(F.col(f"`{id_column}`"))))
    return with_results(docs, result, [field.split()[0] for field in RESULT.split(", ")])


def restore_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given. The marks occur nowhere else in a rearranged text."""
    parts = F.split(output, "<[PSM]>")
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every whole document is rearranged by characters, with digests of the output and of the text restored from it."""
    filled = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return filled.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                         F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
