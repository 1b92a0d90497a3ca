"""Removes runs of lines that stand in a document with a smaller id or earlier in the same one.

A run counts if it has at least ``LEAST_WORDS`` words or ``LEAST_LINES`` lines, so
a long passage on a single line goes by itself, while short lines that many texts
share by chance need neighbours.  A shorter document goes if it is a copy as a whole.

The texts are winnowed: of every shortest run that counts, the line with the least
hash is its mark, so equal runs have equal marks.  Only marks are stored and compared
at first, each with the runs it stands for.  Where a mark is found in several documents,
its runs are matched with their first occurrence.  Matches that overlap or touch extend
each other to the whole repeated passage.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revcast.llm.store import stored
from revcast.llm.text import BLANKS, covered_words, whole_row

LEAST_LINES = 3
LEAST_WORDS = 50
#: Multiplier that makes one hash of those of neighbouring lines.
MIX = np.uint64(0x9E3779B97F4A7C15)
MARK_SCHEMA = "id long, text_hash long, mark long, runs array<struct<whole: long, first: int, last: int, again: boolean>>"


def shortest_runs(texts: pa.Array, least_lines: int = LEAST_LINES, least_words: int = LEAST_WORDS) -> dict[str, np.ndarray]:
    """``text``, ``whole``, ``mark``, ``first`` and ``last`` of every run that counts and is not made up of shorter ones.

    ``text`` is the place in ``texts``, ``whole`` the hash of the run's lines, ``mark``
    the least hash of one of them, ``first`` and ``last`` their numbers.  Lines without a word are passed over.
    """
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    lines = pc.utf8_trim(split.flatten(), characters=BLANKS)
    real = pc.not_equal(lines, "").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(sizes)), sizes)[real]
    number = (np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[real]
    lines = lines.filter(pa.array(real))
    hashes = pd.util.hash_array(lines.to_numpy(zero_copy_only=False), categorize=False)
    words = np.concatenate([[0], np.cumsum(pc.count_substring_regex(lines, r"[^ \t-\r]+").to_numpy(zero_copy_only=False), dtype=np.int64)])

    found = []
    shorter = np.zeros(len(text) + 1, dtype=bool)  # whether the run one line shorter is covered, by its first line
    mixed = np.zeros(len(text), dtype=np.uint64)
    least = hashes
    for size in range(1, least_lines + 1):
        n = max(0, len(text) - size + 1)
        mixed = mixed[:n] * MIX + hashes[size - 1 :]
        least = np.minimum(least[:n], hashes[size - 1 :])
        inside = text[:n] == text[size - 1 :]
        counts = inside & ((words[size:] - words[:n] >= least_words) | (size == least_lines))
        parts = shorter[:n] & shorter[1 : n + 1] & (size > 1)
        at = np.flatnonzero(counts & ~parts)
        found.append((text[at], mixed[at] + np.uint64(size), least[at], number[at], number[at + size - 1]))
        if size < least_lines:
            starts = np.flatnonzero(inside & (np.bincount(text, minlength=len(sizes))[text[:n]] == size) & ~counts)
            found.append((text[starts], ~(mixed[starts] + np.uint64(size)), least[starts], number[starts], number[starts + size - 1]))
        shorter = np.append(counts, False)
    return dict(zip(("text", "whole", "mark", "first", "last"), map(np.concatenate, zip(*found))))


def repeats_inside(runs: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each run begins after the end of its first occurrence in the same text."""
    order = np.lexsort((runs["first"], runs["whole"], runs["text"]))
    text, whole = runs["text"][order], runs["whole"][order]
    new = np.append(True, (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))[: len(order)]
    earliest = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = np.zeros(len(order), dtype=bool)
    again[order] = runs["first"][order] > runs["last"][earliest]
    return again


def _marks(least_lines: int, least_words: int):
    def find(batches):
        for batch in batches:
            runs = shortest_runs(batch.column("text"), least_lines, least_words)
            runs["again"] = repeats_inside(runs)
            order = np.lexsort((runs["first"], runs["mark"], runs["text"]))
            runs = {name: values[order] for name, values in runs.items()}
            new = (np.diff(runs["text"]) != 0) | (runs["mark"][1:] != runs["mark"][:-1])
            starts = np.flatnonzero(np.append(True, new)[: len(order)])
            fields = [runs["whole"].view(np.int64), runs["first"].astype(np.int32), runs["last"].astype(np.int32), runs["again"]]
            of_mark = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["whole", "first", "last", "again"])
            rows = batch.select(["id", "text_hash"]).take(pa.array(runs["text"][starts]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)).astype(np.int32)), of_mark)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(runs["mark"][starts].view(np.int64)), lists], names=["id", "text_hash", "mark", "runs"]
            )

    return find


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, firsts: pa.Array, sizes: pa.Array) -> pa.Array:
    """Each text without the lines of the given spans; null stays null."""
    rest = []
    for text, first, size in zip(texts, firsts, sizes):
        if text.is_valid:
            lines = text.as_py().split("\n")
            starts = first.values.to_numpy()
            change = np.bincount(starts, minlength=len(lines) + 1) - np.bincount(starts + size.values.to_numpy(), minlength=len(lines) + 1)
            rest.append("\n".join(compress(lines, np.cumsum(change) == 0)))
        else:
            rest.append(None)
    return pa.array(rest, pa.string())


def remove_repeated_lines(
    docs: DataFrame, least_lines: int = LEAST_LINES, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without repeated runs of lines, and ``n_removed``, the lines taken out.

    Runs are judged on the texts as given.  Rows with the same ``key`` do not count
    as repeats of each other; a null key counts as larger than all others.  Null
    texts stay null.  A column named ``n_removed`` is replaced.
    """
    own = [F.col(key).cast("long").alias("id"), F.xxhash64(F.col(text)).alias("text_hash")]
    rank = F.coalesce("id", F.lit(2**63 - 1))
    marks = stored(docs.select(*own, F.col(text).alias("text")).mapInArrow(_marks(least_lines, least_words), MARK_SCHEMA), "line-marks")

    def in_several(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy(column).agg(F.min(rank).alias("a"), F.max(rank).alias("b")).where("a < b").select(column, "a")

    met = marks.join(in_several(marks, "mark"), "mark").select("id", "text_hash", F.inline("runs")).where("not again")
    met = stored(met, "line-runs")
    later = met.join(in_several(met, "whole"), "whole").where(rank > F.col("a")).select("id", "text_hash", "first", "last")
    again = marks.select("id", "text_hash", F.inline("runs")).where("again").select("id", "text_hash", "first", "last")
    span = F.struct(F.col("first").alias("pos"), (F.col("last") - F.col("first") + 1).alias("len"))
    gone = later.union(again).groupBy(F.col("id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).agg(F.collect_set(span).alias("spans"))

    rows = docs.select(whole_row(docs).alias("doc"), *own)
    found = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    whole, repeats = F.col(f"doc.`{text}`"), F.col("spans").isNotNull()
    rest = _without_lines(F.when(repeats, whole), F.col("spans.pos"), F.col("spans.len"))
    columns = [c for c in docs.columns if c != "n_removed"]
    return found.select(
        *(F.when(repeats, rest).otherwise(whole).alias(text) if c == text else F.col(f"doc.`{c}`") for c in columns),
        F.when(repeats, covered_words("spans")).otherwise(F.lit(0).cast("long")).alias("n_removed"),
    )


def dedup_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document's text without the runs of lines that occur earlier, there or in another document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
