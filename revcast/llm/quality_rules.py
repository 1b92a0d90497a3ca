"""Quality rules for documents, run as a cascade that rejects early and cheaply.

Every rule is a column expression that is true for a document to reject.  The
cascade measures each rule on a bounded sample, orders the rules by documents
rejected per second, and evaluates them in one ``CASE`` that stops at the first
rule that fits.  The order changes the cost, never which documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.text import BLANKS, bind, covered_words, split_words, window_hashes

#: Most rows on which the cost and the selectivity of the rules are measured.
SAMPLE_ROWS = 2000
WORDS = "__words"


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Words that lie in runs of ``width`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(
            placed,
            lambda p: F.filter(
                p,
                lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)),
            ),
        )
        return covered_words(
            F.transform(repeated, lambda x: F.struct(x["i"].alias("pos"), F.lit(width).alias("len")))
        )

    return bind(
        window_hashes(words, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)),
    )


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at.  A null text counts as an empty one.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, see :func:`repeated_window_words`;
    ``n_shouted``, words that end in two exclamation marks.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
        "n_shouted": F.size(F.filter(words, lambda w: w.endswith("!!"))).cast("long"),
    }


def base_rules(m: dict[str, Column]) -> dict[str, Column]:
    """Too few words, or over a fifth of the words in repeated five-word runs."""
    return {
        "too_short": m["n_words"] < 10,
        "repeated_runs": 100 * m["n_repeat_words"] > 20 * m["n_words"],
    }


def default_rules(m: dict[str, Column]) -> dict[str, Column]:
    """The base rules and those against symbol noise, copied lines, shouting and odd word lengths."""
    return base_rules(m) | {
        "symbols": 5 * m["n_symbols"] > m["n_words"],
        "copied_lines": 10 * m["n_dup_lines"] > m["n_words"],
        "shouting": 5 * m["n_shouted"] > m["n_words"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }


def cascade_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by documents rejected per second of work on a sample, best first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.sample(min(1.0, sample_rows / total), seed=7).persist()
    try:
        def timed(rule: Column) -> tuple[float, float]:
            start = time.monotonic()
            hits = sample.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("double"))).first()[0]
            return time.monotonic() - start, hits or 0.0

        timed(F.lit(True))
        idle = timed(F.lit(True))[0]
        figures = {name: timed(rule) for name, rule in rules.items()}
    finally:
        sample.unpersist()
    gain = {name: hits / max(seconds - idle, 1e-3) for name, (seconds, hits) in figures.items()}
    return sorted(rules, key=lambda name: -gain[name])


def first_broken(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the row, null if none does."""
    case = F.lit(None).cast("string")
    for name in reversed(order):
        case = F.when(rules[name], F.lit(name)).otherwise(case)
    return case


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no default rule rejects, with their columns as they came.

    Null and blank texts have no words and are rejected as too short; repeated
    rows are judged alike; an empty table stays empty.
    """
    order = cascade_order(
        docs.select(text, split_words(F.col(text)).alias(WORDS)), default_rules(measures(F.col(text), F.col(WORDS)))
    )
    # Bound, the words are split once for all rules; as a column, each rule in the filter would split them anew.
    broken = bind(split_words(F.col(text)), lambda words: first_broken(default_rules(measures(F.col(text), words)), order))
    return docs.where(broken.isNull())


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's measures, whether the base rules reject it, and the cascade's verdict."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    worded = docs.withColumn(WORDS, split_words(F.col("text")))
    lazy = default_rules(measures(F.col("text"), F.col(WORDS)))
    order = cascade_order(worded, lazy)
    measured = measures(F.col("text"), F.col(WORDS))
    shouted = measured.pop("n_shouted")  # only looked at where no rule before it fits
    found = worded.select("doc_id", WORDS, *(c.alias(n) for n, c in measured.items()))
    m = {name: F.col(name) for name in measured} | {"n_shouted": shouted}
    base, rules = base_rules(m), default_rules(m)
    kept = first_broken(rules, order).isNull()
    judged = found.select("*", (base["too_short"] | base["repeated_runs"]).alias("base_failed"), kept.alias("kept"))
    # The reason is the first in the rules' own order, so it does not change with the cascade's.
    return judged.select(
        "doc_id", *measured, "base_failed", "kept", F.when(~F.col("kept"), first_broken(rules, list(rules))).alias("broken_rule")
    )
