"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that parts words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it.

    A lambda over a longer expression would compute that expression anew for
    every element; here it is bound to a variable first.
    """
    return F.transform(F.array(value), body)[0]


def whole_row(docs: DataFrame) -> Column:
    """All columns of a table as one struct, whatever their names."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns))


def split_words(text: Column, parting: str = BLANKS, pattern: str = r"[ \t-\r]+") -> Column:
    """The words of a text between runs of ``parting`` characters; none for a null or empty text.

    ``pattern`` is the regular expression for such a run.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(parting))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, pattern))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower())).otherwise(
        F.lower(text)
    )


def window_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` words; none if there are fewer words."""
    return F.when(
        F.size(words) >= width,
        bind(
            word_hashes(words),
            lambda h: F.transform(
                F.sequence(F.lit(0), F.size(h) - width),
                lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))),
            ),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def covered_words(spans: Column) -> Column:
    """Number of positions inside any of the ``(pos, len)`` spans, overlaps counted once."""
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["pos"] + s["len"] - F.greatest(a["end"], s["pos"]))).alias("n"),
            F.greatest(a["end"], s["pos"] + s["len"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
