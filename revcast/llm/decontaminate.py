"""Finds benchmark passages in training documents and removes them.

Every benchmark item is cut into windows of consecutive words.  A bit table of
the windows' first words goes to every task and lets nearly all positions of a
document pass without further work; the few candidates are compared with the
windows themselves in a broadcast join.  Documents are never shuffled to find
the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.store import stored
from revcast.llm.text import bind, covered_words, lower_ascii, split_words, whole_row, word_hashes
from revcast.operators.sizes import broadcast_if_small

WIDTH = 10
#: Words of a window that the bit table looks at.
PROBE = 3
#: Most windows whose bit table and join side are sent to every task.  A larger
#: benchmark is joined by shuffle, with every position as a candidate.
BROADCAST_WINDOWS = 500_000
#: Characters that part words: ASCII other than digits and letters.
PARTING = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
PARTING_CHARS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def benchmark_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all other characters beyond ASCII."""
    return split_words(lower_ascii(text), PARTING_CHARS, f"[{PARTING}]+")


def benchmark_windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct ``(gram, len, item_ids)``: each window's words and the items that hold it.

    An item with fewer words than ``width`` is one window; one without words has none.
    """
    worded = items.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("w"))
    n = F.size("w")
    starts = F.sequence(F.lit(0), F.greatest(n - width, F.lit(0)))
    return (
        worded.where(n > 0)
        .select("item_id", F.least(n, F.lit(width)).alias("len"), "w", F.explode(starts).alias("i"))
        .select("item_id", "len", F.array_join(F.slice("w", F.col("i") + 1, F.col("len")), " ").alias("gram"))
        .groupBy("gram", "len")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _probe(hashes: Column, i: Column | int, length: int) -> Column:
    return F.xxhash64(*(F.get(hashes, F.lit(i) + k if isinstance(i, int) else i + k) for k in range(min(PROBE, length))))


def _bit_table(windows: DataFrame, length: int, count: int) -> tuple[Column, int]:
    """A constant array of 64-bit words with a bit set for the first words of each window."""
    bits = 1 << max(10, (64 * count - 1).bit_length())
    hashes = word_hashes(F.split("gram", " "))
    slots = windows.where(F.col("len") == length).select(
        bind(hashes, lambda h: _probe(h, 0, length)).bitwiseAND(bits - 1).alias("slot")
    )
    words = [0] * (bits // 64)
    for row in slots.distinct().collect():  # at most BROADCAST_WINDOWS numbers
        words[row.slot >> 6] |= 1 << (row.slot & 63)
    signed = ",".join(str(w - (1 << 64) if w >> 63 else w) for w in words)
    return F.split(F.lit(signed), ",").cast("array<bigint>"), bits


def find_spans(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text", width: int = WIDTH) -> DataFrame:
    """Per distinct ``keys``: ``n_words`` and ``spans``, the hits ``(pos, len, item_ids)``.

    ``keys`` must tell documents with different texts apart.  Null and wordless
    texts have no words and no spans; so has every document if ``items`` is empty.
    """
    windows = stored(benchmark_windows(items, width), "benchmark-windows")
    sizes = {r["len"]: r["count"] for r in windows.groupBy("len").count().collect()}  # one row a length
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    tables = {n: _bit_table(windows, n, c) for n, c in sizes.items()} if small else {}

    def candidates(words: Column, hashes: Column, length: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - length)
        if small:
            table, bits = tables[length]
            slots = F.transform(starts, lambda i: _probe(hashes, i, length).bitwiseAND(bits - 1))
            bit = lambda s: F.getbit(F.get(table, F.shiftright(s, 6).cast("int")), s.bitwiseAND(63).cast("int"))
            starts = F.array_compact(F.transform(slots, lambda s, i: F.when(bit(s) == 1, i)))
        return F.transform(
            F.when(F.size(words) >= length, starts).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(
                i.alias("pos"), F.lit(length).alias("len"), F.array_join(F.slice(words, i + 1, length), " ").alias("gram")
            ),
        )

    worded = docs.select(*keys, benchmark_words(F.col(text)).alias("w"))
    found = F.array().cast("array<struct<pos:int,len:int,gram:string>>")
    if sizes:
        found = bind(
            word_hashes(F.col("w")),
            lambda h: F.concat(*(candidates(F.col("w"), h, n) for n in sorted(sizes))),
        )
    scanned = worded.select(*keys, F.size("w").cast("long").alias("n_words"), F.explode_outer(found).alias("c")).select(
        *keys, "n_words", F.col("c.pos").alias("pos"), F.col("c.len").alias("len"), F.col("c.gram").alias("gram")
    )
    grams = windows.select("gram", "len", "item_ids")
    hits = scanned.join(F.broadcast(grams) if small else grams, ["gram", "len"], "left")
    return hits.groupBy(*keys).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("item_ids").isNotNull(), F.struct("pos", "len", "item_ids"))).alias("spans"),
    )


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words inside ``spans`` and what parts each from the next word."""
    pieces = F.regexp_extract_all(text, F.lit(f"([^{PARTING}]+[{PARTING}]*)"), F.lit(1))
    rest = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["pos"]) & (i < s["pos"] + s["len"])))
    return F.concat(F.regexp_extract(text, f"^[{PARTING}]*", 0), F.array_join(rest, ""))


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "documents", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` without the documents, or without the spans, that repeat benchmark windows.

    ``remove`` is ``"documents"`` or ``"spans"``.  Columns stay as they came.  Rows
    with equal texts get the same result; null texts stay.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    key = F.xxhash64(F.col(text))
    found = find_spans(docs.select(key.alias("__key"), text), items, ["__key"], text, width).where(F.size("spans") > 0)
    hits = broadcast_if_small(stored(found.select("__key", *["spans"] * (remove == "spans")), "benchmark-hits"))
    keyed = docs.select(whole_row(docs).alias("doc"), key.alias("__key"))
    if remove == "documents":
        return keyed.join(hits, "__key", "left_anti").select("doc.*")
    found = F.col(f"doc.{text}")
    cleaned = F.when(F.col("spans").isNull(), found).otherwise(without_spans(found, F.col("spans")))
    return keyed.join(hits, "__key", "left").select(
        *(cleaned.alias(text) if c == text else F.col(f"doc.`{c}`") for c in docs.columns)
    )


def report_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    items = spark.read.parquet(f"{location}/benchmark.parquet")
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["item_ids"]))))
    hit = covered_words(F.transform("spans", lambda s: F.struct(s["pos"], s["len"])))
    return (
        find_spans(docs, items, ["doc_id"])
        .select("doc_id", "n_words", hit.alias("n_hit"), ids.alias("items"))
        .select(
            "doc_id", "n_words", "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
