"""Ranks all documents for each of a set of search items.

Only words of the items matter, so a document is cut down to its bag: how often it
holds each of those words, and a number for its length.  Documents with the same
bag have the same scores.  They form a class, which is scored once, and the best
classes are then replaced by their documents in order of id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.decontaminate import PARTING, benchmark_words
from revcast.llm.store import stored
from revcast.llm.words import slices, split_texts

TOP = 10
#: Most different words in the items, and most items; both go to every task.
MOST_WORDS = 1_000_000
MOST_ITEMS = 20_000
#: Cells of the table of scores that a task holds at once.
CELLS = 4_000_000


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct ``(item_id, term)`` of ``items(item_id, text)``."""
    return items.select("item_id", F.explode(F.array_distinct(benchmark_words(F.col("text")))).alias("term")).distinct()


def bags(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n, bag`` of every row: its number of terms, and those of ``terms`` that it holds.

    A bag is a text of 32-bit numbers, the place in ``terms`` and the count of one
    term after another, so equal bags are equal values.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        known = pa.array(shared.value, pa.string())
        for batch in batches:
            for some in slices(batch):
                plain = pc.replace_substring_regex(pc.ascii_lower(some.column("text")), f"[{PARTING}]+", " ")
                distinct, places, sizes = split_texts(plain)
                found = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                term, owner = found[places], np.repeat(np.arange(len(sizes)), sizes)
                held = term >= 0
                cells, counts = np.unique(owner[held] * len(known) + term[held], return_counts=True)
                pairs = np.stack([cells % max(len(known), 1), counts], axis=1).astype("<u4")
                ends = np.searchsorted(cells, np.arange(len(sizes) + 1) * len(known))
                bag = [pairs[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(sizes), pa.array(bag, pa.binary())], names=["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").alias("text")).mapInArrow(count, "doc_id long, n long, bag binary")


def _document_counts(classes: DataFrame) -> DataFrame:
    """``term, df`` over ``classes(bag, docs)``."""

    def count(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column("bag")).to_numpy(zero_copy_only=False) // 8
            terms = np.frombuffer(b"".join(batch.column("bag").to_pylist()), dtype="<u4")[::2]
            docs = np.repeat(batch.column("docs").to_numpy(), sizes)
            found, which = np.unique(terms, return_inverse=True)
            total = np.zeros(len(found), dtype=np.int64)
            np.add.at(total, which, docs)
            yield pa.RecordBatch.from_pydict({"term": found.astype(np.int64), "df": total})

    return classes.select("bag", "docs").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _best_classes(classes: DataFrame, of_item: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """``item, class, first, score`` of every task's best classes for each item, with ties."""
    shared = classes.sparkSession.sparkContext.broadcast((of_item, weights))

    def score(batches):
        of_item, weights = shared.value
        holds = np.zeros((len(weights), len(of_item)))
        for item, terms in enumerate(of_item):
            holds[terms, item] = 1
        at_once = max(1, CELLS // max(len(weights), len(of_item), 1))
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                some = batch.slice(at, at_once)
                sizes = pc.binary_length(some.column("bag")).to_numpy(zero_copy_only=False) // 8
                pairs = np.frombuffer(b"".join(some.column("bag").to_pylist()), dtype="<u4").reshape(-1, 2).astype(np.int64)
                row = np.repeat(np.arange(len(sizes)), sizes)
                m, first = some.column("m").to_numpy()[row], some.column("first").to_numpy()
                parts = np.zeros((len(sizes), len(weights)))
                parts[row, pairs[:, 0]] = weights[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 8 * m))
                scores = (parts @ holds).T  # whole numbers below 2^53, so sums are exact
                for item, found in enumerate(scores):
                    good = np.flatnonzero(found > 0)
                    if len(good) > top:
                        good = good[found[good] >= np.partition(found[good], -top)[-top]]
                        good = good[np.lexsort((first[good], -found[good]))[:top]]
                    if len(good):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(good), item)), some.column("class").take(pa.array(good)), pa.array(first[good]), pa.array(found[good].astype(np.int64))],
                            names=["item", "class", "first", "score"],
                        )

    return classes.mapInArrow(score, "item long, class long, first long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` documents with the highest score above 0 for each item.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  Equal scores are
    ordered by ascending ``doc_id``.  Null and wordless texts are not ranked; items
    without words, and all items if there are no documents, have no rows.  Rows
    with the same ``item_id`` are one item.  Documents without an id are counted
    but not ranked.
    """
    spark = docs.sparkSession
    pairs = stored(item_terms(items), "item-terms")
    n_terms, n_items = pairs.agg(F.count_distinct("term"), F.count_distinct("item_id")).first()
    if n_terms > MOST_WORDS or n_items > MOST_ITEMS:
        raise ValueError(f"{n_items} items with {n_terms} words; rank at most {MOST_ITEMS} with {MOST_WORDS} at once")
    by_item: dict = {}
    for row in pairs.collect():  # bounded by the check above
        by_item.setdefault(row.item_id, []).append(row.term)
    terms = sorted({t for held in by_item.values() for t in held})
    place = {t: i for i, t in enumerate(terms)}

    counted = stored(bags(docs, terms), "bags").where("n > 0")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    length = F.expr(f"CAST(10 + ((90 * n * {n_docs}) div {n_words}) AS BIGINT)")
    rows = counted.where(F.length("bag") > 0).withColumn("m", length)
    classes = (
        rows.groupBy("bag", "m").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")).withColumn("class", F.monotonically_increasing_id())
    )
    classes = stored(classes, "bag-classes")
    df = np.zeros(len(terms))
    for row in _document_counts(classes).collect():  # as many rows as the items have words
        df[row.term] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df], dtype=np.int64)

    names = list(by_item)
    of_item = [np.array([place[t] for t in by_item[name]]) for name in names]
    ranked = classes.where("first IS NOT NULL").select("bag", "m", "class", "first")
    found = _best_classes(ranked, of_item, weights, top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = stored(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).drop("place"), "best-classes")

    # No more than ``top`` documents of a class can be among the best, so it is cut to its smallest ids.
    wanted = classes.join(F.broadcast(best.select("class").distinct()), "class").select("class", "bag", "m")  # top rows an item
    members = rows.where("doc_id IS NOT NULL").join(F.broadcast(wanted), ["bag", "m"]).select("class", "doc_id")
    by_id = Window.partitionBy("class").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top)
    expanded = best.join(members, "class").withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    named = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return expanded.where(F.col("rank") <= top).join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
