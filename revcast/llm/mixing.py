"""Mixes sources to target weights, down a tree such as domain, language, source.

A token budget goes from the root down.  Each node splits what it gets among its
children by weight.  A child cannot take more than its tokens times
``max_epochs``; what it leaves goes to its siblings first and, only when all of
them are full, to the branches further up.  Each leaf then gives whole epochs of
its documents and, of the next one, a prefix in an order that the seed fixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.store import stored
from revcast.llm.text import split_words, whole_row

SEED = 17
MAX_EPOCHS = 4
#: A node without a stated weight counts with its tokens to this power, so small sources gain.
TEMPER = 0.7
#: Documents of a leaf that are put in exact order at once when its last prefix is cut.
AT_ONCE = 2000

DOMAINS = {"short": 0.2, "long": 0.8}


def _name(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit("(none)"))


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], tokens: int | None, max_epochs: int, temper: float
) -> DataFrame:
    """``leaves(*levels, n_tokens, n_docs)`` with ``budget``, the tokens each leaf is to give.

    ``tokens`` is the whole budget; by default all tokens there are.
    """
    stated = F.create_map(*(x for path, w in weights.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w))))) if weights else None
    nodes = leaves
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        size = F.sum("n_tokens").over(Window.partitionBy(*path)).cast("double")
        own = F.pow(size, F.lit(temper))
        if stated is not None:
            own = F.coalesce(F.try_element_at(stated, F.concat_ws("\x1f", *path)), own)
        nodes = nodes.withColumn(f"w{depth}", own).where(F.col(f"w{depth}") > 0)
    nodes = nodes.withColumn("room", F.col("n_tokens").cast("double") * max_epochs)
    whole = F.lit(float(tokens)) if tokens is not None else F.sum("n_tokens").over(Window.partitionBy()).cast("double")
    nodes = nodes.withColumn("budget", whole)
    for depth in range(1, len(levels) + 1):
        above, path = levels[: depth - 1], levels[:depth]
        children = nodes.groupBy(*path).agg(F.first("budget").alias("b"), F.first(f"w{depth}").alias("w"), F.sum("room").alias("c"))
        by_fill = Window.partitionBy(*above).orderBy(F.col("c") / F.col("w"), *path)
        full = F.coalesce(F.sum("c").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("w").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # What is left for a unit of weight is largest at the first child that does not fill up.
        shares = children.withColumn("rate", (F.col("b") - full) / open_weight)
        level = F.max("rate").over(Window.partitionBy(*above))
        given = shares.withColumn("given", F.least("c", level * F.col("w"))).select(*path, "given")
        nodes = nodes.drop("budget").join(given, path).withColumnRenamed("given", "budget")
    return nodes.select(*levels, "n_tokens", "n_docs", "budget")


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple[str, ...], float],
    n_tokens: Column,
    tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    temper: float = TEMPER,
) -> DataFrame:
    """The rows that the mixture takes: ``doc``, a row of ``docs``, and each ``epoch`` that takes it.

    ``levels`` names the tree's levels from the root down and ``weights`` the
    weight of a path such as ``("long", "de")`` among its siblings; 0 leaves a
    branch out.  Null values of a level form a branch "(none)".  A document that
    crosses the budget is taken if that lands closer to it.  Rows without tokens are taken with every
    whole epoch.  Rows equal in all columns are taken together.
    """
    path = [f"__{k}" for k in range(len(levels))]
    row = F.xxhash64(F.lit(seed), whole_row(docs))
    keys = [*(_name(c).alias(p) for p, c in zip(path, levels.values())), row.alias("__row")]
    light = stored(docs.select(*keys, n_tokens.cast("long").alias("n")), "mixture-rows")
    names = dict(zip(path, levels))
    leaves = light.groupBy(*path).agg(F.sum("n").alias("n_tokens"), F.count("*").alias("n_docs")).withColumnsRenamed(names).where("n_tokens > 0")
    budgets = leaf_budgets(leaves, list(levels), weights, tokens, max_epochs, temper).withColumnsRenamed({v: k for k, v in names.items()})
    plan = stored(
        budgets.withColumn("whole", F.floor(F.round(F.col("budget")) / F.col("n_tokens")).cast("int"))
        .withColumn("rest", F.round(F.col("budget")) - F.col("whole") * F.col("n_tokens"))
        .withColumn("parts", F.ceil(F.col("n_docs") / AT_ONCE))
        .select(*path, "whole", "rest", "parts"),
        "mixture-plan",
    )

    place = F.xxhash64(F.col("whole"), F.col("__row"))
    part = F.floor((place.cast("double") / 2.0**64 + 0.5) * F.col("parts"))
    placed = light.join(plan.where("rest > 0"), path).select(*path, "n", "rest", place.alias("place"), part.alias("part"))
    sums = placed.groupBy(*path, "part").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    before = F.sum("n").over(Window.partitionBy(*path).orderBy("part")) - F.col("n")
    cut = sums.withColumn("before", before).where("before < rest and before + n >= rest").select(*path, "part", "before")
    in_part = Window.partitionBy(*path).orderBy("place")
    middle = F.col("before") + F.sum("n").over(in_part) - F.col("n") / 2
    last = (
        placed.join(cut, [*path, "part"])
        .groupBy(*path, "rest", "before", "place")
        .agg(F.sum("n").alias("n"))
        .withColumn("inside", middle <= F.col("rest"))
        .groupBy(*path)
        .agg(F.coalesce(F.max(F.when(F.col("inside"), F.col("place"))), F.min("place") - 1).alias("last"))
    )
    chosen = stored(plan.join(last, path, "left"), "mixture-cuts")
    whole = F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(F.array().cast("array<int>"))
    epochs = F.when(place <= F.col("last"), F.concat(whole, F.array("whole"))).otherwise(whole)
    taken = docs.select(whole_row(docs).alias("doc"), *keys).join(chosen, path)
    return taken.select("doc", F.explode(epochs).alias("epoch"))


def document_levels(text: Column, lang: Column, source: Column) -> dict[str, Column]:
    """Domain (short texts and long ones), language and source of a document."""
    return {"domain": F.when(F.length(text) >= 1000, "long").otherwise("short"), "lang": lang, "source": source}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed to the default weights of domains, as many words as there were, by :func:`mix`."""
    return mix(docs, document_levels(F.col("text"), F.col("lang"), F.col("source")), {(k,): v for k, v in DOMAINS.items()}, F.size(split_words(F.col("text"))))


def mixture_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """The documents of the default mixture, once for each epoch that takes them."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    levels = document_levels(F.col("doc.text"), F.col("doc.lang"), F.col("doc.source"))
    return mix_documents(docs).select("doc.doc_id", *(c.alias(n) for n, c in levels.items()), "epoch")
