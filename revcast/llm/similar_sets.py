"""Links documents whose sets of word shingles have a high Jaccard similarity.

The hash range of shingles is cut into more cells than two similar sets can have
differences, so such sets have a cell with the same shingles.  Documents that share
a cell's content become candidates, which are compared by sketches and then exactly.
Unrelated texts rarely have all shingles of a cell in common, however many there are.

Short sets have too few shingles to fill cells.  They are put in a global order with
common shingles last; similar ones share one of the first few.

In groups too large for all pairs, every document is compared with some others first;
after that only pairs that are not yet connected are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.components import connect
from revcast.llm.store import stored
from revcast.llm.words import scramble, slices, window_sets

SHINGLE = 4
#: Least intersection in per cent of the union.
PERCENT = 85
#: Shingles up to which sets are found by their first shingles, not by cells.
SHORT = 64
#: Least per cent for cells; below, all sets are found by their first shingles.
LEAST_FOR_CELLS = 80
#: Slots in which shingles are counted to tell common ones.
SLOTS = 1 << 18
#: Documents under one token up to which all pairs are compared at once.
PAIRWISE = 3
#: Documents of a larger group with which all others are compared first.
HUBS = 2
#: Documents from which on a group's tokens get different hubs.
CROWD = 32
#: Shingles that a task handles at once, unless a single set has more.
AT_ONCE = 200_000
#: Most row numbers sent to every task to pick sets by; more are joined by shuffle.
MOST_SENT = 2_000_000
#: 64-bit words of the short sketch with which pairs of a larger group are told apart as they meet.
MARKS = 8


def shingle_sets(docs: DataFrame, key: str, text: str, width: int = SHINGLE) -> DataFrame:
    """``key, node, n, shingles`` of every row: its set, the set's size, and a hash that names the set."""

    def find(batches):
        for batch in batches:
            for some in slices(batch):
                flat, sizes = window_sets(pc.ascii_lower(some.column("text")), width)
                ends = np.cumsum(sizes)
                total = np.concatenate([[0], np.cumsum(scramble(flat, 7))]).astype(np.uint64)
                nodes = scramble(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
                sets = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flat.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [some.column("key"), pa.array(nodes), pa.array(sizes), sets], names=["key", "node", "n", "shingles"]
                )

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(find, f"key {kind}, node long, n long, shingles array<long>")


def _pieces(batches):
    """Batches with a column ``n`` cut to about ``AT_ONCE`` shingles, without repeated nodes."""
    for batch in batches:
        _, once = np.unique(batch.column("node").to_numpy(), return_index=True)  # copies have the same set
        piece = np.cumsum(batch.column("n").to_numpy()[once]) // AT_ONCE
        for rows in np.split(once, np.flatnonzero(np.diff(piece)) + 1):
            if len(rows):
                yield batch.take(pa.array(rows))


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]].view(np.uint64), np.diff(offsets)


def common_levels(sets: DataFrame) -> bytes:
    """For every slot of shingles 0, or more the more its count exceeds what chance explains."""

    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            flat, _ = _lists(batch.column("shingles"))
            for at in range(0, len(flat), AT_ONCE):
                total += np.bincount((flat[at : at + AT_ONCE] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": used, "n": total[used]})

    counts = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = np.zeros(SLOTS)
    for row in counts.collect():  # at most SLOTS rows
        found[row.slot] = row.n
    over = found - found.mean()
    high = over > 6 * np.sqrt(found.mean()) + 8
    return np.where(high, 1 + np.log2(np.maximum(over, 1)), 0).astype(np.uint8).tobytes()


def first_shingles(flat: np.ndarray, sizes: np.ndarray, levels: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set that a similar set must share one of, and how many each set has."""
    level = levels[(flat % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
    ranks = level << np.uint64(58) | scramble(flat, 100) >> np.uint64(6)
    takes = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    ends = np.cumsum(sizes)
    parts = [np.partition(ranks[e - s : e], t - 1)[:t] for e, s, t in zip(ends.tolist(), sizes.tolist(), takes.tolist()) if s]
    return np.concatenate(parts) if parts else ranks, takes


def most_unlike(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The most shingles in which similar sets of ``a`` and ``b`` shingles differ."""
    return (100 - percent) * (a + b) // (100 + percent)


def cell_counts(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Into how many cells the hash range is cut for sets of these sizes.

    A larger set has the cells of a smaller one, but some of them halved.  The
    cells that two similar sets have in common outnumber their differences, with
    some to spare for cells with few shingles.
    """
    return np.ceil(1.05 * (100 - percent) / (2 * percent - 100) * sizes + 0.6 * np.sqrt(sizes)).astype(np.int64)


def first_cells(flat: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of cell contents of which similar sets share one, and the place of the set that each belongs to.

    ``flat`` holds each set's shingles in ascending order.  Every set leaves out as
    many cells as it surely shares with a similar one, less one: those with the fewest
    shingles, as single shingles are often common.
    """
    cells = cell_counts(sizes, percent)
    depth = np.frexp(cells)[1]  # bits that number the halved cells; the others have one bit less
    halved = cells - (1 << (depth - 1))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (flat >> (64 - depth)[owner].astype(np.uint64)).astype(np.int64)
    place = np.where(place >> 1 < halved[owner], place, place & ~1)
    starts = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(owner) != 0)))
    contents, owners = np.add.reduceat(scramble(flat, 11), starts), owner[starts]
    held = np.diff(np.append(starts, len(flat)))

    # Cells that a set may not share with a similar one: halved in one of them, or with a difference.
    least, most = -(-sizes * percent // 100), sizes * 100 // percent
    above = cell_counts(most, percent) - cells + most_unlike(sizes, most, percent)
    below = 2 * (cells - cell_counts(least, percent)) + most_unlike(least, sizes, percent) + 1
    takes = np.maximum(above, below) + 1
    ends = np.cumsum(sizes)
    for at in np.flatnonzero(np.bincount(owners, minlength=len(sizes)) < takes).tolist():  # few sets need empty cells too
        every = np.arange(1 << depth[at])
        every = every[(every >> 1 < halved[at]) | (every & 1 == 0)]
        empty = np.setdiff1d(every, place[ends[at] - sizes[at] : ends[at]])
        bits = np.where(empty >> 1 < halved[at], depth[at], depth[at] - 1).astype(np.uint64)
        first = empty.astype(np.uint64) << np.uint64(64 - depth[at])  # the least hash in the cell
        contents, owners = np.append(contents, scramble(first + bits, 12)), np.append(owners, np.full(len(empty), at))
        held = np.append(held, np.zeros(len(empty), dtype=held.dtype))
    order = np.lexsort((contents, -held, owners))
    contents, owners = contents[order], owners[order]
    rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
    return contents[rank < takes[owners]], owners[rank < takes[owners]]


def sketch_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words for a sketch with at least twice as many cells as shingles, a power of two."""
    return 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)


def parity_sketches(flat: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether an odd number of each set's shingles falls into each cell, in ``words`` 64-bit words a set.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    ends = np.cumsum(words)
    cells = (scramble(flat, 3) % np.repeat(64 * words, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(64 * (ends - words), sizes) + cells, minlength=64 * int(ends[-1])) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _unlike(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded to half."""

    def folded(x: Column, y: Column) -> Column:
        half = F.size(y)
        return F.when(F.size(x) > half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(x)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _entries(sets: DataFrame, levels: bytes, percent: int) -> DataFrame:
    """``token, node``: similar sets have a token in common."""
    short = SHORT if percent >= LEAST_FOR_CELLS else np.inf

    def find(batches):
        table = np.frombuffer(levels, dtype=np.uint8)
        for some in _pieces(batches):
            sizes = some.column("n").to_numpy()
            nodes = some.column("node").to_numpy()
            few, many = np.flatnonzero(sizes * percent <= short * 100), np.flatnonzero(sizes > short)
            if len(few):
                tokens, takes = first_shingles(*_lists(some.column("shingles").take(pa.array(few))), table, percent)
                yield pa.RecordBatch.from_pydict({"token": tokens.view(np.int64), "node": np.repeat(nodes[few], takes)})
            if len(many):
                tokens, owners = first_cells(*_lists(some.column("shingles").take(pa.array(many))), percent)
                yield pa.RecordBatch.from_pydict({"token": tokens.view(np.int64), "node": nodes[many][owners]})

    return sets.select("node", "n", "shingles").mapInArrow(find, "token long, node long")


def _meetings(entries: DataFrame) -> DataFrame:
    """``token, node, docs`` of the tokens that ``docs`` sets share, once for all tokens of the same sets."""
    own = Window.partitionBy("token")
    ends = entries.select("token", "node", F.min("node").over(own).alias("least"), F.max("node").over(own).alias("most"))
    shared = ends.where("least < most").select("token", "node").distinct()
    members = F.bit_xor(F.xxhash64("node")).over(own)
    return shared.select(members.alias("token"), "node", F.count("*").over(own).alias("docs")).distinct()


def _marks(sets: DataFrame) -> DataFrame:
    """``node, n, marks``: the size and short sketch of every set."""

    def find(batches):
        for some in _pieces(batches):
            bits = parity_sketches(*_lists(some.column("shingles")), np.full(some.num_rows, MARKS))
            ends = pa.array(np.arange(0, len(bits) + 1, MARKS, dtype=np.int32))
            marks = pa.ListArray.from_arrays(ends, pa.array(bits))
            yield pa.RecordBatch.from_arrays([some.column("node"), some.column("n"), marks], names=["node", "n", "marks"])

    return sets.select("node", "n", "shingles").mapInArrow(find, "node long, n long, marks array<long>").dropDuplicates(["node"])


def _sketches(sets: DataFrame) -> DataFrame:
    """``node, n, sketch``: the size and long sketch of every set."""

    def find(batches):
        for some in _pieces(batches):
            flat, sizes = _lists(some.column("shingles"))
            words = sketch_words(sizes)
            ends = pa.array(np.append(0, np.cumsum(words)).astype(np.int32))
            sketch = pa.ListArray.from_arrays(ends, pa.array(parity_sketches(flat, sizes, words)))
            yield pa.RecordBatch.from_arrays([some.column("node"), some.column("n"), sketch], names=["node", "n", "sketch"])

    return sets.select("node", "n", "shingles").mapInArrow(find, "node long, n long, sketch array<long>")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _within(unlike: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles that differ in at least ``unlike`` can be similar enough."""
    return unlike * (100 + percent) <= (100 - percent) * (a + b)


def _marks_fit(a: Column, b: Column, percent: int) -> Column:
    """Whether two entries can be similar enough by their sizes and short sketches."""
    unlike = sum((F.bit_count(F.get(a["marks"], i).bitwiseXOR(F.get(b["marks"], i))) for i in range(1, MARKS)), F.bit_count(F.get(a["marks"], 0).bitwiseXOR(F.get(b["marks"], 0))))
    return _sizes_fit(a["n"], b["n"], percent) & _within(unlike, a["n"], b["n"], percent)


def _of_nodes(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets that ``pairs`` name, one row for all copies of a set."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = sets.select("node", "row").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    rows = stored(rows.select("row"), "set-rows")
    if rows.count() <= MOST_SENT:
        rows = F.broadcast(rows)
    return sets.join(rows, "row", "left_semi").select("node", "n", "shingles")


def _both_sides(pairs: DataFrame, of_node: DataFrame) -> DataFrame:
    left, right = (of_node.select(*(F.col(c).alias(f"{c}_{side}") for c in of_node.columns)) for side in "ab")
    return pairs.join(left, F.col("a") == F.col("node_a")).join(right, F.col("b") == F.col("node_b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough."""
    pairs = stored(pairs.distinct(), "set-pairs")
    meet = _both_sides(pairs, stored(_sketches(_of_nodes(sets, pairs)), "set-sketches")).where(_sizes_fit(F.col("n_a"), F.col("n_b"), percent))
    unlike = _unlike(F.col("sketch_a"), F.col("sketch_b"))
    near = stored(meet.where(_within(unlike, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"), "near-sets")
    both = _both_sides(near, _of_nodes(sets, near))
    same = both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), F.size(F.array_intersect("shingles_a", "shingles_b")).alias("same"))
    return stored(same.where(F.col("same") * 100 >= (F.col("n") - F.col("same")) * percent).select("a", "b"), "set-links")


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(node, root)`` of every set in ``sets(row, node, n, shingles)`` that is linked with another one.

    Sets without shingles are linked with nothing.
    """
    entries = stored(_meetings(_entries(sets, common_levels(sets), percent)), "set-entries")
    a, b = (entries.where(F.col("docs") <= PAIRWISE).select("token", F.col("node").alias(side)) for side in "ab")
    few = a.join(b, "token").where("a < b").select("a", "b")
    large = entries.where(F.col("docs") > PAIRWISE)
    if large.isEmpty():
        return connect(_linked(few, sets, percent))
    large = stored(large.join(_marks(sets), "node"), "crowded-entries")
    # Tokens of small groups have the same hubs, so most of their pairs come up once; those of
    # large ones have different hubs, so each document meets many others.
    kind = F.pmod("token", F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.col("docs") / CROWD, F.lit(1))))).cast("long"))
    drawn = [F.min_by(F.struct("node", "n", "marks"), F.xxhash64("node", kind, F.lit(i))) for i in range(HUBS)]
    hubs = large.groupBy("token").agg(F.array(*drawn).alias("hubs")).select("token", F.explode("hubs").alias("hub"))
    own = F.struct("n", "marks")
    with_hubs = large.join(hubs, "token").where((F.col("node") != F.col("hub.node")) & _marks_fit(own, F.col("hub"), percent))
    first = with_hubs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
    links = _linked(few.union(first), sets, percent)

    # Pairs that no chain of links connects yet: one of them is outside its group's main component.
    roots = stored(connect(links), "set-roots")
    placed = stored(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed-sets")
    main = placed.groupBy("token", "root").count().groupBy("token").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    placed = placed.join(main, "token").select("token", "node", "n", "marks", "root", (F.col("root") == F.col("main")).alias("is_main"))
    rest, other = placed.where("not is_main").alias("a"), placed.alias("b")
    sides = (F.struct(f"{side}.n", f"{side}.marks") for side in "ab")
    open_pairs = (
        rest.join(other, "token")
        .where(F.expr("a.root != b.root and (b.is_main or a.node < b.node)") & _marks_fit(*sides, percent))
        .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    )
    return connect(links.union(_linked(open_pairs, sets, percent)))


def group_similar(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` of every row of ``docs``.

    Rows are linked if ``percent`` of all distinct shingles of both are in both;
    ``component_id`` is the smallest key that links reach.  Texts with fewer words
    than a shingle have one, of all their words.  Null and wordless texts have none
    and stay alone.  Repeated rows are copies of each other.  A null key counts as
    no key: it is never a ``component_id`` unless its group has no other.
    """
    sets = stored(shingle_sets(docs, key, text, width).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    roots = stored(link_sets(sets.where("n > 0"), percent), "set-roots")
    nodes = sets.where("n > 0").groupBy("node").agg(F.min("key").alias("first"))
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(named.join(least, "root").select("node", "component_id"), "set-groups")
    rows = sets.select("key", "node", "n").join(found, "node", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return rows.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def label_similar(spark: SparkSession, location: str) -> DataFrame:
    """Every document's number of distinct shingles and the smallest document id of its group."""
    return group_similar(spark.read.parquet(f"{location}/documents.parquet"))
