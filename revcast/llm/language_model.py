"""Scores texts with a word-pair language model learned from the same corpus.

The model is a weighted automaton.  Every word of the training texts is a state;
an arc leads from it to each word that followed it, and a failure arc, with the
cost of backing off, to the root, which has an arc for every word.  A text is
scored in one pass from left to right that carries the state along.

No task holds the whole model.  Documents are gathered in chunks; a chunk asks
for the corpus counts of just the words and pairs it has, each once, and builds
the part of the automaton that its own texts can reach.  Counts are summed in
shards of equal size, so a very frequent word costs no task more than a rare one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.store import bucketed, stored
from revcast.llm.words import places_by_value

CHUNK_TOKENS = 2_000_000
SHARD_TOKENS = 4_000_000
#: How many times its own chance an unseen word counts after a known one.
BACKOFF = 300.0
#: The end of a text, which is a token; no word is empty.
END = ""


def _chunks(batches):
    """Rows of ``(chunk, doc_ids, held_out, sizes, words, tokens)``; ``tokens`` index ``words``."""
    part, serial = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        at = 0
        lengths = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        while at < batch.num_rows:
            read = lengths[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(lengths, read + 5 * CHUNK_TOKENS, side="right")))
            split = pc.ascii_split_whitespace(texts.slice(at, upto - at))
            flat = split.flatten()
            real = pc.not_equal(flat, END).to_numpy(zero_copy_only=False)
            ends = split.offsets.to_numpy() - split.offsets[0].as_py()
            sizes = np.diff(np.concatenate([[0], np.cumsum(real)])[ends])
            coded = pa.concat_arrays([pa.array([END]), flat.filter(pa.array(real))]).dictionary_encode()
            tokens = np.insert(coded.indices.to_numpy()[1:], np.cumsum(sizes), 0).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "chunk": pa.array([(part << 32) + serial], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(at, upto - at)], pa.list_(pa.int64())),
                    "held_out": pa.array([batch.column("held_out").slice(at, upto - at)], pa.list_(pa.bool_())),
                    "sizes": pa.array([sizes + 1], pa.list_(pa.int64())),
                    "words": pa.array([coded.dictionary], pa.list_(pa.string())),
                    "tokens": pa.array([tokens.tobytes()], pa.binary()),
                }
            )
            serial, at = serial + 1, upto


CHUNK_SCHEMA = "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, words array<string>, tokens binary"


class Chunk:
    """The words and word pairs of one chunk, in an order that depends on the chunk alone."""

    def __init__(self, row: dict):
        self.tokens = np.frombuffer(row["tokens"].as_buffer(), dtype=np.int32)
        self.sizes = row["sizes"].values.to_numpy()
        self.held_out = row["held_out"].values.to_numpy(zero_copy_only=False).astype(bool)
        words = row["words"].values.to_numpy(zero_copy_only=False)
        self.n_words = len(words)
        self.hashes = pd.util.hash_array(words, categorize=False)
        before = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)  # each text follows an end
        pairs = before * self.n_words + self.tokens
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)
        first, second = np.divmod(self.pairs, self.n_words)
        mixed = (self.hashes[first] * np.uint64(0x9E3779B97F4A7C15)) ^ (self.hashes[second] >> np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.pair_hashes = mixed ^ (mixed >> np.uint64(31))

    def questions(self, shards: int):
        """``(order, shard, which keys, key bytes)`` of words (1) and pairs (2)."""
        for order, keys, width in ((1, self.hashes, 8), (2, self.pair_hashes, 6)):
            shard = (keys >> np.uint64(16)) % np.uint64(shards) if order == 1 else (keys >> np.uint64(40)) % np.uint64(shards)
            raw = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            for s, which in places_by_value(shard):
                yield order, s, which, np.ascontiguousarray(raw[which]).tobytes()

    def training_counts(self) -> dict[int, np.ndarray]:
        used = np.repeat(~self.held_out, self.sizes)
        return {
            1: np.bincount(self.tokens[used], minlength=self.n_words),
            2: np.bincount(self.pair_at[used], minlength=len(self.pairs)),
        }


def _ask(shards: int):
    def ask(own: pa.Table) -> pa.Table:
        chunk = Chunk({name: own.column(name)[0] for name in own.schema.names})
        counts = chunk.training_counts()
        orders, dealt, places, keys = zip(*chunk.questions(shards))
        return pa.table(
            {
                "kind": pa.array(orders, pa.int32()),
                "shard": pa.array(dealt, pa.int32()),
                "chunk": pa.array([own.column("chunk")[0].as_py()] * len(keys), pa.int64()),
                "keys": pa.array(keys, pa.binary()),
                "counts": pa.array([counts[o][which].astype("<u4").tobytes() for o, which in zip(orders, places)], pa.binary()),
            }
        )

    return ask


def _sum_counts(asked: pa.Table) -> pa.Table:
    """For each chunk the corpus counts of its keys; in a last row how many keys occur at all."""
    width = 8 if asked.column("kind")[0].as_py() == 1 else 6
    keys = [np.frombuffer(k.as_buffer(), dtype=np.uint8).reshape(-1, width) for k in asked.column("keys")]
    ends = np.cumsum([len(k) for k in keys])
    wide = np.zeros((int(ends[-1]), 8), dtype=np.uint8)
    wide[:, :width] = np.concatenate(keys)
    _, which = np.unique(wide.view("<u8").ravel(), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c.as_buffer(), dtype="<u4") for c in asked.column("counts")])
    totals = np.bincount(which, weights=counts).astype("<u8")
    width = "<u4" if totals.max(initial=0) < 2**32 else "<u8"
    answers = [part.tobytes() for part in np.split(totals.astype(width)[which], ends[:-1])]
    n = len(answers)
    return pa.table(
        {
            "kind": pa.array([asked.column("kind")[0].as_py()] * (n + 1), pa.int32()),
            "shard": pa.array([asked.column("shard")[0].as_py()] * (n + 1), pa.int32()),
            "chunk": pa.array([*asked.column("chunk").to_pylist(), None], pa.int64()),
            "totals": pa.array([*answers, None], pa.binary()),
            "distinct": pa.array([0] * n + [int((totals > 0).sum())], pa.int64()),
        }
    )


def traverse(chunk: Chunk, word_counts: np.ndarray, pair_counts: np.ndarray, n_train: int, n_distinct: int, backoff: float = BACKOFF):
    """Log10 probability of every text of the chunk under the word model and under the automaton.

    All texts advance together, one token at a time, each with its own state.
    """
    root = np.log10((word_counts + 0.5) / (n_train + 0.5 * (n_distinct + 1)))
    failure = np.log10(backoff / (word_counts + backoff))
    seen = np.flatnonzero(pair_counts)
    arcs = chunk.pairs[seen]
    first, second = np.divmod(arcs, chunk.n_words)
    weights = np.log10((pair_counts[seen] + backoff * 10 ** root[second]) / (word_counts[first] + backoff))

    by_length = np.argsort(-chunk.sizes, kind="stable")
    starts, sizes = (np.cumsum(chunk.sizes) - chunk.sizes)[by_length], chunk.sizes[by_length]
    plain, score = np.zeros(len(sizes)), np.zeros(len(sizes))
    state = np.zeros(len(sizes), dtype=np.int64)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    for step, n in enumerate(active):
        word = chunk.tokens[starts[:n] + step].astype(np.int64)
        key = state[:n] * chunk.n_words + word
        arc = np.minimum(np.searchsorted(arcs, key), max(0, len(arcs) - 1))
        plain[:n] += root[word]
        backed_off = failure[state[:n]] + root[word]
        score[:n] += np.where(arcs[arc] == key, weights[arc], backed_off) if len(arcs) else backed_off
        state[:n] = word
    place = np.argsort(by_length)
    return plain[place], score[place]


def score_texts(docs: DataFrame, held_out: Column, backoff: float = BACKOFF) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model of those that are not ``held_out``.

    Null texts count as empty, which have the end as their only token.  Repeated
    rows are all learned from and all scored.  If every row is held out, all
    tokens are unknown and equally likely.  The chunks stay in the warehouse as a
    table named ``model_chunks_...``, since the result is read from it.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_bytes = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = bucketed(source.mapInArrow(_chunks, CHUNK_SCHEMA), "chunk", max(8, n_bytes // (5 * CHUNK_TOKENS)), "model_chunks")
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    used = F.aggregate(F.zip_with("sizes", "held_out", lambda n, out: F.when(out, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, n: a + n)
    n_all, n_train = chunks.agg(F.coalesce(F.sum(tokens), F.lit(0)), F.coalesce(F.sum(used), F.lit(0))).first()
    shards = max(8, n_all // SHARD_TOKENS)
    by_chunk = chunks.groupBy("chunk")
    asked = by_chunk.applyInArrow(_ask(shards), "kind int, shard int, chunk long, keys binary, counts binary")
    answers = stored(
        asked.repartition(4 * shards, "kind", "shard")
        .groupBy("kind", "shard")
        .applyInArrow(_sum_counts, "kind int, shard int, chunk long, totals binary, distinct long"),
        "model-counts",
    )
    n_distinct = answers.where("kind = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def score(own: pa.Table, counted: pa.Table) -> pa.Table:
        chunk = Chunk({name: own.column(name)[0] for name in own.schema.names})
        found = {(k.as_py(), s.as_py()): t for k, s, t in zip(counted.column("kind"), counted.column("shard"), counted.column("totals"))}
        counts = {1: np.zeros(chunk.n_words), 2: np.zeros(len(chunk.pairs))}
        for order, shard, which, _ in chunk.questions(shards):
            totals = found[order, shard].as_buffer()
            counts[order][which] = np.frombuffer(totals, dtype=f"<u{totals.size // len(which)}")
        plain, scores = traverse(chunk, counts[1], counts[2], n_train, n_distinct, backoff)
        known = np.add.reduceat(counts[1][chunk.tokens] > 0, np.cumsum(chunk.sizes) - chunk.sizes, dtype=np.int64)
        return pa.table(
            {
                "doc_id": own.column("doc_ids")[0].values,
                "held_out": own.column("held_out")[0].values,
                "n_tokens": pa.array(chunk.sizes),
                "n_known": pa.array(known),
                "train_tokens": pa.array(np.full(len(known), n_train)),
                "base_score": pa.array(plain),
                "score": pa.array(scores),
            }
        )

    counted = answers.where("chunk is not null").drop("distinct")
    return by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def score_documents(spark: SparkSession, location: str) -> DataFrame:
    """Score every document; a fifth of them, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
