"""Removes passages that repeat, byte for byte, in a document with a smaller id.

A repeat is a window of ``WIDTH`` bytes.  Windows are grouped by 64-bit hashes in
two passes, and one that the first pass settles does not enter the second:

1. Windows are grouped by the least gram of half their size in them, their *digit*.  Neighbouring
   windows mostly share it, so they are handled together, as a *run*.  A run that
   also stands in a smaller document is repeated as a whole.
2. Of the others only runs whose digit also heads a different run can hold
   repeated windows.  Their windows, some in a hundred, are compared one by one:
   groups of equal hashes are the repeated windows.

Documents stay in chunks that are written once, in buckets that later passes read
without a shuffle.  A chunk asks about each key once, with its smallest document
id, and keys are spread evenly over shards, so a passage that half of all
documents share costs a shard one entry for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.store import bucketed, stored
from revcast.llm.words import places_by_value

WIDTH = 50
CHUNK_BYTES = 8_000_000
#: Bytes hashed at once in a task, if no document is longer.
PIECE_BYTES = 500_000
#: Input bytes for each shard of keys.
SHARD_BYTES = 32_000_000
NO_ID = np.iinfo(np.int64).max

_BYTE = (np.arange(256, dtype=np.uint64) * np.uint64(0x94D049BB133111EB)) ^ np.uint64(0x1234567890ABCDEF)


def _join(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def gram_and_window_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """64-bit hashes of all grams and all windows of ``data``, and the length of a gram."""
    gram = max(1, width // 2)
    size, h, grams = 1, _BYTE[data], None
    while True:
        if size <= gram < 2 * size:
            grams = _join(h[: size - gram], h[gram - size :]) if size < gram else h
        if 2 * size > width:
            break
        h = _join(h[:-size], h[size:])
        size *= 2
    n = len(data) - width + 1
    return grams, _join(h[:n], h[width - size :][:n]) if size < width else h, gram


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Chunk:
    """Documents of one chunk: ``ids``, ``ends`` (byte offsets) and ``data``."""

    def __init__(self, row: dict, width: int):
        self.ids = row["doc_ids"].values.fill_null(NO_ID).to_numpy()
        self.ends = np.cumsum(row["sizes"].values.to_numpy())
        self.data = np.frombuffer(row["data"].as_buffer(), dtype=np.uint8)
        self.width = width

    def pieces(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
        """``(offset, document of each window, grams, windows, gram length)`` of some documents at a time."""
        first = 0
        while first < len(self.ends):
            start = int(self.ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, start + PIECE_BYTES, side="right")))
            data = self.data[start : self.ends[last - 1]]
            if len(data) >= self.width:
                sizes = np.diff(self.ends[first:last], prepend=start)
                doc = np.repeat(np.arange(first, last, dtype=np.int32), sizes)
                n = len(data) - self.width + 1
                doc = np.where(doc[:n] == doc[self.width - 1 :], doc[:n], -1)  # -1: crosses documents
                yield start, doc, *gram_and_window_hashes(data, self.width)
            first = last

    def runs(self) -> tuple[np.ndarray, ...]:
        """First and last window, first digit, hash and document of every run."""
        found = []
        for offset, doc, grams, windows, gram in self.pieces():
            digit = _sliding_least(grams, self.width - gram + 1)
            new = np.flatnonzero(np.concatenate([[True], (digit[1:] != digit[:-1]) | (doc[1:] != doc[:-1])]))
            ends = np.append(new[1:], len(doc))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(windows, dtype=np.uint64)])
            whole = _join(total[ends] - total[new], (ends - new).astype(np.uint64))
            real = doc[new] >= 0
            found.append((new[real] + offset, ends[real] + offset, _join(digit[new], np.uint64(1))[real], whole[real], doc[new][real]))
        kinds = (np.int64, np.int64, np.uint64, np.uint64, np.int32)
        return tuple(np.concatenate([np.zeros(0, k), *(f[i] for f in found)]) for i, k in enumerate(kinds))

    def windows_at(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the windows at ``starts``, which ascend."""
        found = [np.zeros(0, np.uint64)]
        for offset, doc, _, windows, _ in self.pieces():
            a, b = np.searchsorted(starts, [offset, offset + len(doc)])
            found.append(windows[starts[a:b] - offset])
        return np.concatenate(found)


def _least_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, ascending, the least value and an entry of each, and which of them each entry has."""
    order = np.argsort(keys)
    ascending = keys[order]
    new = np.append(True, ascending[1:] != ascending[:-1])[: len(keys)]
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(values[order], starts) if len(keys) else values
    return ascending[starts], least, order[starts], which


def _deal(hashes: np.ndarray, ids: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every shard with the places of its keys, in the order of their document ids."""
    order = np.argsort(ids, kind="stable")
    for shard, which in places_by_value((hashes[order] >> np.uint64(32)) % np.uint64(shards)):
        yield shard, order[which]


def pack_ids(ids: np.ndarray) -> bytes:
    """Ascending ids as the first one and the steps between them, which mostly take a byte or two."""
    steps = np.diff(ids.view(np.uint64))
    return ids[:1].tobytes() + steps.astype(np.min_scalar_type(steps.max(initial=0))).tobytes()


def unpack_ids(packed: pa.Buffer, n: int) -> np.ndarray:
    first = np.frombuffer(packed, dtype=np.uint64, count=1)
    steps = np.frombuffer(packed, dtype=f"<u{(packed.size - 8) // (n - 1)}", offset=8) if n > 1 else first[:0]
    return np.cumsum(np.concatenate([first, steps]), dtype=np.uint64).view(np.int64)


ASKED = "kind string, shard int, chunk long, keys binary, ids binary"
ANSWERED = "kind string, shard int, chunk long, bits binary"


def _questions(kind: str, chunk: int, keys: np.ndarray, ids: np.ndarray, hashes: np.ndarray, shards: int) -> pa.Table:
    """One row for every shard that the keys of a chunk fall into by their ``hashes``."""
    dealt = list(_deal(hashes, ids, shards))
    return pa.table(
        {
            "kind": pa.array([kind] * len(dealt), pa.string()),
            "shard": pa.array([shard for shard, _ in dealt], pa.int32()),
            "chunk": pa.array([chunk] * len(dealt), pa.int64()),
            "keys": pa.array([keys[which].tobytes() for _, which in dealt], pa.binary()),
            "ids": pa.array([pack_ids(ids[which]) for _, which in dealt], pa.binary()),
        }
    )


def _answer(asked: pa.Table) -> pa.Table:
    """Two bits for each key of each chunk.

    The first says whether another chunk has the key in a smaller document, the
    second whether another key has the same upper half, which is a run's digit.
    """
    keys = [np.frombuffer(k.as_buffer(), dtype=np.uint64) for k in asked.column("keys")]
    ids = np.concatenate([unpack_ids(i.as_buffer(), len(k)) for i, k in zip(asked.column("ids"), keys)])
    distinct, least, _, which = _least_by_key(np.concatenate(keys), ids)
    same = np.diff(distinct >> np.uint64(32)) == 0
    shared = np.append(same, False) | np.append(False, same)
    bits = np.stack([least[which] < ids, shared[which]], axis=1)
    parts = np.split(bits, np.cumsum([len(k) for k in keys])[:-1])
    return asked.select(["kind", "shard", "chunk"]).append_column("bits", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()))


def _read_bits(answers: pa.Table, kind: str, ids: np.ndarray, hashes: np.ndarray, shards: int) -> np.ndarray:
    """Both bits of every key, in two rows."""
    found = {s.as_py(): b for k, s, b in zip(answers.column("kind"), answers.column("shard"), answers.column("bits")) if k.as_py() == kind}
    bits = np.zeros((len(ids), 2), dtype=bool)
    for shard, which in _deal(hashes, ids, shards):
        bits[which] = np.unpackbits(np.frombuffer(found[shard].as_buffer(), dtype=np.uint8), count=2 * len(which)).reshape(-1, 2)
    return bits.T


def _chunks(batches):
    part, serial = TaskContext.get().partitionId(), 0
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, at = np.cumsum(sizes), 0
        while at < len(sizes):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
            yield pa.RecordBatch.from_pydict(
                {
                    "chunk": pa.array([(part << 32) + serial], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(at, upto - at)], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes[at:upto]], pa.list_(pa.int64())),
                    "data": pa.array(["".join(texts.slice(at, upto - at).to_pylist()).encode()], pa.binary()),
                }
            )
            serial, at = serial + 1, upto


def find_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (start and end of each removed run) and ``kept`` bytes.

    A byte of ``docs(doc_id, text)`` is removed if a window of ``width`` bytes that
    covers it also starts in a document with a smaller id.  Null texts are empty.
    Rows with the same id do not count as repeats of each other; a null id counts
    as larger than all others.  The chunks stay in the warehouse as a table named
    ``text_chunks_...``, since the result is read from it.
    """
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(8, n_bytes // SHARD_BYTES)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chunks = texts.mapInArrow(_chunks, "chunk long, doc_ids array<long>, sizes array<long>, data binary")
    chunks = bucketed(chunks, "chunk", max(8, n_bytes // CHUNK_BYTES), "text_chunks")

    def open_chunk(table: pa.Table) -> Chunk:
        return Chunk({name: table.column(name)[0] for name in table.schema.names}, width)

    def distinct_runs(chunk: Chunk, digit: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        """Keys of half digit and half run, their least document ids, digits, and which of them each run has."""
        low = np.uint64(0xFFFFFFFF)
        keys, least, entry, which = _least_by_key(digit << np.uint64(32) | whole & low, chunk.ids[doc])
        return keys, least, digit[entry], which

    def ask_runs(table: pa.Table) -> pa.Table:
        chunk = open_chunk(table)
        keys, least, digits, _ = distinct_runs(chunk, *chunk.runs()[2:])
        return _questions("run", table.column("chunk")[0].as_py(), keys, least, digits, shards)

    def settle_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = open_chunk(table)
        start, end, digit, whole, doc = chunk.runs()
        _, least, digits, which = distinct_runs(chunk, digit, whole, doc)
        smaller, shared = _read_bits(answers, "run", least, digits, shards)
        repeated = smaller[which] | (chunk.ids[doc] > least[which])
        open_runs = ~repeated & shared[which]
        pack = lambda a: pa.array([a.astype(np.int32).tobytes()], pa.binary())
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "start": pack(start[repeated]), "end": pack(end[repeated]),
                "open_start": pack(start[open_runs]), "open_end": pack(end[open_runs]),
            }
        )

    def open_windows(chunk: Chunk, settled: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, hashes and document ids of the windows that are compared one by one."""
        a, b = (np.frombuffer(settled[k].as_buffer(), dtype=np.int32).astype(np.int64) for k in ("open_start", "open_end"))
        sizes = b - a
        starts = np.repeat(a - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return starts, chunk.windows_at(starts), chunk.ids[np.searchsorted(chunk.ends, starts, side="right")]

    def ask_windows(table: pa.Table, settled: pa.Table) -> pa.Table:
        chunk = open_chunk(table)
        _, hashes, ids = open_windows(chunk, {k: settled.column(k)[0] for k in settled.schema.names})
        keys, least, _, _ = _least_by_key(hashes, ids)
        return _questions("window", table.column("chunk")[0].as_py(), keys, least, keys, shards)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        chunk = open_chunk(table)
        settled = next({k: found.column(k)[i] for k in found.schema.names} for i in range(found.num_rows) if found.column("start")[i].is_valid)
        starts, hashes, ids = open_windows(chunk, settled)
        keys, least, _, which = _least_by_key(hashes, ids)
        smaller, _ = _read_bits(found, "window", least, keys, shards)
        hit = starts[smaller[which] | (ids > least[which])]
        a, b = (np.frombuffer(settled[k].as_buffer(), dtype=np.int32) for k in ("start", "end"))
        depth = np.zeros(len(chunk.data) + 1, dtype=np.int32)
        np.add.at(depth, np.concatenate([a, hit]), 1)
        np.add.at(depth, np.concatenate([b, hit + 1]) + width - 1, -1)
        gone = np.cumsum(depth[:-1]) > 0
        spans, kept, first = [], [], 0
        for last in chunk.ends:
            own = gone[first:last]
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans.append([{"start": int(s), "end": int(e)} for s, e in edges])
            kept.append(chunk.data[first:last][~own].tobytes())
            first = last
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": table.column("doc_ids")[0].values,
                "n_bytes": table.column("sizes")[0].values,
                "spans": pa.array(spans, span),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    def answered(asked: DataFrame, purpose: str) -> DataFrame:
        by_shard = asked.repartition(4 * shards, "kind", "shard").groupBy("kind", "shard")
        return stored(by_shard.applyInArrow(_answer, ANSWERED), purpose)

    by_chunk = chunks.groupBy("chunk")
    runs = answered(by_chunk.applyInArrow(ask_runs, ASKED), "repeated-runs")
    settled = stored(
        by_chunk.cogroup(runs.groupBy("chunk")).applyInArrow(settle_runs, "chunk long, start binary, end binary, open_start binary, open_end binary"),
        "settled-runs",
    )
    windows = by_chunk.cogroup(settled.groupBy("chunk")).applyInArrow(ask_windows, ASKED)
    answers = answered(windows, "repeated-windows")
    found = settled.unionByName(answers, allowMissingColumns=True)
    return by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def report_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is left."""
    found = find_repeats(spark.read.parquet(f"{location}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
