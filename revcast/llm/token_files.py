"""Writes a corpus as compressed token ids and reads it back.

A token folder holds two Parquet tables.  ``codebook`` has the code length of
every id, from which the canonical codes follow.  ``chunks`` has a row for about
``CHUNK`` ids of consecutive documents, in ascending order of document id:

- ``start``: ids of all documents before the chunk
- ``doc_ids`` and ``sizes``: its documents and their number of ids
- ``offsets``: the bit offset of every block of ids
- ``payload``: the coded ids

Any chunk, and any block in it, can be decoded without the others.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm import huffman
from revcast.llm.store import stored
from revcast.session import new_checkpoint_path

CHUNK = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Words whose ids a Python worker remembers, about 100 MB.
KEPT_WORDS = 500_000
#: Texts handed to the tokenizer at once; what it returns is far larger than the ids.
AT_ONCE = 10_000
#: Words of letters joined in one text for the tokenizer.
JOINED = 200
#: A letter or digit and the punctuation mark that follows it.
MARKED = r"([\pL\pN])([.,!?;:])"


class WordIds:
    """A tokenizer and the ids of words it has already encoded, up to ``KEPT_WORDS``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(1 + max(vocabulary.values(), default=0), dtype=bool)
        if suffix:
            self.closes_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str], at_once: int = AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            _lists(self.tokenizer.encode_batch_fast(texts[at : at + at_once], add_special_tokens=False))
            for at in range(0, max(len(texts), 1), at_once)
        ]
        return np.concatenate([flat for flat, _ in parts]), np.concatenate([sizes for _, sizes in parts])

    def encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``encode`` for words of letters alone, many in one text where ids tell their ends."""
        flat, _ = self.encode([" ".join(words[at : at + JOINED]) for at in range(0, len(words), JOINED)], AT_ONCE // JOINED)
        ends = np.flatnonzero(self.closes_word[flat])
        if len(ends) != len(words):
            return self.encode(words)
        return flat, np.diff(ends, prepend=-1)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each distinct word among ``sizes``; new words are encoded."""
        if len(self.place) > KEPT_WORDS:
            self.forget()
        new = pa.array([w for w in words if w not in self.place], pa.string())
        letters = pc.match_substring_regex(new, r"^\pL+$")
        plain, other = new.filter(letters).to_pylist(), new.filter(pc.invert(letters)).to_pylist()
        self.place.update(zip(plain + other, range(len(self.place), len(self.place) + len(new))))
        (flat, sizes), (more, more_sizes) = self.encode_letters(plain), self.encode(other)
        self.flat = np.concatenate([self.flat, flat, more])
        self.sizes = np.concatenate([self.sizes, sizes, more_sizes])
        return np.fromiter((self.place[w] for w in words), dtype=np.int64, count=len(words))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """Lives as long as the Python worker, so later tasks find the words of earlier ones."""
    return WordIds(definition)


def _lists(encoded: list) -> tuple[np.ndarray, np.ndarray]:
    ids = [e.ids for e in encoded]
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    flat = np.fromiter((i for one in ids for i in one), dtype=np.uint32, count=int(sizes.sum()))
    return flat, sizes


def _take_runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after another."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def encode_texts(words: WordIds, texts: pa.Array, by_word: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and how many each text has.

    With ``by_word`` each distinct word is encoded once.  That gives the same ids
    for tokenizers that ignore letter case, drop white space, and never join
    across it or join a word with the punctuation after it.
    """
    texts = pc.fill_null(texts, "")
    if not by_word:
        return words.encode(texts.to_pylist())
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), MARKED, r"\1 \2"))
    distinct = split.flatten().dictionary_encode()
    which = words.look_up(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
    sizes = words.sizes[which]
    ids = _take_runs(words.flat, (np.cumsum(words.sizes) - words.sizes)[which], sizes)
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[bounds])


def _append_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint32), sizes + 1


def tokenize(docs: DataFrame, definition: str, end_id: int, by_word: bool = True) -> DataFrame:
    """Chunks of token ids in ascending order of ``doc_id``, with their place in the partition."""

    def chunks(batches):
        words, part, before = _word_ids(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids, sizes = _append_end(*encode_texts(words, some.column("text"), by_word), end_id)
                ends = np.cumsum(sizes)
                first = 0
                while first < len(sizes):
                    done = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, done + CHUNK, side="right")))
                    held = ids[done : ends[last - 1]]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": [part],
                            "before": [before],
                            "doc_ids": [some.column("doc_id")[first:last]],
                            "sizes": [sizes[first:last]],
                            "ids": [held.tobytes()],
                        },
                        schema=pa.schema(
                            [("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())]
                        ),
                    )
                    before += len(held)
                    first = last

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(chunks, "part int, before long, doc_ids array<long>, sizes array<long>, ids binary")


def _count_ids(batches):
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), dtype=np.uint32))
            wide, narrow = (found, total) if len(found) > len(total) else (total, found)
            wide[: len(narrow)] += narrow
            total = wide
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, by_word: bool = True) -> None:
    """Write ``docs(doc_id, text)`` as a token folder at ``path``.

    Null texts count as empty: they have the end id alone.  Rows without an id
    come first, repeated rows one after another.  An empty table gives a folder
    without chunks.
    """
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, definition, end_id, by_word), "tokens")
    counts = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    by_id = np.zeros(1 + max((r.id for r in counts), default=0), dtype=np.int64)  # as long as the vocabulary
    for r in counts:
        by_id[r.id] = r.n
    lengths = huffman.code_lengths(by_id)
    codes = huffman.canonical_codes(lengths)
    ends = {r.part: r.n for r in tokens.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(ends):
        starts[part], total = total, total + ends[part]

    def pack(batches):
        _word_ids.cache_clear()  # a worker that encoded texts before has no more use for its words
        for batch in batches:
            for row in range(batch.num_rows):
                payload, offsets = huffman.encode(np.frombuffer(batch.column("ids")[row].as_buffer(), dtype=np.uint32), lengths, codes)
                yield pa.RecordBatch.from_pydict(
                    {
                        "start": [starts[batch.column("part")[row].as_py()] + batch.column("before")[row].as_py()],
                        "doc_ids": batch.column("doc_ids").slice(row, 1),
                        "sizes": batch.column("sizes").slice(row, 1),
                        "offsets": pa.array([offsets], pa.list_(pa.int64())),
                        "payload": pa.array([payload], pa.binary()),
                    }
                )

    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    packed = tokens.mapInArrow(pack, "start long, doc_ids array<long>, sizes array<long>, offsets array<long>, payload binary")
    packed.write.option("compression", "none").parquet(f"{path}/chunks")


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the ``ids`` of every document in a token folder.

    With ``digest`` the ids' CRC-32 as little-endian 32-bit integers stands in
    place of the ids.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()  # as long as the vocabulary
    lengths = np.zeros(1 + max((r.id for r in book), default=0), dtype=np.uint8)
    for r in book:
        lengths[r.id] = r.bits

    def unpack(batches):
        _word_ids.cache_clear()
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch.column("sizes")[row].values.to_numpy()
                ids = huffman.decode(batch.column("payload")[row].as_py(), batch.column("offsets")[row].values.to_numpy(), int(sizes.sum()), table)
                ends = np.cumsum(sizes)
                if digest:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    last = pa.array([zlib.crc32(raw[4 * (e - s) : 4 * e]) for s, e in zip(sizes, ends)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32))
                start = batch.column("start")[row].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(start), pa.array(sizes), last], names=["doc_id", "start", "n_tokens", "last"]
                )

    kind = "ids_crc32 long" if digest else "ids array<int>"
    return spark.read.parquet(f"{path}/chunks").mapInArrow(unpack, f"doc_id long, start long, n_tokens long, {kind}")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The JSON text of a tokenizer file, from ``TOKENIZER_DIR`` unless a folder is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def digest_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as a token folder in the shared folder and digest what is read back."""
    path = new_checkpoint_path(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokenizer_definition())
    return read_tokens(docs.sparkSession, path, digest=True)


def encode_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place, number of ids and checksum in the written token files."""
    return digest_tokens(spark.read.parquet(f"{location}/documents.parquet"))
