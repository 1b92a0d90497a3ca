"""Words of whole text columns as numpy arrays, for work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Characters handled at once, unless a single text is longer.
CHARS_AT_ONCE = 4_000_000


def slices(batch: pa.RecordBatch, text: str = "text", chars: int = CHARS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of whole rows with about ``chars`` characters each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // chars
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for first, last in zip(starts, starts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the place of every word among them, and the number of words of each text.

    Words are parted by blank, tab, line feed, vertical tab, form feed and return.
    Null texts have no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    encoded = words.filter(pa.array(real)).dictionary_encode()
    sizes = np.diff(np.concatenate([[0], np.cumsum(real)])[bounds])
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), sizes


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def scramble(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers, another one for each seed."""
    h = hashes ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def places_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct value, ascending, with the places that hold it."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def window_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of every text's runs of ``width`` words, ascending, and how many each has.

    A text with fewer words has one hash, of all its words; one without words has none.
    """
    distinct, places, sizes = split_texts(texts)
    words = word_hashes(distinct)[places] if len(distinct) else np.zeros(0, dtype=np.uint64)
    ends = np.cumsum(sizes)
    takes = np.minimum(sizes, width)
    counts = np.where(sizes > 0, sizes - takes + 1, 0)
    starts = np.repeat(ends - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    take = np.repeat(takes, counts)
    mixed = take.astype(np.uint64)
    for k in range(width):
        inside = take > k
        nth = words[np.where(inside, starts + k, 0)] if len(words) else mixed
        mixed = np.where(inside, scramble(mixed + nth), mixed)
    at = np.cumsum(counts)
    for first, last in zip((at - counts).tolist(), at.tolist()):
        mixed[first:last].sort()
    owner = np.repeat(np.arange(len(sizes)), counts)
    new = np.append(True, (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1]))[: len(mixed)]
    return mixed[new], np.bincount(owner[new], minlength=len(sizes))
