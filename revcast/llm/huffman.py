"""Canonical, length-limited Huffman coding of integer ids with numpy.

Codes are written most significant bit first.  Every ``BLOCK`` ids the bit offset
is kept, so any block can be decoded alone, and all blocks of a chunk are decoded
side by side, one id of each at a time.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
LIMIT = 20
BLOCK = 512


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits for each id, 0 for ids that do not occur, by the package-merge algorithm."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, single = weights, [np.ones(len(order), dtype=bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        merged = np.concatenate([weights, level[0:even:2] + level[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        single.append(by_weight < len(order))
    take = 2 * len(order) - 2
    for flags in reversed(single):
        alone = int(flags[:take].sum())
        lengths[order[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter codes first, equal lengths by id."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(LIMIT) - lengths[order].astype(np.uint64))
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype(np.uint64) if len(order) else steps
    codes[order] = starts >> (np.uint64(LIMIT) - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids and the bit offset of every block."""
    if not len(ids):
        return b"", np.zeros(0, dtype=np.int64)
    size = lengths[ids].astype(np.int64)
    code = codes[ids]
    at = np.cumsum(size) - size
    word = at >> 6
    room = 64 - (at & 63) - size
    over = np.flatnonzero(room < 0)
    part = code << np.maximum(room, 0).astype(np.uint64)
    part[over] = code[over] >> (-room[over]).astype(np.uint64)
    packed = np.add.reduceat(part, np.flatnonzero(np.diff(word, prepend=-1)))
    packed = np.append(packed, np.uint64(0))
    packed[word[over] + 1] += code[over] << (64 + room[over]).astype(np.uint64)
    total = int(at[-1] + size[-1])
    return packed.astype(">u8").tobytes()[: (total + 7) // 8], at[::BLOCK]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each ``LIMIT`` next bits: the id they start with, times 32, plus its code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    table = np.repeat(order * 32 + bits, 1 << (LIMIT - bits))
    return np.concatenate([table, np.full((1 << LIMIT) - len(table), 1)])


def decode(payload: bytes, offsets: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a payload, all blocks side by side."""
    if not n:
        return np.zeros(0, dtype=np.uint32)
    raw = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.uint32)
    next32 = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out = np.empty((min(BLOCK, n), len(offsets)), dtype=np.uint32)
    at, last = offsets.astype(np.int64), len(next32) - 1
    for step in range(len(out)):
        bits = next32[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
        found = table[bits >> (32 - LIMIT)]
        out[step] = found >> 5
        at = at + (found & 31)
    return out.T.ravel()[:n]
