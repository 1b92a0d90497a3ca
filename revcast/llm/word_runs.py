"""Finds stretches of text that repeat the same words over and over.

A text's words are fed to a suffix automaton.  Its links form a tree in which the
path from a word's state to the root holds all suffixes that end there.  Every
segment of that path remembers where its suffixes ended last.  As each word is
added, its path is walked segment by segment and set to the new end.  A suffix
that ended ``p`` words earlier and is at least ``p`` words long closes a square;
all squares of one start and period are the same run, which grows with the words.

The tree is known before the walk, so its paths are kept in heavy chains with a
stack of segments each, in place of trees that are cut and linked.

Only parts of a text in which longer passages recur can hold a run; all others are
left out before the automaton is built.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.words import scramble, slices, split_texts

#: A run has at least this many words, and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3


def link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and lengths by state, and the state after each word."""
    nexts, link, length, ends = [{}], [-1], [0], []
    last = 0
    for word in words:
        state = len(link)
        nexts.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in nexts[at]:
            nexts[at][word] = state
            at = link[at]
        if at >= 0:
            target = nexts[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(link)
                nexts.append(nexts[target].copy())
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[state] = copy
                while at >= 0 and nexts[at].get(word) == target:
                    nexts[at][word] = copy
                    at = link[at]
        ends.append(state)
        last = state
    return link, length, ends


def _heavy_chains(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's chain; every state goes on in the child with most states below it."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start and period."""
    link, length, ends = link_tree(words)
    top = _heavy_chains(link, length)
    chains: dict[int, list[tuple[int, int]]] = {}  # by top state: (longest suffix, last end), the longest first
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        counted = now  # suffixes that ended last at the same place may lie on several chains; the longest comes first
        while state > 0:
            head, longest = top[state], length[state]
            segments = chains.setdefault(head, [])
            while segments:
                size, end = segments[-1]
                period, shared = now - end, min(size, longest)
                if end != counted and shared + period >= max(least_words, least_periods * period):
                    found[now + 1 - shared - period, period] = now + 1
                counted = end
                if size > longest:
                    break
                segments.pop()
            segments.append((longest, now))
            state = link[head]
    return sorted((start, end - start, period) for (start, period), end in found.items())


def recurring_parts(words: np.ndarray, gram: int, depth: int = 10) -> list[tuple[int, int]]:
    """``(first, last)`` bounds of parts that hold every run of at least ``gram`` words beyond its first period.

    Words outside passages of ``gram`` words that recur in the text are cut out, and
    what remains is cut again in the same way, up to ``depth`` times.
    """
    parts, whole = [], [(0, len(words), depth)]
    while whole:
        first, last, depth = whole.pop()
        n = last - first - gram + 1
        if n < 2:
            continue
        mixed = np.zeros(n, dtype=np.uint64)
        for k in range(gram):
            mixed = scramble(mixed + words[first + k : first + k + n].astype(np.uint64))
        _, place, counts = np.unique(mixed, return_inverse=True, return_counts=True)
        steps = np.zeros(last - first + 1, dtype=np.int64)
        again = np.flatnonzero(counts[place] > 1)
        np.add.at(steps, again, 1)
        np.add.at(steps, again + gram, -1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]]).astype(np.int8)))
        inner = [(first + a, first + b, depth - 1) for a, b in edges.reshape(-1, 2).tolist()]
        if not depth or inner == [(first, last, depth - 1)]:
            parts.append((first, last))
        else:
            whole += inner
    return sorted(parts)


def text_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text given as word numbers."""
    # A run beyond its first period is shortest for a period of least_words / least_periods.
    gram = least_words - least_words // least_periods
    return [
        (first + start, length, period)
        for first, last in recurring_parts(words, gram)
        for start, length, period in runs_of(np.unique(words[first:last], return_inverse=True)[1].tolist(), least_words, least_periods)
    ]


def without_repeats(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay when each run keeps its first period only."""
    keep = np.ones(n, dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return keep


def _report(words: np.ndarray, texts: np.ndarray) -> tuple:
    runs = text_runs(words)
    best = (None,) * 4
    if runs:
        start, length, period = runs[0]
        for s, n, p in runs[1:]:
            if n * period > length * p:  # earlier runs win ties: they are ordered by start and period
                start, length, period = s, n, p
        best = start, length, period, 1000 * length // period
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    kept = " ".join(texts[words[without_repeats(len(words), runs)]].tolist()) if len(words) else ""
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()


REPORT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def describe_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the runs of every row's text: their number, the one repeated most often, and checksums.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    ``collapsed_sha256`` is the checksum of the text with one period left of each
    run.  Null and wordless texts have no runs, and repeated rows stay.
    """

    def report(batches):
        names = ["key", *(column.split()[0] for column in REPORT.split(", "))]
        kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names[1:]]
        for batch in batches:
            for some in slices(batch):
                distinct, places, sizes = split_texts(some.column("text"))
                texts, ends = distinct.to_numpy(zero_copy_only=False), np.cumsum(sizes)
                rows = [_report(places[first:last], texts) for first, last in zip((ends - sizes).tolist(), ends.tolist())]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([some.column("key"), *columns], names=names)

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(report, f"key {kind}, {REPORT}")
    return found.withColumnRenamed("key", key)
