"""Runs of repeated words against trying every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from revcast.llm.word_runs import describe_runs, text_runs

SCHEMA = "doc_id long, text string, period long, `meta.url` string"


def brute_force(words: list) -> list:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                piece = words[start:i]
                smaller = any(all(piece[k] == piece[k - q] for k in range(q, len(piece))) for q in range(1, period))
                if len(piece) >= max(24, 3 * period) and not smaller:
                    found.append((start, len(piece), period))
                start = i - period + 1
    return sorted(found)


def made_up_words(seed: int) -> list:
    """Random words with periodic stretches, some nested, some next to each other."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randrange(1, 6)):
        words += rng.choices("abcdefg" if seed % 2 else "ab", k=rng.randrange(12))
        part = rng.choices("abc" if seed % 3 else "abcdefgh", k=rng.randrange(1, 14))
        if rng.random() < 0.3:
            part = part * rng.randrange(2, 9) + ["z"]
        words += (part * 40)[: rng.randrange(1, 90)]
    return words


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_those_of_every_period(seed):
    words = made_up_words(seed)
    places = np.unique(words, return_inverse=True)[1].astype(np.int64)
    assert text_runs(places) == brute_force(words)


def test_long_texts_of_one_word_and_of_copied_halves():
    assert text_runs(np.zeros(50_000, dtype=np.int64)) == [(0, 50_000, 1)]
    half = np.arange(40_000)
    assert text_runs(np.concatenate([half, half])) == []
    assert text_runs(np.concatenate([half, half, half])) == [(0, 120_000, 40_000)]


def test_report_of_odd_rows(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = ["a b  c\n" * 9 + "d", None, "", " \t ", "a b c", "É x " * 12 + "y " * 30]
    rows = [(i, t, 0, None) for i, t in enumerate(texts)] + [(None, "a b c", 0, None), (4, "a b c", 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = describe_runs(docs).collect()
    assert len(found) == 8
    by_id = {r.doc_id: tuple(r)[1:] for r in found}
    assert by_id[0] == (1, 0, 27, 3, 9000, digest("0,27,3\n"), digest("a b c d"))
    assert by_id[1] == by_id[2] == by_id[3] == (0, None, None, None, None, digest(""), digest(""))
    assert by_id[None] == by_id[4] == (0, None, None, None, None, digest(""), digest("a b c"))
    assert by_id[5] == (2, 24, 30, 1, 30000, digest("0,24,2\n24,30,1\n"), digest("É x y"))
    assert describe_runs(docs.limit(0)).count() == 0
