"""Jaccard links between shingle sets, against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from revcast.llm import similar_sets

SCHEMA = "doc_id long, text string, token string, `meta.url` string"


def shingles(text) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(rows) -> dict:
    sets = [shingles(r[1]) for r in rows]
    groups = [{i} for i in range(len(rows))]
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    return {rows[i][0]: (len(sets[i]), min(rows[k][0] for k in groups[i])) for i in range(len(rows))}


def made_up_texts() -> list:
    """Texts with copies, edited copies in which a few words changed, and one passage that most share."""
    random.seed(5)
    word = lambda: f"w{random.randrange(3000)}"
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \t\n\x0b", "One two", "one TWO", "one two three", "Ünï É one two three", "a " * 50, "a " * 900]
    for size, copies, edits in [(120, 40, 3), (60, 12, 2), (300, 9, 9), (25, 6, 1), (4, 3, 1)]:
        base = [word() for _ in range(size)]
        for _ in range(copies):
            edited = list(base)
            for _ in range(random.randrange(edits + 1)):
                edited[random.randrange(size)] = word()
            texts.append(" ".join(edited))
    texts += [" ".join([word() for _ in range(60)] + [passage]) for _ in range(30)]
    texts += texts[-3:]
    random.shuffle(texts)
    return [(7 * i + 3, t, "x", None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("pairwise, crowd", [(3, 32), (1, 4)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, pairwise, crowd):
    monkeypatch.setattr(similar_sets, "PAIRWISE", pairwise)
    monkeypatch.setattr(similar_sets, "CROWD", crowd)
    rows = made_up_texts()
    found = similar_sets.group_similar(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_empty_table_null_keys_and_repeated_rows(spark):
    rows = [(None, "a b c d e", None, None), (4, "a b c d e", None, None), (4, "a b c d e", None, None), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.n_shingles, r.doc_id or 0, r.component_id or 0) for r in similar_sets.group_similar(docs).collect())
    assert found == [(0, 0, 0), (2, 0, 4), (2, 4, 4), (2, 4, 4)]
    assert similar_sets.group_similar(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_sets_at_the_limit_share_a_cell(percent):
    draw = np.random.default_rng(percent)
    for _ in range(2000):
        a = int(draw.integers(similar_sets.SHORT + 1, 300))
        b = int(draw.integers(a, a * 100 // percent + 1))
        both = -(-percent * (a + b) // (100 + percent))  # the least intersection of similar sets
        hashes = draw.integers(0, 1 << 64, a + b - both, dtype=np.uint64)
        pair = [np.sort(hashes[:a]), np.sort(np.append(hashes[:both], hashes[a:]))]
        contents, owners = similar_sets.first_cells(np.concatenate(pair), np.array([a, b]), percent)
        assert np.intersect1d(contents[owners == 0], contents[owners == 1]).size


def test_texts_with_only_single_shingles_in_common_do_not_meet(spark, monkeypatch):
    random.seed(6)
    texts = [" ".join(random.choice("abcdefghijkl") for _ in range(300)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    kept, stored = {}, similar_sets.stored

    def counted(df, purpose):
        table = stored(df, purpose)
        kept[purpose] = max(kept.get(purpose, 0), table.count())
        return table

    monkeypatch.setattr(similar_sets, "stored", counted)
    found = similar_sets.group_similar(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(200)}
    assert kept["set-entries"] < 10 * len(texts)
