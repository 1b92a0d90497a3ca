"""Ranked search against scoring every document for every item one by one."""

import math
import random
import re

import pytest

from revcast.llm.ranked_search import rank_documents

DOCS = "doc_id long, text string, item string, `meta.url` string"
ITEMS = "item_id string, text string, class long"


def terms(text) -> list:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items) -> set:
    words = {i: terms(t) for i, t, *_ in docs if terms(t)}
    total, n_docs = sum(map(len, words.values())), len(words)
    found = set()
    for item, text, _ in items:
        scores = []
        for i, held in words.items():
            m, score = 100 - 90 + (90 * len(held) * n_docs) // total, 0
            for term in set(terms(text)):
                df, tf = sum(term in w for w in words.values()), held.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 8 * m))
            scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s < 0}
    return found


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with many copies, texts that differ only outside the items' words, and odd rows."""
    random.seed(2)
    word = lambda: random.choice("Aye bee sea dee EE ef gee É ü2 x_y it's".split())
    texts = [" ".join(word() for _ in range(random.randrange(1, 12))) for _ in range(80)]
    texts += [texts[0]] * 25 + ["aye zed", "aye why", "aye\x00zed", None, "", " ?! ", "zed"]
    docs = [(3 * i + 1, t, "x", None) for i, t in enumerate(texts)]
    random.shuffle(docs)
    return docs, [("one", "aye, BEE; sea", 1), ("two", texts[0], 2), ("three", "dee dee É", 3), ("none", "..", 4), ("null", None, 5), ("far", "unseen", 6)]


def test_ranking_equals_scoring_every_document(spark, tables):
    docs, items = tables
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS))
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items)


def test_empty_tables_and_missing_ids(spark, tables):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, (DOCS, ITEMS)))
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "aye", "", ""), (5, "aye", "", ""), (6, "other", "", "")], DOCS)
    assert [(r.item_id, r.doc_id) for r in rank_documents(unnamed, items.where("item_id = 'one'")).collect()] == [("one", 5)]
