"""The corpus jobs and the pipeline over small folders of tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revcast.llm import decontaminate, mixing, quality_rules, simhash, token_files

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, `meta.url` string"
BENCHMARK = "item_id string, text string"


def prose(seed: int, n: int = 80) -> str:
    """Made-up words that no other seed repeats in this order."""
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(1000, 9999, n))


LEAK = prose(99, 15)
TEXTS = {
    1: prose(1), 2: prose(1), 3: prose(2), 4: None, 5: "", 6: " \n ", 7: "too short",
    8: f"{prose(3)} {LEAK} {prose(4)}", 9: prose(5, 20_000), 10: "again and again and " * 50,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with invented documents, one of them twice, and one with empty tables."""
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en" if i % 2 else None, "web", len(t or ""), None) for i, t in TEXTS.items()]
    docs = spark.createDataFrame([*rows, rows[2]], DOCUMENTS)
    items = spark.createDataFrame([("a", LEAK.upper()), ("b", None), (None, "?!")], BENCHMARK)
    for name, take in (("odd", lambda df: df), ("empty", lambda df: df.limit(0))):
        take(docs).write.parquet(f"{root}/{name}/documents.parquet")
        take(items).write.parquet(f"{root}/{name}/benchmark.parquet")
    return root


def test_pipeline_keeps_one_of_each_clean_document(spark, folders):
    docs = spark.read.parquet(f"{folders}/odd/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{folders}/odd")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "meta.url"]
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[1, 2, 3, 3, 8, 9], [1, 3, 8, 9], [1, 3, 9]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{folders}/odd").collect()} <= {1, 3, 9}


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run, quality_rules.judge_documents, simhash.label_near_copies, decontaminate.report_contamination,
        mixing.mixture_of_documents, token_files.encode_documents,
    ],
)
def test_empty_tables_give_no_rows(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0


@pytest.mark.parametrize(("budget", "taken"), [(4, 0), (14, 1), (16, 2), (46, 5)])
def test_mixture_lands_as_close_to_its_budget_as_documents_allow(spark, budget, taken):
    docs = spark.createDataFrame([(i, "x") for i in range(5)], "doc_id long, kind string")
    assert mixing.mix(docs, {"kind": F.col("kind")}, {("x",): 1.0}, F.lit(10), tokens=budget).count() == taken
