"""Which documents the stages of the corpus pipeline keep, on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def text(i, n=80):
    return " ".join(f"word{(i * j) % 97}{j}" for j in range(n + i))


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_their_text(spark):
    clean = [(None if i % 3 == 0 else 7 if i % 3 == 1 else 100 + i, text(i), "en", "s") for i in range(1, 61)]
    docs = spark.createDataFrame([*clean, (7, "too short", "en", "s"), (None, "short too", "en", "s")], SCHEMA)
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(r[1] for r in clean)


def test_one_document_of_each_group_of_similar_texts_stays(spark):
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (5, text(4)), (10, text(4)), (9, text(5) + " end"), (10, text(5)), (None, text(5))]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], SCHEMA)
    kept = corpus_pipeline.near_copies(spark, docs, "")
    expected = [(None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)), (9, text(5) + " end")]
    assert kept.columns == docs.columns and sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    items = [(1, "New York"), (2, "One"), (3, "which river flows through the old town")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["One day in New York", "Which river flows through the old town? One.", "nothing"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]
