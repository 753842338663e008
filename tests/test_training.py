"""Vector training in several tasks: planted taste, missing anchors, vectors for later processes."""

from __future__ import annotations

import pytest

from shopseg.config import BRAND_FAMILY_EMBEDDING, EmbeddingParams
from shopseg.operators import embeddings as emb
from shopseg.operators.skipgram import neighbour_counts
from shopseg.plans import jobs
from shopseg.plans.taste import score_new_vectors
from shopseg.sources.vectors import load_vectors

PURCHASE = "store_code string, member_card string, trxn_time timestamp, ticket_id long, item_id long, token string"


@pytest.fixture(scope="module")
def purchases(spark):
    """Purchases made up for the test: each member buys only dear or only cheap products."""
    return spark.range(12000).selectExpr(
        "'1' AS store_code", "cast(id % 200 AS string) AS member_card",
        "timestamp'2025-01-01' + make_dt_interval(cast(id div 1200 AS int), 0, cast(id % 60 AS int)) AS trxn_time",
        "id AS ticket_id", "id AS item_id",
        "concat(if(id % 2 = 0, 'dear_', 'cheap_'), abs(xxhash64(id)) % 10) AS token",
    )


def anchors(spark, *pairs):
    return spark.createDataFrame([("premium", *p) for p in pairs], "axis string, low string, high string")


def test_several_tasks_tell_dear_from_cheap(spark, purchases, tmp_path):
    for tasks in (2, 4):
        params = EmbeddingParams(vector_size=32, min_count=15, num_partitions=tasks)
        rows = score_new_vectors(purchases, anchors(spark, ("cheap_0", "dear_0"), ("cheap_1", "dear_1")), params, str(tmp_path / str(tasks))).collect()
        assert sum(r["occurrences"] for r in rows) == 12000
        dear, cheap = ([r["amplitude"] for r in rows if r["token"].startswith(k)] for k in ("dear", "cheap"))
        assert len(dear) == len(cheap) == 10 and min(dear) > max(cheap)


def test_missing_anchor_is_named(spark, purchases, tmp_path):
    with pytest.raises(emb.MissingAnchorError, match="cheap_77"):
        score_new_vectors(purchases, anchors(spark, ("cheap_77", "dear_0")), BRAND_FAMILY_EMBEDDING, str(tmp_path / "v"))


def test_purchases_are_read_once_for_training(spark, purchases, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    params = EmbeddingParams(vector_size=4, min_count=15, iterations=2)
    score_new_vectors(purchases.mapInArrow(counted, PURCHASE), anchors(spark, ("cheap_0", "dear_0")), params, str(tmp_path / "v"))
    assert read.value == 12000


def test_larger_corpus_trains_in_more_tasks(spark, purchases):
    corpus = emb.training_corpus(purchases, 30)
    small = EmbeddingParams(vector_size=4, min_count=1, tokens_per_task=1000)
    assert emb.training_tasks(corpus, BRAND_FAMILY_EMBEDDING) == 1 and emb.training_tasks(corpus, small) == 12
    assert {r["piece"] for r in corpus.select("piece").distinct().collect()} == {0, 1}


def test_several_tasks_give_the_same_vectors_again(spark, purchases):
    corpus = emb.training_corpus(purchases, 10000)
    params = EmbeddingParams(vector_size=8, min_count=5, num_partitions=4)
    first, again = (sorted(map(tuple, emb.train_embeddings(corpus, params).collect())) for _ in range(2))
    assert len(first) == 20 and first == again


def test_neighbours_are_counted_within_sentences(spark):
    sentences = spark.createDataFrame([(["a", "rare", "b", "a"],), (["b"],), ([],), (["c", "a"],)], "tokens array<string>")
    found = {r["token"]: dict(zip(r["neighbours"], r["counts"])) for r in neighbour_counts(sentences, ["a", "b", "c"], 2).collect()}
    # Next neighbours count 2, those one further 1; a pair of equal tokens counts from both ends.
    assert found == {0: {0: 2, 1: 4, 2: 2}, 1: {0: 4}, 2: {0: 2}}


def test_trained_vectors_are_kept(spark, sf001):
    trained = jobs.train_family_vectors(spark, sf001)
    kept = load_vectors(spark, jobs.trained_vectors_path(spark, sf001, "family"))
    assert sorted(map(tuple, kept.select("token", "vec").collect())) == sorted(map(tuple, trained.collect()))
