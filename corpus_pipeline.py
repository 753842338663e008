"""Prepares the ``documents`` table for language-model training in five stages.

Each stage works on all documents that the one before it kept, and its result is written as
Parquet before the next one starts, so a lost executor never repeats an earlier stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.bpe import encode_documents
from shopseg.llm.decontamination import find_contamination, tokens
from shopseg.llm.jaccard import similar_groups
from shopseg.llm.quality_rules import judge_documents
from shopseg.llm.surrogates import replace_personal_data
from shopseg.sources.storage import shared_dir

LEAST_ITEM_WORDS = 5


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that also tells rows of one id, or without any, apart by what
    they hold. It sorts like the id it replaces, missing ids last."""
    held = F.sha2(F.to_json(F.struct("text", "lang", "source")), 256)
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), held.alias("held")))


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row id is in ``kept``."""
    ids = kept.select(F.col("doc_id").alias("_kept")).distinct()
    rows = _with_row_ids(docs).join(ids, F.col("doc_id") == F.col("_kept"), "left_semi")
    return rows.withColumn("doc_id", F.col("doc_id.id"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short, repetitive and outlying documents."""
    return _keep(docs, judge_documents(_with_row_ids(docs)).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares most of its five-word shingles.

    Different texts under one id, or without an id, are documents of their own.
    """
    first = similar_groups(_with_row_ids(docs)).where("doc_id = component_id")
    rows = _with_row_ids(_keep(docs, first)).dropDuplicates(["doc_id"])
    return rows.withColumn("doc_id", F.col("doc_id.id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words, such as short answers, stand in many
    documents that never saw the benchmark; finding them alone drops nothing.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(tokens(F.col("text"))) >= LEAST_ITEM_WORDS)
    return find_contamination(docs, benchmark).where("benchmark_overlap.n_hit = 0").select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates. ``SURROGATE_SECRET`` keys the replacements; unset,
    each run draws its own key."""
    changed = replace_personal_data(docs, os.environ.get("SURROGATE_SECRET") or uuid.uuid4().hex)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the result of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
