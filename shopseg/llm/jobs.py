"""The text operators applied to whole tables; each job takes a session and a folder that
holds the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.bpe import encode_documents
from shopseg.llm.decontamination import contamination_report
from shopseg.llm.jaccard import Similarity, similar_groups
from shopseg.llm.licenses import scan_licenses
from shopseg.llm.line_runs import drop_repeated_lines
from shopseg.llm.phrases import mine_phrases
from shopseg.llm.quality_rules import judge_documents
from shopseg.llm.quality_votes import quality_with_holdout
from shopseg.llm.secret_scan import scan_secrets
from shopseg.llm.sharding import shard_documents
from shopseg.llm.surrogates import replace_personal_data
from shopseg.llm.warc import archive_round_trip


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, keyed by ``SURROGATE_SECRET``."""
    secret = os.environ.get("SURROGATE_SECRET", "surrogates")
    return replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), secret)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every long token of the documents with the forest's verdict on it."""
    return scan_secrets(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests under the vocabulary in the folder ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(_table(spark, folder, "documents"), vocabulary)


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from the votes of labelled ones."""
    return quality_with_holdout(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page as WARC and lists the records read back."""
    return archive_round_trip(_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), Similarity(words=3, percent=90))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document."""
    return shard_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the outlier verdict for every document."""
    return judge_documents(_table(spark, folder, "documents"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many others hold, as a digest of what is left."""
    left = drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def telling_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The leading word phrases of each language."""
    return mine_phrases(_table(spark, folder, "documents"))
