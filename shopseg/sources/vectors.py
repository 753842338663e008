"""Saving, reloading and checking product vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.config import VECTOR_SIZES


def save_vectors(vectors: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Stores (model, token, vec) rows as Parquet; an existing folder is replaced only
    with ``mode="overwrite"``."""
    vectors.select("model", "token", "vec").write.mode(mode).parquet(path)
    return vectors.sparkSession.read.parquet(path)


def load_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("model", "token", "vec")


def vector_problem(model: Column, token: Column, vec: Column) -> Column:
    """The first reason a vector row is unusable, or NULL when it is valid."""
    size_ok = F.lit(False)
    known = F.lit(False)
    for name, size in VECTOR_SIZES.items():
        known = known | (model == name)
        size_ok = size_ok | ((model == name) & (F.size(vec) == size))
    bad_number = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(model.isNull() | ~F.coalesce(known, F.lit(False)), F.lit("bad_model"))
        .when(vec.isNull() | ~F.coalesce(size_ok, F.lit(False)), F.lit("bad_length"))
        .when(F.coalesce(bad_number, F.lit(True)), F.lit("bad_number"))
        .when(token.isNull() | (token == ""), F.lit("bad_token"))
    )


def check_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits vector rows into (valid, quarantined with a reason).

    Valid rows come back unchanged, one per (model, token); repeated copies collapse.
    """
    judged = vectors.withColumn("reason", vector_problem(F.col("model"), F.col("token"), F.col("vec")))
    valid = judged.filter(F.col("reason").isNull()).select("model", "token", "vec").dropDuplicates(["model", "token"])
    quarantined = judged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def model_vectors(vectors: DataFrame, model: str) -> DataFrame:
    """(token, vec) of one model, one row per token."""
    return (
        vectors.filter(F.col("model") == model)
        .select("token", "vec")
        .dropDuplicates(["token"])
    )
