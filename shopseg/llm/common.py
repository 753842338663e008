"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.sources.storage import remove_folder, shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is a run of letters, digits and non-ASCII characters; both letter cases are listed.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The characters between such words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

WHITE = " \t\n\x0b\x0c\r"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` to a new folder and reads it back.

    The shuffle files behind it go as soon as it is written, since nothing reads them again.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        writer = df.select("*").write  # a new plan, which follows the setting
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder in the shared space and reads it back.

    This cuts the lineage: a lost executor recomputes nothing that was written. Spark
    also knows the size of a written table, so it can decide on broadcasts by itself.
    """
    return write_table(df, f"{shared_dir(df.sparkSession)}/text/{name}-{uuid.uuid4().hex}")


class Scratch:
    """Intermediate tables of one run in the shared space, each removable once nothing reads it."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/text/run-{uuid.uuid4().hex}"
        self._tables: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Writes ``df`` and reads it back, which cuts the lineage."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        table = write_table(df, path, partition_by)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables that this run wrote."""
        for table in tables:
            own = next(entry for entry in self._tables if entry[0] is table)
            remove_folder(self.spark, own[1])
            self._tables.remove(own)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` uses it in loops."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column) -> Column:
    """The words between white space; no words for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
