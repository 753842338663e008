"""Readers for the input tables, catalog tables and external sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopseg.schemas import INPUT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Reads one input table from ``folder``.

    With ``declared`` the table is read against its declared schema, so a file whose
    column types drifted fails at read time instead of producing wrong results later.
    """
    reader = spark.read
    if declared and name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class InputTables:
    """Lazily opened input tables of one data folder, addressed by attribute or key."""

    def __init__(self, spark: SparkSession, folder: str, declared: bool = True):
        self.spark = spark
        self.folder = folder
        self.declared = declared
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.folder, name, self.declared)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scans a table registered in the session catalog."""
    return spark.table(name)


def read_source(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Reads any installed data source (Parquet, ORC, JDBC, a lakehouse format...).

    The item master may live in another system; any connector on the classpath works.
    When ``view`` is given the result is also registered as a temporary view.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    df = reader.load(path) if path is not None else reader.load()
    if view:
        df.createOrReplaceTempView(view)
    return df
