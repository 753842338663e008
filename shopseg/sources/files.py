"""CSV export and import, and catalog table writes with explicit modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_MODES = ("overwrite", "ignore", "errorifexists", "append")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Exports a table as a CSV folder with a header line.

    By default an existing folder is left alone and the write fails; pass
    ``mode="overwrite"`` only for a folder this job owns.

    NULL is written as an empty field and read back as NULL; doubles are written with
    full precision, so numbers survive a round trip unchanged. So do blanks at the ends,
    quotes and line breaks of a text; an empty text is read back as NULL.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV folder with a header against a fixed schema; no type inference."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Writes a catalog table: replace, create only if absent, create or fail (the
    default), or append."""
    if mode not in TABLE_MODES:
        raise ValueError(f"mode must be one of {TABLE_MODES}, not {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
