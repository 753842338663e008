"""Join helpers. Tables that grow are left to Spark, which broadcasts them below its own size
threshold (``spark.sql.autoBroadcastJoinThreshold``) and shuffles them above it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast for tables whose size is fixed by the data model (stores, periods,
    departments, families, anchors, city pools), not by the volume of sales."""
    return F.broadcast(df)


#: Rows of one part that are grouped together; so many fit the memory of a small task.
ROWS_PER_PART = 500_000


def parts_of(rows: DataFrame) -> int:
    """How many parts to deal ``rows`` into: more of them for a larger table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_PART))


def dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Deals rows by ``keys`` before they are grouped by these and more columns.

    For rows that hardly ever repeat. Grouping them ahead of the shuffle would hold nearly all rows
    of a task in memory, or spill them, and save nothing.
    """
    return df.repartition(parts, *keys)
