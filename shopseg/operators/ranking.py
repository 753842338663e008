"""Exact ranks within groups that do not fit one task.

A window partitioned by city sorts the whole city in one task. Here a city's values
are cut into value buckets, each bucket is ranked on its own, and bucket offsets come
from a small per-(group, bucket) table. Repeated values are counted once per distinct
value by a map-side combined aggregation first, so a value shared by a third of the
rows (such as 0) costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of value, and the range outside which values share the end buckets.
# Bucketing only has to be monotone; its width only decides how work is spread.
BUCKETS_PER_UNIT = 4096
BUCKET_RANGE = 1.0e6


def value_bucket(value: Column) -> Column:
    """A monotone, non-decreasing bucket number for a double."""
    clamped = F.greatest(F.least(value, F.lit(BUCKET_RANGE)), F.lit(-BUCKET_RANGE))
    return F.floor(clamped * F.lit(float(BUCKETS_PER_UNIT)))


def smaller_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """For each distinct non-NULL (groups, value): ``_smaller`` = rows of the group with
    a strictly smaller value, ``_count`` = non-NULL rows of the group."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", value_bucket(F.col(value)))
    )
    within_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("_n").over(within_bucket), F.lit(0)))
    bucket_sizes = counts.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*groups)).alias("_count"),
    )
    return local.join(offsets, [*groups, "_bucket"]).select(
        *groups, value, (F.col("_offset") + F.col("_local")).alias("_smaller"), "_count"
    )
