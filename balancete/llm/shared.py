"""Steps that several jobs of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.sources.tables import read_table

# Rows that one task ranks or sums in order.
BUCKET_ROWS = 1 << 13


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def bucket_count(rows: int, per_bucket: int = BUCKET_ROWS) -> int:
    return max(1, -(-rows // per_bucket))


def hash_bucket(order: Column, buckets: int) -> Column:
    """Cut the range of a 64-bit hash into ``buckets`` equal parts, in order."""
    share = (order.cast("double") + 2.0**63) / 2.0**64
    return F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("long")


def running_total(df: DataFrame, group: list[str], bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its
    group, by ``order``. No task holds a whole group: rows are summed within
    buckets, and each bucket is shifted by the total of the buckets before
    it. ``bucket`` must rise with ``order``."""
    sums = df.groupBy(*group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = ranked.join(shifts, [*group, bucket])
    return joined.withColumn(out, (F.col(out) + F.col("_shift")).cast("long")).drop("_shift")
