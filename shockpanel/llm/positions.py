"""Gapless row positions without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers together, about.
ROWS_PER_BUCKET = 4096


def buckets_for(rows: int) -> int:
    """How many buckets keep each at about ``ROWS_PER_BUCKET`` rows."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on the columns and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def with_positions(df: DataFrame, bucket: Column, order: list[str], groups: list[str], position: str, size: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``bucket``, then ``order``.

    ``bucket`` must rise with the wanted order and split large groups. Each bucket is numbered by
    itself; only the counts of the buckets are summed up in sequence. ``size`` names a column for
    the group's row count. The ``groups`` columns must not be null.
    """
    keyed = df.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), *([F.sum("_rows").over(whole).alias(size)] if size else []))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    numbered = keyed.withColumn("_within", within).join(counts, keys)
    return numbered.withColumn(position, F.col("_before") + F.col("_within")).drop("_bucket", "_within", "_before")
