"""Top-k, bottom-k and paging with explicit, total tie-breaks.

A global top-k is ``orderBy().limit()``, which Spark plans as a per-task partial top-k
(``TakeOrderedAndProject``): each task keeps k rows, so nothing unbounded reaches one task.
Per-group top-k uses ``row_number`` with a filter, which Spark turns into a group limit
applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockpanel.session import new_run_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank", partition_by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition_by`` group), numbered 1..k in ``rank_col``."""
    if partition_by:
        ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order)))
        return ranked.where(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: list[Column], page_no: int, size: int = 10, row_col: str = "row_no") -> DataFrame:
    """Rows ``size*(page_no-1)+1 .. size*page_no`` of the ordering, with their 1-based position."""
    if page_no < 1:
        raise ValueError("pages are numbered from 1")
    start = size * (page_no - 1)
    window = df.orderBy(*order).offset(start).limit(size)
    numbered = window.withColumn(row_col, F.row_number().over(Window.orderBy(*order)) + F.lit(start))
    return numbered.withColumn(row_col, F.col(row_col).cast("long"))


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n by ``order`` without gathering the rows in one task.

    Spark sorts the rows into ranges. Each range is numbered by itself and moved up by the rows of
    the ranges before it, of which only the counts are summed in sequence. The sorted rows are
    written to the shared folder first, so that both steps see the same ranges.
    """
    stored = new_run_dir(df.sparkSession, "ranking")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(stored)
    # The upper bits of the id number the range, the lower 33 bits the row in it.
    rows = df.sparkSession.read.parquet(stored).withColumns({"_range": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND((1 << 33) - 1)})
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = rows.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(ranges, "_range").withColumn(rank_col, F.col("_before") + F.col("_row") + 1).select(*df.columns, rank_col)
