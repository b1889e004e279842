"""Rolling statistics over per-series row windows.

Frames count rows, not days.  A series is given by its partition columns and its order
column; every expression of one analysis uses the same partition and order, so Spark
plans one shuffle and one sort for all of them.  A partition holds one series, whose
length is bounded by its dates.  Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockpanel.functions import sql


def over(partition: list[str], order: str, preceding: int | None = 0) -> str:
    """``OVER`` clause: the current row and ``preceding`` rows before it (all earlier rows if None)."""
    start = "UNBOUNDED PRECEDING" if preceding is None else f"{preceding} PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition)} ORDER BY {order} ROWS BETWEEN {start} AND CURRENT ROW)"


def rolling_mean_sql(c: str, partition: list[str], order: str, n: int) -> str:
    """Mean of the non-NULL values among the last ``n`` rows (defined from the first row)."""
    return f"avg({c}) {over(partition, order, n - 1)}"


def rolling_mean_full_sql(c: str, partition: list[str], order: str, n: int) -> str:
    """Mean of the last ``n`` rows, NULL unless all ``n`` rows exist and are non-NULL."""
    frame = over(partition, order, n - 1)
    return f"(CASE WHEN count({c}) {frame} = {n} THEN avg({c}) {frame} END)"


def rolling_stddev_sql(c: str, partition: list[str], order: str, n: int) -> str:
    """Sample standard deviation of the non-NULL values among the last ``n`` rows."""
    return f"stddev_samp({c}) {over(partition, order, n - 1)}"


def carried_forward_sql(c: str, partition: list[str], order: str) -> str:
    """The last non-NULL value up to and including this row."""
    return f"last({c}, true) {over(partition, order, None)}"


def period_change_sql(carried: str, partition: list[str], order: str) -> str:
    """f / g - 1 for a carried-forward column f and g its value one row earlier.

    Window functions cannot nest, so callers first materialise ``carried_forward_sql`` as a
    column and pass its name here.
    """
    previous = f"lag({carried}, 1) OVER (PARTITION BY {', '.join(partition)} ORDER BY {order})"
    return f"({sql.div(carried, previous)} - 1.0D)"


def rolling_mean(c: str, partition: list[str], order: str, n: int) -> Column:
    return F.expr(rolling_mean_sql(c, partition, order, n))


def rolling_mean_full(c: str, partition: list[str], order: str, n: int) -> Column:
    return F.expr(rolling_mean_full_sql(c, partition, order, n))


def rolling_stddev(c: str, partition: list[str], order: str, n: int) -> Column:
    return F.expr(rolling_stddev_sql(c, partition, order, n))
