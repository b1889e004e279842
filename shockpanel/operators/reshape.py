"""Wide <-> long reshaping for yearly sheets."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> None:
    """Fail early, naming every missing column, before any job runs."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def year_columns(df: DataFrame, pattern: str = r"^y([0-9]{4})$") -> dict[str, int]:
    """Map each column named like ``y2019`` to its year."""
    found = {}
    for c in df.columns:
        m = re.match(pattern, c)
        if m:
            found[c] = int(m.group(1))
    return found


def years_to_long(df: DataFrame, id_cols: list[str], year_col: str = "year", value_col: str = "value") -> DataFrame:
    """Unpivot every ``yYYYY`` column into (year, value) rows, dropping NULL cells (zeros are kept)."""
    years = year_columns(df)
    if not years:
        raise ValueError("no yearly columns named yYYYY found")
    cells = ", ".join(f"struct({y} AS {year_col}, CAST(`{c}` AS DOUBLE) AS {value_col})" for c, y in years.items())
    long = df.selectExpr(*[f"`{c}`" for c in id_cols], f"inline(array({cells}))")
    return long.where(F.col(value_col).isNotNull())


def years_to_wide(
    df: DataFrame, keys: list[str], years: list[int], prefix: str, year_col: str = "year", value_col: str = "value"
) -> DataFrame:
    """One row per key with a ``{prefix}_{year}`` column per requested year (sum of values, NULL if absent).

    Written as conditional sums over an explicit year list, so every requested year is
    always present and the plan is a single hash aggregate.
    """
    cols = [
        F.sum(F.when(F.col(year_col) == F.lit(y), F.col(value_col))).alias(f"{prefix}_{y}") for y in years
    ]
    return df.where(F.col(year_col).isin(years)).groupBy(*keys).agg(*cols)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer and floating-point columns, in table order (decided from the schema)."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def first_present_column(df: DataFrame, names: list[str]) -> str:
    """The first of ``names`` that the table has; the fallback is per table, not per row."""
    for name in names:
        if name in df.columns:
            return name
    raise ValueError(f"none of {names} is present; the table has {df.columns}")
