"""Row-level cleaning: first/last row per key, duplicates, missing-value tokens.

"First per key" is an aggregation (``min_by`` over the table-order column), not a
window: aggregation combines map-side before the shuffle, so a key holding a third of all
rows is reduced to one row per task before it moves, instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockpanel.session import new_run_dir


def _pick_per_key(df: DataFrame, keys: list[str], order: str, pick: str, columns: list[str] | None) -> DataFrame:
    carried = [c for c in (columns or df.columns) if c not in keys]
    payload = ", ".join(f"`{c}`" for c in carried)
    picked = df.groupBy(*keys).agg(F.expr(f"{pick}(struct({payload}), {order}) AS _row"))
    return picked.selectExpr(*[f"`{k}`" for k in keys], "_row.*")


def first_per_key(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` (a column name or SQL expression) for each distinct
    ``keys`` value (NULL keys form one group)."""
    return _pick_per_key(df, keys, order, "min_by", columns)


def last_per_key(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` for each distinct ``keys`` value."""
    return _pick_per_key(df, keys, order, "max_by", columns)


#: Fingerprints that are sent to all tasks at most: 8 bytes each, about 70 MB in memory.
SENT_FINGERPRINTS = 1 << 22
_PRINT = "_row_print"


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit number that is the same for rows that grouping by ``columns`` would bring together."""
    types = dict(df.dtypes)
    # Negative zero groups with zero, and a hash passes over NULLs, so it is told which cells are NULL.
    cells = [f"`{c}` + 0" if types[c] in ("double", "float") else f"`{c}`" for c in columns]
    return F.expr(f"xxhash64({', '.join([*cells, *[f'`{c}` IS NULL' for c in columns]])})")


def split_repeats(df: DataFrame, columns: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """(rows that occur once, the other rows), both without moving any row.

    Fingerprints are counted first, which moves 8 bytes a row. The few that repeat are sent to all
    tasks and pick out the rows that may be repeated; two different rows with one fingerprint are among
    them, so exact counting must follow. With too many repeats to send, the first table is None and the
    second holds all rows.
    """
    printed = df.withColumn(_PRINT, row_fingerprint(df, columns))
    folder = new_run_dir(df.sparkSession, "repeated-rows")
    printed.groupBy(_PRINT).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_PRINT).write.parquet(folder)
    repeated = df.sparkSession.read.schema(f"{_PRINT} long").parquet(folder)
    if repeated.count() > SENT_FINGERPRINTS:
        return None, df
    sent = F.broadcast(repeated)
    return printed.join(sent, _PRINT, "left_anti").drop(_PRINT), printed.join(sent, _PRINT, "left_semi").drop(_PRINT)


def surplus_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``columns`` (NULLs equal) occurring more than once, with copies and surplus.

    Only rows whose fingerprint repeats are shuffled whole.
    """
    columns = columns or df.columns
    _, candidates = split_repeats(df.select(*columns), columns)
    counted = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).withColumn("surplus", F.col("copies") - 1)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One of each group of equal rows; only rows whose fingerprint repeats are shuffled whole."""
    once, candidates = split_repeats(df, df.columns)
    return candidates.distinct() if once is None else once.unionByName(candidates.distinct())


def duplicate_key_rows(df: DataFrame, keys: list[str], count_col: str = "key_rows") -> DataFrame:
    """Every row whose ``keys`` occur on two or more rows (NULLs equal), tagged with the group size.

    Keys are counted with a partially combined aggregation and the repeated ones joined
    back; unlike a window over the key, a key holding a large share of the rows is then
    split across tasks by adaptive skew-join handling instead of landing in one task.
    """
    aliases = [f"_key{i}" for i in range(len(keys))]
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
        .select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], count_col)
    )
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    return df.join(repeated, cond, "inner").select(*df.columns, count_col)


def is_missing_text(c: Column, tokens: tuple[str, ...] = ("", " ")) -> Column:
    """True for NULL or for a text equal to one of ``tokens`` (exact match, no trimming)."""
    return c.isNull() | c.isin(*tokens)


def tokens_to_null(df: DataFrame, columns: list[str], tokens: tuple[str, ...] = (" ",)) -> DataFrame:
    """Turn cells equal to one of ``tokens`` into NULL in the given string columns."""
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in columns})


def drop_null_any(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)
