"""Exchange rates: ingest the yearly quote files, rebase each ticker, and compute rolling features and rankings.

Each ticker is an independent daily series.  All rolling features share one window spec
(partition by ticker, order by date), so the plan has a single shuffle of the quotes and
a single sort; a partition holds one ticker's series, whose length is bounded by its
trading days.  Rankings run on the per-ticker aggregates, which are small.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.dates import PERIODS
from shockpanel.functions.dates import parse_ymd
from shockpanel.functions.text import ticker_currency
from shockpanel.operators.cleaning import first_per_key
from shockpanel.operators.ranking import rank_rows
from shockpanel.operators.windows import (
    carried_forward_sql,
    period_change_sql,
    rolling_mean_full_sql,
    rolling_mean_sql,
    rolling_stddev_sql,
)
from shockpanel.session import new_run_dir
from shockpanel.sources.files import read_yearly_csv, write_partitioned
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
QUOTE_COLUMNS = ["ticker", "date", "currency", *PRICE_COLUMNS, "source_file"]
FEATURE_WINDOW = 20
TREND_WINDOW = 10
RANK_DATES = ("2020-01-01", "2022-12-31")
#: Correlations that agree to so many digits count as equal when peers are ranked.
TIE_DIGITS = 12
SERIES_MEASURES = ["origin", "relative", "std", "volatility"]


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("date")


def ingest_quotes(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per ticker and trading day, quarantined rows with a reason).

    A day listed in two yearly files is one quote; the copy from the smallest file name
    wins.  The quotes are hash-partitioned by ticker once: that partitioning satisfies both
    the per-(ticker, day) de-duplication and every per-ticker window downstream, so the
    features plan moves the quotes through a single shuffle.
    """
    parsed = quotes.withColumn("date", parse_ymd("quote_date"))
    bad = parsed.where(F.col("date").isNull()).drop("date").withColumn("reason", F.lit("unparseable quote_date"))
    good = parsed.where(F.col("date").isNotNull()).repartition("ticker")
    one = first_per_key(good, ["ticker", "date"], "source_file", [*PRICE_COLUMNS, "source_file"])
    return one.select("ticker", "date", ticker_currency("ticker").alias("currency"), *PRICE_COLUMNS, "source_file"), bad


def features(quotes: DataFrame, baselines: DataFrame, n: int = FEATURE_WINDOW) -> DataFrame:
    """origin, relative (origin / currency baseline), n-row smoothed mean and deviation of relative,
    daily change of origin (gaps carried forward) and its n-row volatility.

    Every expression shares the window ``PARTITION BY ticker ORDER BY date``, so the plan sorts
    each ticker's series once.
    """
    base = baselines.select("currency", "baseline")
    joined = quotes.join(base, "currency", "left")
    series = (["ticker"], "date")
    staged = joined.selectExpr(
        "ticker", "date", "currency", "adj_close AS origin", f"{sql.div('adj_close', 'baseline')} AS relative",
    ).selectExpr(
        "*",
        f"{rolling_mean_sql('relative', *series, n)} AS smoothed",
        f"{rolling_stddev_sql('relative', *series, n)} AS std",
        f"{carried_forward_sql('origin', *series)} AS _carried",
    ).selectExpr("*", f"{period_change_sql('_carried', *series)} AS daily_change")
    return staged.selectExpr(
        "ticker", "date", "currency", "origin", "relative", "smoothed", "std", "daily_change",
        f"{rolling_stddev_sql('daily_change', *series, n)} AS volatility",
    )


def series(feature_rows: DataFrame, currencies: list[str] | None = None, measures: list[str] = SERIES_MEASURES) -> DataFrame:
    """Long (ticker, currency, date, measure, value) rows for the chosen currencies."""
    rows = feature_rows if currencies is None else feature_rows.where(F.col("currency").isin(currencies))
    cells = ", ".join(f"struct('{m}' AS measure, {m} AS value)" for m in measures)
    return rows.selectExpr("ticker", "currency", "date", f"inline(array({cells}))")


def smoothed_trend(feature_rows: DataFrame, n: int = TREND_WINDOW) -> DataFrame:
    """n-row mean of relative, defined only when all n rows exist and are non-NULL."""
    return feature_rows.selectExpr(
        "ticker", "date", "relative", f"{rolling_mean_full_sql('relative', ['ticker'], 'date', n)} AS trend"
    )


def _volatility_rank(rows: DataFrame, value_col: str, ascending: bool, dates=RANK_DATES) -> DataFrame:
    lo, hi = (F.lit(d).cast("date") for d in dates)
    per_ticker = rows.where(F.col("date").between(lo, hi)).groupBy("ticker").agg(
        F.stddev_samp(value_col).alias("volatility")
    )
    vol = F.col("volatility").asc_nulls_last() if ascending else F.col("volatility").desc_nulls_last()
    ranked = rank_rows(per_ticker, [vol, F.col("ticker").asc()])
    return ranked.select(
        F.col("rank").cast("int"), "ticker", ticker_currency("ticker").alias("currency"), "volatility"
    )


def volatility_rank(feature_rows: DataFrame) -> DataFrame:
    """Tickers by the deviation of their rebased rate over 2020-2022, calmest first."""
    return _volatility_rank(feature_rows, "relative", ascending=True)


def raw_volatility_rank(quotes: DataFrame) -> DataFrame:
    """Tickers by the deviation of their raw adjusted close over 2020-2022, most volatile first."""
    return _volatility_rank(quotes, "adj_close", ascending=False)


def ticker_ordinals(quotes: DataFrame) -> DataFrame:
    """Number tickers 1.. by first trading day (ties by ticker), to match positional baseline lists."""
    firsts = quotes.groupBy("ticker").agg(F.min("date").alias("first_date"))
    ranked = rank_rows(firsts, [F.col("first_date").asc(), F.col("ticker").asc()], "ordinal")
    return ranked.select("ticker", "first_date", F.col("ordinal").cast("int"))


def first_value_rebase(quotes: DataFrame) -> DataFrame:
    """Each ticker divided by its earliest non-NULL adjusted close."""
    first = (
        "first(adj_close, true) OVER (PARTITION BY ticker ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return quotes.selectExpr("ticker", "date", f"{sql.div('adj_close', first)} AS rebased")


def period_volatility(feature_rows: DataFrame) -> DataFrame:
    """Per ticker and pandemic period (the epidemic reports' half-year periods): trading days,
    mean rebased rate and the sample deviation of the daily change, to compare calm and
    volatile phases."""
    tagged = feature_rows.selectExpr(
        "ticker", "currency", f"{sql.period_bucket('date', PERIODS)} AS period", "relative", "daily_change"
    )
    return tagged.groupBy("ticker", "currency", "period").agg(
        F.expr("count(1) AS days"), F.expr("avg(relative) AS mean_relative"),
        F.expr("stddev_samp(daily_change) AS volatility"),
    )


DRAWDOWN_DATES = ("2020-01-01", "2020-12-31")


def drawdown(feature_rows: DataFrame, dates: tuple[str, str] = DRAWDOWN_DATES) -> DataFrame:
    """Per ticker over ``dates``: the highest and lowest rebased rate and the deepest fall from a
    running peak, ``relative / peak so far - 1`` (most negative), with the first date it was reached.

    The running peak is a window over the ticker's series; the deepest fall is then an
    aggregation, so the result has one row per ticker with a rebased rate in the period.
    """
    lo, hi = dates
    rows = feature_rows.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    rows = rows.where("relative IS NOT NULL")
    peaked = rows.selectExpr(
        "ticker", "currency", "date", "relative",
        "max(relative) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _peak",
    ).selectExpr("*", f"{sql.div('relative', '_peak')} - 1.0D AS _fall")
    return peaked.groupBy("ticker", "currency").agg(
        F.expr("max(relative) AS peak_relative"),
        F.expr("min(relative) AS trough_relative"),
        F.expr("min(_fall) AS max_drawdown"),
        F.expr("min_by(date, struct(_fall, date)) AS drawdown_date"),
    )


def _closest_in_tile(peers: int, least_days: int, length: int):
    """The closest peers of each series of a tile, among the tile's series of the other block.

    All pairs are correlated at once over the days that both have: ``seen`` masks the missing ones.
    """

    def closest(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker", ignore_index=True)
        values, seen = np.zeros((2, len(tile), length))
        for i, (days, changes) in enumerate(zip(tile["days"], tile["changes"])):
            values[i, days], seen[i, days] = (changes - np.mean(changes)) / np.std(changes), 1.0
        n = seen @ seen.T
        sums, squares = values @ seen.T, values**2 @ seen.T
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = squares - sums**2 / n
            found = (values @ values.T - sums * sums.T / n) / np.sqrt(spread * spread.T)
        found = np.triu(found) + np.triu(found, 1).T  # the same from both sides

        block = tile["block"].to_numpy()
        wanted = (n >= least_days) & ((block[:, None] != block) | (tile["low"] == tile["high"]).to_numpy())
        np.fill_diagonal(wanted, False)
        flat = spread <= 1e-9 * squares  # perhaps constant on the common days: rounding cannot tell
        for i, j in np.argwhere(np.triu(wanted & (flat | flat.T))):
            x, y = values[i][common := (seen[i] * seen[j]) > 0], values[j][common]
            wanted[i, j] = wanted[j, i] = np.ptp(x) > 0 and np.ptp(y) > 0
            if wanted[i, j]:
                found[i, j] = found[j, i] = np.corrcoef(x, y)[0, 1]
        found = np.where(wanted, np.clip(found, -1, 1), -np.inf)
        order = np.argsort(-found.round(TIE_DIGITS), axis=1, kind="stable")[:, :peers]  # ties stay in the order of their texts
        row, at = np.nonzero(np.take_along_axis(wanted, order, axis=1))
        peer, names = order[row, at], tile["ticker"].to_numpy()
        return pd.DataFrame({"ticker": names[row], "peer": names[peer], "correlation": found[row, peer], "days": n[row, peer].astype(np.int64)})

    return closest


def comovement_peers(feature_rows: DataFrame, dates: tuple[str, str] = RANK_DATES, peers: int = 10, least_days: int = 20, block_series: int = 256) -> DataFrame:
    """Per ticker, the ``peers`` others whose daily changes correlate most with its own over ``dates``.

    Pairs need ``least_days`` common days and no series that is constant on them. Series are dealt into
    blocks, and each two blocks are compared in one task by a few matrix products; a task holds two
    blocks, however many tickers there are, and passes on the closest peers only. The series are
    written once to the shared work folder, as every tile reads them. Correlations that agree to
    ``TIE_DIGITS`` digits tie, and the peer's text decides.
    """
    spark, (lo, hi) = feature_rows.sparkSession, dates
    finite = f"date BETWEEN DATE'{lo}' AND DATE'{hi}' AND abs(daily_change) < double('infinity')"
    series = feature_rows.where(finite).groupBy("ticker").agg(
        F.expr(f"collect_list(struct(datediff(date, DATE'{lo}') AS day, daily_change AS change)) AS s"),
        F.expr("min(daily_change) < max(daily_change) AS moves"),
    )
    stored = new_run_dir(spark, "fx-series")
    series.where("moves").selectExpr("ticker", "s.day AS days", "s.change AS changes").write.parquet(stored)
    series = spark.read.parquet(stored)
    blocks = max(-(-series.count() // block_series), 1)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiled = series.withColumn("block", F.expr(f"CAST(pmod(xxhash64(ticker), {blocks}) AS INT)")).withColumn("other", other)
    tiled = tiled.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    length = (date.fromisoformat(hi) - date.fromisoformat(lo)).days + 1
    closest = tiled.groupBy("low", "high").applyInPandas(
        _closest_in_tile(peers, least_days, length), "ticker string, peer string, correlation double, days long"
    )
    place = Window.partitionBy("ticker").orderBy(F.round("correlation", TIE_DIGITS).desc(), "peer")
    return closest.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= peers).select("ticker", "rank", "peer", "correlation", "days")


# ---------------------------------------------------------------------------- jobs over a table folder

def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_quotes(read_table(spark, tables_dir, "fx_quotes"))[0]


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features(_quotes(spark, tables_dir), read_table(spark, tables_dir, "fx_baselines"))


def fx_quotes_ingest_job(spark: SparkSession, tables_dir: str, source_paths: list[str] | None = None,
                         out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """One row per ticker and day, from the yearly CSV files ``source_paths`` or else the ``fx_quotes`` table.

    The table is written to ``out_dir/table`` partitioned by year (``replace=True`` swaps in only the
    years it holds, so a rerun yields the same table) and the quarantined rows next to it.
    """
    if source_paths is None:
        quotes = read_table(spark, tables_dir, "fx_quotes")
    else:
        quotes = read_yearly_csv(spark, source_paths, SCHEMAS["fx_quotes"], file_column="source_file")
    table, bad = ingest_quotes(quotes)
    out_dir = out_dir or new_run_dir(spark, "fx_quotes_ingest")
    write_partitioned(table.withColumn("year", F.year("date")), f"{out_dir}/table", ["year"], replace)
    bad.write.mode("overwrite" if replace else "errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/table").select(*QUOTE_COLUMNS)


def fx_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day: rebased rate, rolling mean and deviation, daily change and its volatility."""
    return _features(spark, tables_dir)


def fx_series_job(spark: SparkSession, tables_dir: str, currencies: list[str] | None = None) -> DataFrame:
    """Long per-ticker series of the origin, relative, std and volatility measures for charts."""
    return series(_features(spark, tables_dir), currencies)


def fx_smoothed_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-row moving average of each ticker's rebased rate, defined once ten values exist."""
    return smoothed_trend(_features(spark, tables_dir))


def fx_volatility_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked by the deviation of their rebased rate over 2020-2022, calmest first."""
    return volatility_rank(_features(spark, tables_dir))


def fx_raw_volatility_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked by the deviation of their raw rate over 2020-2022, most volatile first."""
    return raw_volatility_rank(_quotes(spark, tables_dir))


def fx_ticker_ordinals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers numbered by first appearance, for matching positional baseline lists."""
    return ticker_ordinals(_quotes(spark, tables_dir))


def fx_first_value_rebase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker divided by its own first available rate."""
    return first_value_rebase(_quotes(spark, tables_dir))


def fx_pandemic_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker in 2020: highest and lowest rebased rate and the deepest fall from a running peak."""
    return drawdown(_features(spark, tables_dir))


def fx_period_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and pandemic period: days, mean rebased rate and deviation of the daily change."""
    return period_volatility(_features(spark, tables_dir))


def fx_comovement_peers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each exchange-rate series the ten others that moved most closely with it from 2020 to 2022."""
    return comovement_peers(_features(spark, tables_dir))
