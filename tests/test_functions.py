"""Hand-computed cases for the column expressions and row rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shockpanel.functions import (
    div,
    first_upper_rest_lower,
    last_token,
    magnitude_label,
    parse_ymd,
    parse_ymd_hms,
    pct_change,
    period_bucket,
    round_half_even,
    strip_space,
    truncate_text,
)
from shockpanel.functions.labels import coarse_label, impact_label, map_values, threshold_band
from shockpanel.operators.windows import (
    carried_forward_sql,
    period_change_sql,
    rolling_mean_full_sql,
    rolling_mean_sql,
    rolling_stddev_sql,
)

INF = float("inf")


def one_col(spark, values, dtype):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def values_of(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr.alias("out")).collect()]


def test_div_follows_zero_rules(spark):
    df = spark.createDataFrame([(6.0, 3.0), (1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    out = [r[0] for r in df.select(div("a", "b")).collect()]
    assert out == [2.0, INF, -INF, None, None, None]


def test_pct_change(spark):
    df = spark.createDataFrame([(2000.0, 500.0), (0.0, 5.0), (0.0, 0.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(pct_change("a", "b")).collect()] == [-75.0, INF, None, None]


def test_strict_dates(spark):
    texts = ["2020-02-29", "2021-02-29", "2020-1-05", "05/01/2020", "", None, "2020-01-05 ", "unknown"]
    assert values_of(one_col(spark, texts, "string"), parse_ymd("v")) == [
        dt.date(2020, 2, 29), None, None, None, None, None, None, None
    ]


def test_strict_date_times(spark):
    texts = ["2020-03-01", "2020-03-01 00:00:00", "2020-03-01 23:59:59", "2020-03-01 24:00:00", "2020-02-30 10:00:00",
             "2020-03-01 1:00:00", None]
    assert values_of(one_col(spark, texts, "string"), parse_ymd_hms("v")) == [
        dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 1, 23, 59, 59), None, None, None, None
    ]


def test_period_buckets(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 6, 30), dt.date(2021, 7, 1), dt.date(2022, 6, 30),
            dt.date(2022, 12, 31), dt.date(2023, 1, 1), None]
    assert values_of(one_col(spark, days, "date"), period_bucket("v")) == [
        "Period 1", "Period 2", "Period 2", "Period 3", "Period 4", "Period 5", "Period 6", "Unknown"
    ]


def test_strip_space_removes_unicode_spaces(spark):
    texts = ["  Air ", "\tSea ", "　Rail ", "La nd", None]
    assert values_of(one_col(spark, texts, "string"), strip_space("v")) == ["Air", "Sea", "Rail", "La nd", None]


def test_mode_capitalisation(spark):
    assert values_of(one_col(spark, ["AIR", "sEA", "r"], "string"), first_upper_rest_lower("v")) == ["Air", "Sea", "R"]


def test_last_token(spark):
    texts = ["Age band (youth/adult): 15+", "a:b:c", "none"]
    assert values_of(one_col(spark, texts, "string"), last_token("v")) == [" 15+", "c", "none"]


def test_truncate_at_500_or_more(spark):
    df = one_col(spark, ["x" * 499, "y" * 500, "é" * 600, None], "string")
    out = values_of(df, truncate_text("v", 500))
    assert out[0] == "x" * 499
    assert len(out[1]) == 503 and out[1].endswith("...")
    assert out[2] == "é" * 500 + "..."
    assert out[3] is None


def test_magnitude_labels(spark):
    values = [999.0, 1234.0, 999999.0, -2500000.0, 1.5e9, None, 12345.0, 123456789.0]
    assert values_of(one_col(spark, values, "double"), magnitude_label("v")) == [
        "999", "1.23K", "1,000K", "-2.50M", "1.5B", "N/A", "12.3K", "123M"
    ]


def test_coarse_and_impact_labels(spark):
    df = one_col(spark, [5000.0, 2500000.0, -683000.0, 12.0], "double")
    assert values_of(df, coarse_label("v", "air")) == ["5K", "2.5M", "-683K", "12"]
    assert values_of(df, coarse_label("v", "rail")) == ["5,000", "2.5M", "-683K", "12"]
    assert values_of(df, impact_label("v")) == ["5K", "2.5M", "-683K", "12"]


def test_round_half_even(spark):
    df = one_col(spark, [1.015, 2.675, 0.125, -0.125, None], "double")
    expected = [round(x * 100) / 100 if x is not None else None for x in [1.015, 2.675, 0.125, -0.125, None]]
    assert values_of(df, round_half_even("v", 2)) == expected


def test_bands_and_maps(spark):
    df = one_col(spark, [82.5, 70.0, 50.5, 31.0, 10.0, None, INF], "double")
    band = threshold_band("v", [(70, "a"), (50, "b"), (30, "c")], "d")
    assert values_of(df, band) == ["a", "b", "b", "c", "d", "d", "a"]
    levels = one_col(spark, ["High", "Low", "Other", None], "string")
    assert values_of(levels, map_values("v", {"High": "#f90", "Low": "#0a0"}, "#666")) == ["#f90", "#0a0", "#666", "#666"]


def series(spark, values):
    return spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "k string, i int, v double")


def test_rolling_mean_and_deviation(spark):
    df = series(spark, [1.0, 2.0, 3.0])
    rows = df.selectExpr("i", rolling_mean_sql("v", ["k"], "i", 20), rolling_stddev_sql("v", ["k"], "i", 20)).orderBy("i").collect()
    assert [r[1] for r in rows] == [1.0, 1.5, 2.0]
    assert rows[0][2] is None
    assert math.isclose(rows[1][2], 0.7071067811865476) and math.isclose(rows[2][2], 1.0)


def test_full_window_mean(spark):
    df = series(spark, [float(x) for x in range(1, 11)])
    out = [r[1] for r in df.selectExpr("i", rolling_mean_full_sql("v", ["k"], "i", 10)).orderBy("i").collect()]
    assert out == [None] * 9 + [5.5]


def changes(spark, values):
    carried = series(spark, values).selectExpr("k", "i", f"{carried_forward_sql('v', ['k'], 'i')} AS f")
    return carried.selectExpr("k", "i", f"{period_change_sql('f', ['k'], 'i')} AS c")


def test_period_change_fills_gaps(spark):
    out = [r.c for r in changes(spark, [100.0, None, 110.0]).orderBy("i").collect()]
    assert out[0] is None and out[1] == 0.0 and math.isclose(out[2], 0.1)


def test_volatility_of_changes(spark):
    staged = changes(spark, [100.0, 110.0, 99.0])
    out = [r[1] for r in staged.selectExpr("i", rolling_stddev_sql("c", ["k"], "i", 20)).orderBy("i").collect()]
    assert out[0] is None and out[1] is None and math.isclose(out[2], 0.1414213562373095)


@pytest.mark.parametrize("time_text,inside", [("2020Q1", True), ("2021", True), ("2021Q1", False), ("2019Q4", False)])
def test_text_year_range(spark, time_text, inside):
    df = spark.createDataFrame([(time_text,)], "t string")
    assert (df.where(F.col("t").between("2020", "2021")).count() == 1) == inside


def test_ranking_labels(spark):
    from shockpanel.functions.labels import ranking_label

    df = one_col(spark, [2500000.0, 1234567.0, 5000.0, 999.0, -5000.0, None], "double")
    assert values_of(df, ranking_label("v", "air")) == ["2.5M", "1.2M", "5.0K", "999", "-5,000", "N/A"]
    assert values_of(df, ranking_label("v", "rail")) == ["2 500.0K", "1 234.6K", "5.0K", "999", "-5,000", "N/A"]
