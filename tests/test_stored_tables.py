"""Jobs over tables whose stored columns differ from the declared ones, and labels worked out by hand."""

import os

import pytest
from pyspark.sql.types import StructType

from shockpanel.functions import labels
from shockpanel.functions.sql import parse_ymd, parse_ymd_hms
from shockpanel.plans import epidemic, transport
from shockpanel.sources.files import read_yearly_csv, write_csv
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.versions import current_folder
from tests.conftest import data_root

SHEET = ["'air' AS sheet", "'Aland' AS country_name", "'ALA' AS country_code", "'Carried' AS indicator_name", "'X' AS indicator_code"]


def store(spark, folder, name, *columns):
    spark.range(1).selectExpr(*columns).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_later_years_are_read(spark, scratch):
    store(spark, scratch, "traffic_sheets", *SHEET, "1.0D AS y2021", "2.0D AS y2022")
    assert {(r.year, r.value) for r in transport.transport_long_job(spark, scratch).collect()} == {(2021, 1.0), (2022, 2.0)}


def test_missing_code_column_is_named(spark, scratch):
    store(spark, scratch, "traffic_sheets", *[c for c in SHEET if "country_code" not in c], "1.0D AS y2021")
    with pytest.raises(ValueError, match="country_code"):
        transport.transport_long_job(spark, scratch)


def test_upsert_twice_gives_the_same_table(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    first = sorted(map(str, epidemic.epidemic_daily_upsert_job(spark, tables, scratch).collect()))
    assert first == sorted(map(str, epidemic.epidemic_daily_upsert_job(spark, tables, scratch).collect()))


def test_published_csv_keeps_outer_spaces(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(spark.createDataFrame([("Foo ", "a"), (" Foo", "b")], "country string, group_name string"), path)
    assert {r.country for r in spark.read.option("header", True).csv(current_folder(spark, path)).collect()} == {"Foo ", " Foo"}


def test_yearly_file_with_an_undeclared_column(spark, scratch):
    path = os.path.join(scratch, "2019_data.csv")
    with open(path, "w") as file:
        file.write("quote_date,dividends,ticker,close\n2019-01-02,9.9,EURUSD=X,1.5\n")
    declared = StructType([SCHEMAS["fx_quotes"][c] for c in ("ticker", "quote_date", "close")])
    assert read_yearly_csv(spark, [path], declared).collect() == [("EURUSD=X", "2019-01-02", 1.5)]


@pytest.mark.parametrize("value, air, rail", [
    (None, "N/A", "N/A"), (0.0, "0", "0"), (999.0, "999", "999"), (1234.0, "1.2K", "1.2K"),
    (2_500_000.0, "2.5M", "2 500.0K"), (1_234_500_000.0, "1 234.5M", "1 234 500.0K"), (-5000.0, "-5,000", "-5,000"),
])
def test_ranking_labels(spark, value, air, rail):
    row = spark.createDataFrame([(value,)], "v double").select(labels.ranking_label("v", "air"), labels.ranking_label("v", "rail")).first()
    assert tuple(row) == (air, rail)


@pytest.mark.parametrize("score, colour", [(None, "#4dac26"), (30.0, "#4dac26"), (30.1, "#f7b801"), (50.1, "#e66101"), (70.0, "#e66101"), (70.1, "#b2182b"), (float("inf"), "#b2182b")])
def test_impact_colours(spark, score, colour):
    band = labels.threshold_band("v", transport.IMPACT_BANDS, transport.LOWEST_IMPACT_BAND)
    assert spark.createDataFrame([(score,)], "v double").select(band).first()[0] == colour


def test_dates_followed_by_a_line_break_are_refused(spark):
    texts = [("2020-03-01",), ("2020-03-01\n",), ("2020-03-01 10:00:00\n",), ("2020-03-01 10:00:00",)]
    rows = spark.createDataFrame(texts, "t string").selectExpr(parse_ymd("t"), parse_ymd_hms("t")).collect()
    assert [(a is not None, b is not None) for a, b in rows] == [(True, True), (False, False), (False, False), (False, True)]
