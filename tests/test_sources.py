"""File round trips: legacy-encoded CSV, yearly files with reordered columns, CSV publication,
JSON records, and the writing jobs (re-runs must not add rows)."""

import glob
import json
import os

from pyspark.sql import functions as F

from shockpanel.plans import epidemic, labour, overview, tourism
from shockpanel.sources.versions import current_folder
from shockpanel.sources.files import mapping_table, read_csv, read_legacy_csv, read_yearly_csv, strip_headers, write_csv
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.tables import read_table
from tests.conftest import data_root


def test_legacy_semicolon_file(spark, scratch):
    path = os.path.join(scratch, "countries.csv")
    # Made-up country rows with a curly apostrophe, a euro sign, a quoted separator and a repeat.
    text = 'country_name;country_code;continent\nCôte d’Ivoire;CIV;Africa\n"Euro€; land";EUR;Europe\nCôte d’Ivoire;CIV;Africa\n'
    with open(path, "wb") as fh:
        fh.write(text.encode("cp1252"))
    df = read_legacy_csv(spark, path, SCHEMAS["country_codes"])
    rows = sorted(tuple(r) for r in df.distinct().collect())
    assert rows == [("Côte d’Ivoire", "CIV", "Africa"), ("Euro€; land", "EUR", "Europe")]


def test_yearly_files_align_by_name(spark, scratch):
    schema = SCHEMAS["fx_quotes"]
    a = os.path.join(scratch, "2019_data.csv")
    b = os.path.join(scratch, "2020_data.csv")
    with open(a, "w") as fh:
        fh.write("quote_date,ticker,open,high,low,close,adj_close,volume,source_file\n"
                 "2019-01-02,ABC=X,1,2,0.5,1.5,1.4,0,2019_data.csv\n")
    with open(b, "w") as fh:
        fh.write("ticker,adj_close,quote_date,close,open,high,low,volume,source_file\n"
                 "ABC=X,2.4,2020-01-02,2.5,2,3,1.5,0,2020_data.csv\n")
    rows = {r.quote_date: r for r in read_yearly_csv(spark, [a, b], schema).collect()}
    assert rows["2020-01-02"].adj_close == 2.4 and rows["2020-01-02"].open == 2.0
    assert rows["2019-01-02"].adj_close == 1.4


def test_csv_publication_round_trip(spark, scratch):
    df = spark.createDataFrame([("a, b", 'say "hi"'), ("plain", None)], "country string, group_name string")
    out = os.path.join(scratch, "mapping")
    write_csv(df, out, single_file=True)
    write_csv(df, out, single_file=True)
    folder = current_folder(spark, out)
    assert len(glob.glob(os.path.join(folder, "part-*.csv"))) == 1
    back = read_csv(spark, folder, "country string, group_name string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_headers_and_mapping_helpers(spark):
    df = spark.createDataFrame([(1, 2)], "` DATE ` int, `TRANSP. \nMETHOD` int")
    assert strip_headers(df).columns == ["DATE", "TRANSP. \nMETHOD"]
    mapping = mapping_table(spark, [("A", "g1"), ("B", "g2"), ("A", "g3")], "country", "group_name")
    assert {r.country: r.group_name for r in mapping.collect()} == {"A": "g3", "B": "g2"}


def test_group_mapping_job_publishes_csv(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "groups")
    published = overview.country_group_mapping_job(spark, tables, out)
    expected = overview.country_group_mapping(read_table(spark, tables, "country_groups"))
    assert sorted(published.collect()) == sorted(expected.collect())
    with open(glob.glob(os.path.join(current_folder(spark, out), "part-*.csv"))[0]) as fh:
        assert fh.readline().strip() == "country,group_name"


def test_slice_json_records_keep_nulls(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    out = os.path.join(scratch, "slice")
    sliced = labour.unemployment_slice_job(spark, tables, out)
    lines = [json.loads(line) for p in glob.glob(os.path.join(out, "part-*")) for line in open(p)]
    assert len(lines) == sliced.count()
    assert all(set(obj) == set(sliced.columns) for obj in lines)


def test_arrivals_ingest_rerun_adds_nothing(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    first = tourism.tourism_arrivals_ingest_job(spark, tables, scratch, replace=True).count()
    second = tourism.tourism_arrivals_ingest_job(spark, tables, scratch, replace=True).count()
    assert first == second == tourism.ingest(read_table(spark, tables, "tourism_arrivals"))[0].count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_upsert_is_idempotent(spark):
    tables = os.path.join(data_root(), "odd")
    daily = read_table(spark, tables, "epidemic_daily", ordered=True)
    once = epidemic.upsert(None, daily)
    twice = epidemic.upsert(once, daily)
    assert once.count() == once.select("location_code", "date").distinct().count()
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_cleaning_report(spark):
    tables = os.path.join(data_root(), "odd")
    daily = read_table(spark, tables, "epidemic_daily", ordered=True)
    report = epidemic.cleaning_report(daily, read_table(spark, tables, "country_groups"))
    raw = daily.drop("row_pos")
    assert report.surplus_rows == raw.count() - raw.distinct().count()
    assert report.null_counts["location_code"] == 0
    assert "extreme_poverty" in report.sparse_columns



def test_table_order_across_files(spark, scratch):
    from shockpanel.sources.tables import ORDER_COL, read_table

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    rows = [(f"k{i % 3}", str(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "iso3 string, adm0_name string")
    # Three files written as separate part files of one table, in a known name order.
    df.coalesce(1).write.parquet(os.path.join(scratch, "one"))
    for i in range(3):
        part = spark.createDataFrame(rows[i * 10:(i + 1) * 10], "iso3 string, adm0_name string").selectExpr(
            "adm0_name", "iso3", "'Low' AS priority_level", "'' AS restrictions", "'2020' AS published"
        )
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "travel_restrictions.parquet"))
    table = read_table(spark, folder, "travel_restrictions", ordered=True)
    positions = sorted((r[ORDER_COL], r.adm0_name) for r in table.collect())
    assert len({p for p, _ in positions}) == 30
    names = sorted(glob.glob(os.path.join(folder, "travel_restrictions.parquet", "part-*")))
    first_file_rows = {r.adm0_name for r in spark.read.parquet(names[0]).collect()}
    assert {n for p, n in positions if p.file == positions[0][0].file} == first_file_rows


def test_command_line_lists_and_runs(scratch, capsys):
    from shockpanel.__main__ import available_jobs, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) and all(": " in line and line.split(": ", 1)[1] for line in listed)
    out = os.path.join(scratch, "trend")
    assert main(["run", "transport_world_trend", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_quotes_ingest_from_yearly_files(spark, scratch):
    from shockpanel.plans import fx

    paths = [os.path.join(scratch, name) for name in ("2019.csv", "2020.csv")]
    with open(paths[0], "w") as file:
        file.write("quote_date,dividends,ticker,open,high,low,close,adj_close,volume\n2019-12-31,9,ABC=X,1,2,0.5,1.5,1.4,0\n2020-01-01,9,ABC=X,1,2,0.5,1.5,7.0,0\n")
    with open(paths[1], "w") as file:
        file.write("ticker,adj_close,quote_date,close,open,high,low,volume\nABC=X,2.4,2020-01-01,2.5,2,3,1.5,0\nABC=X,1,soon,1,1,1,1,0\n")
    out = os.path.join(scratch, "quotes")
    for _ in range(2):
        loaded = fx.fx_quotes_ingest_job(spark, "", paths, out, replace=True)
        rows = loaded.select(F.col("date").cast("string"), "currency", "adj_close", "source_file").collect()
        assert sorted(map(tuple, rows)) == [("2019-12-31", "ABC", 1.4, "2019.csv"), ("2020-01-01", "ABC", 7.0, "2019.csv")]
    assert [r.quote_date for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["soon"]


def test_ranks_across_sorted_ranges(spark):
    from shockpanel.operators.ranking import rank_rows

    rows = spark.range(1000).select(F.pmod(F.hash("id"), F.lit(7)).alias("v"), "id")
    ranked = rank_rows(rows, [F.col("v").desc(), F.col("id").asc()]).collect()
    assert [r["rank"] for r in sorted(ranked, key=lambda r: (-r.v, r.id))] == list(range(1, 1001))
