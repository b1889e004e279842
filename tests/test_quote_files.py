"""Quotes from raw text files, compared with Python's own CSV reader and with hand-worked records."""

import csv
import datetime
import os
import re

from pyspark.sql import functions as F

from shockpanel.plans import quote_files, raw_files
from shockpanel.sources.exports import read_lines
from shockpanel.sources.tables import stored_table
from tests.conftest import data_root


def real_date(text: str) -> bool:
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and bool(datetime.date.fromisoformat(text))
    except ValueError:
        return False


def by_csv_reader(name: str, content: str) -> tuple[list[tuple], int]:
    """The quotes of one file and the number of its bad records."""
    header, *records = csv.reader(line for line in re.split("\r?\n", content.lstrip("﻿")) if line.strip())
    header = [c.strip().lower() for c in header]
    if not {"date", "ticker", "close"} <= set(header):
        return [], 0
    rows, bad = [], 0
    for record in records:
        cells = {h: None if c.strip() in quote_files.MISSING else c.strip() for h, c in zip(header, record)}
        rates = [cells.get(h) for h in ("open", "high", "low", "close", "adj close" if "adj close" in header else "close")]
        if len(record) != len(header) or not real_date(cells["date"] or "") or cells["ticker"] is None or not all(r is None or re.fullmatch(r"-?\d+(\.\d+)?", r) for r in rates) or not re.fullmatch(r"\d+", cells["volume"] or "0"):
            bad += 1
            continue
        volume = cells.get("volume")
        rows.append((cells["date"], cells["ticker"], *[r and float(r) for r in rates], volume and int(volume), name))
    return rows, bad


def test_quote_files_match_a_csv_reader(spark, scratch):
    for dataset in ("sf0.01", "odd"):
        tables, out = os.path.join(data_root(), dataset), f"{scratch}/{dataset}"
        loaded = quote_files.fx_quote_files_ingest_job(spark, tables, out_dir=out)
        read = [by_csv_reader(r.file_name, r.content) for r in stored_table(spark, tables, "quote_exports").collect()]
        expected = sorted((row for rows, _ in read for row in rows), key=str)
        assert sorted((tuple(r) for r in loaded.collect()), key=str) == expected
        bad = spark.read.parquet(f"{out}/quarantine")
        assert bad.count() == sum(n for _, n in read) > 0 and bad.where("text IS NULL OR file_name IS NULL").count() == 0


def test_records_are_set_aside_with_their_reason(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(folder)
    # All quotes here are made up for the test.
    texts = {
        "a.csv": '﻿"close ",DATE,Ticker,Volume\r\n1.5,2020-01-02,"A,""B""",7\r\n\r\n NA , 2020-01-03 ,C,\r\n1.5,2020-02-30,C,0\n1.5,2020-01-02,None,0\n1.5,2020-01-02,C\n"1,5",2020-01-02,C,0\n1,2020-01-02,C,0.5',
        "b.csv": "Date,Ticker,Close,Adj Close\n2020-01-02,D,2,\n",
        "c.csv": "Date,Close\n2020-01-02,2\n",
        "empty.csv": "\n",
    }
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
    loaded = quote_files.fx_quote_files_ingest_job(spark, "", folder, f"{scratch}/out")
    rows = {tuple(r) for r in loaded.select("quote_date", "ticker", "close", "adj_close", "volume", "source_file").collect()}
    assert rows == {("2020-01-02", 'A,"B"', 1.5, 1.5, 7, "a.csv"), ("2020-01-03", "C", None, None, None, "a.csv"), ("2020-01-02", "D", 2.0, None, None, "b.csv")}
    reasons = [r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()]
    assert sorted(reasons) == ["close is no number", "no real date", "no ticker", "number of cells", "volume is no number"]
    rejected = {r.file_name: r.missing_columns for r in spark.read.json(f"{scratch}/out/rejected").collect()}
    assert rejected == {"c.csv": ["ticker"], "empty.csv": ["date", "ticker", "close"]}


def test_a_large_export_is_read_by_several_tasks(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(folder)
    with open(f"{folder}/air_2020.csv", "w") as file:
        file.write("a\n\nb\nCountry Name,Country Code,2020\n" + "".join(f"Land {i},L{i},{i}\n" for i in range(40000)))
    with open(f"{folder}/rail_2020.csv", "w") as file:
        file.write("a\nb\nc\nCountry Code,Country Name,2020\nX,Y,1\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        _, lines = read_lines(spark, folder, raw_files.PREAMBLE_LINES)
        assert lines.rdd.getNumPartitions() > 5 and lines.count() == 40001
        loaded = raw_files.transport_sheet_ingest_job(spark, "", folder, f"{scratch}/out")
        assert {tuple(r) for r in loaded.groupBy("sheet").agg(F.count("country_code"), F.sum("y2020")).collect()} == {("air", 40000, sum(range(40000))), ("rail", 1, 1.0)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
