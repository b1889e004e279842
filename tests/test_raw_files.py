"""Loads of raw text files, compared with Python's own CSV reader and with hand-worked cells."""

import csv
import os
import re

from shockpanel.plans import panel, raw_files
from shockpanel.sources.tables import stored_table
from tests.compare import assert_same_rows
from tests.conftest import data_root

TEXTS = {"country_name": "Country Name", "country_code": "Country Code", "indicator_name": "Indicator Name", "indicator_code": "Indicator Code"}
YEARS = [str(y) for y in range(2010, 2022)]


def by_csv_reader(name: str, sheet: str, content: str) -> list[tuple]:
    header, *records = list(csv.reader(line for line in re.split("\r?\n", content)[3:] if line.strip()))
    header = ["Country Name" if c.strip() == "Country" else c.strip() for c in header]
    if not {"Country Name", "Country Code"} <= set(header):
        return []
    rows = []
    for record in records:
        cells = dict(zip(header, record))
        numbers = [float(cells[y]) if re.fullmatch(r"-?[0-9.]*[0-9][0-9.]*", cells.get(y, "")) else None for y in YEARS]
        rows.append((name, sheet, *[cells.get(h) or None for h in TEXTS.values()], *numbers, None))
    return rows


def test_sheet_exports_match_a_csv_reader(spark, scratch):
    for dataset in ("sf0.01", "odd"):
        tables = os.path.join(data_root(), dataset)
        out = os.path.join(scratch, dataset)
        loaded = raw_files.transport_sheet_ingest_job(spark, tables, out_dir=out)
        files = stored_table(spark, tables, "traffic_exports").select("file_name", "sheet", "content").collect()
        expected = [row for file in files for row in by_csv_reader(*file)]
        assert_same_rows([tuple(r) for r in loaded.collect()], expected, loaded.columns)
        rejected = {r.file_name for r in spark.read.schema("file_name string").json(f"{out}/rejected").collect()}
        assert rejected == {f.file_name for f in files if not by_csv_reader(*f)}


def test_sheet_exports_from_files(spark, scratch):
    source = os.path.join(scratch, "exports")
    os.mkdir(source)
    with open(os.path.join(source, "air_2020.csv"), "w", newline="") as file:
        file.write('﻿"Source"\r\n\r\n\r\n2020 ,"Country ",Notes,Country Code\r\n,"A, ""b"" ",x,AB\r\n \r\n1e3,C,"",\r\n..,D')
    with open(os.path.join(source, "rail_2020.csv"), "w") as file:
        file.write("a\nb\nc\nCountry Name,2020\nA,1\n")
    with open(os.path.join(source, "rail_short.csv"), "w") as file:
        file.write("a\n")
    out = os.path.join(scratch, "loaded")
    loaded = raw_files.transport_sheet_ingest_job(spark, "", source, out)
    rows = loaded.select("sheet", "country_name", "country_code", "y2020", "y2010").collect()
    assert sorted(map(tuple, rows), key=str) == [("air", 'A, "b" ', "AB", None, None), ("air", "C", None, 1000.0, None), ("air", "D", None, None, None)]
    rejected = {r.file_name: r.missing_columns for r in spark.read.json(f"{out}/rejected").collect()}
    assert rejected == {"rail_2020.csv": ["Country Code"], "rail_short.csv": ["Country Name", "Country Code"]}


def test_restrictions_from_legacy_text(spark, scratch):
    path = os.path.join(scratch, "restrictions.csv")
    with open(path, "wb") as file:
        file.write('adm0_name;iso3;priority_level;restrictions;published\nCôte ;CIV;;"a; ""b""\r\nc – €";2020-03-01\n'.encode("windows-1252"))
    loaded = raw_files.load_restrictions(spark, path, os.path.join(scratch, "table"))
    assert [tuple(r) for r in loaded.collect()] == [("Côte ", "CIV", None, 'a; "b"\r\nc – €', "2020-03-01")]


def aligned(cases: list, arrivals: list) -> list[tuple]:
    """Peaks, troughs and lags in months, worked out with plain loops."""
    peaks = []
    for i in range(1, len(cases) - 1):
        after = next((c for c in cases[i:] if c != cases[i]), None)
        if cases[i] > 0 and cases[i - 1] < cases[i] and after is not None and after < cases[i]:
            peaks.append(i)
    owner = [min(peaks, key=lambda p: (abs(m - p), p), default=None) for m in range(len(cases))]
    troughs = [min((arrivals[m], abs(m - p), m) for m in range(len(cases)) if owner[m] == p) for p in peaks]
    return [(p, cases[p], t[2], t[0], t[2] - p) for p, t in zip(peaks, troughs)]


def test_wave_alignment(spark):
    flat = [0.0] * 36
    cases = {
        "two": [5, 5, 1, 3, 7, 7, 2, 0, 0, 4, 1] + [0] * 24 + [9],
        "rising": list(range(36)),
        "gaps": [None if i % 5 else i % 7 for i in range(36)],
    }
    arrivals = {"two": [float((i * 7) % 5) for i in range(36)], "rising": flat, "gaps": [None if i % 4 else 3.0 for i in range(36)]}
    rows = [(code, 2020 + i // 12, i % 12 + 1, arrivals[code][i], None if c is None else float(c)) for code in cases for i, c in enumerate(cases[code])]
    rows += [("only_cases", 2021, 3, None, 5.0), ("one_month", 2021, 3, 4.0, 5.0)]
    found = panel.wave_alignment(spark.createDataFrame(rows, "code string, year int, month int, arrivals double, new_cases double"))
    cases["one_month"], arrivals["one_month"] = [5.0 if i == 14 else 0 for i in range(36)], [4.0 if i == 14 else 0 for i in range(36)]

    def place(day):
        return (day.year - 2020) * 12 + day.month - 1

    got = sorted((r.code, place(r.peak_month), r.peak_cases, place(r.trough_month), r.trough_arrivals, r.lag_months) for r in found.collect())
    assert got == sorted((code, *row) for code in cases for row in aligned([c or 0 for c in cases[code]], [a or 0 for a in arrivals[code]]))
    assert {r[0] for r in got} == {"two", "gaps", "one_month"}
