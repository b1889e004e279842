"""Loads of the raw text files that the transport tables come from: yearly passenger sheets exported
to CSV with lines of preamble, and the legacy-encoded travel-restriction list.

Both jobs write what they loaded and return the written table, so that the text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions.text import strip_space
from shockpanel.session import new_run_dir
from shockpanel.sources.exports import cells_of, lines_of_contents, read_lines
from shockpanel.sources.files import read_legacy_csv
from shockpanel.sources.schemas import SCHEMAS, YEAR_COLUMNS
from shockpanel.sources.tables import stored_table

PREAMBLE_LINES = 3
#: Text columns of a sheet by their header name, and other names that a header can have.
SHEET_HEADERS = {
    "country_name": "Country Name",
    "country_code": "Country Code",
    "indicator_name": "Indicator Name",
    "indicator_code": "Indicator Code",
}
HEADER_ALIASES = {"Country": "Country Name"}
REQUIRED_HEADERS = ["Country Name", "Country Code"]
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def sheet_of(file_name: str) -> Column:
    """A file's name begins with its sheet, as in ``air_passengers_2021.csv``."""
    return F.substring_index(file_name, "_", 1)


def sheet_header(cell: Column) -> Column:
    name = strip_space(cell)
    return F.coalesce(*[F.when(name == alias, F.lit(known)) for alias, known in HEADER_ALIASES.items()], name)


def sheet_records(headers: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records in the layout of the passenger sheets, rejected files with the columns they lack).

    Both inputs carry ``file_name``, ``sheet`` and the ``header`` with names by ``sheet_header``. Columns are
    found by name, so their order and the years covered may differ between files. Empty cells, and yearly
    cells that hold no number, are NULL.
    """
    # Each step refers to the one before it once, which keeps the plan small.
    wanted = {**SHEET_HEADERS, **{c: c[1:] for c in YEAR_COLUMNS}}
    missing = F.filter(_texts(REQUIRED_HEADERS), lambda name: ~F.array_contains("header", name))
    rejected = headers.select("file_name", "sheet", missing.alias("missing_columns")).where(F.size("missing_columns") > 0)

    places = F.transform(_texts(list(wanted.values())), lambda name: F.array_position("header", name).cast("int") - 1)
    records = lines.select("file_name", "sheet", places.alias("places"), "line")
    complete = F.expr(" AND ".join(f"places[{list(wanted.values()).index(name)}] >= 0" for name in REQUIRED_HEADERS))
    parsed = records.where(complete & F.col("line").rlike(r"\S")).withColumn("cells", cells_of(F.col("line")))
    values = F.transform("places", lambda place: F.when(place >= 0, F.get("cells", place)))
    found = parsed.select("file_name", "sheet", values.alias("values"))
    cells = {c: F.col("values")[i] for i, c in enumerate(wanted)}
    return found.select(
        "file_name", "sheet",
        *[F.when(cells[c] != "", cells[c]).alias(c) for c in SHEET_HEADERS],
        *[F.when(cells[c].rlike(_NUMBER), F.trim(cells[c]).try_cast("double")).alias(c) for c in YEAR_COLUMNS],
        F.lit(None).cast("string").alias("unnamed_66"),
    ), rejected


def transport_sheet_ingest_job(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Passenger sheets from their CSV exports: the files under ``source_path``, or else the
    ``traffic_exports`` table, which holds one file in each row.

    The records are written to ``out_dir/table`` and the files without a country name or code column
    to ``out_dir/rejected`` (under a fresh folder in the shared folder by default).
    """
    if source_path is None:
        headers, lines = lines_of_contents(stored_table(spark, tables_dir, "traffic_exports"), PREAMBLE_LINES, sheet_header)
    else:
        headers, lines = (df.withColumn("sheet", sheet_of("file_name")) for df in read_lines(spark, source_path, PREAMBLE_LINES, sheet_header))
    records, rejected = sheet_records(headers, lines)
    out_dir = out_dir or new_run_dir(spark, "transport_sheet_ingest")
    rejected.write.mode("errorifexists").json(f"{out_dir}/rejected")
    records.write.mode("errorifexists").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


def load_restrictions(spark: SparkSession, source_path: str, out_dir: str | None = None) -> DataFrame:
    """The travel-restriction list from semicolon-separated Windows-1252 text with a header line.

    Quoted cells may hold semicolons, doubled quotes and line breaks; outer white space is kept and
    empty text is NULL. The loaded table is written to ``out_dir`` (a fresh folder under the shared
    folder by default) and returned.
    """
    schema = SCHEMAS["travel_restrictions"]
    loaded = read_legacy_csv(spark, source_path, schema, multiline=True)
    out_dir = out_dir or new_run_dir(spark, "restrictions_file_ingest")
    loaded.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()]).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
