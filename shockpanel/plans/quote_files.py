"""Load of the yearly exchange-rate quote files from their raw text, whatever their layout.

The files differ in column order, quoting, letter case of the header and in how they write a missing
cell. A record that cannot be read as a quote is set aside with its file, its text and the reason,
instead of turning into a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.text import strip_space
from shockpanel.operators.cleaning import tokens_to_null
from shockpanel.session import new_run_dir
from shockpanel.sources.exports import cells_of, lines_of_contents, read_lines
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.tables import stored_table

#: Columns of the quotes by their header name in lower case.
QUOTE_HEADERS = {
    "quote_date": "date", "ticker": "ticker", "open": "open", "high": "high", "low": "low", "close": "close",
    "adj_close": "adj close", "volume": "volume",
}
REQUIRED_HEADERS = ["date", "ticker", "close"]
RATES = ["open", "high", "low", "close", "adj_close"]
#: Texts that stand for a missing cell.
MISSING = ("", "#N/A", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan")
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
WHOLE = r"^[+-]?[0-9]+$"


def quote_header(cell: Column) -> Column:
    return F.lower(strip_space(cell))


def quote_records(headers: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(quotes, bad records with file name, text and reason, rejected files with the columns they lack).

    ``headers`` and ``lines`` are those of ``shockpanel.sources.exports``, with names by ``quote_header``.
    Outer white space of cells is ignored, and a file without an adjusted close takes the close.
    """
    names = lambda wanted: F.array(*map(F.lit, wanted))
    missing = F.filter(names(REQUIRED_HEADERS), lambda name: ~F.array_contains("header", name))
    rejected = headers.select("file_name", missing.alias("missing_columns")).where(F.size("missing_columns") > 0)

    places = F.transform(names(QUOTE_HEADERS.values()), lambda name: F.array_position("header", name).cast("int") - 1)
    records = lines.where((F.size(F.array_intersect("header", names(REQUIRED_HEADERS))) == len(REQUIRED_HEADERS)) & F.col("line").rlike(r"\S"))
    # Exploding one record each keeps Spark from cutting the line anew for every column and condition.
    record = F.struct(places.alias("places"), F.transform(cells_of(F.col("line")), strip_space).alias("cells"))
    found = records.select("file_name", "line", F.size("header").alias("_width"), F.explode(F.array(record)).alias("_record"))
    place = lambda c: F.col("_record.places")[list(QUOTE_HEADERS).index(c)]
    values = [F.when(place(c) >= 0, F.get("_record.cells", place(c))).alias(c) for c in QUOTE_HEADERS]
    cells = found.select("file_name", "line", "_width", F.size("_record.cells").alias("_size"), place("adj_close").alias("_adjusted"), *values)
    cells = tokens_to_null(cells, list(QUOTE_HEADERS), MISSING)

    reason = F.when(F.col("_size") != F.col("_width"), F.lit("number of cells"))
    reason = reason.when(F.expr(f"{sql.parse_ymd('quote_date')} IS NULL"), F.lit("no real date")).when(F.col("ticker").isNull(), F.lit("no ticker"))
    for c in [*RATES, "volume"]:
        reason = reason.when(~F.col(c).rlike(WHOLE if c == "volume" else DECIMAL), F.lit(f"{c} is no number"))
    judged = cells.withColumn("reason", reason)
    bad = judged.where("reason IS NOT NULL").select("file_name", F.col("line").alias("text"), "reason")
    adjusted = F.when(F.col("_adjusted") >= 0, F.col("adj_close")).otherwise(F.col("close"))
    good = judged.where("reason IS NULL").withColumns({"adj_close": adjusted, "source_file": F.col("file_name")})
    return good.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS["fx_quotes"].fields]), bad, rejected


def fx_quote_files_ingest_job(spark: SparkSession, tables_dir: str, source_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Quotes from the files under ``source_path``, or else the ``quote_exports`` table of file contents.

    Writes the quotes to ``out_dir/table``, bad records to ``out_dir/quarantine`` and files without a date,
    ticker or close column to ``out_dir/rejected`` (a fresh folder under the shared folder by default).
    """
    if source_path is None:
        headers, lines = lines_of_contents(stored_table(spark, tables_dir, "quote_exports"), name=quote_header)
    else:
        headers, lines = read_lines(spark, source_path, name=quote_header)
    quotes, bad, rejected = quote_records(headers, lines)
    out_dir = out_dir or new_run_dir(spark, "fx_quote_files_ingest")
    rejected.write.mode("errorifexists").json(f"{out_dir}/rejected")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    quotes.write.mode("errorifexists").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")
