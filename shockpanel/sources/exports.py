"""Text files of comma-separated records whose headers differ, read line by line.

Spark's CSV reader takes one header for all files. Here the lines are read as text, which lets several
tasks share a large file, and every line is given the header of its own file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions.text import strip_space
from shockpanel.session import new_run_dir

# A cell with the comma before it: quoted, with inner quotes doubled, or plain.
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'
BYTE_ORDER_MARK = "\ufeff"


def cells_of(line: Column) -> Column:
    """The cells of one record, without the quotes around them."""
    def plain(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).otherwise(cell)

    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))
    return F.transform(found, lambda cell: plain(cell))


def _header(line: Column, name: Callable[[Column], Column]) -> Column:
    text = F.coalesce(line, F.lit(""))
    return F.transform(cells_of(F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 1 << 30)).otherwise(text)), name)


def lines_of_contents(exports: DataFrame, preamble: int = 0, name: Callable[[Column], Column] = strip_space) -> tuple[DataFrame, DataFrame]:
    """As ``read_lines``, for a table with the whole ``content`` of one file in each row; other columns stay."""
    others = [c for c in exports.columns if c != "content"]
    files = exports.select(*others, F.split("content", "\r\n|\n|\r").alias("lines"))
    files = files.select(*others, "lines", _header(F.get("lines", F.lit(preamble)), name).alias("header"))
    body = F.slice("lines", preamble + 2, F.greatest(F.size("lines"), F.lit(1)))
    return files.drop("lines"), files.select(*others, "header", F.explode(body).alias("line"))


def read_lines(spark: SparkSession, path: str, preamble: int = 0, name: Callable[[Column], Column] = strip_space) -> tuple[DataFrame, DataFrame]:
    """(``file_name`` and ``header`` cells of every file, all later lines with both).

    The header follows ``preamble`` lines, and ``name`` turns its cells into common names. Lines are numbered as the scan meets them, from the one that
    begins at the start of the file, and only that number is used to tell the header from the records.
    Spark passes over files without a single byte.
    """
    source = F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block")
    scan = spark.read.text(path).select(*source, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    begins = _stored(scan.where("block = 0").groupBy("file_name").agg(F.min("at").alias("begin")))
    numbered = scan.join(begins, "file_name").withColumn("number", F.when(F.col("block") == 0, F.col("at") - F.col("begin")))
    names = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file_name"))
    first = numbered.where(F.col("number") == preamble).select("file_name", "line")
    headers = _stored(names.join(first, "file_name", "left").select("file_name", _header(F.col("line"), name).alias("header")))
    records = numbered.where(F.coalesce(F.col("number") > preamble, F.lit(True))).select("file_name", "line")
    return headers, records.join(headers, "file_name").select("file_name", "header", "line")


def _stored(df: DataFrame) -> DataFrame:
    """A small table written out, so that Spark knows its size when it plans a join."""
    folder = new_run_dir(df.sparkSession, "headers")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
