"""File layouts the raw data arrives in: quoted CSV, semicolon-separated legacy-encoded CSV,
several yearly CSV files whose columns may be ordered differently, and CSV publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shockpanel.sources.versions import replace_rows


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", encoding: str = "UTF-8",
             multiline: bool = False) -> DataFrame:
    """Read CSV with a header row and a declared schema; ``""`` inside quotes is an escaped quote.

    ``multiline`` allows line breaks inside quoted fields (a header holding a newline needs it),
    at the cost of reading each file in one task; ingest such files once into Parquet.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    return reader.csv(path)


#: The bytes 0x80 to 0x9F are letters and signs in Windows-1252 and control characters in ISO-8859-1,
#: which agree on all others.
LEGACY_PLACES = "".join(chr(b) for b in range(0x80, 0xA0) if bytes([b]).decode("windows-1252", "ignore"))
LEGACY_LETTERS = LEGACY_PLACES.encode("latin-1").decode("windows-1252")


def read_legacy_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Semicolon-separated files in the Windows-1252 encoding (curly quotes, euro signs)."""
    text = read_csv(spark, path, schema, sep=";", encoding="ISO-8859-1", multiline=multiline)
    cells = [F.translate(F.col(f.name), LEGACY_PLACES, LEGACY_LETTERS).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return text.select(*cells)


def read_yearly_csv(spark: SparkSession, paths: list[str], schema: StructType, file_column: str | None = None) -> DataFrame:
    """Several yearly files as one table, matched by column name, not position.

    Each file is read as text under its own header, so that undeclared columns keep their
    place; the declared ones are then selected and cast by name, and the files are stacked.
    ``file_column`` names a declared column that takes the file's name.
    """
    frames = []
    for path in paths:
        header = spark.read.option("header", True).csv(path).columns
        text = read_csv(spark, path, StructType([StructField(name, StringType()) for name in header]))
        cells = [text[f"`{f.name}`"].try_cast(f.dataType).alias(f.name) for f in schema.fields if f.name in header and f.name != file_column]
        frames.append(text.select(*cells, *([F.col("_metadata.file_name").alias(file_column)] if file_column else [])))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(*schema.fieldNames())


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replace: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``; ``replace`` swaps in only the partitions it holds.

    Rows are brought together by partition first, so the number of files follows from the size of a
    partition and not from the number of tasks; Spark splits a partition too large for one task.
    """
    writer = df.hint("rebalance", *[F.col(c) for c in partition_cols]).write.partitionBy(*partition_cols)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


#: Outer white space is part of a value, and quotes are doubled.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish ``df`` as CSV with a header row, in place of what was published at ``path`` before.

    The earlier files stay current until the new ones are complete. Read them with ``current_rows``,
    or from ``current_folder`` with other programs. ``single_file`` gathers the rows into one part file;
    use it only for small reference tables such as a country mapping.
    """
    replace_rows(df.coalesce(1) if single_file else df, path, format="csv", options=CSV_OPTIONS)


def strip_headers(df: DataFrame) -> DataFrame:
    """Remove outer white space from column names (exported sheets pad them, some hold line breaks)."""
    return df.toDF(*[c.strip() for c in df.columns])


def mapping_table(spark: SparkSession, pairs: list[tuple[str, str]], key: str, value: str) -> DataFrame:
    """A two-column table from an ordered list of pairs; for a key listed twice the later pair wins."""
    rows = [(i, k, v) for i, (k, v) in enumerate(pairs)]
    listed = spark.createDataFrame(rows, f"_pos long, {key} string, {value} string")
    return listed.groupBy(key).agg(F.max_by(value, "_pos").alias(value))
