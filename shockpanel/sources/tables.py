"""Read a raw table from a folder of Parquet tables, optionally tagged with its row order.

Several analyses depend on *table order* ("the first restriction row of a code", "the
last non-null population of a month").  Spark does not keep row order through shuffles,
so the order is made explicit at the scan as ``row_pos``: the file's path and the row's
index within the file, both from Parquet metadata.  It needs no file listing, no join and no
shuffle, and a task retried after an executor loss reproduces it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shockpanel.operators.reshape import require_columns
from shockpanel.sources.schemas import SCHEMAS

ORDER_COL = "row_pos"
YEAR_COLUMN = re.compile("y[0-9]{4}")
#: Columns of the sheet exports that carry no data.
OPTIONAL_COLUMNS = {"unnamed_66"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` with the columns, order and types that it is stored with."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str, ordered: bool = False, files: list[str] | None = None) -> DataFrame:
    """Scan table ``name`` with its declared columns and types, and every stored ``yYYYY`` column.

    Fails with the names of declared columns that the table lacks; yearly columns are optional.
    With ``ordered=True`` the result carries ``row_pos``, a struct that sorts in table order
    (files by path, then rows by position within the file).  ``files`` limits the scan to some of
    the table's files.
    """
    stored = spark.read.parquet(*files) if files else stored_table(spark, tables_dir, name)
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    require_columns(stored, [c for c in declared if not YEAR_COLUMN.fullmatch(c) and c not in OPTIONAL_COLUMNS], name)
    years = {c: DoubleType() for c in stored.columns if YEAR_COLUMN.fullmatch(c)} if any(map(YEAR_COLUMN.fullmatch, declared)) else {}
    types = {f.name: f.dataType for f in stored.schema.fields}
    wanted = {c: t for c, t in {**declared, **years}.items() if c in types}
    columns = [F.col(c) if types[c] == t else F.col(c).cast(t).alias(c) for c, t in wanted.items()]
    if ordered:
        columns.append(F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias(ORDER_COL))
    return stored.select(*columns)
