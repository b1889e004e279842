"""Tables that can be replaced, whole or by partition, while others read them.

New rows go to a folder beside the current ones, and a commit record then says which folders are
current. A write that is stopped leaves the old table as it was, and the next one uses the same
folder again, so storage stays below twice the table, however often it is written. One writer at a
time; a reader that is still busy when the same partition is replaced for the second time must begin
again.

    path/data/slot=0|1/[month=2020-03/]part-...   two places for every partition
    path/commits/turn=0|1|2/part-...              the newest version number counts
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLOTS, TURNS = 2, 3
RECORD = "version long, format string, options map<string,string>, columns string, part string, slots map<string,int>, written map<string,long>, note string"
#: Files of a partitioned table that a task writes side by side; rows are sorted by partition only where it has more.
OPEN_FILES = 100
#: Stands for the only partition of a table that has none.
WHOLE = ""


@dataclass
class Version:
    """What is current: the slot of every partition, and the version in which it was last written."""

    number: int = 0
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    columns: str = ""
    part: str | None = None
    slots: dict[str, int] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    note: str | None = None


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The newest commit record under ``path``, if there is one."""
    try:
        records = spark.read.schema(RECORD).option("ignoreMissingFiles", True).json(f"{path}/commits").drop("turn")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = records.where("version IS NOT NULL").orderBy(F.desc("version")).first()
    return newest and Version(*newest)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the current files of a table without partitions, for readers other than Spark."""
    version = current_version(spark, path)
    if version is None or version.part is not None:
        raise FileNotFoundError(f"no published table without partitions in {path}")
    return f"{path}/data/slot={version.slots[WHOLE]}"


def current_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The current table, or None before the first complete write. Filters on its partition column skip folders."""
    version = current_version(spark, path)
    if version is None:
        return None
    schema = StructType.fromJson(json.loads(version.columns))
    if not version.slots:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(version.format).options(**version.options)
    if version.part is None:
        return reader.load(f"{path}/data/slot={version.slots[WHOLE]}")
    folders = [f"{path}/data/slot={slot}/{version.part}={value}" for value, slot in sorted(version.slots.items())]
    return reader.option("basePath", f"{path}/data").load(folders).select(*schema.names)


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """A session setting for the time of one write."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_rows(df: DataFrame, path: str, part: str | None = None, replaced: list[str] | None = None, note: str | None = None, format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Make ``df`` the current table at ``path``. It may read what is current there.

    ``part`` names a column of short texts or dates, never null, to partition by. ``replaced`` names the
    partitions that ``df`` stands for, also those that it has no more rows for; all others stay. Without
    it, ``df`` is the whole table. ``note`` is kept with the version, for the writer's own use.
    """
    spark, old = df.sparkSession, current_version(spark=df.sparkSession, path=path) or Version()
    options = options or {}
    following = lambda value: (old.slots.get(value, -1) + 1) % SLOTS
    if part is None:
        df.write.mode("overwrite").format(format).options(**options).save(f"{path}/data/slot={following(WHOLE)}")
        filled = [WHOLE]
    else:
        seen, text = Observation(), F.col(part).cast("string")
        reused = [value for value in old.slots if following(value)]
        placed = df.withColumn("slot", F.when(text.isin(reused), 1).otherwise(0) if reused else F.lit(0))
        # Streams run without adaptive execution, where Spark ignores the hint and each task would write a file for every partition.
        adaptive = spark.conf.get("spark.sql.adaptive.enabled") == "true"
        placed = placed.hint("rebalance", F.col("slot"), F.col(part)) if adaptive else placed.repartition("slot", part)
        placed = placed.observe(seen, F.collect_set(text).alias("filled"))
        with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
            placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", part).format(format).options(**options).save(f"{path}/data")
        filled = seen.get.get("filled") or []
    kept = {value: slot for value, slot in old.slots.items() if replaced is not None and value not in replaced}
    number = old.number + 1
    slots = kept | {value: following(value) for value in filled}
    written = {value: number if value in filled else old.written[value] for value in slots}
    record = (number, format, options, df.schema.json(), part, slots, written, note)
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("overwrite").json(f"{path}/commits/turn={number % TURNS}")
