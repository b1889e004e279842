"""Tables that are replaced while others read them, and what the jobs keep in them."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shockpanel.plans import epidemic
from shockpanel.sources.files import write_csv
from shockpanel.sources.tables import read_table
from shockpanel.sources.versions import OPEN_FILES, current_folder, current_rows, current_version, replace_rows
from tests.conftest import data_root

MONTHS = [("2020-01", 1), ("2020-02", 2), ("2020-03", 3)]


def files(folder: str) -> int:
    return len([p for p in glob.glob(f"{folder}/**/part-*", recursive=True) if os.path.isfile(p)])


def failing(df):
    """The same rows, but reading them ends in an error after some have been written."""
    return df.unionByName(df.withColumn("v", F.expr("CAST(raise_error('stopped on purpose') AS INT)")))


def test_partitions_are_replaced_one_by_one(spark, scratch):
    path = f"{scratch}/table"
    assert current_rows(spark, path) is None
    months = spark.createDataFrame(MONTHS, "month string, v int")
    replace_rows(months, path, "month")
    replace_rows(spark.createDataFrame([("2020-02", 20), ("2020-04", 4)], "month string, v int"), path, "month", ["2020-02", "2020-03", "2020-04"], note="why")
    assert sorted(map(tuple, current_rows(spark, path).collect())) == [("2020-01", 1), ("2020-02", 20), ("2020-04", 4)]
    version = current_version(spark, path)
    assert (version.number, version.note, version.written) == (2, "why", {"2020-01": 1, "2020-02": 2, "2020-04": 2})
    replace_rows(current_rows(spark, path).withColumn("v", F.col("v") + 1), path, "month")  # reads what it replaces
    assert sorted(r.v for r in current_rows(spark, path).collect()) == [2, 5, 21]
    replace_rows(months.limit(0), path, "month")
    assert current_rows(spark, path).collect() == [] and current_rows(spark, path).columns == ["month", "v"]


def test_partitions_are_written_side_by_side(spark, scratch, monkeypatch):
    setting, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save

    def watched(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        save(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", watched)
    before = spark.conf.get(setting)
    many = spark.range(3000).selectExpr(f"CAST(id % {OPEN_FILES + 50} AS string) AS month", "id AS v")  # more than a task keeps open
    replace_rows(many, f"{scratch}/table", "month")
    assert seen == [OPEN_FILES] and spark.conf.get(setting) == before
    assert sorted(map(tuple, current_rows(spark, f"{scratch}/table").collect())) == sorted(map(tuple, many.collect()))


@pytest.mark.parametrize("part", [None, "month"])
def test_a_stopped_write_changes_nothing(spark, scratch, part):
    path, months = f"{scratch}/table", spark.createDataFrame(MONTHS, "month string, v int")
    for _ in range(2):
        replace_rows(months, path, part)
        with pytest.raises(PySparkException, match="stopped on purpose"):
            replace_rows(failing(months), path, part)
        assert sorted(map(tuple, current_rows(spark, path).collect())) == MONTHS


def test_storage_stays_flat(spark, scratch):
    path, rows = f"{scratch}/csv", spark.createDataFrame([("a", "b")], "country string, group_name string")
    counts = []
    for _ in range(20):
        write_csv(rows, path, single_file=True)
        counts.append(files(path))
    assert counts[3:] == [counts[3]] * 17 and files(current_folder(spark, path)) == 1


def test_one_new_report_joins_the_area_day_table(spark, scratch):
    tables, target = os.path.join(data_root(), "odd"), f"{scratch}/target"
    full = epidemic.epidemic_daily_upsert_job(spark, tables, target)
    before = {(r.location_code, r.date): r for r in full.collect()}
    raw = read_table(spark, tables, "epidemic_daily")
    known = raw.where("date = '2020-05-05'").limit(1)
    new = known.withColumns({"location_code": F.lit("NEW"), "date": F.lit("2031-01-01")}).unionByName(known.withColumn("new_cases", F.lit(-7.0))).unionByName(known.withColumn("date", F.lit("soon")))
    new.write.parquet(f"{scratch}/day/epidemic_daily.parquet")
    quarantined = current_rows(spark, f"{target}/quarantine").count()
    for _ in range(2):
        after = {(r.location_code, r.date): r for r in epidemic.epidemic_daily_upsert_job(spark, f"{scratch}/day", target).collect()}
        changed = [key for key in after if after[key] != before.get(key)]
        assert len(after) == len(before) + 1 and len(changed) == 2 and {after[k].new_cases for k in changed if k in before} == {-7.0}
        assert current_rows(spark, f"{target}/quarantine").count() == quarantined + 1
    written = current_version(spark, f"{target}/table").written
    assert {m for m, version in written.items() if version > 1} == {"2020-05", "2031-01"}  # no other month is touched


def test_one_file_a_partition_without_adaptive_execution(spark, scratch):
    months = spark.range(0, 120, numPartitions=6).selectExpr("id", "concat('2020-0', 1 + id % 3) AS month")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as within a stream
    try:
        replace_rows(months, scratch, "month")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    current = current_rows(spark, scratch)
    assert current.count() == 120 and len(current.inputFiles()) == 3
