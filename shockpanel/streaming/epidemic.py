"""Monthly case and death totals per country, kept up to date while daily reports arrive.

A report can revise an earlier one of the same area and day, however late, so totals cannot simply be
added up. Each micro-batch

1. sets reports without a real date aside, under its own batch number;
2. merges the others into an area-day table, in which the last report of an area and day stands;
3. totals again the months that the batch touched, and replaces just these in the target table.

Both tables are kept by month, so a batch costs as much as the months it touches. A batch that is
replayed after a stop finds its own reports in place and changes nothing; progress lives in the
checkpoint folder. Reports are applied in the order of their files' paths, then of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shockpanel.plans.epidemic import split_dated, totals_by_country_month, upsert
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.tables import ORDER_COL
from shockpanel.sources.versions import current_rows, replace_rows

REPORT_COLUMNS = ["location_code", "date", "iso_code", "new_cases", "new_deaths"]
OUTPUT_COLUMNS = ["iso_code", "year", "month", "areas", "new_cases", "new_deaths"]
PERIOD = "period"


def merge_reports(target_dir: str):
    """foreachBatch sink: keeps ``reports``, ``totals`` and ``quarantine`` under ``target_dir``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = split_dated(batch)
        bad.drop(ORDER_COL).write.mode("overwrite").parquet(f"{target_dir}/quarantine/batch={batch_id}")
        periods = [r[0] for r in good.select(F.date_format("parsed_date", "yyyy-MM")).distinct().collect()]
        if not periods:
            return
        standing = current_rows(spark, f"{target_dir}/reports")
        merged = upsert(None if standing is None else standing.where(F.col(PERIOD).isin(periods)), batch, REPORT_COLUMNS)
        replace_rows(merged.withColumn(PERIOD, F.date_format("date", "yyyy-MM")), f"{target_dir}/reports", PERIOD, periods)
        touched = current_rows(spark, f"{target_dir}/reports").where(F.col(PERIOD).isin(periods))
        totals = totals_by_country_month(touched).withColumn(PERIOD, F.format_string("%04d-%02d", "year", "month"))
        replace_rows(totals, f"{target_dir}/totals", PERIOD, periods)

    return merge


def latest_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """The totals as of the last batch; empty before the first."""
    current = current_rows(spark, f"{target_dir}/totals")
    if current is None:
        return spark.createDataFrame([], "iso_code string, year int, month int, areas long, new_cases double, new_deaths double")
    return current.select(*OUTPUT_COLUMNS)


def start(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet report files in ``source_dir``."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    reports = spark.readStream.schema(SCHEMAS["epidemic_daily"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = reports.select("*", place.alias(ORDER_COL)).writeStream.foreachBatch(merge_reports(target_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every file available now and return the resulting totals."""
    query = start(spark, source_dir, target_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_totals(spark, target_dir)
