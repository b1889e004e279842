"""Vaccination reports: missing-cell audit and latest coverage per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.arith import div
from shockpanel.operators.aggregates import last_non_null
from shockpanel.operators.cleaning import is_missing_text

from shockpanel.operators.profiling import missing_text_counts
from shockpanel.session import new_run_dir
from shockpanel.sources.tables import ORDER_COL, read_table

# Cell texts that mean "not reported" in the vaccination files (besides NULL).
MISSING_TOKENS = ("", " ")
WHOLE_NUMBER = r"^[0-9]+$"


def missingness(reports: DataFrame) -> DataFrame:
    """Columns with at least one missing cell (NULL, empty text or a single space) and how many."""
    counts = missing_text_counts(reports, reports.columns, MISSING_TOKENS)
    return counts.where(F.col("missing_count") > 0).select("column_name", "missing_count")


def missing_mask(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Per report row (location_code, date): one boolean per column, true where the cell is missing."""
    return reports.select(
        "location_code", "date", *[is_missing_text(F.col(c), MISSING_TOKENS).alias(f"{c}_missing") for c in columns]
    )


def latest_vaccinated(reports: DataFrame) -> DataFrame:
    """Per area: people_vaccinated from its latest report date holding a whole number."""
    # Ordering on the parsed DATE (a fixed-width value) keeps this a hash aggregation.
    latest = (
        f"max_by(try_cast(people_vaccinated AS DOUBLE), CASE WHEN people_vaccinated RLIKE '{WHOLE_NUMBER}' "
        f"THEN {sql.parse_ymd('date')} END) AS vaccinated"
    )
    return reports.groupBy("location_code").agg(F.expr(latest))


def last_population(daily: DataFrame) -> DataFrame:
    """Per area: the last non-NULL population in table order (``daily`` carries ``row_pos``)."""
    return daily.groupBy("location_code").agg(last_non_null("population", ORDER_COL).alias("population"))


def coverage_by_country(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Per country code: areas with both figures, their vaccinated and population sums, and the share."""
    areas = latest_vaccinated(reports).join(last_population(daily), "location_code", "inner").where(
        F.col("vaccinated").isNotNull() & F.col("population").isNotNull()
    )
    per_country = areas.groupBy(F.substring_index("location_code", "-", 1).alias("country_code")).agg(
        F.count(F.lit(1)).alias("areas"), F.sum("vaccinated").alias("vaccinated"), F.sum("population").alias("population"),
    )
    return per_country.withColumn("share", div("vaccinated", "population"))


def vaccination_missingness_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-cell counts; the per-row mask of the reported columns is written to ``out_dir``
    (a fresh folder under the shared folder by default)."""
    reports = read_table(spark, tables_dir, "vaccination_reports")
    counts = missingness(reports)
    out_dir = out_dir or new_run_dir(spark, "vaccination_missingness")
    reported = [r.column_name for r in counts.collect()]
    missing_mask(reports, reported).write.mode("errorifexists").parquet(out_dir)
    return counts


def vaccination_coverage_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest share of population vaccinated per country code."""
    return coverage_by_country(
        read_table(spark, tables_dir, "vaccination_reports"),
        read_table(spark, tables_dir, "epidemic_daily", ordered=True),
    )



