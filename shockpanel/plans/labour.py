"""Labour data: unemployment-rate slices for the dashboard, and working-hours rankings and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions.arith import round_half_even
from shockpanel.functions.text import last_token
from shockpanel.operators.aggregates import correlation_matrix
from shockpanel.operators.ranking import page, top_k
from shockpanel.session import new_run_dir
from shockpanel.sources.tables import read_table

# The unemployment-rate indicator; as a regular expression each dot matches any character.
INDICATOR_PATTERN = "8.5.2"
DEFAULT_AGE = "Age band (youth/adult): 15+"
DEFAULT_YEARS = ("2020", "2021")
PAGE_ORDER = [
    "ref_area_label", "indicator_label", "sex_label", "time", "classif1_label", "obs_value", "source_label",
    "obs_status_label", "note_source_label",
]

# Short names of the working-hours columns, in output order.
EMPLOYMENT_NAMES = {
    "total_weekly_hours_worked": "weekly_hours",
    "percentage_of_working_hrs_lost": "percent_hours_lost",
    "percent_hours_lost_40hrs_per_week": "hours_lost_40h",
    "percent_hours_lost_48hrs_per_week": "hours_lost_48h",
    "labour_dependency_ratio": "labour_dep_ratio",
    "employed_female_25_plus_2019": "female_2019",
    "employed_male_25_plus_2019": "male_2019",
    "ratio_weekly_hours_worked_pop_15_64": "hours_per_pop_15_64",
}

# Case-sensitive name fragments that mark aggregate rows (world, regions, blocs, income groups).
AGGREGATE_TERMS = ["World", "G20", "Asia", "Pacific", "Europe", "America", "BRICS", "income"]


# ---------------------------------------------------------------------------- unemployment

def indicator_rows(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("indicator_label").rlike(INDICATOR_PATTERN))


def unemployment_slice(obs: DataFrame, areas: list[str] | None = None, age: str = DEFAULT_AGE,
                       years: tuple[str, str] = DEFAULT_YEARS) -> DataFrame:
    """Indicator rows of the chosen areas and age band whose time text lies within ``years`` (text order)."""
    rows = indicator_rows(obs).where((F.col("classif1_label") == age) & F.col("time").between(*years))
    if areas is not None:
        rows = rows.where(F.col("ref_area_label").isin(areas))
    return rows


def unemployment_dimensions(obs: DataFrame) -> DataFrame:
    """Selectable areas and age bands (with the short label after the last ':')."""
    rows = indicator_rows(obs)
    areas = rows.where(F.col("ref_area_label").isNotNull()).select(
        F.lit("area").alias("kind"), F.col("ref_area_label").alias("value"), F.col("ref_area_label").alias("label")
    ).distinct()
    ages = rows.where(F.col("classif1_label").isNotNull()).select(
        F.lit("age").alias("kind"), F.col("classif1_label").alias("value"),
        last_token(F.col("classif1_label"), ":").alias("label"),
    ).distinct()
    return areas.unionByName(ages)


def unemployment_trend(sliced: DataFrame) -> DataFrame:
    return sliced.where(F.col("sex_label") == "Total").select("ref_area_label", "time", "obs_value", "note_source_label")


def unemployment_by_sex(sliced: DataFrame) -> DataFrame:
    return sliced.where(F.col("sex_label").isin("Male", "Female")).select(
        "ref_area_label", "time", "sex_label", "obs_value"
    )


def unemployment_snapshot(sliced: DataFrame, year: str = DEFAULT_YEARS[1]) -> DataFrame:
    return sliced.where(F.col("time") == year).select("ref_area_label", "sex_label", "obs_value")


def unemployment_page(sliced: DataFrame, page_no: int = 1, size: int = 10) -> DataFrame:
    """One page of the slice in a total order (all columns ascending, NULLs last)."""
    order = [F.col(c).asc_nulls_last() for c in PAGE_ORDER]
    paged = page(sliced, order, page_no, size)
    return paged.select(
        "row_no", "ref_area_label", "indicator_label", "sex_label", "time", "obs_value", "note_source_label"
    )


def total_rates(obs: DataFrame, times: list[str], age: str = DEFAULT_AGE) -> DataFrame:
    """Indicator rows of both sexes together, one age band and the given times; exact repeats count once."""
    return indicator_rows(obs).where(
        (F.col("sex_label") == "Total") & (F.col("classif1_label") == age)
        & F.col("time").isin(times) & F.col("obs_value").isNotNull()
    ).distinct()


def country_of_area() -> Column:
    """The text of an area before its first ': '."""
    return F.substring_index(F.col("ref_area_label"), ": ", 1)


def unemployment_change(obs: DataFrame, age: str = DEFAULT_AGE) -> DataFrame:
    """Per country (area text before ': '): mean total rate in 2019 and 2020 and their difference."""
    rows, country = total_rates(obs, ["2019", "2020"], age), country_of_area()
    per_country = rows.groupBy(country.alias("country")).agg(
        F.avg(F.when(F.col("time") == "2019", F.col("obs_value"))).alias("rate_2019"),
        F.avg(F.when(F.col("time") == "2020", F.col("obs_value"))).alias("rate_2020"),
    )
    return per_country.withColumn("change", F.col("rate_2020") - F.col("rate_2019"))


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields written out as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


# ---------------------------------------------------------------------------- working hours

def employment_short(hours: DataFrame, digits: int | None = None) -> DataFrame:
    """Short column names; with ``digits`` every measure is rounded half to even."""
    cols = [F.col("country")]
    for raw, short in EMPLOYMENT_NAMES.items():
        value = F.col(raw) if digits is None else round_half_even(raw, digits)
        cols.append(value.alias(short))
    return hours.select(*cols)


def top_hours_lost(hours: DataFrame, k: int = 10) -> DataFrame:
    rows = hours.where(F.col("percentage_of_working_hrs_lost").isNotNull())
    order = [F.col("percentage_of_working_hrs_lost").desc(), F.col("country").asc()]
    ranked = top_k(rows, order, k)
    return ranked.select(
        F.col("rank").cast("int"), "country", F.col("percentage_of_working_hrs_lost").alias("percent_hours_lost")
    )


def without_aggregates(hours: DataFrame, terms: list[str] = AGGREGATE_TERMS) -> DataFrame:
    """Rows whose country contains none of ``terms`` (case-sensitive substrings)."""
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.col("country").contains(term)
    return hours.where(~hit)


def top_female(hours: DataFrame, k: int = 10) -> DataFrame:
    """Top-k female employment, once without aggregate-looking names and once over all rows."""
    def ranked(rows: DataFrame, variant: str) -> DataFrame:
        rows = rows.where(F.col("employed_female_25_plus_2019").isNotNull())
        order = [F.col("employed_female_25_plus_2019").desc(), F.col("country").asc()]
        return top_k(rows, order, k).select(
            F.lit(variant).alias("variant"), F.col("rank").cast("int"), "country",
            F.col("employed_female_25_plus_2019").alias("female_2019"),
            F.col("employed_male_25_plus_2019").alias("male_2019"),
        )
    return ranked(without_aggregates(hours), "excluding_terms").unionByName(ranked(hours, "all"))


def employment_correlations(hours: DataFrame) -> DataFrame:
    return correlation_matrix(hours, list(EMPLOYMENT_NAMES), list(EMPLOYMENT_NAMES.values()))


def dependency_pairs(hours: DataFrame) -> DataFrame:
    return hours.select(
        "country", F.col("labour_dependency_ratio").alias("labour_dep_ratio"),
        F.col("percentage_of_working_hrs_lost").alias("percent_hours_lost"),
    )


# ---------------------------------------------------------------------------- jobs over a table folder

def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unemployment_obs")


def _hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employment_hours")


def unemployment_slice_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The default slice, also exported as JSON records to ``out_dir`` (a fresh folder under the
    shared folder by default)."""
    sliced = unemployment_slice(_obs(spark, tables_dir))
    write_json_records(sliced, out_dir or new_run_dir(spark, "unemployment_slice"))
    return sliced


def unemployment_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable areas and age bands of the unemployment indicator."""
    return unemployment_dimensions(_obs(spark, tables_dir))


def unemployment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment rate over time for both sexes per area, with the source note."""
    return unemployment_trend(unemployment_slice(_obs(spark, tables_dir)))


def unemployment_by_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female unemployment rates per area and time from the default slice."""
    return unemployment_by_sex(unemployment_slice(_obs(spark, tables_dir)))


def unemployment_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment values at the end year of the default range, for a map."""
    return unemployment_snapshot(unemployment_slice(_obs(spark, tables_dir)))


def unemployment_page_job(spark: SparkSession, tables_dir: str, page_no: int = 1) -> DataFrame:
    """One ten-row page of the default unemployment slice in a stable order."""
    return unemployment_page(unemployment_slice(_obs(spark, tables_dir)), page_no)


def unemployment_change_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in the total unemployment rate from 2019 to 2020 per country."""
    return unemployment_change(_obs(spark, tables_dir))


def employment_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-hours table with short column names and values rounded half to even to two decimals."""
    return employment_short(_hours(spark, tables_dir), digits=2)


def employment_top_hours_lost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest shares of working hours lost, aggregates included."""
    return top_hours_lost(_hours(spark, tables_dir))


def employment_top_female_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest female employment figures, without aggregate-looking names and over all rows."""
    return top_female(_hours(spark, tables_dir))


def employment_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eight working-hours measures."""
    return employment_correlations(_hours(spark, tables_dir))


def employment_dependency_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labour dependency ratio and share of hours lost per country, for a scatter view."""
    return dependency_pairs(_hours(spark, tables_dir))
