"""Cross-domain views and table-level reports.

* table profiles of every raw input;
* the country-to-group mapping published as a CSV file;
* monthly arrivals beside monthly new cases, and a per-country shock scorecard that joins
  the transport, tourism and epidemic results on the country code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.operators.joins import attach_iso3, latest_group_per_country
from shockpanel.operators.profiling import table_profile
from shockpanel.plans import epidemic, tourism, transport
from shockpanel.session import new_run_dir
from shockpanel.sources.files import write_csv
from shockpanel.sources.tables import read_table, stored_table
from shockpanel.sources.versions import current_rows

PROFILED_TABLES = [
    "country_codes", "country_groups", "country_aliases", "travel_restrictions", "traffic_sheets",
    "employment_hours", "fx_baselines", "tourism_arrivals", "epidemic_daily", "vaccination_reports",
    "fx_quotes", "unemployment_obs",
]
COMPARED_YEARS = (2020, 2022)


def table_profiles(spark: SparkSession, tables_dir: str, tables: list[str] = PROFILED_TABLES) -> DataFrame:
    """Column types, row counts and non-NULL counts of every table (one aggregation pass per table)."""
    profiles = [table_profile(stored_table(spark, tables_dir, t), t) for t in tables]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def country_group_mapping(groups: DataFrame) -> DataFrame:
    return latest_group_per_country(groups)


def arrivals_vs_cases(ingested: DataFrame, upserted: DataFrame, years: tuple[int, int] = COMPARED_YEARS) -> DataFrame:
    """Monthly arrivals per code beside monthly new cases per iso code (full join; a missing side is NULL)."""
    arrivals = tourism.monthly_by_code(ingested, years)
    cases = epidemic.monthly_new_cases(upserted, years).withColumnRenamed("iso_code", "code")
    joined = arrivals.join(cases, ["code", "year", "month"], "full")
    return joined.select("code", "year", "month", "arrivals", "new_cases")


def shock_scorecard(impact: DataFrame, arrivals: DataFrame, aliases: DataFrame, upserted: DataFrame,
                    codes: DataFrame) -> DataFrame:
    """Per country code: air decline, 2019->2020 arrivals change, and 2020 deaths per million people.

    Arrivals are totalled per country text and date text, parsed, totalled per year, and only
    then looked up in the alias list, so the join sees one row per country text.
    """
    keys = codes.select("country_code").distinct()
    first_impact = transport.country_lookup_all(impact).select("country_code", "air_decline")
    totals = tourism.dated_totals(arrivals.where(F.col("country").isNotNull()), ["country"])
    per_text = totals.where(F.year("ts").isin(2019, 2020)).groupBy("country", F.year("ts").alias("year")).agg(
        F.expr("sum(quantity) AS quantity")
    )
    arrivals = attach_iso3(per_text, "country", aliases).where(F.col("iso3").isNotNull()).groupBy(
        F.col("iso3").alias("country_code")
    ).agg(
        F.expr("sum(CASE WHEN year = 2019 THEN quantity END) AS a2019"),
        F.expr("sum(CASE WHEN year = 2020 THEN quantity END) AS a2020"),
    ).select(
        "country_code",
        F.expr(f"CASE WHEN a2019 <> 0 THEN {sql.pct_change('a2019', 'a2020')} END AS arrivals_change"),
    )
    in_2020 = upserted.where(F.year("date") == 2020)
    per_area = in_2020.groupBy("iso_code", "location_code").agg(
        F.sum("new_deaths").alias("deaths"),
        F.max_by("population", F.when(F.col("population").isNotNull(), F.col("date"))).alias("population"),
    )
    deaths = per_area.groupBy(F.col("iso_code").alias("country_code")).agg(
        F.sum("deaths").alias("deaths"), F.sum("population").alias("population")
    ).select(
        "country_code",
        F.expr(f"CASE WHEN population <> 0 THEN {sql.div('deaths * 1000000.0D', 'population')} END AS deaths_per_million"),
    )
    joined = keys.join(first_impact, "country_code", "left").join(arrivals, "country_code", "left").join(
        deaths, "country_code", "left"
    )
    return joined.select("country_code", "air_decline", "arrivals_change", "deaths_per_million")


# ---------------------------------------------------------------------------- jobs over a table folder

def table_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types, row counts and non-null counts of every input table."""
    return table_profiles(spark, tables_dir)


def country_group_mapping_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The mapping, published as one CSV file with a header at ``out_path`` (in place of earlier
    output there; a fresh folder under the shared folder by default) and read back."""
    mapping = country_group_mapping(read_table(spark, tables_dir, "country_groups"))
    out_path = out_path or new_run_dir(spark, "country_group_mapping")
    write_csv(mapping, out_path, single_file=True)
    return current_rows(spark, out_path)


def arrivals_vs_cases_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals per country code beside monthly new epidemic cases, 2020-2022."""
    first, last = (f"{year}-{month}" for year, month in zip(COMPARED_YEARS, ("01", "12")))
    ingested = tourism.ingest(tourism.arrivals_between(spark, tables_dir, first, last))[0]
    daily = read_table(spark, tables_dir, "epidemic_daily", ordered=True)
    upserted = epidemic.upsert(None, daily, ["iso_code", "new_cases"])
    return arrivals_vs_cases(ingested, upserted)


def country_shock_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country code: air traffic decline, 2019-2020 change in arrivals, 2020 deaths per million."""
    impact = transport.transport_country_impact_job(spark, tables_dir)
    arrivals = tourism.arrivals_between(spark, tables_dir, "2019-01", "2020-12")
    aliases = read_table(spark, tables_dir, "country_aliases")
    daily = read_table(spark, tables_dir, "epidemic_daily", ordered=True)
    upserted = epidemic.upsert(None, daily, ["iso_code", "new_deaths", "population"])
    return shock_scorecard(impact, arrivals, aliases, upserted, read_table(spark, tables_dir, "country_codes"))
