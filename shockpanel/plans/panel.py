"""The country-by-month panel and what is read off it, and an audit of the keys that join its inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.text import strip_space
from shockpanel.plans import epidemic, health, labour, overview, tourism
from shockpanel.sources.tables import read_table

YEARS = (2020, 2022)
BASE_YEAR = 2019

#: Columns that hold country codes, and those that hold country names.
CODE_COLUMNS = [
    ("tourism_arrivals", "code"), ("epidemic_daily", "iso_code"), ("travel_restrictions", "iso3"),
    ("traffic_sheets", "country_code"), ("country_aliases", "iso3"),
]
NAME_COLUMNS = [
    ("tourism_arrivals", "country"), ("epidemic_daily", "country"), ("travel_restrictions", "adm0_name"),
    ("traffic_sheets", "country_name"), ("country_groups", "country"), ("employment_hours", "country"),
]


# ---------------------------------------------------------------------------- panel

def monthly_vaccinated(reports: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """People vaccinated per country code and month: of each area the latest whole number reported
    up to the month's end, summed over the country's areas."""
    first, last = years
    months = 12 * (last - first + 1)
    day = sql.parse_ymd("date")
    dated = reports.where(F.col("people_vaccinated").rlike(health.WHOLE_NUMBER)).selectExpr(
        "location_code", "CAST(people_vaccinated AS DOUBLE) AS vaccinated", f"{day} AS day"
    ).where(F.year("day") <= last)
    # A report holds from its month until the area's next one; earlier years count from the first month.
    by_month = dated.groupBy("location_code", F.expr(f"greatest((year(day) - {first}) * 12 + month(day) - 1, 0) AS since")).agg(
        F.max_by("vaccinated", "day").alias("vaccinated")
    )
    until = f"lead(since, 1, {months}) OVER (PARTITION BY location_code ORDER BY since)"
    held = by_month.selectExpr("location_code", "vaccinated", "since", f"{until} AS until")
    spread = held.selectExpr("substring_index(location_code, '-', 1) AS country_code", "vaccinated", "explode(sequence(since, until - 1)) AS at")
    return spread.groupBy("country_code", F.expr(f"add_months(DATE'{first}-01-01', at) AS month")).agg(F.sum("vaccinated").alias("vaccinated"))


def quarterly_unemployment(obs: DataFrame, codes: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Mean total unemployment rate per country code and quarter, over all areas under any of its names."""
    quarters = [f"{y}Q{q}" for y in range(years[0], years[1] + 1) for q in range(1, 5)]
    rows = labour.total_rates(obs, quarters)
    by_name = rows.groupBy(labour.country_of_area().alias("country_name"), "time").agg(
        F.sum("obs_value").alias("total"), F.count("obs_value").alias("n")
    )
    names = codes.select("country_name", "country_code").distinct()
    return by_name.join(names, "country_name").groupBy("country_code", F.col("time").alias("quarter")).agg(
        (F.sum("total") / F.sum("n")).alias("unemployment_rate")
    )


def country_month_panel(codes: DataFrame, ingested: DataFrame, upserted: DataFrame, reports: DataFrame,
                        obs: DataFrame, years: tuple[int, int] = YEARS, base_year: int = BASE_YEAR) -> DataFrame:
    """One row per country code and month with arrivals, the same month's arrivals in the base year,
    new cases and deaths, people vaccinated and the quarter's unemployment rate.

    Every input is totalled to country and month first, so the joins see small tables only.
    """
    first, last = years
    calendar = F.explode(F.expr(f"sequence(DATE'{first}-01-01', DATE'{last}-12-01', INTERVAL 1 MONTH)"))
    spine = codes.select("country_code").distinct().select("country_code", calendar.alias("month"))

    per_year = [f"max(CASE WHEN year = {y} THEN arrivals END) AS a{y}" for y in (base_year, *range(first, last + 1))]
    wide = tourism.monthly_by_code(ingested, (base_year, last)).groupBy("code", F.col("month").alias("m")).agg(*map(F.expr, per_year))
    cells = ", ".join(f"struct(make_date({y}, m, 1) AS month, a{y} AS arrivals)" for y in range(first, last + 1))
    arrivals = wide.selectExpr("code AS country_code", f"a{base_year} AS arrivals_{base_year}", f"inline(array({cells}))")

    sums = [F.expr(f"{sql.sum_or_zero(c)} AS {c}") for c in ("new_cases", "new_deaths")]
    cases = upserted.groupBy(F.col("iso_code").alias("country_code"), F.expr("CAST(trunc(date, 'MM') AS DATE) AS month")).agg(*sums)

    keys = ["country_code", "month"]
    joined = spine.join(arrivals, keys, "left").join(cases, keys, "left").join(monthly_vaccinated(reports, years), keys, "left")
    joined = joined.withColumn("quarter", F.expr("concat(year(month), 'Q', quarter(month))"))
    joined = joined.join(quarterly_unemployment(obs, codes, years), ["country_code", "quarter"], "left")
    return joined.select(*keys, "arrivals", f"arrivals_{base_year}", "new_cases", "new_deaths", "vaccinated", "unemployment_rate")


# ---------------------------------------------------------------------------- waves

def wave_alignment(monthly: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Per code and epidemic wave: its peak, the trough of arrivals that belongs to it, and the lag.

    ``monthly`` has code, year, month, arrivals and new_cases. A peak is a month, or the first of a
    run of equal months, with more new cases than the months around it; runs that touch either end
    are none. Each month belongs to the nearest peak, the earlier of two. A code's series is as long
    as the period has months, so it is held in arrays.
    """
    first, last = years
    end = 12 * (last - first + 1) - 1
    at = f"CAST((year - {first}) * 12 + month - 1 AS INT)"
    series = [F.expr(f"map_from_entries(collect_list(struct({at}, coalesce({c}, 0.0D)))) AS {c}") for c in ("arrivals", "new_cases")]
    both = monthly.where("code IS NOT NULL").groupBy("code").agg(*series, F.count("arrivals").alias("_a"), F.count("new_cases").alias("_c"))
    both = both.where("_a > 0 AND _c > 0").selectExpr(
        "code", *[f"transform(sequence(0, {end}), i -> coalesce(try_element_at({c}, i), 0.0D)) AS {c}" for c in ("arrivals", "new_cases")]
    )
    after = f"get(filter(sequence(i + 1, {end}), j -> new_cases[j] <> new_cases[i]), 0)"
    peak = f"new_cases[i] > 0 AND new_cases[i] > new_cases[i - 1] AND coalesce(new_cases[{after}] < new_cases[i], false)"
    peaks = both.selectExpr("*", f"filter(sequence(1, {end - 1}), i -> {peak}) AS peaks").selectExpr("*", "explode(peaks) AS p")
    own = f"filter(sequence(0, {end}), m -> array_min(transform(peaks, q -> struct(abs(m - q) AS d, q AS q))).q = p)"
    trough = f"array_min(transform({own}, m -> struct(arrivals[m] AS arrivals, abs(m - p) AS d, m AS m)))"
    start = f"DATE'{first}-01-01'"
    return peaks.selectExpr("code", "p", "new_cases[p] AS peak_cases", f"{trough} AS t").selectExpr(
        "code", f"add_months({start}, p) AS peak_month", "peak_cases", f"add_months({start}, t.m) AS trough_month",
        "t.arrivals AS trough_arrivals", "t.m - p AS lag_months",
    )


# ---------------------------------------------------------------------------- keys

def unknown_keys(columns: list[tuple[str, DataFrame]], known: DataFrame) -> DataFrame:
    """Distinct values of the columns that ``known`` lacks, with their rows and the known value that
    differs only in letter case and outer white space (the smallest of several).

    ``columns`` pairs a table's name with its one-column table. Values are counted before anything is
    joined, so a value that fills a third of a table is one row by then.
    """
    counted = reduce(DataFrame.unionByName, [
        df.where(F.col(df.columns[0]).isNotNull()).groupBy(F.col(df.columns[0]).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(df.columns[0]).alias("column_name"), "value", "row_count")
        for table, df in columns
    ])
    values = known.toDF("value").where("value IS NOT NULL").distinct()
    alike = values.groupBy(F.lower(strip_space("value")).alias("_alike")).agg(F.min("value").alias("suggestion"))
    unknown = counted.join(values, "value", "left_anti").withColumn("_alike", F.lower(strip_space("value")))
    return unknown.join(alike, "_alike", "left").select("table_name", "column_name", "value", "row_count", "suggestion")


# ---------------------------------------------------------------------------- jobs over a table folder

def country_month_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, epidemic, vaccinations and unemployment per country code and month, 2020-2022."""
    ingested = tourism.ingest(read_table(spark, tables_dir, "tourism_arrivals"))[0]
    daily = read_table(spark, tables_dir, "epidemic_daily", ordered=True)
    upserted = epidemic.upsert(None, daily, ["iso_code", "new_cases", "new_deaths"])
    codes, reports, obs = (read_table(spark, tables_dir, t) for t in ("country_codes", "vaccination_reports", "unemployment_obs"))
    return country_month_panel(codes, ingested, upserted, reports, obs)


def arrivals_wave_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country code and epidemic wave, the months from the peak of cases to the trough of arrivals."""
    return wave_alignment(overview.arrivals_vs_cases_monthly_job(spark, tables_dir))


def country_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes and names in the inputs that the country table does not know, with suggestions."""
    codes = read_table(spark, tables_dir, "country_codes")
    audits = []
    for columns, key in ((CODE_COLUMNS, "country_code"), (NAME_COLUMNS, "country_name")):
        held = [(table, read_table(spark, tables_dir, table).select(column)) for table, column in columns]
        audits.append(unknown_keys(held, codes.select(key)))
    return audits[0].unionByName(audits[1])
