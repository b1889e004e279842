"""Tourism arrivals: ingest and standardise the raw reports, then total them by group, continent, mode and country.

``tourism_arrivals`` is the largest table and is skewed (one country holds about a tenth
of all rows), so every roll-up here is a plain ``groupBy`` whose partial aggregation
shrinks each task's rows to one per group before the shuffle.  Country-name lookups are
done after aggregating, against the small alias table, so the join sees one row per
country instead of one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.dates import parse_ymd_hms, year_month_label
from shockpanel.functions.text import first_upper_rest_lower, strip_space
from shockpanel.operators.aggregates import sum_or_zero
from shockpanel.operators.cleaning import distinct_rows, drop_null_any, surplus_duplicates
from shockpanel.operators.joins import attach_iso3, join_latest_group
from shockpanel.sources.files import write_partitioned
from shockpanel.sources.monthly import MONTH_COL, keep_by_month
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.session import new_run_dir
from shockpanel.sources.tables import read_table
from shockpanel.sources.versions import current_rows

RAW_COLUMNS = SCHEMAS["tourism_arrivals"].fieldNames()
INGEST_COLUMNS = [
    "date", "year", "month", "country", "code", "continent", "transport_method", "quantity", "entry_point",
    "reported_at",
]
# Continent codes of the per-country yearly report.
COUNTRY_YEARLY_CONTINENTS = ["EU", "AM", "AF", "AS"]
# Transport modes of the per-mode reports (exact text).
REPORTED_MODES = ["Sea", "Air"]
CONTINENT_WINDOW = ("2019-06-01 00:00:00", "2021-12-31 00:00:00")
WIDE_YEARS = [2018, 2019, 2020, 2021, 2022]


# ---------------------------------------------------------------------------- ingest

def with_arrival_ts(arrivals: DataFrame) -> DataFrame:
    """Add ``ts``: the arrival date (and time) when the text is a valid date, else NULL."""
    return arrivals.withColumn("ts", parse_ymd_hms("arrival_date"))


def flag_invalid(arrivals: DataFrame) -> DataFrame:
    """Raw rows with ``ts`` and ``reason`` (NULL for a valid row: a real date and a transport method)."""
    extra = [c for c in arrivals.columns if c.startswith("_")]
    typed = with_arrival_ts(arrivals.select(*RAW_COLUMNS, *extra))
    reason = (
        F.when(F.col("ts").isNull(), F.lit("invalid arrival_date"))
        .when(F.col("transport_method").isNull(), F.lit("missing transport_method"))
    )
    return typed.withColumn("reason", reason)


def standardise(valid: DataFrame) -> DataFrame:
    """Typed, standardised columns of valid rows (``ts`` must be set).

    Country text loses outer white space of any kind, codes are upper-cased and transport
    methods become 'Air', 'Sea', ...
    """
    date = F.to_date("ts")
    return valid.select(
        date.alias("date"), F.year(date).alias("year"), F.month(date).alias("month"),
        strip_space("country").alias("country"), F.upper("code").alias("code"), "continent",
        first_upper_rest_lower(strip_space("transport_method")).alias("transport_method"),
        "quantity", "entry_point", "reported_at",
    )


def ingest(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(standardised valid rows with exact raw repeats counted once, quarantined rows with a reason).

    Validity depends only on a row's own values, so repeats are dropped first.
    """
    raw = arrivals.select(*RAW_COLUMNS)
    quarantine = flag_invalid(raw).where(F.col("reason").isNotNull()).drop("ts")
    valid = flag_invalid(distinct_rows(raw)).where(F.col("reason").isNull()).drop("reason")
    return standardise(valid), quarantine


def prepare(arrivals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Dated rows (repeats kept) with ``ts`` and the country's ``iso3`` from the alias list."""
    with_code = attach_iso3(dated(arrivals), "country", aliases)
    return with_code.select("arrival_date", "ts", *RAW_COLUMNS[1:], "iso3")


def clean_grouped(arrivals: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of grouped countries, complete, distinct and dated; rows dropped for their date, with a reason)."""
    joined = join_latest_group(arrivals.select(*RAW_COLUMNS), groups)
    distinct = distinct_rows(drop_null_any(joined))
    typed = with_arrival_ts(distinct)
    good = typed.where(F.col("ts").isNotNull())
    bad = typed.where(F.col("ts").isNull()).drop("ts").withColumn("reason", F.lit("invalid arrival_date"))
    date = F.to_date("ts")
    cleaned = good.select(
        "arrival_date", date.alias("date"), F.year(date).alias("year"), F.month(date).alias("month"),
        "country", "code", "continent", "transport_method", "quantity", "entry_point", "reported_at",
        "group_name",
    )
    return cleaned, bad


# ---------------------------------------------------------------------------- roll-ups

def group_monthly(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.groupBy("group_name", "year", "month").agg(F.sum("quantity").alias("quantity"))


def group_yearly(clean_rows: DataFrame) -> DataFrame:
    return clean_rows.groupBy("group_name", "year").agg(F.sum("quantity").alias("quantity"))


def hierarchy(clean_rows: DataFrame, continent: str = "EU") -> DataFrame:
    """Per year: one row per country of ``continent`` and one continent total, from a single rollup."""
    rows = clean_rows.where(F.col("continent") == continent)
    rolled = rows.rollup("year", "country").agg(
        F.sum("quantity").alias("quantity"), F.grouping_id().alias("_level")
    )
    return rolled.where(F.col("_level") < 3).select(
        "year",
        F.when(F.col("_level") == 0, F.lit("country")).otherwise(F.lit("continent")).alias("level"),
        F.when(F.col("_level") == 0, F.col("country")).otherwise(F.lit(continent)).alias("name"),
        "quantity",
    )


def dated(arrivals: DataFrame) -> DataFrame:
    """Raw rows whose arrival date is valid (repeats kept), with ``ts`` - the rows of ``prepare``
    before the ISO3 lookup."""
    return with_arrival_ts(arrivals.select(*RAW_COLUMNS)).where(F.col("ts").isNotNull())


def dated_totals(arrivals: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity (``quantity``, NULL if every value is NULL) and row count (``n``) per ``keys`` and
    valid arrival date, with ``ts``.

    Rows are first totalled per raw date text - a map-side combined aggregation - and only
    the distinct date texts are then parsed, so the parsing work grows with the number of
    distinct (key, date) pairs rather than with the number of reports.
    """
    per_text = arrivals.groupBy(*keys, "arrival_date").agg(
        F.expr("sum(quantity) AS quantity"), F.expr("count(1) AS n")
    )
    # As the date depends on the row count, Spark cannot move its parsing and filters below the totals.
    return per_text.withColumn("ts", F.when(F.col("n") > 0, parse_ymd_hms("arrival_date"))).where(F.col("ts").isNotNull())


def continent_monthly(arrivals: DataFrame, window: tuple[str, str] = CONTINENT_WINDOW) -> DataFrame:
    """Quantity per continent code and month within ``window`` (inclusive), labelled 'YYYY-M'."""
    lo, hi = (F.lit(x).cast("timestamp_ntz") for x in window)
    rows = dated_totals(arrivals.where(F.col("continent").isNotNull()), ["continent"])
    rows = rows.where(F.col("ts").between(lo, hi))
    monthly = rows.groupBy("continent", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        sum_or_zero("quantity").alias("quantity")
    )
    return monthly.select("continent", "year", "month", year_month_label("year", "month").alias("label"), "quantity")


def country_yearly(arrivals: DataFrame, aliases: DataFrame, continents: list[str] = COUNTRY_YEARLY_CONTINENTS) -> DataFrame:
    """Raw dated rows of the given continent codes: yearly quantity per country and code, resolved codes only."""
    rows = arrivals.where(
        F.col("continent").isin(continents) & F.col("country").isNotNull() & F.col("code").isNotNull()
    )
    yearly = dated_totals(rows, ["continent", "country", "code"]).groupBy(
        "continent", F.year("ts").alias("year"), "country", "code"
    ).agg(sum_or_zero("quantity").alias("quantity"))
    resolved = attach_iso3(yearly, "country", aliases).where(F.col("iso3").isNotNull())
    return resolved.select("continent", "year", "country", "code", "iso3", "quantity")


def mode_yearly(arrivals: DataFrame, aliases: DataFrame, modes: list[str] = REPORTED_MODES,
                drop_unresolved: tuple[str, ...] = ("Air",)) -> DataFrame:
    """Raw dated rows of each mode (exact text): yearly quantity per country with its iso3.

    Rows of the modes in ``drop_unresolved`` are dropped when the country has no iso3.
    """
    rows = arrivals.where(F.col("transport_method").isin(modes) & F.col("country").isNotNull())
    yearly = dated_totals(rows, ["transport_method", "country"]).groupBy(
        F.col("transport_method").alias("mode"), F.year("ts").alias("year"), "country"
    ).agg(sum_or_zero("quantity").alias("quantity"))
    resolved = attach_iso3(yearly, "country", aliases)
    keep = F.col("iso3").isNotNull() | ~F.col("mode").isin(list(drop_unresolved))
    return resolved.where(keep).select("mode", "year", "country", "iso3", "quantity")


def mode_monthly(arrivals: DataFrame, aliases: DataFrame, modes: list[str] = REPORTED_MODES, year: int = 2020,
                 from_month: int = 3) -> DataFrame:
    """Dated rows of ``year`` from ``from_month`` on: quantity per mode, month, country and iso3.

    The iso3 code is a function of the country text, so rows are totalled per country first
    and the alias lookup runs on those totals.
    """
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(from_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    rows = arrivals.where(F.col("transport_method").isin(modes) & F.col("country").isNotNull())
    totals = dated_totals(rows, ["transport_method", "country"]).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    monthly = totals.groupBy(F.col("transport_method").alias("mode"), F.month("ts").alias("month"), "country").agg(
        sum_or_zero("quantity").alias("quantity")
    )
    resolved = attach_iso3(monthly, "country", aliases).where(F.col("iso3").isNotNull())
    return resolved.select("mode", F.lit(year).alias("year"), "month", "country", "iso3", "quantity")


def year_wide(arrivals: DataFrame, aliases: DataFrame, years: list[int] = WIDE_YEARS) -> DataFrame:
    """One row per iso3 and transport method; ``yYYYY`` is that year's quantity (NULL if no rows).

    Rows are first totalled per country text, method and date, the alias lookup runs on
    those totals, and a second aggregation merges the country texts that share an iso3.
    """
    rows = arrivals.where(F.col("transport_method").isNotNull() & F.col("country").isNotNull())
    per_text = dated_totals(rows, ["country", "transport_method"]).groupBy(
        "country", "transport_method", F.year("ts").alias("year")
    ).agg(F.expr("sum(quantity) AS quantity"), F.expr("sum(n) AS n"))
    resolved = attach_iso3(per_text, "country", aliases).where(F.col("iso3").isNotNull())
    cols = []
    for y in years:
        cols.append(
            F.expr(f"CASE WHEN sum(CASE WHEN year = {y} THEN n END) > 0 "
                   f"THEN coalesce(sum(CASE WHEN year = {y} THEN quantity END), 0.0D) END AS y{y}")
        )
    return resolved.groupBy("iso3", "transport_method").agg(*cols)


def iso3_resolution(arrivals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct non-NULL country text with its resolved iso3 and row count."""
    counted = arrivals.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    resolved = attach_iso3(counted, "country", aliases)
    return resolved.select("country", "iso3", F.col("iso3").isNotNull().alias("resolved"), "row_count")


def distinct_days(ingested: DataFrame) -> DataFrame:
    """Distinct arrival days and rows per code and year.

    Rows are first counted per code, year and date - a hash aggregation combined map-side,
    whose output is bounded by codes x days however many reports there are - and the days
    are then counted per code and year.  The count is exact, so even small groups are never
    off by one, and no step sorts the reports.
    """
    per_day = ingested.where(F.col("code").isNotNull()).groupBy("code", "year", "date").agg(F.expr("count(1) AS n"))
    return per_day.groupBy("code", "year").agg(F.expr("count(1) AS days"), F.expr("sum(n) AS rows"))


def surplus_copies(arrivals: DataFrame) -> DataFrame:
    return surplus_duplicates(arrivals.select(*RAW_COLUMNS))


def monthly_by_code(ingested: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Arrivals per code, year and month (0 when every quantity is NULL)."""
    rows = ingested.where(F.col("code").isNotNull())
    if years:
        rows = rows.where(F.col("year").between(*years))
    return rows.groupBy("code", "year", "month").agg(sum_or_zero("quantity").alias("arrivals"))


RECOVERY_YEARS = [2019, 2020, 2021, 2022]


def recovery(ingested: DataFrame, base_year: int = 2019, years: list[int] = RECOVERY_YEARS) -> DataFrame:
    """Per code and transport method: yearly arrivals (NULL for a year without rows) and, for each
    year after ``base_year``, arrivals as a percentage of the base year (``div`` rules: a zero
    base gives a signed infinity, 0/0 is NULL)."""
    rows = ingested.where(F.col("code").isNotNull() & F.col("year").isin(years))
    sums = rows.groupBy("code", "transport_method").agg(
        *[F.expr(f"sum(CASE WHEN year = {y} THEN quantity END) AS a{y}") for y in years]
    )
    shares = [f"{sql.div(f'a{y} * 100.0D', f'a{base_year}')} AS recovery_{y}" for y in years if y > base_year]
    return sums.selectExpr("code", "transport_method", *[f"a{y} AS arrivals_{y}" for y in years], *shares)


# ---------------------------------------------------------------------------- jobs over a table folder

def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tourism_arrivals")


def arrivals_between(spark: SparkSession, tables_dir: str, first: str, last: str) -> DataFrame:
    """Raw reports, repeats included, of the arrival months ``first`` to ``last`` ('2020-03').

    They come from the copy by month, whose other months are not read.
    """
    copy = keep_by_month(spark, tables_dir, "tourism_arrivals", parse_ymd_hms("arrival_date"))
    return current_rows(spark, copy).where(F.col(MONTH_COL).between(first, last)).select(*RAW_COLUMNS)


def _aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_aliases")


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(_arrivals(spark, tables_dir), _aliases(spark, tables_dir))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_grouped(_arrivals(spark, tables_dir), read_table(spark, tables_dir, "country_groups"))[0]


def tourism_arrivals_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                replace: bool = False) -> DataFrame:
    """Standardise the raw reports.

    With ``out_dir`` the table is written under ``out_dir/table`` partitioned by year and
    month, and the quarantined rows under ``out_dir/quarantine``.  The Spark commit protocol
    means a stopped run leaves no half-written partition behind; with ``replace=True`` a
    rerun overwrites exactly the partitions it produces (dynamic partition overwrite), so
    rows are never added twice.  Without it a second run into the same folder fails.
    """
    standard, quarantine = ingest(_arrivals(spark, tables_dir))
    out_dir = out_dir or new_run_dir(spark, "tourism_arrivals_ingest")
    write_partitioned(standard, f"{out_dir}/table", ["year", "month"], replace)
    write_partitioned(quarantine.withColumn("reason_part", F.col("reason")), f"{out_dir}/quarantine",
                      ["reason_part"], replace)
    return spark.read.parquet(f"{out_dir}/table").select(*INGEST_COLUMNS)


def tourism_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrival reports of grouped countries, complete, distinct and dated, tagged with the group.

    The cleaned table and the rows dropped for their date (with the reason) are written under
    ``out_dir`` (a fresh folder under the shared folder by default); the written table is returned.
    """
    cleaned, bad = clean_grouped(_arrivals(spark, tables_dir), read_table(spark, tables_dir, "country_groups"))
    out_dir = out_dir or new_run_dir(spark, "tourism_clean")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    cleaned.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def tourism_prepare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated arrival reports with timestamps and ISO3 codes from the alias list."""
    return _prepared(spark, tables_dir)


def tourism_group_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals per country group and month."""
    return group_monthly(_clean(spark, tables_dir))


def tourism_group_yearly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals per country group and year."""
    return group_yearly(_clean(spark, tables_dir))


def tourism_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly European arrivals per country together with the continent total."""
    return hierarchy(_clean(spark, tables_dir))


def tourism_continent_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals per continent code from June 2019 to December 2021, labelled."""
    first, last = (moment[:7] for moment in CONTINENT_WINDOW)
    return continent_monthly(arrivals_between(spark, tables_dir, first, last))


def tourism_country_yearly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly arrivals per country for the EU, AM, AF and AS codes, resolved codes only."""
    return country_yearly(_arrivals(spark, tables_dir), _aliases(spark, tables_dir))


def tourism_mode_yearly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sea and air arrivals per country with ISO3 codes."""
    return mode_yearly(_arrivals(spark, tables_dir), _aliases(spark, tables_dir))


def tourism_mode_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sea and air arrivals per country from March to December 2020."""
    return mode_monthly(arrivals_between(spark, tables_dir, "2020-03", "2020-12"), _aliases(spark, tables_dir))


def arrivals_year_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly arrivals 2018-2022 per ISO3 code and transport method, one column per year."""
    return year_wide(_arrivals(spark, tables_dir), _aliases(spark, tables_dir))


def arrivals_iso3_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct country text of the arrival reports with the ISO3 code it resolves to and its row count."""
    return iso3_resolution(_arrivals(spark, tables_dir), _aliases(spark, tables_dir))


def arrivals_distinct_days_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reporting days and standardised rows per country code and year."""
    return distinct_days(ingest(_arrivals(spark, tables_dir))[0])


def arrivals_surplus_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival rows reported more than once, with their number of copies and surplus copies."""
    return surplus_copies(_arrivals(spark, tables_dir))


def arrivals_recovery_by_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per code and transport method 2019-2022, with later years as a percentage of 2019."""
    return recovery(ingest(_arrivals(spark, tables_dir))[0])
