"""Epidemic reports: clean the daily area table, roll it up by month and country group, derive rates.

Raw rows are one per reporting area and day, with repeats, revised re-reports at the end
of the table, aggregate areas and bad dates.  Cleaning keeps grouped countries, blanks
columns too sparse to trust, drops incomplete rows and keeps the first report of each
area-day.  "First" and "last" always mean table order, carried by the ``row_pos`` column
from the scan, and are computed with ``min_by``/``max_by`` aggregates so a hot area never
lands whole in one task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.dates import PERIODS, parse_ymd
from shockpanel.operators.aggregates import correlation_matrix
from shockpanel.operators.cleaning import drop_null_any, duplicate_key_rows, first_per_key, last_per_key
from shockpanel.operators.joins import join_latest_group
from shockpanel.operators.profiling import null_counts, null_shares, one_row
from shockpanel.sources.schemas import EPIDEMIC_MEASURES, SCHEMAS
from shockpanel.session import kept_dir, new_run_dir
from shockpanel.sources.monthly import MONTH_COL, keep_by_month, short_digest, stored_files
from shockpanel.sources.tables import ORDER_COL, read_table, table_path
from shockpanel.sources.versions import current_rows, current_version, replace_rows

RAW_COLUMNS = SCHEMAS["epidemic_daily"].fieldNames()
COUNTS = ["total_cases", "new_cases", "total_deaths", "new_deaths"]
INDICATORS = [
    "gdp_per_capita", "human_development_index", "extreme_poverty", "diabetes_prevalence",
    "hospital_beds_per_thousand",
]
CLEAN_COLUMNS = [
    "location_code", "location", "country", "group_name", "iso_code", "continent", "date", *EPIDEMIC_MEASURES,
]
SPARSE_LIMIT = 0.3

# The group whose first 2020 month is known to be misreported and is removed from mortality.
MORTALITY_EXCLUDED_GROUP = "European Union (EU) and Regional Powers"
MORTALITY_EXCLUDED_YEAR = 2020

# Series correlated across area-months.
CORRELATED = [
    "new_cases", "new_deaths", "gdp_per_capita", "human_development_index", "diabetes_prevalence",
    "hospital_beds_per_thousand",
]


@dataclass
class CleaningReport:
    """What cleaning saw before it changed anything."""

    surplus_rows: int
    null_counts: dict = field(default_factory=dict)
    sparse_columns: list = field(default_factory=list)


def join_groups(daily: DataFrame, groups: DataFrame) -> DataFrame:
    """Daily rows of grouped countries (exact name match), tagged with the country's latest group."""
    return join_latest_group(daily, groups)


def sparse_measures(joined: DataFrame, limit: float = SPARSE_LIMIT) -> list[str]:
    """Measures whose NULL share over the joined rows is ``limit`` or more (one aggregation pass)."""
    shares = null_shares(joined, EPIDEMIC_MEASURES, limit).where("sparse").select("column_name")
    return [r.column_name for r in shares.collect()]


def clean(daily: DataFrame, groups: DataFrame, sparse: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """Cleaned area-day rows.

    ``daily`` must carry ``row_pos``.  ``sparse`` names measures to blank; when omitted it is
    measured on the joined rows (one small aggregation job, run eagerly because it decides
    the columns of the plan).
    """
    joined = join_groups(daily, groups)
    if sparse is None:
        sparse = sparse_measures(joined)
    required = [c for c in CLEAN_COLUMNS if c not in sparse]
    complete = drop_null_any(joined, required)
    # Area-days hardly repeat, so sorting them before the shuffle as well would save nothing.
    complete = complete.repartition("location_code", "date")
    first = first_per_key(complete, ["location_code", "date"], ORDER_COL, [*required, ORDER_COL])
    out = [
        f"CAST(NULL AS DOUBLE) AS {c}" if c in sparse else (f"{sql.parse_ymd('date')} AS date" if c == "date" else c)
        for c in CLEAN_COLUMNS
    ]
    if keep_order:
        out.append(ORDER_COL)
    return first.selectExpr(*out)


def cleaning_report(daily: DataFrame, groups: DataFrame) -> CleaningReport:
    """Surplus repeated raw rows and per-column NULL counts before cleaning, and the sparse measures."""
    raw = daily.select(*RAW_COLUMNS)
    surplus = one_row(raw.groupBy(*RAW_COLUMNS).count().agg(F.sum(F.col("count") - 1).alias("surplus")))
    counts = {r.column_name: r.null_count for r in null_counts(raw).collect()}
    return CleaningReport(int(surplus["surplus"] or 0), counts, sparse_measures(join_groups(daily, groups)))


def coverage(clean_rows: DataFrame) -> DataFrame:
    """Mean number of distinct dates per area, and the first and last year covered."""
    per_area = clean_rows.groupBy("location_code").agg(
        F.count_distinct("date").alias("dates"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    return per_area.agg(
        F.avg(F.col("dates").cast("double")).alias("mean_dates"),
        F.year(F.min("lo")).alias("first_year"),
        F.year(F.max("hi")).alias("last_year"),
    )


def area_monthly(clean_rows: DataFrame) -> DataFrame:
    """One row per area and month: summed counts (0 if all NULL), mean indicators, last population.

    ``clean_rows`` must carry ``row_pos`` (see ``clean(..., keep_order=True)``).  The daily rows
    are pre-aggregated by a hash aggregation keyed by area, country, group and month (sums,
    counts and the position of the last population, all fixed-width), and a second, small
    aggregation per area and month finishes the means and picks the area's country and group,
    so no step sorts the daily rows.
    """
    dated = clean_rows.where("date IS NOT NULL").selectExpr("*", "year(date) AS year", "month(date) AS month")
    pos = f"CASE WHEN population IS NOT NULL THEN {ORDER_COL} END"
    partial = [
        *[f"sum({c}) AS {c}" for c in COUNTS],
        *[f"sum({c}) AS s_{c}" for c in INDICATORS],
        *[f"count({c}) AS n_{c}" for c in INDICATORS],
        f"max_by(population, {pos}) AS population",
        f"max({pos}) AS pop_pos",
    ]
    keys = ["location_code", "country", "group_name", "year", "month"]
    pre = dated.groupBy(*keys).agg(*[F.expr(a) for a in partial])
    final = [
        "max(country) AS country", "max(group_name) AS group_name",
        *[f"{sql.sum_or_zero(c)} AS {c}" for c in COUNTS],
        *[f"try_divide(sum(s_{c}), sum(n_{c})) AS {c}" for c in INDICATORS],
        "max_by(population, pop_pos) AS population",
    ]
    return pre.groupBy("location_code", "year", "month").agg(*[F.expr(a) for a in final]).select(
        "location_code", "country", "group_name", "year", "month", *COUNTS, *INDICATORS, "population"
    )


def group_monthly(area_months: DataFrame) -> DataFrame:
    """One row per group and month: summed counts and population, unweighted mean indicators."""
    aggs = [f"{sql.sum_or_zero(c)} AS {c}" for c in [*COUNTS, "population"]] + [f"avg({c}) AS {c}" for c in INDICATORS]
    return area_months.groupBy("group_name", "year", "month").agg(*[F.expr(a) for a in aggs]).select(
        "group_name", "year", "month", *COUNTS, "population", *INDICATORS
    )


MONTH_START = "make_date(year, month, 1) AS month_start"


def case_trend(groups_monthly: DataFrame) -> DataFrame:
    return groups_monthly.selectExpr("group_name", MONTH_START, "total_cases")


def case_share(groups_monthly: DataFrame) -> DataFrame:
    """Total cases over population (a fraction, not a percentage)."""
    return groups_monthly.selectExpr("group_name", MONTH_START, f"{sql.div('total_cases', 'population')} AS cases_share")


def mortality(groups_monthly: DataFrame, excluded_group: str = MORTALITY_EXCLUDED_GROUP,
              excluded_year: int = MORTALITY_EXCLUDED_YEAR) -> DataFrame:
    """100 * deaths / cases per group and month (0/0 is 0), without the excluded group's first month of the year."""
    first = F.min("month").over(Window.partitionBy("group_name", "year"))
    excluded = F.col("group_name").eqNullSafe(excluded_group) & (F.col("year") == excluded_year) & (F.col("month") == F.col("_first"))
    kept = groups_monthly.withColumn("_first", first).where(~excluded)
    rate = (
        f"CASE WHEN total_cases = 0 AND total_deaths = 0 THEN 0.0D "
        f"ELSE {sql.div('total_deaths', 'total_cases')} * 100.0D END"
    )
    return kept.selectExpr("group_name", "year", "month", MONTH_START, f"{rate} AS mortality_rate")


def indicator_trend(groups_monthly: DataFrame) -> DataFrame:
    return groups_monthly.selectExpr("group_name", MONTH_START, "gdp_per_capita", "human_development_index")


def wave_peaks(groups_monthly: DataFrame) -> DataFrame:
    """Per group and year: the month with the most new cases (the earliest on a tie), its count,
    and its share of the year's new cases (``div`` rules)."""
    peaks = groups_monthly.groupBy("group_name", "year").agg(
        F.expr("max_by(month, struct(new_cases, -month)) AS peak_month"),
        F.expr("max(new_cases) AS peak_new_cases"),
        F.expr("sum(new_cases) AS year_new_cases"),
    )
    return peaks.selectExpr(
        "group_name", "year", "peak_month", "peak_new_cases",
        f"{sql.div('peak_new_cases', 'year_new_cases')} AS peak_share",
    )


def period_counts(daily: DataFrame) -> DataFrame:
    """Raw rows per pandemic period and non-NULL continent.

    Rows are counted per date text first, so only the distinct date texts are parsed.
    """
    per_text = daily.where("continent IS NOT NULL").groupBy("continent", "date").agg(F.expr("count(1) AS n"))
    tagged = per_text.selectExpr(f"{sql.period_bucket(sql.parse_ymd('date'), PERIODS)} AS period", "continent", "n")
    return tagged.groupBy("period", "continent").agg(F.expr("sum(n) AS row_count"))


def indicator_correlations(area_months: DataFrame) -> DataFrame:
    return correlation_matrix(area_months, CORRELATED)


def sparse_columns_report(daily: DataFrame, groups: DataFrame) -> DataFrame:
    """NULL share of each measure over the grouped rows, flagged when too sparse to keep."""
    return null_shares(join_groups(daily, groups), EPIDEMIC_MEASURES, SPARSE_LIMIT).select(
        "column_name", "null_share", "sparse"
    )


def duplicate_keys(daily: DataFrame) -> DataFrame:
    """Every raw row whose (area, date text) occurs more than once, with the group's row count."""
    return duplicate_key_rows(daily.select(*RAW_COLUMNS), ["location_code", "date"], "key_rows")


def split_dated(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a valid YYYY-MM-DD date as ``parsed_date``, quarantined rows with a reason)."""
    parsed = daily.withColumn("parsed_date", parse_ymd("date"))
    good = parsed.where(F.col("parsed_date").isNotNull())
    bad = parsed.where(F.col("parsed_date").isNull()).drop("parsed_date").withColumn(
        "reason", F.when(F.col("date").isNull(), F.lit("missing date")).otherwise(F.lit("unparseable date"))
    )
    return good, bad


UPSERT_COLUMNS = [
    "location_code", "date", "location", "country", "iso_code", "continent", *EPIDEMIC_MEASURES,
]


def upsert(target: DataFrame | None, updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge dated reports into an area-day table; a later report of an area-day replaces the earlier one.

    ``updates`` are raw rows carrying ``row_pos`` and are applied in that order after the
    current ``target`` rows (which have one row per key).  Whole rows win, NULLs included.
    Re-applying the same updates leaves the result unchanged.  ``columns`` narrows the
    carried columns (the keys are always kept) for consumers that need only a few: the
    winning row is the same, and the scan then reads only those columns.
    """
    keep = UPSERT_COLUMNS if columns is None else ["location_code", "date", *[c for c in columns if c not in ("location_code", "date")]]
    good, _ = split_dated(updates.select(*[c for c in keep if c != "date"], "date", ORDER_COL))
    batch = good.withColumn("date", F.col("parsed_date")).selectExpr(*keep, f"struct(1 AS turn, {ORDER_COL} AS place) AS _order")
    if target is not None:
        # Current rows rank before every update.
        place = updates.schema[ORDER_COL].dataType.simpleString()
        current = target.selectExpr(*keep, f"struct(0 AS turn, CAST(NULL AS {place}) AS place) AS _order")
        batch = current.unionByName(batch)
    return last_per_key(batch.repartition("location_code", "date"), ["location_code", "date"], "_order", keep)


def monthly_new_cases(upserted: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """new_cases summed per iso_code, year and month (0 when all NULL)."""
    rows = upserted.selectExpr("iso_code", "new_cases", "year(date) AS year", "month(date) AS month")
    if years:
        rows = rows.where(F.col("year").between(*years))
    return rows.groupBy("iso_code", "year", "month").agg(F.expr(f"{sql.sum_or_zero('new_cases')} AS new_cases"))


def totals_by_country_month(reports: DataFrame) -> DataFrame:
    """Areas, new cases and new deaths per iso_code, year and month of an area-day table."""
    sums = [F.expr(f"{sql.sum_or_zero(c)} AS {c}") for c in ("new_cases", "new_deaths")]
    keys = [F.col("iso_code"), F.year("date").alias("year"), F.month("date").alias("month")]
    return reports.groupBy(*keys).agg(F.countDistinct("location_code").alias("areas"), *sums)


def reconcile_totals(upserted: DataFrame) -> DataFrame:
    """Each area's cumulative totals against its daily counts, per measure and month.

    ``gap`` is what the month's rise of the total has more than its daily counts, and ``falls`` counts
    the days whose total is below the one before. An area has one row a day, so its series is short
    however many areas there are, and it is sorted once for both measures.
    """
    measures = [("cases", "total_cases", "new_cases"), ("deaths", "total_deaths", "new_deaths")]
    earlier = "last({}, true) OVER (PARTITION BY location_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cells = ", ".join(f"struct('{m}' AS measure, {total} AS total, _{m} AS earlier, {new} AS new)" for m, total, new in measures)
    days = upserted.selectExpr("*", *[f"{earlier.format(total)} AS _{m}" for m, total, _ in measures]).selectExpr(
        "location_code", "date", "CAST(trunc(date, 'MM') AS DATE) AS month", f"inline(array({cells}))"
    )
    months = days.groupBy("location_code", "measure", "month").agg(
        F.expr("coalesce(min_by(earlier, date), 0D) AS opening_total"),
        F.expr("max_by(total, date) FILTER (WHERE total IS NOT NULL) AS closing_total"),
        F.expr(f"{sql.sum_or_zero('new')} AS new_sum"),
        F.expr("count_if(total < earlier) AS falls"),
    )
    return months.selectExpr(
        "location_code", "measure", "month", "opening_total", "closing_total", "new_sum",
        "closing_total - opening_total - new_sum AS gap", "falls",
    )


# ---------------------------------------------------------------------------- kept roll-up

def null_counts_by_month(daily: DataFrame, groups: DataFrame) -> dict[str, dict[str, int]]:
    """For each stored month the rows of grouped countries and the NULLs of each measure among them."""
    counted = join_groups(daily, groups).groupBy(MONTH_COL).agg(F.expr("count(1) AS row_count"), *[F.expr(f"count_if({c} IS NULL) AS {c}") for c in EPIDEMIC_MEASURES])
    return {r[MONTH_COL]: {k: v for k, v in r.asDict().items() if k != MONTH_COL} for r in counted.collect()}


def sparse_of(counts: dict[str, dict[str, int]], limit: float = SPARSE_LIMIT) -> list[str]:
    """Measures whose NULL share over all months is ``limit`` or more."""
    rows = sum(month["row_count"] for month in counts.values())
    return [c for c in EPIDEMIC_MEASURES if rows and sum(month[c] for month in counts.values()) / rows >= limit]


def keep_area_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-month figures of all reports, of which only months with new ones are cleaned and totalled again.

    NULLs are counted per month and added up, because their share over all history decides which
    measures are too sparse to keep. If that choice, the country groups or an earlier file changes,
    all months are done again.
    """
    copy = keep_by_month(spark, tables_dir, "epidemic_daily", parse_ymd("date"))
    daily, written = current_rows(spark, copy), current_version(spark, copy).written
    groups = _groups(spark, tables_dir)
    group_files = sorted(stored_files(spark, table_path(tables_dir, "country_groups")))
    kept = kept_dir(spark, f"epidemic-area-months-{short_digest(copy)}")
    version = current_version(spark, kept)
    note = json.loads(version.note) if version else {}
    months = written if note.get("groups") != group_files else {m: n for m, n in written.items() if note["written"].get(m) != n}
    gone = [m for m in note.get("written", {}) if m not in written]
    if note and not months and not gone:
        return current_rows(spark, kept).drop(MONTH_COL)
    counts = {m: c for m, c in note.get("counts", {}).items() if m in written and m not in months}
    counts |= null_counts_by_month(daily.where(F.col(MONTH_COL).isin([*months])), groups)
    sparse = sparse_of(counts)
    if sparse != note.get("sparse"):
        months = written
    rows = area_monthly(clean(daily.where(F.col(MONTH_COL).isin([*months])), groups, sparse, keep_order=True))
    note = {"groups": group_files, "written": written, "counts": counts, "sparse": sparse}
    replace_rows(rows.withColumn(MONTH_COL, F.format_string("%04d-%02d", "year", "month")), kept, MONTH_COL, [*months, *gone], json.dumps(note))
    return current_rows(spark, kept).drop(MONTH_COL)


# ---------------------------------------------------------------------------- jobs over a table folder

def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "epidemic_daily", ordered=True)


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_groups")


def _clean(spark: SparkSession, tables_dir: str, keep_order: bool = False) -> DataFrame:
    return clean(_daily(spark, tables_dir), _groups(spark, tables_dir), keep_order=keep_order)


def _group_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_monthly(keep_area_months(spark, tables_dir))


def epidemic_clean_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the daily reports, writing the cleaning report and the cleaned table under ``out_dir``
    (a fresh folder under the shared folder by default) and returning the written table."""
    daily, groups = _daily(spark, tables_dir), _groups(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "epidemic_clean")
    report = cleaning_report(daily, groups)
    spark.createDataFrame(
        [(report.surplus_rows, report.null_counts, report.sparse_columns)],
        "surplus_rows long, null_counts map<string,long>, sparse_columns array<string>",
    ).write.mode("errorifexists").json(f"{out_dir}/report")
    clean(daily, groups, sparse=report.sparse_columns).write.mode("errorifexists").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def epidemic_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distinct report days per area and the first and last year covered."""
    return coverage(_clean(spark, tables_dir))


def epidemic_area_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned epidemic reports rolled up per reporting area and month."""
    return keep_area_months(spark, tables_dir)


def epidemic_group_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-month epidemic figures rolled up per country group and month."""
    return _group_monthly(spark, tables_dir)


def epidemic_case_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total-case series per country group, dated to the first of the month."""
    return case_trend(_group_monthly(spark, tables_dir))


def epidemic_case_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total cases over population per country group."""
    return case_share(_group_monthly(spark, tables_dir))


def epidemic_mortality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deaths per hundred cases per country group, without the known bad month."""
    return mortality(_group_monthly(spark, tables_dir))


def epidemic_indicator_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly GDP per capita and human development index per country group."""
    return indicator_trend(_group_monthly(spark, tables_dir))


def epidemic_period_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw epidemic rows per pandemic period and continent."""
    return period_counts(read_table(spark, tables_dir, "epidemic_daily"))


def epidemic_indicator_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among monthly counts and country indicators across areas."""
    return indicator_correlations(keep_area_months(spark, tables_dir))


def epidemic_sparse_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share of each epidemic measure among grouped countries, flagged when too sparse."""
    return sparse_columns_report(read_table(spark, tables_dir, "epidemic_daily"), _groups(spark, tables_dir))


def epidemic_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw epidemic row whose area and date text are reported more than once."""
    return duplicate_keys(read_table(spark, tables_dir, "epidemic_daily"))


def table_null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per column of the raw epidemic table."""
    return null_counts(read_table(spark, tables_dir, "epidemic_daily")).select(
        "column_name", "null_count", "row_count"
    )


def epidemic_daily_upsert_job(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the daily reports into the area-day table under ``target_dir``, and return it.

    The table is kept by month, and only the months that the reports fall in are read and written. A
    stopped run leaves it as it was. Reports without a real date are added once to the quarantined ones
    beside it. ``target_dir`` is a fresh folder under the shared folder by default.
    """
    daily = _daily(spark, tables_dir)
    target_dir = target_dir or new_run_dir(spark, "epidemic_daily_upsert")
    table_dir, quarantine_dir = f"{target_dir}/table", f"{target_dir}/quarantine"
    good, bad = split_dated(daily)
    bad = bad.drop(ORDER_COL)
    earlier = current_rows(spark, quarantine_dir)
    replace_rows((bad if earlier is None else earlier.unionByName(bad)).distinct(), quarantine_dir)

    month = F.date_format("parsed_date", "yyyy-MM")
    months = [r.month for r in good.select(month.alias("month")).distinct().collect()]
    target = current_rows(spark, table_dir)
    merged = upsert(None if target is None else target.where(F.col("month").isin(months)), daily)
    replace_rows(merged.withColumn("month", F.date_format("date", "yyyy-MM")), table_dir, "month", months)
    return current_rows(spark, table_dir).select(*UPSERT_COLUMNS)


def epidemic_wave_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country group and year, the month where new cases peak and its share of the year."""
    return wave_peaks(_group_monthly(spark, tables_dir))


def epidemic_totals_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, measure and month: opening and closing totals, the sum of daily counts and what they differ by."""
    return reconcile_totals(upsert(None, _daily(spark, tables_dir), COUNTS))
