"""Air and rail passenger traffic: how far each country, continent and the world fell in the pandemic.

Inputs are the wide yearly passenger sheets (one row per sheet and country code), the
country reference table and the travel-restriction list.  The sheets are unpivoted once
into a long table; every report below is one lazy plan on top of it.  Countries and
restrictions are dimension-sized, so joins against them are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockpanel.functions import sql
from shockpanel.functions.labels import coarse_sql, impact_sql, magnitude_sql, ranking_sql
from shockpanel.operators.cleaning import first_per_key
from shockpanel.operators.ranking import top_k
from shockpanel.operators.reshape import require_columns, years_to_long
from shockpanel.session import new_run_dir
from shockpanel.sources.files import read_legacy_csv
from shockpanel.sources.schemas import SCHEMAS
from shockpanel.sources.tables import ORDER_COL, read_table

MODES = ["air", "rail"]
YEARS = [2018, 2019, 2020, 2021]
IMPACT_KEYS = ["country_name", "country_code", "continent"]

# Badge colours of the four restriction priority levels, and the colour of anything else.
PRIORITY_COLORS = {"Very High": "#ff0000", "High": "#ff9900", "Medium": "#0066cc", "Low": "#00aa00"}
DEFAULT_PRIORITY_COLOR = "#666666"

# Impact-score colour bands: above 70, above 50, above 30, else the lowest band.
IMPACT_BANDS = [(70, "#b2182b"), (50, "#e66101"), (30, "#f7b801")]
LOWEST_IMPACT_BAND = "#4dac26"

# Weights of the continent impact score.
IMPACT_WEIGHTS = {"air": 0.7, "rail": 0.3}

# The fixed peak-pandemic year of each mode in the world trend.
PEAK_YEAR = {"air": 2020, "rail": 2021}


# ---------------------------------------------------------------------------- building blocks

def transport_long(sheets: DataFrame) -> DataFrame:
    """mode, country_name, country_code, year, value for every non-NULL ``yYYYY`` cell of the sheets."""
    require_columns(sheets, ["sheet", "country_name", "country_code"], "traffic sheet")
    long = years_to_long(sheets, ["sheet", "country_name", "country_code"])
    return long.select(
        F.col("sheet").alias("mode"), "country_name", "country_code", F.col("year").cast("int"), "value"
    )


def country_reference(codes: DataFrame) -> DataFrame:
    """Distinct (country_name, country_code, continent) rows; exact text, NULLs equal."""
    return codes.select(*IMPACT_KEYS).distinct()


def first_restriction_per_code(restrictions: DataFrame) -> DataFrame:
    """The first restriction row of each iso3 in table order (needs the ``row_pos`` column)."""
    return first_per_key(
        restrictions, ["iso3"], ORDER_COL, ["adm0_name", "priority_level", "restrictions", "published"]
    )


def known_countries(long: DataFrame, reference: DataFrame, mode: str = "rail") -> DataFrame:
    """Rows of one mode whose code is in the country table, repeated once per country row with that code.

    A code listed under two names or continents therefore doubles its rows; pass the
    reference through ``.select('country_code').distinct()`` first for a plain semi join.
    """
    codes = reference.select("country_code")
    rows = long.where(F.col("mode") == mode)
    return rows.join(codes, "country_code", "inner").select(
        "country_name", "country_code", "year", "value"
    )


def world_series(long: DataFrame, reference: DataFrame) -> DataFrame:
    """Air: the published 'World' rows.  Rail: yearly sum over known countries as 'World (aggregated)'."""
    air = long.where((F.col("mode") == "air") & (F.col("country_name") == "World")).select(
        "mode", "year", "country_name", "country_code", "value"
    )
    rail = (
        known_countries(long, reference, "rail")
        .groupBy("year")
        .agg(F.sum("value").alias("value"))
        .select(
            F.lit("rail").alias("mode"), "year", F.lit("World (aggregated)").alias("country_name"),
            F.lit("WLD").alias("country_code"), "value",
        )
    )
    return air.unionByName(rail)


def country_impact(long: DataFrame, reference: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per country: air and rail traffic 2018-2021, declines, absolute impacts, totals and restriction level.

    * both modes are keyed to the country table on (name, code) and pivoted in one aggregation
      (conditional sums per mode and year, so no full outer join of two pivots is needed);
    * rail compares 2019 with 2021, or with 2020 for a country without a 2021 value;
    * absolute impacts and totals always use 2021 (no fallback);
    * rows where both declines are NULL are dropped.
    """
    keyed = long.where(F.col("year").isin(YEARS)).join(
        reference, ["country_name", "country_code"], "inner"
    )
    pivots = [
        F.expr(f"sum(CASE WHEN mode = '{m}' AND year = {y} THEN value END) AS {m}_{y}") for m in MODES for y in YEARS
    ]
    wide = keyed.groupBy(*IMPACT_KEYS).agg(*pivots)
    first = first_restriction_per_code(restrictions).selectExpr(
        "iso3 AS country_code", "priority_level", "restrictions"
    )
    wide = wide.join(first, "country_code", "left")
    total_2019 = "(air_2019 + rail_2019)"
    total_latest = "(air_2021 + rail_2021)"
    result = wide.selectExpr(
        *IMPACT_KEYS,
        *[f"{m}_{y}" for m in MODES for y in YEARS],
        "priority_level",
        "restrictions",
        f"{sql.pct_change('air_2019', 'air_2021')} AS air_decline",
        "'2019-2021' AS air_comparison",
        f"{sql.pct_change('rail_2019', 'coalesce(rail_2021, rail_2020)')} AS rail_decline",
        "CASE WHEN rail_2021 IS NOT NULL THEN '2019-2021' WHEN rail_2020 IS NOT NULL THEN '2019-2020' ELSE '' END"
        " AS rail_comparison",
        "(air_2021 - air_2019) / 1000.0D AS air_abs_impact",
        "(rail_2021 - rail_2019) / 1000.0D AS rail_abs_impact",
        f"{total_2019} AS total_2019",
        f"{total_latest} AS total_latest",
        f"{sql.pct_change(total_2019, total_latest)} AS total_decline",
        f"{sql.log10_floor(total_2019)} AS log_passengers",
    )
    return result.where("air_decline IS NOT NULL OR rail_decline IS NOT NULL")


def continent_impact(impact: DataFrame) -> DataFrame:
    """Per continent: yearly sums (in millions), modal restriction level, declines of the sums, impact score.

    Missing years count as 0 in the sums, so a continent without 2021 rail reports shows
    a -100% rail decline; the score weights |air decline| 0.7 and |rail decline| 0.3.
    """
    year_cols = [f"{m}_{y}" for m in MODES for y in YEARS]
    grouped = impact.where("continent IS NOT NULL").groupBy("continent").agg(
        *[F.expr(f"{sql.sum_or_zero(c)} AS {c}") for c in year_cols],
        F.expr("coalesce(mode(priority_level, true), '') AS priority_level"),
    )
    air_decline = sql.pct_change("air_2019", "air_2021")
    rail_decline = sql.pct_change("rail_2019", "rail_2021")
    score = sql.weighted_magnitude([(air_decline, IMPACT_WEIGHTS["air"]), (rail_decline, IMPACT_WEIGHTS["rail"])])
    return grouped.selectExpr(
        "continent",
        *[f"{c} / 1000000.0D AS {c}" for c in year_cols],
        "priority_level",
        f"{air_decline} AS air_decline",
        f"{rail_decline} AS rail_decline",
        f"{score} AS global_impact",
        "'M' AS air_unit",
        "'M' AS rail_unit",
    )


def impact_band_sql(c: str) -> str:
    """Colour band of an impact score (> 70, > 50, > 30, else lowest; NULL is lowest)."""
    return sql.threshold_band(c, IMPACT_BANDS, LOWEST_IMPACT_BAND)


def continent_impact_bands(continents: DataFrame) -> DataFrame:
    return continents.selectExpr("continent", "global_impact", f"{impact_band_sql('global_impact')} AS band")


def continent_report(continents: DataFrame) -> DataFrame:
    """Report rows per continent: latest volume per mode (2021, else 2020) as a passenger label,
    the change of each mode as 'x.x%', the impact score label and its colour band."""
    cols = ["continent"]
    for m in MODES:
        latest = f"coalesce({m}_2021, {m}_2020)"
        cols += [
            f"CASE WHEN {m}_2021 IS NOT NULL THEN 2021 ELSE 2020 END AS {m}_latest_year",
            f"{latest} AS {m}_latest_millions",
            f"{magnitude_sql(f'{latest} * 1000000.0D')} AS {m}_volume_label",
            f"{m}_decline",
            f"{sql.suffixed(f'{m}_decline', '%')} AS {m}_change_label",
            f"CASE WHEN {m}_decline < 0 THEN 'decline' ELSE 'growth' END AS {m}_direction",
        ]
    cols += [
        "global_impact",
        f"concat('Global Impact: ', {sql.suffixed('global_impact', '%')}) AS impact_label",
        "global_impact > 50 AS above_50",
        f"{impact_band_sql('global_impact')} AS band",
    ]
    return continents.selectExpr(*cols)


def _absolute_sql(m: str) -> str:
    value = f"CASE WHEN {m}_2021 IS NOT NULL THEN {m}_abs_impact ELSE {m}_2019 - {m}_2020 END"
    return f"(({value}) / 1000.0D)" if m == "air" else f"({value})"


def country_metric(impact: DataFrame) -> DataFrame:
    """Map values per (mode, metric): the relative decline, or the absolute passenger change.

    Absolute uses ``{m}_abs_impact`` when 2021 exists, else ``{m}_2019 - {m}_2020`` (opposite
    sign, passenger units); air values are then divided by 1000.
    """
    variants = []
    for m in MODES:
        absolute = _absolute_sql(m)
        variants.append(
            f"struct('{m}' AS mode, 'relative' AS metric, {m}_decline AS value, {m}_decline IS NOT NULL AS _keep)"
        )
        keep = f"{m}_2019 IS NOT NULL AND ({m}_2021 IS NOT NULL OR {m}_2020 IS NOT NULL) AND {absolute} IS NOT NULL"
        variants.append(f"struct('{m}' AS mode, 'absolute' AS metric, {absolute} AS value, {keep} AS _keep)")
    exploded = impact.selectExpr(*IMPACT_KEYS, f"inline(array({', '.join(variants)}))")
    return exploded.where("_keep").select("mode", "metric", *IMPACT_KEYS, "value")


def top_declines(impact: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest measures per (mode, metric), ties by name, code, continent (NULLs last)."""
    variants = []
    for m in MODES:
        absolute = f"({m}_abs_impact / 1000.0D)" if m == "air" else f"{m}_abs_impact"
        common = (
            f"{m}_2019 AS value_2019, CASE WHEN {m}_2021 IS NULL THEN 2020 ELSE 2021 END AS comparison_year, "
            f"CASE WHEN {m}_2021 IS NULL THEN {m}_2020 ELSE {m}_2021 END AS comparison_value"
        )
        variants.append(
            f"struct('{m}' AS mode, 'relative' AS metric, {m}_decline AS _measure, {m}_decline / 100.0D AS value, {common})"
        )
        variants.append(
            f"struct('{m}' AS mode, 'absolute' AS metric, {absolute} AS _measure, {absolute} AS value, {common})"
        )
    exploded = impact.selectExpr(*IMPACT_KEYS, f"inline(array({', '.join(variants)}))").where("_measure IS NOT NULL")
    order = [F.col("_measure").asc()] + [F.col(c).asc_nulls_last() for c in IMPACT_KEYS]
    ranked = top_k(exploded, order, k, "rank", partition_by=["mode", "metric"])
    return ranked.selectExpr(
        "mode", "metric", "CAST(rank AS INT) AS rank", *IMPACT_KEYS, "value", "value_2019",
        "CAST(comparison_year AS INT) AS comparison_year", "comparison_value",
    )


def country_lookup(impact: DataFrame, code: str) -> DataFrame:
    """The impact row of one country code (first by name, then continent); empty when the code is unknown."""
    hits = impact.where(F.col("country_code") == F.lit(code))
    first = hits.orderBy(F.col("country_name").asc_nulls_last(), F.col("continent").asc_nulls_last()).limit(1)
    return first.select(*IMPACT_KEYS, "air_decline", "rail_decline", "total_decline", "priority_level")


def restrictions_vs_decline(impact: DataFrame) -> DataFrame:
    """Per restriction priority level (NULL is its own level): country count and mean finite air decline."""
    finite = "(air_decline IS NOT NULL AND NOT isnan(air_decline) AND abs(air_decline) <> CAST('Infinity' AS DOUBLE))"
    return impact.groupBy("priority_level").agg(
        F.expr("count(1) AS countries"),
        F.expr(f"count_if({finite}) AS with_decline"),
        F.expr(f"avg(CASE WHEN {finite} THEN air_decline END) AS mean_air_decline"),
    )


def world_trend(world: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """World totals in millions for every mode and year (0 when absent), peak year flagged, labelled."""
    spark = world.sparkSession
    grid = spark.createDataFrame([(m, y) for m in MODES for y in years], "mode string, year int")
    sums = world.where(F.col("year").isin(years)).groupBy("mode", "year").agg(F.expr("sum(value) AS _total"))
    joined = grid.join(F.broadcast(sums), ["mode", "year"], "left")
    millions = "(coalesce(_total, 0.0D) / 1000000.0D)"
    peak = " OR ".join(f"(mode = '{m}' AND year = {y})" for m, y in PEAK_YEAR.items())
    return joined.selectExpr(
        "mode", "year", f"{millions} AS value_millions", f"({peak}) AS is_peak",
        f"concat({sql.number_text(millions, 1)}, 'M') AS label",
    )


def passenger_labels(long: DataFrame) -> DataFrame:
    return long.selectExpr("mode", "country_code", "year", "value", f"{magnitude_sql('value')} AS label")


def _thousands_label(m: str, c: str) -> str:
    """An impact in thousands: whole millions for air from 1,000, else whole thousands."""
    if m == "air":
        return (
            f"CASE WHEN abs({c}) >= 1000 THEN concat({sql.number_text(f'{c} / 1000.0D', 0)}, 'M') "
            f"ELSE concat({sql.number_text(c, 0)}, 'K') END"
        )
    return f"concat({sql.number_text(c, 0)}, 'K')"


def country_report(impact: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per country and mode: yearly values in millions, comparison period, decline, signed difference,
    restriction badge colour and shortened restriction text.

    Values are shown only for countries with a 2019 value; rail falls back to 2020 when 2021
    is missing (the 2021 value is then blank), air never does.
    """
    rows = impact if codes is None else impact.where(F.col("country_code").isin(codes))
    variants = []
    for m in MODES:
        if m == "air":
            period = f"CASE WHEN {m}_2019 IS NOT NULL THEN '2019-2021' END"
            show_2021 = f"{m}_2019 IS NOT NULL"
        else:
            period = (
                f"CASE WHEN {m}_2019 IS NOT NULL AND {m}_2021 IS NOT NULL THEN '2019-2021' "
                f"WHEN {m}_2019 IS NOT NULL AND {m}_2020 IS NOT NULL THEN '2019-2020' END"
            )
            show_2021 = f"{m}_2019 IS NOT NULL AND {m}_2021 IS NOT NULL"
        shown = f"({period}) IS NOT NULL"
        millions = {y: f"(CASE WHEN {shown} THEN {m}_{y} / 1000000.0D END)" for y in (2018, 2019, 2020)}
        millions[2021] = f"(CASE WHEN {shown} AND {show_2021} THEN {m}_2021 / 1000000.0D END)"
        use_2020 = f"coalesce(({period}) = '2019-2020', false)"
        current = f"(CASE WHEN {use_2020} THEN {millions[2020]} ELSE {millions[2021]} END)"
        difference = f"({current} - {millions[2019]})"
        decline = f"(CASE WHEN {m}_2019 IS NOT NULL THEN {m}_decline END)"
        abs_impact = f"{m}_abs_impact"
        variants.append(
            "struct("
            + ", ".join([
                f"'{m}' AS mode",
                *[f"{millions[y]} AS value_{y}" for y in YEARS],
                f"coalesce({period}, 'N/A') AS comparison_period",
                f"CASE WHEN {use_2020} THEN 2020 ELSE 2021 END AS comparison_year",
                f"{magnitude_sql(f'{millions[2019]} * 1000000.0D')} AS value_2019_label",
                f"{magnitude_sql(f'{current} * 1000000.0D')} AS current_label",
                f"{difference} AS difference_millions",
                f"{magnitude_sql(f'{difference} * 1000000.0D')} AS difference_label",
                f"{decline} AS decline",
                f"coalesce({sql.suffixed(decline, '%')}, 'N/A') AS decline_label",
                f"CASE WHEN {abs_impact} IS NOT NULL THEN {_thousands_label(m, abs_impact)} ELSE 'N/A' END"
                " AS abs_impact_label",
            ])
            + ")"
        )
    exploded = rows.selectExpr(*IMPACT_KEYS, "priority_level", "restrictions", f"inline(array({', '.join(variants)}))")
    return exploded.selectExpr(
        "mode", *IMPACT_KEYS, *[f"value_{y}" for y in YEARS], "comparison_period", "comparison_year",
        "value_2019_label", "current_label", "difference_millions", "difference_label", "decline",
        "decline_label", "abs_impact_label", "priority_level",
        f"{sql.map_values('priority_level', PRIORITY_COLORS, DEFAULT_PRIORITY_COLOR)} AS badge_color",
        f"{sql.truncate_text('restrictions', 500)} AS restrictions_short",
    )


def coarse_labels(impact: DataFrame) -> DataFrame:
    """Per country and mode: coarse volume labels for 2019 and 2021, the signed passenger change as an
    impact label, and the absolute impact (in thousands) as whole millions (air from 1,000) or thousands."""
    variants = []
    for m in MODES:
        change = f"({m}_2021 - {m}_2019)"
        thousands = f"{m}_abs_impact"
        variants.append(
            f"struct('{m}' AS mode, {coarse_sql(f'{m}_2019', m)} AS volume_2019_label, "
            f"{coarse_sql(f'{m}_2021', m)} AS volume_2021_label, {impact_sql(change)} AS impact_label, "
            f"CASE WHEN {thousands} IS NOT NULL THEN {_thousands_label(m, thousands)} ELSE 'N/A' END AS abs_impact_label)"
        )
    return impact.selectExpr(*IMPACT_KEYS, f"inline(array({', '.join(variants)}))")


# ---------------------------------------------------------------------------- jobs over a table folder

def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport_long(read_table(spark, tables_dir, "traffic_sheets"))


def _reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_reference(read_table(spark, tables_dir, "country_codes"))


def _impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_impact(
        _long(spark, tables_dir),
        _reference(spark, tables_dir),
        read_table(spark, tables_dir, "travel_restrictions", ordered=True),
    )


def transport_long_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpivot the passenger sheets (failing early if name or code columns are missing) and write
    the long table to ``out_dir`` (a fresh folder under the shared folder by default)."""
    long = _long(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "transport_long")
    long.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def transport_known_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rail rows whose country code is in the country table."""
    return known_countries(_long(spark, tables_dir), _reference(spark, tables_dir), "rail")


def transport_world_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly world passenger series: published for air, summed over countries for rail."""
    return world_series(_long(spark, tables_dir), _reference(spark, tables_dir))


def transport_world_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World passenger totals 2018-2021 in millions per mode, peak year flagged."""
    return world_trend(transport_world_series_job(spark, tables_dir))


def transport_country_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country air and rail traffic 2018-2021 with declines, totals and restriction level."""
    return _impact(spark, tables_dir)


def transport_continent_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-continent traffic totals, declines, modal restriction level and impact score."""
    return continent_impact(_impact(spark, tables_dir))


def continent_impact_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour band of each continent's traffic impact score."""
    return continent_impact_bands(continent_impact(_impact(spark, tables_dir)))


def transport_continent_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-continent report rows: latest volumes, change labels, impact score and band."""
    return continent_report(continent_impact(_impact(spark, tables_dir)))


def transport_country_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country relative decline or absolute passenger change for the map view."""
    return country_metric(_impact(spark, tables_dir))


def transport_top_declines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten steepest relative declines and largest absolute losses per mode."""
    return top_declines(_impact(spark, tables_dir))


def transport_country_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country detail rows per mode: values in millions, period, decline, labels, restrictions."""
    return country_report(_impact(spark, tables_dir))


def transport_coarse_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coarse volume and impact labels per country and mode."""
    return coarse_labels(_impact(spark, tables_dir))


def restrictions_vs_air_decline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air traffic decline compared across travel-restriction priority levels."""
    return restrictions_vs_decline(_impact(spark, tables_dir))


def passenger_magnitude_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable magnitude labels (1.23K, 2.50M, 1.5B) for every yearly passenger value."""
    return passenger_labels(_long(spark, tables_dir))


# Example code for the single-country lookup: the first country of the country table.
LOOKUP_EXAMPLE_CODE = "LUN"


def transport_country_lookup_job(spark: SparkSession, tables_dir: str, code: str = LOOKUP_EXAMPLE_CODE) -> DataFrame:
    """The impact row of one country code (empty when the code is unknown)."""
    return country_lookup(_impact(spark, tables_dir), code)


def restrictions_first_per_code(restrictions: DataFrame) -> DataFrame:
    """One entry per iso3 (its first row in table order) with a badge colour and text cut at 500 characters."""
    first = first_restriction_per_code(restrictions)
    return first.selectExpr(
        "iso3", "adm0_name", "priority_level", "published",
        f"{sql.map_values('priority_level', PRIORITY_COLORS, DEFAULT_PRIORITY_COLOR)} AS badge_color",
        f"{sql.truncate_text('restrictions', 500)} AS restrictions_short",
    )


def restrictions_first_per_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First travel-restriction entry per code with a badge colour and shortened text."""
    return restrictions_first_per_code(read_table(spark, tables_dir, "travel_restrictions", ordered=True))


def country_reference_job(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Distinct country rows, written to ``out_dir`` (a fresh folder under the shared folder by default).

    ``source_path`` names the raw country list, semicolon-separated Windows-1252 text; without it the
    ``country_codes`` table is read.
    """
    reference = _reference(spark, tables_dir) if source_path is None else country_reference(read_legacy_csv(spark, source_path, SCHEMAS["country_codes"]))
    out_dir = out_dir or new_run_dir(spark, "country_reference")
    reference.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def like_for_like(long: DataFrame, reference: DataFrame, base_year: int, comparison_year: int) -> DataFrame:
    """Traffic in two years per mode for each country, continent and the world, over the countries
    that report both years; ``left_out`` counts those that report only one.

    A country is a code whose name and code are both in the country table. Under several continents
    it counts once in each, and once in the world.
    """
    totals = [F.sum(F.when(F.col("year") == y, F.col("value"))).alias(name) for y, name in ((base_year, "base"), (comparison_year, "comparison"))]
    rows = long.where(F.col("year").isin(base_year, comparison_year)).groupBy("mode", "country_name", "country_code").agg(*totals)
    listed = rows.join(reference.select(*IMPACT_KEYS).distinct(), ["country_name", "country_code"])
    places = listed.groupBy("mode", "country_code", "country_name").agg(
        F.first("base").alias("base"), F.first("comparison").alias("comparison"), F.collect_set(F.struct("continent")).alias("continents")
    ).groupBy("mode", "country_code").agg(
        F.sum("base").alias("base"), F.sum("comparison").alias("comparison"), F.array_distinct(F.flatten(F.collect_list("continents"))).alias("continents")
    )
    levels = F.concat(
        F.array(F.struct(F.lit("country").alias("level"), F.col("country_code").alias("place")), F.struct(F.lit("world").alias("level"), F.lit("World").alias("place"))),
        F.transform("continents", lambda c: F.struct(F.lit("continent").alias("level"), c["continent"].alias("place"))),
    )
    both = "base IS NOT NULL AND comparison IS NOT NULL"
    compared = places.select("mode", "base", "comparison", F.inline(levels)).groupBy("mode", "level", "place").agg(
        F.expr(f"count_if({both}) AS compared"), F.expr(f"count_if(NOT ({both})) AS left_out"),
        F.expr(f"sum(CASE WHEN {both} THEN base END) AS base_total"), F.expr(f"sum(CASE WHEN {both} THEN comparison END) AS comparison_total"),
    )
    return compared.withColumn("change_percent", F.expr(sql.pct_change("base_total", "comparison_total")))


def transport_like_for_like_job(spark: SparkSession, tables_dir: str, base_year: int = 2019, comparison_year: int = 2020) -> DataFrame:
    """Passenger traffic of two years per country, continent and worldwide, like for like."""
    return like_for_like(_long(spark, tables_dir), _reference(spark, tables_dir), base_year, comparison_year)


def country_lookup_all(impact: DataFrame) -> DataFrame:
    """The impact row of every country code: first by name, then continent (NULLs last)."""
    order = "struct(country_name IS NULL, country_name, continent IS NULL, continent)"
    return first_per_key(impact, ["country_code"], order)


def top_decline_labels(top: DataFrame) -> DataFrame:
    """Chart texts of the top-decline rows: the 2019 and comparison values as labels, the bar
    text ('-75.0%' for relative, '-1.5M' or '-600.0K' for absolute) and the comparison period."""
    def by_mode(sql_of) -> str:
        return f"CASE WHEN mode = 'air' THEN {sql_of('air')} ELSE {sql_of('rail')} END"

    relative_bar = f"concat({sql.number_text('value * 100.0D', 1, False)}, '%')"
    absolute_bar = f"concat({sql.number_text('value', 1, False)}, CASE WHEN mode = 'air' THEN 'M' ELSE 'K' END)"
    return top.selectExpr(
        "mode", "metric", "rank", *IMPACT_KEYS,
        f"{by_mode(lambda m: ranking_sql('value_2019', m))} AS label_2019",
        f"{by_mode(lambda m: ranking_sql('comparison_value', m))} AS comparison_label",
        f"CASE WHEN metric = 'relative' THEN {relative_bar} ELSE {absolute_bar} END AS bar_text",
        "CASE WHEN comparison_year = 2020 THEN '2019-2020' ELSE '2019-2021' END AS period",
    )


def transport_top_decline_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart texts of the ten steepest declines per mode and metric."""
    return top_decline_labels(top_declines(_impact(spark, tables_dir)))
