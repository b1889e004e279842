"""DuckDB statements that state, independently of Spark, what each query returns.

They run over the raw tables registered as DuckDB views under their own names and are
used by the test-suite to check the Spark jobs.  Table order ("the first row of a code")
is taken as the scan order of the view, numbered with ``row_number() OVER ()``.
Small helpers below spell out the shared expressions (safe division, strict date
parsing) once, so every statement uses exactly the same rules.
"""

from __future__ import annotations

from shockpanel.sources.schemas import EPIDEMIC_MEASURES, SCHEMAS


def _div(a: str, b: str) -> str:
    """a / b; +-infinity (sign of a) when b is 0 and a is not; NULL for 0/0."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _pct(base: str, current: str) -> str:
    return f"({_div(f'({current}) - ({base})', base)} * 100.0)"


_YMD = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_YMD_HMS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def _ymd(s: str) -> str:
    return f"(CASE WHEN regexp_full_match({s}, {_YMD}) THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"


def _ymd_hms(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, {_YMD}) THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({s}, {_YMD_HMS}) THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END)"
    )


_SPACE = r"[\s\p{Z}\x{000B}\x{0085}\x{001C}-\x{001F}]"


def _strip(s: str) -> str:
    return f"regexp_replace({s}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


# ---------------------------------------------------------------------------- transport

_LONG = """long AS (
  SELECT sheet AS mode, country_name, country_code, CAST(substr(col, 2) AS INTEGER) AS year, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT sheet, country_name, country_code, COLUMNS('^y[0-9]{4}$') FROM traffic_sheets)
        ON COLUMNS('^y[0-9]{4}$') INTO NAME col VALUE value)
  WHERE value IS NOT NULL)"""

_REF = "ref AS (SELECT DISTINCT country_name, country_code, continent FROM country_codes)"

_FIRST_RESTRICTION = """first_r AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS pos FROM travel_restrictions)
  QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY pos) = 1)"""

_PIVOTS = ",\n    ".join(
    f"sum(value) FILTER (WHERE mode = '{m}' AND year = {y}) AS {m}_{y}" for m in ("air", "rail") for y in range(2018, 2022)
)
_YEAR_COLS = ", ".join(f"{m}_{y}" for m in ("air", "rail") for y in range(2018, 2022))

_IMPACT = f"""{_LONG},
{_REF},
{_FIRST_RESTRICTION},
wide AS (
  SELECT r.country_name, r.country_code, r.continent,
    {_PIVOTS}
  FROM long l JOIN ref r ON l.country_name = r.country_name AND l.country_code = r.country_code
  WHERE l.year BETWEEN 2018 AND 2021
  GROUP BY r.country_name, r.country_code, r.continent),
impact_all AS (
  SELECT w.country_name, w.country_code, w.continent, {_YEAR_COLS}, f.priority_level, f.restrictions,
    {_pct('air_2019', 'air_2021')} AS air_decline,
    '2019-2021' AS air_comparison,
    {_pct('rail_2019', 'coalesce(rail_2021, rail_2020)')} AS rail_decline,
    CASE WHEN rail_2021 IS NOT NULL THEN '2019-2021' WHEN rail_2020 IS NOT NULL THEN '2019-2020' ELSE '' END AS rail_comparison,
    (air_2021 - air_2019) / 1000.0 AS air_abs_impact,
    (rail_2021 - rail_2019) / 1000.0 AS rail_abs_impact,
    air_2019 + rail_2019 AS total_2019,
    air_2021 + rail_2021 AS total_latest,
    {_pct('air_2019 + rail_2019', 'air_2021 + rail_2021')} AS total_decline,
    CASE WHEN air_2019 + rail_2019 IS NOT NULL THEN log10(greatest(air_2019 + rail_2019, 1.0)) END AS log_passengers
  FROM wide w LEFT JOIN first_r f ON f.iso3 = w.country_code),
impact AS (SELECT * FROM impact_all WHERE air_decline IS NOT NULL OR rail_decline IS NOT NULL)"""

_CONTINENT = f"""{_IMPACT},
csum AS (
  SELECT continent, {", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in _YEAR_COLS.split(", "))},
    list_sort(list(priority_level) FILTER (WHERE priority_level IS NOT NULL)) AS levels
  FROM impact WHERE continent IS NOT NULL GROUP BY continent),
modal AS (
  SELECT continent, coalesce((SELECT v FROM (SELECT unnest(levels) AS v) GROUP BY v ORDER BY count(*) DESC, v LIMIT 1), '') AS priority_level
  FROM csum),
continents AS (
  SELECT c.continent, {", ".join(f"c.{c} / 1000000.0 AS {c}" for c in _YEAR_COLS.split(", "))}, m.priority_level,
    {_pct('c.air_2019', 'c.air_2021')} AS air_decline,
    {_pct('c.rail_2019', 'c.rail_2021')} AS rail_decline,
    0.7 * coalesce(abs({_pct('c.air_2019', 'c.air_2021')}), 0.0) + 0.3 * coalesce(abs({_pct('c.rail_2019', 'c.rail_2021')}), 0.0) AS global_impact,
    'M' AS air_unit, 'M' AS rail_unit
  FROM csum c JOIN modal m USING (continent))"""

TRANSPORT_LONG = f"WITH {_LONG} SELECT mode, country_name, country_code, year, value FROM long"

TRANSPORT_KNOWN_COUNTRIES = f"""WITH {_LONG}, {_REF}
SELECT l.country_name, l.country_code, l.year, l.value
FROM long l JOIN ref r ON l.country_code = r.country_code WHERE l.mode = 'rail'"""

_WORLD = """world AS (
  SELECT mode, year, country_name, country_code, value FROM long WHERE mode = 'air' AND country_name = 'World'
  UNION ALL
  SELECT 'rail', l.year, 'World (aggregated)', 'WLD', sum(l.value)
  FROM long l JOIN ref r ON l.country_code = r.country_code WHERE l.mode = 'rail' GROUP BY l.year)"""

TRANSPORT_WORLD_SERIES = f"WITH {_LONG}, {_REF}, {_WORLD} SELECT * FROM world"

TRANSPORT_WORLD_TREND = f"""WITH {_LONG}, {_REF}, {_WORLD},
grid AS (SELECT m AS mode, y AS year FROM (VALUES ('air'), ('rail')) a(m), (VALUES (2018), (2019), (2020), (2021)) b(y)),
sums AS (SELECT mode, year, sum(value) AS total FROM world GROUP BY mode, year)
SELECT g.mode, CAST(g.year AS INTEGER) AS year, coalesce(s.total, 0.0) / 1000000.0 AS value_millions,
  (g.mode = 'air' AND g.year = 2020) OR (g.mode = 'rail' AND g.year = 2021) AS is_peak,
  format('{{:,.1f}}', coalesce(s.total, 0.0) / 1000000.0) || 'M' AS label
FROM grid g LEFT JOIN sums s ON s.mode = g.mode AND s.year = g.year"""

TRANSPORT_COUNTRY_IMPACT = f"""WITH {_IMPACT}
SELECT country_name, country_code, continent, {_YEAR_COLS}, priority_level, restrictions, air_decline, air_comparison,
  rail_decline, rail_comparison, air_abs_impact, rail_abs_impact, total_2019, total_latest, total_decline, log_passengers
FROM impact"""

TRANSPORT_CONTINENT_IMPACT = f"WITH {_CONTINENT} SELECT * FROM continents"

CONTINENT_IMPACT_BANDS = f"""WITH {_CONTINENT}
SELECT continent, global_impact,
  CASE WHEN global_impact > 70 THEN '#b2182b' WHEN global_impact > 50 THEN '#e66101'
       WHEN global_impact > 30 THEN '#f7b801' ELSE '#4dac26' END AS band
FROM continents"""


def _metric_rows() -> str:
    parts = []
    for m in ("air", "rail"):
        absolute = f"CASE WHEN {m}_2021 IS NOT NULL THEN {m}_abs_impact ELSE {m}_2019 - {m}_2020 END"
        if m == "air":
            absolute = f"({absolute}) / 1000.0"
        parts.append(
            f"SELECT '{m}' AS mode, 'relative' AS metric, country_name, country_code, continent, {m}_decline AS value "
            f"FROM impact WHERE {m}_decline IS NOT NULL"
        )
        parts.append(
            f"SELECT '{m}', 'absolute', country_name, country_code, continent, {absolute} FROM impact "
            f"WHERE {m}_2019 IS NOT NULL AND ({m}_2021 IS NOT NULL OR {m}_2020 IS NOT NULL) AND ({absolute}) IS NOT NULL"
        )
    return "\nUNION ALL ".join(parts)


TRANSPORT_COUNTRY_METRIC = f"WITH {_IMPACT}\n{_metric_rows()}"


def _top_rows() -> str:
    parts = []
    for m in ("air", "rail"):
        absolute = f"{m}_abs_impact / 1000.0" if m == "air" else f"{m}_abs_impact"
        common = (
            f"{m}_2019 AS value_2019, CASE WHEN {m}_2021 IS NULL THEN 2020 ELSE 2021 END AS comparison_year, "
            f"CASE WHEN {m}_2021 IS NULL THEN {m}_2020 ELSE {m}_2021 END AS comparison_value"
        )
        parts.append(
            f"SELECT '{m}' AS mode, 'relative' AS metric, country_name, country_code, continent, {m}_decline AS measure, "
            f"{m}_decline / 100.0 AS value, {common} FROM impact"
        )
        parts.append(
            f"SELECT '{m}', 'absolute', country_name, country_code, continent, {absolute}, {absolute}, {common} FROM impact"
        )
    return "\nUNION ALL ".join(parts)


TRANSPORT_TOP_DECLINES = f"""WITH {_IMPACT},
variants AS ({_top_rows()}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mode, metric ORDER BY measure ASC, country_name ASC NULLS LAST,
    country_code ASC NULLS LAST, continent ASC NULLS LAST) AS rnk
  FROM variants WHERE measure IS NOT NULL)
SELECT mode, metric, CAST(rnk AS INTEGER) AS rank, country_name, country_code, continent, value, value_2019,
  CAST(comparison_year AS INTEGER) AS comparison_year, comparison_value
FROM ranked WHERE rnk <= 10"""

TRANSPORT_COUNTRY_LOOKUP = f"""WITH {_IMPACT}
SELECT country_name, country_code, continent, air_decline, rail_decline, total_decline, priority_level
FROM impact WHERE country_code = 'LUN'
ORDER BY country_name ASC NULLS LAST, continent ASC NULLS LAST LIMIT 1"""

RESTRICTIONS_VS_AIR_DECLINE = f"""WITH {_IMPACT}
SELECT priority_level, count(*) AS countries,
  count(*) FILTER (WHERE air_decline IS NOT NULL AND isfinite(air_decline)) AS with_decline,
  avg(air_decline) FILTER (WHERE air_decline IS NOT NULL AND isfinite(air_decline)) AS mean_air_decline
FROM impact GROUP BY priority_level"""

RESTRICTIONS_FIRST_PER_CODE = f"""WITH {_FIRST_RESTRICTION}
SELECT iso3, adm0_name, priority_level, published,
  CASE priority_level WHEN 'Very High' THEN '#ff0000' WHEN 'High' THEN '#ff9900' WHEN 'Medium' THEN '#0066cc'
    WHEN 'Low' THEN '#00aa00' ELSE '#666666' END AS badge_color,
  CASE WHEN restrictions IS NULL THEN NULL WHEN length(restrictions) < 500 THEN restrictions
    ELSE substr(restrictions, 1, 500) || '...' END AS restrictions_short
FROM first_r"""

TRANSPORT_LIKE_FOR_LIKE = f"""WITH {_LONG}, {_REF},
r AS (SELECT mode, country_name, country_code, sum(value) FILTER (WHERE year = 2019) AS b, sum(value) FILTER (WHERE year = 2020) AS c
      FROM long WHERE year IN (2019, 2020) GROUP BY ALL),
k AS (SELECT mode, country_code, sum(b) AS b, sum(c) AS c FROM r
      WHERE (country_name, country_code) IN (SELECT (country_name, country_code) FROM ref) GROUP BY ALL),
p AS (SELECT 'country' AS level, country_code AS place, * FROM k UNION ALL SELECT 'world', 'World', * FROM k
      UNION ALL SELECT 'continent', n.continent, k.* FROM k JOIN
        (SELECT DISTINCT mode, country_code, continent FROM r JOIN ref USING (country_name, country_code)) n USING (mode, country_code)),
t AS (SELECT mode, level, place, count(*) FILTER (WHERE b IS NOT NULL AND c IS NOT NULL) AS compared,
        count(*) FILTER (WHERE b IS NULL OR c IS NULL) AS left_out,
        sum(b) FILTER (WHERE c IS NOT NULL) AS base_total, sum(c) FILTER (WHERE b IS NOT NULL) AS comparison_total
      FROM p GROUP BY ALL)
SELECT *, {_pct('base_total', 'comparison_total')} AS change_percent FROM t"""

COUNTRY_REFERENCE_BUILD = "SELECT DISTINCT country_name, country_code, continent FROM country_codes"


def _magnitude(v: str) -> str:
    tiers = [
        (1e9, 1e9, 1, "B"), (1e8, 1e6, 0, "M"), (1e7, 1e6, 1, "M"), (1e6, 1e6, 2, "M"),
        (1e5, 1e3, 0, "K"), (1e4, 1e3, 1, "K"), (1e3, 1e3, 2, "K"),
    ]
    whens = " ".join(
        f"WHEN abs({v}) >= {lo!r} THEN format('{{:,.{d}f}}', {v} / {div!r}) || '{s}'" for lo, div, d, s in tiers
    )
    return f"(CASE WHEN {v} IS NULL THEN 'N/A' {whens} ELSE format('{{:,.0f}}', {v}) END)"


PASSENGER_MAGNITUDE_LABELS = f"WITH {_LONG} SELECT mode, country_code, year, value, {_magnitude('value')} AS label FROM long"


# ---------------------------------------------------------------------------- epidemic

_GROUPS = "grp AS (SELECT country, arg_max(group_name, entry_no) AS group_name FROM country_groups GROUP BY country)"
_DAILY = "daily AS (SELECT *, row_number() OVER () AS pos FROM epidemic_daily)"
_SPARSE_FLAGS = ",\n    ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) >= 0.3 AS s_{c}" for c in EPIDEMIC_MEASURES
)
_KEEP_COMPLETE = " AND ".join(f"({c} IS NOT NULL OR s_{c})" for c in EPIDEMIC_MEASURES)
_BLANK_SPARSE = ", ".join(f"CASE WHEN s_{c} THEN NULL ELSE {c} END AS {c}" for c in EPIDEMIC_MEASURES)

_CLEAN = f"""{_DAILY}, {_GROUPS},
joined AS (SELECT d.*, g.group_name FROM daily d JOIN grp g ON d.country = g.country),
sp AS (SELECT {_SPARSE_FLAGS} FROM joined),
complete AS (
  SELECT j.*, sp.* FROM joined j, sp
  WHERE location_code IS NOT NULL AND location IS NOT NULL AND country IS NOT NULL AND group_name IS NOT NULL
    AND iso_code IS NOT NULL AND continent IS NOT NULL AND date IS NOT NULL AND {_KEEP_COMPLETE}),
firsts AS (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY location_code, date ORDER BY pos) = 1),
clean AS (
  SELECT location_code, location, country, group_name, iso_code, continent, {_ymd('date')} AS date, {_BLANK_SPARSE}, pos
  FROM firsts)"""

_COUNTS = ["total_cases", "new_cases", "total_deaths", "new_deaths"]
_INDICATORS = ["gdp_per_capita", "human_development_index", "extreme_poverty", "diabetes_prevalence", "hospital_beds_per_thousand"]

_AREA_MONTHLY = f"""{_CLEAN},
am AS (
  SELECT location_code, max(country) AS country, max(group_name) AS group_name,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    {", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in _COUNTS)},
    {", ".join(f"avg({c}) AS {c}" for c in _INDICATORS)},
    arg_max(population, pos) FILTER (WHERE population IS NOT NULL) AS population
  FROM clean WHERE date IS NOT NULL
  GROUP BY location_code, year(date), month(date))"""

_GROUP_MONTHLY = f"""{_AREA_MONTHLY},
gm AS (
  SELECT group_name, year, month, {", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in [*_COUNTS, "population"])},
    {", ".join(f"avg({c}) AS {c}" for c in _INDICATORS)}
  FROM am GROUP BY group_name, year, month)"""

EPIDEMIC_CLEAN = f"""WITH {_CLEAN}
SELECT location_code, location, country, group_name, iso_code, continent, date, {", ".join(EPIDEMIC_MEASURES)} FROM clean"""

EPIDEMIC_COVERAGE = f"""WITH {_CLEAN},
per_area AS (SELECT location_code, count(DISTINCT date) AS n, min(date) AS lo, max(date) AS hi FROM clean GROUP BY location_code)
SELECT CAST(avg(n) AS DOUBLE) AS mean_dates, CAST(year(min(lo)) AS INTEGER) AS first_year,
  CAST(year(max(hi)) AS INTEGER) AS last_year FROM per_area"""

EPIDEMIC_AREA_MONTHLY = f"""WITH {_AREA_MONTHLY}
SELECT location_code, country, group_name, year, month, {", ".join(_COUNTS)}, {", ".join(_INDICATORS)}, population FROM am"""

EPIDEMIC_GROUP_MONTHLY = f"""WITH {_GROUP_MONTHLY}
SELECT group_name, year, month, {", ".join(_COUNTS)}, population, {", ".join(_INDICATORS)} FROM gm"""

EPIDEMIC_CASE_TREND = f"WITH {_GROUP_MONTHLY} SELECT group_name, make_date(year, month, 1) AS month_start, total_cases FROM gm"

EPIDEMIC_CASE_SHARE = f"""WITH {_GROUP_MONTHLY}
SELECT group_name, make_date(year, month, 1) AS month_start, {_div('total_cases', 'population')} AS cases_share FROM gm"""

EPIDEMIC_INDICATOR_TREND = f"""WITH {_GROUP_MONTHLY}
SELECT group_name, make_date(year, month, 1) AS month_start, gdp_per_capita, human_development_index FROM gm"""

EPIDEMIC_MORTALITY = f"""WITH {_GROUP_MONTHLY},
excluded AS (SELECT min(month) AS month FROM gm WHERE group_name = 'European Union (EU) and Regional Powers' AND year = 2020)
SELECT group_name, year, month, make_date(year, month, 1) AS month_start,
  CASE WHEN total_cases = 0 AND total_deaths = 0 THEN 0.0 ELSE {_div('total_deaths', 'total_cases')} * 100.0 END AS mortality_rate
FROM gm
WHERE NOT coalesce(group_name = 'European Union (EU) and Regional Powers' AND year = 2020
                   AND month = (SELECT month FROM excluded), false)"""

EPIDEMIC_WAVE_PEAKS = f"""WITH {_GROUP_MONTHLY},
ranked AS (SELECT *, row_number() OVER (PARTITION BY group_name, year ORDER BY new_cases DESC, month ASC) AS k,
             max(new_cases) OVER (PARTITION BY group_name, year) AS peak, sum(new_cases) OVER (PARTITION BY group_name, year) AS total
           FROM gm)
SELECT group_name, year, month AS peak_month, peak AS peak_new_cases, {_div('peak', 'total')} AS peak_share
FROM ranked WHERE k = 1"""

EPIDEMIC_PERIOD_COUNTS = f"""WITH dated AS (SELECT continent, {_ymd('date')} AS d FROM epidemic_daily WHERE continent IS NOT NULL)
SELECT CASE WHEN d IS NULL THEN 'Unknown' WHEN d < DATE '2021-01-01' THEN 'Period 1'
  WHEN d BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' THEN 'Period 2'
  WHEN d BETWEEN DATE '2021-07-01' AND DATE '2021-12-31' THEN 'Period 3'
  WHEN d BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' THEN 'Period 4'
  WHEN d BETWEEN DATE '2022-07-01' AND DATE '2022-12-31' THEN 'Period 5' ELSE 'Period 6' END AS period,
  continent, count(*) AS row_count
FROM dated GROUP BY ALL"""


def _correlations(source_cte: str, source: str, cols: list[str], names: list[str]) -> str:
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(f"CASE WHEN count({a}) >= 2 AND min({a}) <> max({a}) THEN 1.0 END AS c{i}_{i}")
        for j in range(i + 1, len(cols)):
            b = cols[j]
            aggs.append(f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS c{i}_{j}")
    rows = [
        f"SELECT '{names[i]}' AS col_a, '{names[j]}' AS col_b, c{min(i, j)}_{max(i, j)} AS corr FROM one"
        for i in range(len(cols)) for j in range(len(cols))
    ]
    return f"WITH {source_cte}one AS (SELECT {', '.join(aggs)} FROM {source})\n" + "\nUNION ALL ".join(rows)


EPIDEMIC_INDICATOR_CORRELATIONS = _correlations(
    f"{_AREA_MONTHLY},\n",
    "am",
    ["new_cases", "new_deaths", "gdp_per_capita", "human_development_index", "diabetes_prevalence", "hospital_beds_per_thousand"],
    ["new_cases", "new_deaths", "gdp_per_capita", "human_development_index", "diabetes_prevalence", "hospital_beds_per_thousand"],
)

EPIDEMIC_SPARSE_COLUMNS = f"""WITH {_GROUPS},
joined AS (SELECT d.* FROM epidemic_daily d JOIN grp g ON d.country = g.country),
one AS (SELECT count(*) AS n, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in EPIDEMIC_MEASURES)} FROM joined)
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN n > 0 THEN CAST(n_{c} AS DOUBLE) / n END AS null_share, "
    f"CASE WHEN n > 0 THEN CAST(n_{c} AS DOUBLE) / n >= 0.3 END AS sparse FROM one"
    for c in EPIDEMIC_MEASURES
)

_DAILY_COLUMNS = SCHEMAS["epidemic_daily"].fieldNames()

TABLE_NULL_COUNTS = (
    f"WITH one AS (SELECT count(*) AS n, {', '.join(f'count(*) FILTER (WHERE {c} IS NULL) AS n_{c}' for c in _DAILY_COLUMNS)} FROM epidemic_daily)\n"
    + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, n_{c} AS null_count, n AS row_count FROM one" for c in _DAILY_COLUMNS)
)

EPIDEMIC_DUPLICATE_KEYS = f"""SELECT {", ".join(_DAILY_COLUMNS)}, count(*) OVER (PARTITION BY location_code, date) AS key_rows
FROM epidemic_daily QUALIFY key_rows > 1"""

_UPSERT = f"""upserted AS (
  SELECT location_code, {_ymd('date')} AS date, location, country, iso_code, continent, {", ".join(EPIDEMIC_MEASURES)}
  FROM (SELECT *, row_number() OVER () AS pos FROM epidemic_daily)
  WHERE {_ymd('date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_code, {_ymd('date')} ORDER BY pos DESC) = 1)"""

EPIDEMIC_DAILY_UPSERT = f"WITH {_UPSERT} SELECT * FROM upserted"

EPIDEMIC_TOTALS_RECONCILIATION = f"""WITH {_UPSERT},
days AS (
  SELECT location_code, 'cases' AS measure, date, total_cases AS total, new_cases AS new FROM upserted
  UNION ALL SELECT location_code, 'deaths', date, total_deaths, new_deaths FROM upserted),
held AS (
  SELECT *, date_trunc('month', date)::DATE AS month, last_value(total IGNORE NULLS) OVER (
    PARTITION BY location_code, measure ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM days),
months AS (
  SELECT location_code, measure, month, coalesce(first(earlier ORDER BY date), 0.0) AS opening_total,
    last(total ORDER BY date) FILTER (WHERE total IS NOT NULL) AS closing_total, coalesce(sum(new), 0.0) AS new_sum,
    count(*) FILTER (WHERE total < earlier) AS falls FROM held GROUP BY ALL)
SELECT location_code, measure, month, opening_total, closing_total, new_sum, closing_total - opening_total - new_sum AS gap, falls FROM months"""

# ---------------------------------------------------------------------------- vaccination

_VAX = SCHEMAS["vaccination_reports"].fieldNames()

VACCINATION_MISSINGNESS = (
    "WITH one AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('', ' ')) AS n_{c}" for c in _VAX)
    + " FROM vaccination_reports)\nSELECT * FROM ("
    + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, n_{c} AS missing_count FROM one" for c in _VAX)
    + ") WHERE missing_count > 0"
)

VACCINATION_COVERAGE_BY_COUNTRY = f"""WITH
v AS (SELECT location_code, arg_max(TRY_CAST(people_vaccinated AS DOUBLE), date)
        FILTER (WHERE regexp_full_match(people_vaccinated, '[0-9]+')) AS vaccinated
      FROM vaccination_reports GROUP BY location_code),
p AS (SELECT location_code, arg_max(population, pos) FILTER (WHERE population IS NOT NULL) AS population
      FROM (SELECT *, row_number() OVER () AS pos FROM epidemic_daily) GROUP BY location_code),
areas AS (SELECT * FROM v JOIN p USING (location_code) WHERE vaccinated IS NOT NULL AND population IS NOT NULL)
SELECT split_part(location_code, '-', 1) AS country_code, count(*) AS areas, sum(vaccinated) AS vaccinated,
  sum(population) AS population, {_div('sum(vaccinated)', 'sum(population)')} AS share
FROM areas GROUP BY 1"""

# ---------------------------------------------------------------------------- exchange rates

_QUOTES = f"""q AS (
  SELECT ticker, {_ymd('quote_date')} AS date, substr(ticker, 1, 3) AS currency, open, high, low, close, adj_close, volume, source_file
  FROM fx_quotes WHERE {_ymd('quote_date')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, {_ymd('quote_date')} ORDER BY source_file) = 1)"""

_FEATURES = f"""{_QUOTES},
f1 AS (SELECT q.ticker, q.date, q.currency, q.adj_close AS origin, {_div('q.adj_close', 'b.baseline')} AS relative
       FROM q LEFT JOIN fx_baselines b ON b.currency = q.currency),
f2 AS (SELECT *, avg(relative) OVER w20 AS smoothed, stddev_samp(relative) OVER w20 AS std,
         last_value(origin IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
       FROM f1 WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
f3 AS (SELECT *, {_div('carried', 'lag(carried) OVER (PARTITION BY ticker ORDER BY date)')} - 1.0 AS daily_change FROM f2),
features AS (SELECT ticker, date, currency, origin, relative, smoothed, std, daily_change,
  stddev_samp(daily_change) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility FROM f3)"""

FX_QUOTES_INGEST = f"WITH {_QUOTES} SELECT * FROM q"
FX_FEATURES = f"WITH {_FEATURES} SELECT * FROM features"
FX_SERIES = f"""WITH {_FEATURES}
SELECT ticker, currency, date, 'origin' AS measure, origin AS value FROM features
UNION ALL SELECT ticker, currency, date, 'relative', relative FROM features
UNION ALL SELECT ticker, currency, date, 'std', std FROM features
UNION ALL SELECT ticker, currency, date, 'volatility', volatility FROM features"""
FX_SMOOTHED_TREND = f"""WITH {_FEATURES}
SELECT ticker, date, relative,
  CASE WHEN count(relative) OVER w10 = 10 THEN avg(relative) OVER w10 END AS trend
FROM features WINDOW w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""
FX_VOLATILITY_RANK = f"""WITH {_FEATURES},
v AS (SELECT ticker, stddev_samp(relative) AS volatility FROM features
      WHERE date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY volatility ASC NULLS LAST, ticker ASC) AS INTEGER) AS rank, ticker,
  substr(ticker, 1, 3) AS currency, volatility FROM v"""
FX_RAW_VOLATILITY_RANK = f"""WITH {_QUOTES},
v AS (SELECT ticker, stddev_samp(adj_close) AS volatility FROM q
      WHERE date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC NULLS LAST, ticker ASC) AS INTEGER) AS rank, ticker,
  substr(ticker, 1, 3) AS currency, volatility FROM v"""
FX_TICKER_ORDINALS = f"""WITH {_QUOTES}
SELECT ticker, min(date) AS first_date, CAST(row_number() OVER (ORDER BY min(date), ticker) AS INTEGER) AS ordinal
FROM q GROUP BY ticker"""
FX_FIRST_VALUE_REBASE = f"""WITH {_QUOTES},
b AS (SELECT ticker, arg_min(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS base FROM q GROUP BY ticker)
SELECT q.ticker, q.date, {_div('q.adj_close', 'b.base')} AS rebased FROM q JOIN b USING (ticker)"""

FX_PANDEMIC_DRAWDOWN = f"""WITH {_FEATURES},
r AS (SELECT ticker, currency, date, relative,
        max(relative) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM features WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND relative IS NOT NULL),
f AS (SELECT *, {_div('relative', 'peak')} - 1.0 AS fall FROM r)
SELECT ticker, currency, max(relative) AS peak_relative, min(relative) AS trough_relative, min(fall) AS max_drawdown,
  arg_min(date, (fall, date)) AS drawdown_date
FROM f GROUP BY ticker, currency"""

FX_COMOVEMENT_PEERS = f"""WITH {_FEATURES},
moves AS (SELECT ticker, date, daily_change AS x FROM features WHERE date BETWEEN '2020-01-01' AND '2022-12-31' AND isfinite(daily_change)),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.x, b.x) AS correlation, count(*) AS days
  FROM moves a JOIN moves b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 20 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer) AS INTEGER) AS rank, peer, correlation, days
FROM pairs QUALIFY rank <= 10"""

FX_PERIOD_VOLATILITY = f"""WITH {_FEATURES}
SELECT ticker, currency, CASE WHEN date < DATE '2021-01-01' THEN 'Period 1'
  WHEN date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' THEN 'Period 2'
  WHEN date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31' THEN 'Period 3'
  WHEN date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' THEN 'Period 4'
  WHEN date BETWEEN DATE '2022-07-01' AND DATE '2022-12-31' THEN 'Period 5' ELSE 'Period 6' END AS period,
  count(*) AS days, avg(relative) AS mean_relative, stddev_samp(daily_change) AS volatility
FROM features GROUP BY ALL"""

# ---------------------------------------------------------------------------- tourism

_RAW_T = "arrival_date, country, code, continent, transport_method, quantity, entry_point, reported_at"

_PREPARED = f"""prepared AS (
  SELECT t.arrival_date, {_ymd_hms('t.arrival_date')} AS ts, t.country, t.code, t.continent, t.transport_method,
    t.quantity, t.entry_point, t.reported_at, a.iso3
  FROM tourism_arrivals t LEFT JOIN country_aliases a ON lower(a.alias) = lower(t.country)
  WHERE {_ymd_hms('t.arrival_date')} IS NOT NULL)"""

_INGESTED = f"""ingested AS (
  SELECT CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    {_strip('country')} AS country, upper(code) AS code, continent,
    upper(substr({_strip('transport_method')}, 1, 1)) || lower(substr({_strip('transport_method')}, 2)) AS transport_method,
    quantity, entry_point, reported_at
  FROM (SELECT DISTINCT {_RAW_T}, {_ymd_hms('arrival_date')} AS ts FROM tourism_arrivals)
  WHERE ts IS NOT NULL AND transport_method IS NOT NULL)"""

_TCLEAN = f"""{_GROUPS},
tj AS (SELECT DISTINCT t.*, g.group_name FROM tourism_arrivals t JOIN grp g ON t.country = g.country
       WHERE t.arrival_date IS NOT NULL AND t.code IS NOT NULL AND t.continent IS NOT NULL
         AND t.transport_method IS NOT NULL AND t.quantity IS NOT NULL AND t.entry_point IS NOT NULL
         AND t.reported_at IS NOT NULL),
tclean AS (
  SELECT arrival_date, CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
    country, code, continent, transport_method, quantity, entry_point, reported_at, group_name
  FROM (SELECT *, {_ymd_hms('arrival_date')} AS ts FROM tj) WHERE ts IS NOT NULL)"""

TOURISM_PREPARE = f"WITH {_PREPARED} SELECT * FROM prepared"
TOURISM_ARRIVALS_INGEST = f"WITH {_INGESTED} SELECT * FROM ingested"
TOURISM_CLEAN = f"WITH {_TCLEAN} SELECT * FROM tclean"
TOURISM_GROUP_MONTHLY = f"WITH {_TCLEAN} SELECT group_name, year, month, sum(quantity) AS quantity FROM tclean GROUP BY ALL"
TOURISM_GROUP_YEARLY = f"WITH {_TCLEAN} SELECT group_name, year, sum(quantity) AS quantity FROM tclean GROUP BY ALL"
TOURISM_HIERARCHY = f"""WITH {_TCLEAN}, eu AS (SELECT * FROM tclean WHERE continent = 'EU')
SELECT year, 'country' AS level, country AS name, sum(quantity) AS quantity FROM eu GROUP BY year, country
UNION ALL SELECT year, 'continent', 'EU', sum(quantity) FROM eu GROUP BY year"""
TOURISM_CONTINENT_MONTHLY = f"""WITH {_PREPARED}
SELECT continent, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(year(ts) AS VARCHAR) || '-' || CAST(month(ts) AS VARCHAR) AS label, coalesce(sum(quantity), 0.0) AS quantity
FROM prepared
WHERE ts BETWEEN TIMESTAMP '2019-06-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00' AND continent IS NOT NULL
GROUP BY continent, year(ts), month(ts)"""
TOURISM_COUNTRY_YEARLY = f"""WITH y AS (
  SELECT continent, CAST(year(ts) AS INTEGER) AS year, country, code, coalesce(sum(quantity), 0.0) AS quantity
  FROM (SELECT *, {_ymd_hms('arrival_date')} AS ts FROM tourism_arrivals)
  WHERE ts IS NOT NULL AND continent IN ('EU', 'AM', 'AF', 'AS') AND country IS NOT NULL AND code IS NOT NULL
  GROUP BY ALL)
SELECT y.continent, y.year, y.country, y.code, a.iso3, y.quantity
FROM y JOIN country_aliases a ON lower(a.alias) = lower(y.country)"""
TOURISM_MODE_YEARLY = f"""WITH y AS (
  SELECT transport_method AS mode, CAST(year(ts) AS INTEGER) AS year, country, coalesce(sum(quantity), 0.0) AS quantity
  FROM (SELECT *, {_ymd_hms('arrival_date')} AS ts FROM tourism_arrivals)
  WHERE ts IS NOT NULL AND transport_method IN ('Sea', 'Air') AND country IS NOT NULL
  GROUP BY ALL)
SELECT y.mode, y.year, y.country, a.iso3, y.quantity
FROM y LEFT JOIN country_aliases a ON lower(a.alias) = lower(y.country)
WHERE a.iso3 IS NOT NULL OR y.mode = 'Sea'"""
TOURISM_MODE_MONTHLY = f"""WITH {_PREPARED}
SELECT transport_method AS mode, 2020 AS year, CAST(month(ts) AS INTEGER) AS month, country, iso3,
  coalesce(sum(quantity), 0.0) AS quantity
FROM prepared
WHERE year(ts) = 2020 AND month(ts) >= 3 AND transport_method IN ('Sea', 'Air') AND country IS NOT NULL AND iso3 IS NOT NULL
GROUP BY transport_method, month(ts), country, iso3"""
ARRIVALS_YEAR_WIDE = f"""WITH {_PREPARED}
SELECT iso3, transport_method,
  {", ".join(f"CASE WHEN count(*) FILTER (WHERE year(ts) = {y}) > 0 THEN coalesce(sum(quantity) FILTER (WHERE year(ts) = {y}), 0.0) END AS y{y}" for y in range(2018, 2023))}
FROM prepared WHERE iso3 IS NOT NULL AND transport_method IS NOT NULL GROUP BY iso3, transport_method"""
ARRIVALS_ISO3_RESOLUTION = """WITH c AS (SELECT country, count(*) AS row_count FROM tourism_arrivals WHERE country IS NOT NULL GROUP BY country)
SELECT c.country, a.iso3, a.iso3 IS NOT NULL AS resolved, c.row_count
FROM c LEFT JOIN country_aliases a ON lower(a.alias) = lower(c.country)"""
ARRIVALS_DISTINCT_DAYS_APPROX = f"""WITH {_INGESTED}
SELECT code, year, count(DISTINCT date) AS days, count(*) AS rows FROM ingested WHERE code IS NOT NULL GROUP BY code, year"""
ARRIVALS_SURPLUS_DUPLICATES = f"""SELECT {_RAW_T}, count(*) AS copies, count(*) - 1 AS surplus
FROM tourism_arrivals GROUP BY ALL HAVING count(*) > 1"""
ARRIVALS_VS_CASES_MONTHLY = f"""WITH {_INGESTED}, {_UPSERT},
a AS (SELECT code, year, month, coalesce(sum(quantity), 0.0) AS arrivals FROM ingested
      WHERE code IS NOT NULL AND year BETWEEN 2020 AND 2022 GROUP BY ALL),
c AS (SELECT iso_code AS code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
        coalesce(sum(new_cases), 0.0) AS new_cases
      FROM upserted WHERE year(date) BETWEEN 2020 AND 2022 GROUP BY ALL)
SELECT coalesce(a.code, c.code) AS code, coalesce(a.year, c.year) AS year, coalesce(a.month, c.month) AS month,
  a.arrivals, c.new_cases
FROM a FULL JOIN c ON a.code = c.code AND a.year = c.year AND a.month = c.month"""

def _unknown_keys(table: str, column: str, known: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count,
  (SELECT min({known}) FROM country_codes WHERE lower({_strip(known)}) = lower({_strip(f"t.{column}")})) AS suggestion
FROM {table} t WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {known} FROM country_codes WHERE {known} IS NOT NULL) GROUP BY {column}"""


COUNTRY_KEY_AUDIT = " UNION ALL ".join(
    [_unknown_keys(table, column, "country_code") for table, column in [
        ("tourism_arrivals", "code"), ("epidemic_daily", "iso_code"), ("travel_restrictions", "iso3"),
        ("traffic_sheets", "country_code"), ("country_aliases", "iso3")]]
    + [_unknown_keys(table, column, "country_name") for table, column in [
        ("tourism_arrivals", "country"), ("epidemic_daily", "country"), ("travel_restrictions", "adm0_name"),
        ("traffic_sheets", "country_name"), ("country_groups", "country"), ("employment_hours", "country")]]
)

COUNTRY_SHOCK_SCORECARD = f"""WITH {_IMPACT}, {_PREPARED}, {_UPSERT},
keys AS (SELECT DISTINCT country_code FROM country_codes),
fi AS (SELECT country_code, air_decline FROM impact
       QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY country_name ASC NULLS LAST, continent ASC NULLS LAST) = 1),
arr AS (SELECT iso3 AS country_code, sum(quantity) FILTER (WHERE year(ts) = 2019) AS a2019,
          sum(quantity) FILTER (WHERE year(ts) = 2020) AS a2020
        FROM prepared WHERE iso3 IS NOT NULL AND year(ts) IN (2019, 2020) GROUP BY iso3),
area AS (SELECT iso_code, location_code, sum(new_deaths) AS deaths,
           arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
         FROM upserted WHERE year(date) = 2020 GROUP BY iso_code, location_code),
dth AS (SELECT iso_code AS country_code, sum(deaths) AS deaths, sum(population) AS population FROM area GROUP BY iso_code)
SELECT k.country_code, fi.air_decline,
  CASE WHEN arr.a2019 <> 0 THEN {_pct('arr.a2019', 'arr.a2020')} END AS arrivals_change,
  CASE WHEN dth.population <> 0 THEN {_div('dth.deaths * 1000000.0', 'dth.population')} END AS deaths_per_million
FROM keys k LEFT JOIN fi USING (country_code) LEFT JOIN arr USING (country_code) LEFT JOIN dth USING (country_code)"""

ARRIVALS_RECOVERY_BY_CODE = f"""WITH {_INGESTED},
s AS (SELECT code, transport_method, {", ".join(f"sum(quantity) FILTER (WHERE year = {y}) AS a{y}" for y in (2019, 2020, 2021, 2022))}
      FROM ingested WHERE code IS NOT NULL AND year IN (2019, 2020, 2021, 2022) GROUP BY code, transport_method)
SELECT code, transport_method, a2019 AS arrivals_2019, a2020 AS arrivals_2020, a2021 AS arrivals_2021, a2022 AS arrivals_2022,
  {_div('a2020 * 100.0', 'a2019')} AS recovery_2020, {_div('a2021 * 100.0', 'a2019')} AS recovery_2021,
  {_div('a2022 * 100.0', 'a2019')} AS recovery_2022
FROM s"""

COUNTRY_GROUP_MAPPING = "SELECT country, arg_max(group_name, entry_no) AS group_name FROM country_groups GROUP BY country"

# ---------------------------------------------------------------------------- labour

_SLICE = """sliced AS (
  SELECT * FROM unemployment_obs
  WHERE regexp_matches(indicator_label, '8.5.2') AND classif1_label = 'Age band (youth/adult): 15+'
    AND time BETWEEN '2020' AND '2021')"""

UNEMPLOYMENT_SLICE = f"WITH {_SLICE} SELECT * FROM sliced"
UNEMPLOYMENT_TREND = f"WITH {_SLICE} SELECT ref_area_label, time, obs_value, note_source_label FROM sliced WHERE sex_label = 'Total'"
UNEMPLOYMENT_BY_SEX = f"""WITH {_SLICE}
SELECT ref_area_label, time, sex_label, obs_value FROM sliced WHERE sex_label IN ('Male', 'Female')"""
UNEMPLOYMENT_SNAPSHOT = f"WITH {_SLICE} SELECT ref_area_label, sex_label, obs_value FROM sliced WHERE time = '2021'"
UNEMPLOYMENT_PAGE = f"""WITH {_SLICE},
numbered AS (SELECT *, row_number() OVER (ORDER BY ref_area_label ASC NULLS LAST, indicator_label ASC NULLS LAST,
    sex_label ASC NULLS LAST, time ASC NULLS LAST, classif1_label ASC NULLS LAST, obs_value ASC NULLS LAST,
    source_label ASC NULLS LAST, obs_status_label ASC NULLS LAST, note_source_label ASC NULLS LAST) AS row_no FROM sliced)
SELECT row_no, ref_area_label, indicator_label, sex_label, time, obs_value, note_source_label
FROM numbered WHERE row_no BETWEEN 1 AND 10"""
UNEMPLOYMENT_DIMENSIONS = """WITH r AS (SELECT * FROM unemployment_obs WHERE regexp_matches(indicator_label, '8.5.2'))
SELECT DISTINCT 'area' AS kind, ref_area_label AS value, ref_area_label AS label FROM r WHERE ref_area_label IS NOT NULL
UNION ALL
SELECT DISTINCT 'age', classif1_label, CASE WHEN strpos(classif1_label, ':') > 0
  THEN regexp_extract(classif1_label, '[^:]*$') ELSE classif1_label END FROM r WHERE classif1_label IS NOT NULL"""
UNEMPLOYMENT_CHANGE_BY_COUNTRY = """WITH r AS (
  SELECT DISTINCT * FROM unemployment_obs
  WHERE regexp_matches(indicator_label, '8.5.2') AND sex_label = 'Total' AND classif1_label = 'Age band (youth/adult): 15+'
    AND time IN ('2019', '2020') AND obs_value IS NOT NULL),
c AS (SELECT CASE WHEN strpos(ref_area_label, ': ') > 0 THEN substr(ref_area_label, 1, strpos(ref_area_label, ': ') - 1)
        ELSE ref_area_label END AS country,
        avg(obs_value) FILTER (WHERE time = '2019') AS rate_2019, avg(obs_value) FILTER (WHERE time = '2020') AS rate_2020
      FROM r GROUP BY 1)
SELECT country, rate_2019, rate_2020, rate_2020 - rate_2019 AS change FROM c"""

COUNTRY_MONTH_PANEL = f"""WITH {_INGESTED}, {_UPSERT},
s AS (SELECT country_code, CAST(m AS DATE) AS month FROM (SELECT DISTINCT country_code FROM country_codes),
        (SELECT unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH)) AS m)),
a AS (SELECT code, make_date(year, month, 1) AS month, coalesce(sum(quantity), 0.0) AS arrivals FROM ingested GROUP BY ALL),
c AS (SELECT iso_code AS code, CAST(date_trunc('month', date) AS DATE) AS month, coalesce(sum(new_cases), 0.0) AS new_cases,
        coalesce(sum(new_deaths), 0.0) AS new_deaths FROM upserted GROUP BY ALL),
r AS (SELECT location_code, {_ymd('date')} AS d, CAST(people_vaccinated AS DOUBLE) AS n FROM vaccination_reports
      WHERE regexp_full_match(people_vaccinated, '[0-9]+')),
w AS (SELECT country_code, month, location_code, arg_max(n, d) AS n FROM s JOIN r
        ON split_part(location_code, '-', 1) = country_code AND d < month + INTERVAL 1 MONTH GROUP BY ALL),
v AS (SELECT country_code, month, sum(n) AS vaccinated FROM w GROUP BY ALL),
o AS (SELECT DISTINCT * FROM unemployment_obs WHERE regexp_matches(indicator_label, '8.5.2') AND sex_label = 'Total'
        AND classif1_label = 'Age band (youth/adult): 15+' AND obs_value IS NOT NULL),
u AS (SELECT country_code, time, avg(obs_value) AS rate FROM o JOIN (SELECT DISTINCT country_name, country_code FROM country_codes)
        ON split_part(ref_area_label, ': ', 1) = country_name GROUP BY ALL)
SELECT s.country_code, s.month, a.arrivals, b.arrivals AS arrivals_2019, new_cases, new_deaths, vaccinated, rate AS unemployment_rate
FROM s LEFT JOIN a ON a.code = s.country_code AND a.month = s.month
  LEFT JOIN a b ON b.code = s.country_code AND b.month = make_date(2019, month(s.month), 1)
  LEFT JOIN c ON c.code = s.country_code AND c.month = s.month
  LEFT JOIN v ON v.country_code = s.country_code AND v.month = s.month
  LEFT JOIN u ON u.country_code = s.country_code AND u.time = year(s.month) || 'Q' || quarter(s.month)"""

_EMPLOYMENT = [
    ("total_weekly_hours_worked", "weekly_hours"),
    ("percentage_of_working_hrs_lost", "percent_hours_lost"),
    ("percent_hours_lost_40hrs_per_week", "hours_lost_40h"),
    ("percent_hours_lost_48hrs_per_week", "hours_lost_48h"),
    ("labour_dependency_ratio", "labour_dep_ratio"),
    ("employed_female_25_plus_2019", "female_2019"),
    ("employed_male_25_plus_2019", "male_2019"),
    ("ratio_weekly_hours_worked_pop_15_64", "hours_per_pop_15_64"),
]

EMPLOYMENT_CLEAN = "SELECT country, " + ", ".join(
    f"round_even({raw} * 100.0, 0) / 100.0 AS {short}" for raw, short in _EMPLOYMENT
) + " FROM employment_hours"
EMPLOYMENT_TOP_HOURS_LOST = """SELECT CAST(row_number() OVER (ORDER BY percentage_of_working_hrs_lost DESC, country ASC) AS INTEGER) AS rank,
  country, percentage_of_working_hrs_lost AS percent_hours_lost
FROM employment_hours WHERE percentage_of_working_hrs_lost IS NOT NULL
ORDER BY percentage_of_working_hrs_lost DESC, country ASC LIMIT 10"""
_TERMS = " OR ".join(f"contains(country, '{t}')" for t in ["World", "G20", "Asia", "Pacific", "Europe", "America", "BRICS", "income"])
EMPLOYMENT_TOP_FEMALE = f"""WITH v AS (
  SELECT 'excluding_terms' AS variant, * FROM employment_hours WHERE NOT ({_TERMS})
  UNION ALL SELECT 'all', * FROM employment_hours),
r AS (SELECT *, row_number() OVER (PARTITION BY variant ORDER BY employed_female_25_plus_2019 DESC, country ASC) AS rnk
      FROM v WHERE employed_female_25_plus_2019 IS NOT NULL)
SELECT variant, CAST(rnk AS INTEGER) AS rank, country, employed_female_25_plus_2019 AS female_2019,
  employed_male_25_plus_2019 AS male_2019 FROM r WHERE rnk <= 10"""
EMPLOYMENT_CORRELATIONS = _correlations("", "employment_hours", [r for r, _ in _EMPLOYMENT], [s for _, s in _EMPLOYMENT])
EMPLOYMENT_DEPENDENCY_PAIRS = """SELECT country, labour_dependency_ratio AS labour_dep_ratio,
  percentage_of_working_hrs_lost AS percent_hours_lost FROM employment_hours"""

# ---------------------------------------------------------------------------- profiles


def _profile(table: str) -> str:
    fields = SCHEMAS[table]
    type_names = {"string": "string", "double": "double", "bigint": "bigint", "timestamp_ntz": "timestamp"}
    counts = ", ".join(f"count({f.name}) AS n{i}" for i, f in enumerate(fields))
    rows = "\n  UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{type_names[f.dataType.simpleString()]}' AS data_type, "
        f"{i + 1} AS position, n AS row_count, n{i} AS non_null_count FROM p_{table}"
        for i, f in enumerate(fields)
    )
    return f"p_{table} AS (SELECT count(*) AS n, {counts} FROM {table})", rows


_PROFILED = [
    "country_codes", "country_groups", "country_aliases", "travel_restrictions", "traffic_sheets", "employment_hours",
    "fx_baselines", "tourism_arrivals", "epidemic_daily", "vaccination_reports", "fx_quotes", "unemployment_obs",
]
TABLE_PROFILES = (
    "WITH " + ",\n".join(_profile(t)[0] for t in _PROFILED) + "\n" + "\nUNION ALL ".join(_profile(t)[1] for t in _PROFILED)
)

REFERENCE_SQL = {
    "transport_long": TRANSPORT_LONG,
    "transport_known_countries": TRANSPORT_KNOWN_COUNTRIES,
    "transport_world_series": TRANSPORT_WORLD_SERIES,
    "transport_world_trend": TRANSPORT_WORLD_TREND,
    "transport_country_impact": TRANSPORT_COUNTRY_IMPACT,
    "transport_continent_impact": TRANSPORT_CONTINENT_IMPACT,
    "continent_impact_bands": CONTINENT_IMPACT_BANDS,
    "transport_country_metric": TRANSPORT_COUNTRY_METRIC,
    "transport_top_declines": TRANSPORT_TOP_DECLINES,
    "transport_country_lookup": TRANSPORT_COUNTRY_LOOKUP,
    "restrictions_vs_air_decline": RESTRICTIONS_VS_AIR_DECLINE,
    "restrictions_first_per_code": RESTRICTIONS_FIRST_PER_CODE,
    "country_reference_build": COUNTRY_REFERENCE_BUILD,
    "passenger_magnitude_labels": PASSENGER_MAGNITUDE_LABELS,
    "epidemic_clean": EPIDEMIC_CLEAN,
    "epidemic_coverage": EPIDEMIC_COVERAGE,
    "epidemic_area_monthly": EPIDEMIC_AREA_MONTHLY,
    "epidemic_group_monthly": EPIDEMIC_GROUP_MONTHLY,
    "epidemic_case_trend": EPIDEMIC_CASE_TREND,
    "epidemic_case_share": EPIDEMIC_CASE_SHARE,
    "epidemic_indicator_trend": EPIDEMIC_INDICATOR_TREND,
    "epidemic_mortality": EPIDEMIC_MORTALITY,
    "epidemic_period_counts": EPIDEMIC_PERIOD_COUNTS,
    "epidemic_wave_peaks": EPIDEMIC_WAVE_PEAKS,
    "epidemic_indicator_correlations": EPIDEMIC_INDICATOR_CORRELATIONS,
    "epidemic_sparse_columns": EPIDEMIC_SPARSE_COLUMNS,
    "table_null_counts": TABLE_NULL_COUNTS,
    "epidemic_duplicate_keys": EPIDEMIC_DUPLICATE_KEYS,
    "epidemic_daily_upsert": EPIDEMIC_DAILY_UPSERT,
    "epidemic_totals_reconciliation": EPIDEMIC_TOTALS_RECONCILIATION,
    "vaccination_missingness": VACCINATION_MISSINGNESS,
    "vaccination_coverage_by_country": VACCINATION_COVERAGE_BY_COUNTRY,
    "fx_quotes_ingest": FX_QUOTES_INGEST,
    "fx_features": FX_FEATURES,
    "fx_comovement_peers": FX_COMOVEMENT_PEERS,
    "fx_series": FX_SERIES,
    "fx_smoothed_trend": FX_SMOOTHED_TREND,
    "fx_volatility_rank": FX_VOLATILITY_RANK,
    "fx_raw_volatility_rank": FX_RAW_VOLATILITY_RANK,
    "fx_ticker_ordinals": FX_TICKER_ORDINALS,
    "fx_first_value_rebase": FX_FIRST_VALUE_REBASE,
    "tourism_prepare": TOURISM_PREPARE,
    "tourism_arrivals_ingest": TOURISM_ARRIVALS_INGEST,
    "tourism_clean": TOURISM_CLEAN,
    "tourism_group_monthly": TOURISM_GROUP_MONTHLY,
    "tourism_group_yearly": TOURISM_GROUP_YEARLY,
    "tourism_hierarchy": TOURISM_HIERARCHY,
    "tourism_continent_monthly": TOURISM_CONTINENT_MONTHLY,
    "tourism_country_yearly": TOURISM_COUNTRY_YEARLY,
    "tourism_mode_yearly": TOURISM_MODE_YEARLY,
    "tourism_mode_monthly": TOURISM_MODE_MONTHLY,
    "arrivals_year_wide": ARRIVALS_YEAR_WIDE,
    "arrivals_iso3_resolution": ARRIVALS_ISO3_RESOLUTION,
    "arrivals_distinct_days_approx": ARRIVALS_DISTINCT_DAYS_APPROX,
    "arrivals_surplus_duplicates": ARRIVALS_SURPLUS_DUPLICATES,
    "arrivals_vs_cases_monthly": ARRIVALS_VS_CASES_MONTHLY,
    "country_shock_scorecard": COUNTRY_SHOCK_SCORECARD,
    "country_group_mapping": COUNTRY_GROUP_MAPPING,
    "arrivals_recovery_by_code": ARRIVALS_RECOVERY_BY_CODE,
    "fx_pandemic_drawdown": FX_PANDEMIC_DRAWDOWN,
    "fx_period_volatility": FX_PERIOD_VOLATILITY,
    "unemployment_slice": UNEMPLOYMENT_SLICE,
    "unemployment_trend": UNEMPLOYMENT_TREND,
    "unemployment_by_sex": UNEMPLOYMENT_BY_SEX,
    "unemployment_snapshot": UNEMPLOYMENT_SNAPSHOT,
    "unemployment_page": UNEMPLOYMENT_PAGE,
    "unemployment_dimensions": UNEMPLOYMENT_DIMENSIONS,
    "unemployment_change_by_country": UNEMPLOYMENT_CHANGE_BY_COUNTRY,
    "employment_clean": EMPLOYMENT_CLEAN,
    "employment_top_hours_lost": EMPLOYMENT_TOP_HOURS_LOST,
    "employment_top_female": EMPLOYMENT_TOP_FEMALE,
    "employment_correlations": EMPLOYMENT_CORRELATIONS,
    "employment_dependency_pairs": EMPLOYMENT_DEPENDENCY_PAIRS,
    "table_profiles": TABLE_PROFILES,
    "transport_like_for_like": TRANSPORT_LIKE_FOR_LIKE,
    "country_key_audit": COUNTRY_KEY_AUDIT,
    "country_month_panel": COUNTRY_MONTH_PANEL,
}
