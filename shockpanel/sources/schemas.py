"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of inferring one) keeps every job's types stable
whatever the files hold, and lets the Parquet reader prune columns and push filters down.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


S, D, L = StringType(), DoubleType(), LongType()

YEAR_COLUMNS = [f"y{year}" for year in range(2010, 2022)]

SCHEMAS = {
    "country_codes": _fields(("country_name", S), ("country_code", S), ("continent", S)),
    "country_groups": _fields(("entry_no", L), ("country", S), ("group_name", S)),
    "country_aliases": _fields(("alias", S), ("iso3", S)),
    "travel_restrictions": _fields(
        ("adm0_name", S), ("iso3", S), ("priority_level", S), ("restrictions", S), ("published", S)
    ),
    "traffic_sheets": _fields(
        ("sheet", S), ("country_name", S), ("country_code", S), ("indicator_name", S), ("indicator_code", S),
        *[(c, D) for c in YEAR_COLUMNS],
        ("unnamed_66", S),
    ),
    "employment_hours": _fields(
        ("country", S),
        ("total_weekly_hours_worked", D),
        ("percentage_of_working_hrs_lost", D),
        ("percent_hours_lost_40hrs_per_week", D),
        ("percent_hours_lost_48hrs_per_week", D),
        ("labour_dependency_ratio", D),
        ("employed_female_25_plus_2019", D),
        ("employed_male_25_plus_2019", D),
        ("ratio_weekly_hours_worked_pop_15_64", D),
    ),
    "fx_baselines": _fields(("currency", S), ("baseline", D)),
    "tourism_arrivals": _fields(
        ("arrival_date", S), ("country", S), ("code", S), ("continent", S), ("transport_method", S),
        ("quantity", D), ("entry_point", S), ("reported_at", TimestampNTZType()),
    ),
    "epidemic_daily": _fields(
        ("location_code", S), ("location", S), ("country", S), ("iso_code", S), ("continent", S), ("date", S),
        ("total_cases", D), ("new_cases", D), ("total_deaths", D), ("new_deaths", D), ("population", D),
        ("gdp_per_capita", D), ("human_development_index", D), ("extreme_poverty", D),
        ("diabetes_prevalence", D), ("hospital_beds_per_thousand", D),
    ),
    "vaccination_reports": _fields(
        ("location", S), ("location_code", S), ("date", S), ("total_vaccinations", S), ("people_vaccinated", S),
        ("people_fully_vaccinated", S), ("total_boosters", S), ("daily_vaccinations", S),
    ),
    "fx_quotes": _fields(
        ("quote_date", S), ("ticker", S), ("open", D), ("high", D), ("low", D), ("close", D), ("adj_close", D),
        ("volume", L), ("source_file", S),
    ),
    "unemployment_obs": _fields(
        ("ref_area_label", S), ("indicator_label", S), ("source_label", S), ("sex_label", S),
        ("classif1_label", S), ("time", S), ("obs_value", D), ("obs_status_label", S), ("note_source_label", S),
    ),
}

# Numeric measures of the daily epidemic table, in table order.
EPIDEMIC_MEASURES = [
    "total_cases", "new_cases", "total_deaths", "new_deaths", "population", "gdp_per_capita",
    "human_development_index", "extreme_poverty", "diabetes_prevalence", "hospital_beds_per_thousand",
]
