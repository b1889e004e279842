"""Every query with a fixed answer is checked against its DuckDB statement, on the sf0.01 tables
and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shockpanel.plans import epidemic, fx, health, labour, overview, panel, tourism, transport
from shockpanel.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_root

JOBS = {
    "transport_long": transport.transport_long_job,
    "transport_known_countries": transport.transport_known_countries_job,
    "transport_world_series": transport.transport_world_series_job,
    "transport_world_trend": transport.transport_world_trend_job,
    "transport_country_impact": transport.transport_country_impact_job,
    "transport_continent_impact": transport.transport_continent_impact_job,
    "continent_impact_bands": transport.continent_impact_bands_job,
    "transport_country_metric": transport.transport_country_metric_job,
    "transport_top_declines": transport.transport_top_declines_job,
    "transport_country_lookup": transport.transport_country_lookup_job,
    "restrictions_vs_air_decline": transport.restrictions_vs_air_decline_job,
    "restrictions_first_per_code": transport.restrictions_first_per_code_job,
    "country_reference_build": transport.country_reference_job,
    "passenger_magnitude_labels": transport.passenger_magnitude_labels_job,
    "epidemic_clean": epidemic.epidemic_clean_job,
    "epidemic_coverage": epidemic.epidemic_coverage_job,
    "epidemic_area_monthly": epidemic.epidemic_area_monthly_job,
    "epidemic_group_monthly": epidemic.epidemic_group_monthly_job,
    "epidemic_case_trend": epidemic.epidemic_case_trend_job,
    "epidemic_case_share": epidemic.epidemic_case_share_job,
    "epidemic_indicator_trend": epidemic.epidemic_indicator_trend_job,
    "epidemic_mortality": epidemic.epidemic_mortality_job,
    "epidemic_period_counts": epidemic.epidemic_period_counts_job,
    "epidemic_wave_peaks": epidemic.epidemic_wave_peaks_job,
    "epidemic_indicator_correlations": epidemic.epidemic_indicator_correlations_job,
    "epidemic_sparse_columns": epidemic.epidemic_sparse_columns_job,
    "table_null_counts": epidemic.table_null_counts_job,
    "epidemic_duplicate_keys": epidemic.epidemic_duplicate_keys_job,
    "epidemic_daily_upsert": epidemic.epidemic_daily_upsert_job,
    "epidemic_totals_reconciliation": epidemic.epidemic_totals_reconciliation_job,
    "vaccination_missingness": health.vaccination_missingness_job,
    "vaccination_coverage_by_country": health.vaccination_coverage_by_country_job,
    "fx_quotes_ingest": fx.fx_quotes_ingest_job,
    "fx_features": fx.fx_features_job,
    "fx_comovement_peers": fx.fx_comovement_peers_job,
    "fx_series": fx.fx_series_job,
    "fx_smoothed_trend": fx.fx_smoothed_trend_job,
    "fx_volatility_rank": fx.fx_volatility_rank_job,
    "fx_raw_volatility_rank": fx.fx_raw_volatility_rank_job,
    "fx_ticker_ordinals": fx.fx_ticker_ordinals_job,
    "fx_first_value_rebase": fx.fx_first_value_rebase_job,
    "tourism_prepare": tourism.tourism_prepare_job,
    "tourism_arrivals_ingest": tourism.tourism_arrivals_ingest_job,
    "tourism_clean": tourism.tourism_clean_job,
    "tourism_group_monthly": tourism.tourism_group_monthly_job,
    "tourism_group_yearly": tourism.tourism_group_yearly_job,
    "tourism_hierarchy": tourism.tourism_hierarchy_job,
    "tourism_continent_monthly": tourism.tourism_continent_monthly_job,
    "tourism_country_yearly": tourism.tourism_country_yearly_job,
    "tourism_mode_yearly": tourism.tourism_mode_yearly_job,
    "tourism_mode_monthly": tourism.tourism_mode_monthly_job,
    "arrivals_year_wide": tourism.arrivals_year_wide_job,
    "arrivals_iso3_resolution": tourism.arrivals_iso3_resolution_job,
    "arrivals_distinct_days_approx": tourism.arrivals_distinct_days_approx_job,
    "arrivals_surplus_duplicates": tourism.arrivals_surplus_duplicates_job,
    "arrivals_vs_cases_monthly": overview.arrivals_vs_cases_monthly_job,
    "country_shock_scorecard": overview.country_shock_scorecard_job,
    "country_group_mapping": overview.country_group_mapping_job,
    "unemployment_slice": labour.unemployment_slice_job,
    "unemployment_trend": labour.unemployment_trend_job,
    "unemployment_by_sex": labour.unemployment_by_sex_job,
    "unemployment_snapshot": labour.unemployment_snapshot_job,
    "unemployment_page": labour.unemployment_page_job,
    "unemployment_dimensions": labour.unemployment_dimensions_job,
    "unemployment_change_by_country": labour.unemployment_change_by_country_job,
    "employment_clean": labour.employment_clean_job,
    "employment_top_hours_lost": labour.employment_top_hours_lost_job,
    "employment_top_female": labour.employment_top_female_job,
    "employment_correlations": labour.employment_correlations_job,
    "employment_dependency_pairs": labour.employment_dependency_pairs_job,
    "table_profiles": overview.table_profiles_job,
    "transport_like_for_like": transport.transport_like_for_like_job,
    "country_key_audit": panel.country_key_audit_job,
    "country_month_panel": panel.country_month_panel_job,
    "arrivals_recovery_by_code": tourism.arrivals_recovery_by_code_job,
    "fx_pandemic_drawdown": fx.fx_pandemic_drawdown_job,
    "fx_period_volatility": fx.fx_period_volatility_job,
}

DATASETS = ["sf0.01", "odd"]


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    result = JOBS[name](spark, tables_dir)
    expected = duckdb_over(tables_dir).sql(REFERENCE_SQL[name])
    assert result.columns == list(expected.columns), f"columns {result.columns} != {expected.columns}"
    assert_same_rows([tuple(r) for r in result.collect()], expected.fetchall(), result.columns)
