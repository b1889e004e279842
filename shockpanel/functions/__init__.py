"""Column expressions: null-safe arithmetic, strict date parsing, text clean-up and display labels.

Everything here is a native Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from shockpanel.functions.arith import div, log10_floor, pct_change, round_half_even, weighted_magnitude
from shockpanel.functions.dates import month_start, parse_ymd, parse_ymd_hms, period_bucket, year_month_label
from shockpanel.functions.labels import (
    coarse_label,
    impact_label,
    magnitude_label,
    map_values,
    number_text,
    ranking_label,
    suffixed_label,
    threshold_band,
)
from shockpanel.functions.text import first_upper_rest_lower, last_token, strip_space, ticker_currency, truncate_text

__all__ = [
    "coarse_label", "div", "first_upper_rest_lower", "impact_label", "last_token", "log10_floor",
    "magnitude_label", "map_values", "month_start", "number_text", "parse_ymd", "parse_ymd_hms",
    "pct_change", "period_bucket", "ranking_label", "round_half_even", "strip_space", "suffixed_label", "threshold_band",
    "ticker_currency", "truncate_text", "weighted_magnitude", "year_month_label",
]
