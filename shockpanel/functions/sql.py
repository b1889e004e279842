"""Spark SQL text of the shared rules.

Plans with many derived columns state them as SQL expression strings: the JVM parses each
string once, whereas composing the same expression from ``pyspark.sql.functions`` calls
costs a round trip to the JVM per call while the plan is being built.  The Column
functions in this package are thin wrappers over these builders, so every rule is written
once.  Arguments are SQL expressions (a column name is one).
"""

from __future__ import annotations

POS_INF = "CAST('Infinity' AS DOUBLE)"
NEG_INF = "CAST('-Infinity' AS DOUBLE)"


def lit(value) -> str:
    """SQL literal of a Python string, number or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(float(value)) + "D" if isinstance(value, float) else str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def div(num: str, den: str) -> str:
    """num / den; +-infinity (sign of num) when den is 0 and num is not; NULL for 0/0 or NULL input."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN try_divide({num}, {den}) "
        f"WHEN ({den}) = 0 AND ({num}) > 0 THEN {POS_INF} "
        f"WHEN ({den}) = 0 AND ({num}) < 0 THEN {NEG_INF} END)"
    )


def pct_change(base: str, current: str) -> str:
    """100 * (current - base) / base with ``div`` semantics."""
    return f"({div(f'({current}) - ({base})', base)} * 100.0D)"


def log10_floor(c: str, floor: float = 1.0) -> str:
    return f"(CASE WHEN ({c}) IS NOT NULL THEN log10(greatest({c}, {lit(float(floor))})) END)"


def weighted_magnitude(weighted: list[tuple[str, float]]) -> str:
    """Sum of weight * |value| with NULL values counted as 0."""
    terms = [f"{lit(float(w))} * coalesce(abs({c}), 0.0D)" for c, w in weighted]
    return "(" + " + ".join(terms) + ")" if terms else "0.0D"


def round_half_even(c: str, digits: int = 2) -> str:
    scale = lit(float(10**digits))
    return f"(rint(({c}) * {scale}) / {scale})"


def number_text(c: str, decimals: int, grouping: bool = True) -> str:
    text = f"format_number({c}, {decimals})"
    return text if grouping else f"replace({text}, ',', '')"


def tiered(c: str, tiers, default_decimals: int = 0, missing: str | None = "N/A") -> str:
    """First tier (lower bound on |value|, divisor, decimals, suffix) that applies, else a plain number."""
    parts = [f"CASE WHEN ({c}) IS NULL THEN {lit(missing)}"]
    for lower, divisor, decimals, suffix in tiers:
        shown = number_text(f"({c}) / {lit(float(divisor))}", decimals)
        parts.append(f"WHEN abs({c}) >= {lit(float(lower))} THEN concat({shown}, {lit(suffix)})")
    parts.append(f"ELSE {number_text(c, default_decimals)} END")
    return "(" + " ".join(parts) + ")"


def suffixed(c: str, suffix: str, decimals: int = 1, grouping: bool = False) -> str:
    return f"(CASE WHEN ({c}) IS NOT NULL THEN concat({number_text(c, decimals, grouping)}, {lit(suffix)}) END)"


def threshold_band(c: str, cuts: list[tuple[float, str]], lowest: str) -> str:
    whens = " ".join(f"WHEN ({c}) > {lit(float(cut))} THEN {lit(label)}" for cut, label in cuts)
    return f"(CASE {whens} ELSE {lit(lowest)} END)"


def map_values(c: str, mapping: dict, default) -> str:
    pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in mapping.items())
    return f"coalesce(try_element_at(map({pairs}), {c}), {lit(default)})"


def truncate_text(c: str, n: int = 500, ellipsis: str = "...") -> str:
    return f"(CASE WHEN length({c}) >= {n} THEN concat(substring({c}, 1, {n}), {lit(ellipsis)}) ELSE {c} END)"


def sum_or_zero(c: str) -> str:
    return f"coalesce(sum({c}), 0.0D)"


def last_non_null(c: str, order: str) -> str:
    return f"max_by({c}, CASE WHEN ({c}) IS NOT NULL THEN {order} END)"


def make_month_start(year: str, month: str) -> str:
    return f"make_date({year}, {month}, 1)"


YMD_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z"
YMD_HMS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\\\z"


def parse_ymd(c: str) -> str:
    """DATE from text written exactly YYYY-MM-DD and naming a real day, else NULL."""
    return f"(CASE WHEN ({c}) RLIKE '{YMD_PATTERN}' THEN try_to_date({c}, 'yyyy-MM-dd') END)"


def parse_ymd_hms(c: str) -> str:
    """TIMESTAMP_NTZ from YYYY-MM-DD (midnight) or YYYY-MM-DD HH:MM:SS text naming a real day, else NULL.

    The parts are assembled with ``make_timestamp_ntz`` so the result never depends on the
    session time zone.
    """
    def part(start: int, length: int) -> str:
        return f"CAST(substring({c}, {start}, {length}) AS INT)"

    return (
        f"(CASE WHEN ({c}) RLIKE '{YMD_PATTERN}' THEN CAST(try_to_date({c}, 'yyyy-MM-dd') AS TIMESTAMP_NTZ) "
        f"WHEN ({c}) RLIKE '{YMD_HMS_PATTERN}' AND try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') IS NOT NULL "
        f"THEN make_timestamp_ntz({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, {part(12, 2)}, {part(15, 2)}, "
        f"CAST(substring({c}, 18, 2) AS DECIMAL(8, 6))) END)"
    )


def period_bucket(d: str, periods) -> str:
    """Label a DATE with its pandemic period; NULL dates are 'Unknown'."""
    parts = [f"CASE WHEN ({d}) IS NULL THEN 'Unknown' WHEN ({d}) < DATE'{periods[0][1].isoformat()}' THEN 'Period 1'"]
    for label, lo, hi in periods:
        parts.append(f"WHEN ({d}) BETWEEN DATE'{lo.isoformat()}' AND DATE'{hi.isoformat()}' THEN {lit(label)}")
    parts.append("ELSE 'Period 6' END")
    return "(" + " ".join(parts) + ")"
