"""Display labels and colour bands computed as columns over whole tables.

Numbers are formatted with ``format_number``, which groups thousands with commas and
rounds the exact binary value half to even, the way Python's ``f"{x:,.2f}"`` does.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockpanel.functions import sql

# Passenger magnitudes: (|value| at least, divide by, decimals, suffix), checked top-down.
MAGNITUDE_TIERS = [
    (1e9, 1e9, 1, "B"),
    (1e8, 1e6, 0, "M"),
    (1e7, 1e6, 1, "M"),
    (1e6, 1e6, 2, "M"),
    (1e5, 1e3, 0, "K"),
    (1e4, 1e3, 1, "K"),
    (1e3, 1e3, 2, "K"),
]

# Coarser volume labels; rail switches to thousands only from ten thousand.
COARSE_TIERS = {
    "air": [(1e6, 1e6, 1, "M"), (1e3, 1e3, 0, "K")],
    "rail": [(1e6, 1e6, 1, "M"), (1e4, 1e3, 0, "K")],
}

# Impact labels for signed passenger differences.
IMPACT_TIERS = [(1e6, 1e6, 1, "M"), (1e3, 1e3, 0, "K")]


def magnitude_sql(c: str) -> str:
    return sql.tiered(c, MAGNITUDE_TIERS)


def coarse_sql(c: str, mode: str) -> str:
    return sql.tiered(c, COARSE_TIERS[mode])


def impact_sql(c: str) -> str:
    return sql.tiered(c, IMPACT_TIERS)


def ranking_sql(c: str, mode: str) -> str:
    """Chart label of a signed passenger value: millions with one decimal (air only, from one
    million), else thousands with one decimal (from one thousand), else a whole number.
    Thousands are grouped with a space in the M and K forms."""
    def spaced(x: str) -> str:
        return f"translate({sql.number_text(x, 1)}, ',', ' ')"

    parts = [f"CASE WHEN ({c}) IS NULL THEN 'N/A'"]
    if mode == "air":
        parts.append(f"WHEN ({c}) >= 1000000.0D THEN concat({spaced(f'({c}) / 1000000.0D')}, 'M')")
    parts.append(f"WHEN ({c}) >= 1000.0D THEN concat({spaced(f'({c}) / 1000.0D')}, 'K')")
    parts.append(f"ELSE {sql.number_text(c, 0)} END")
    return "(" + " ".join(parts) + ")"


def number_text(c: str, decimals: int, grouping: bool = True) -> Column:
    """Fixed-decimal text of a number, with or without comma thousands separators."""
    return F.expr(sql.number_text(c, decimals, grouping))


def magnitude_label(c: str) -> Column:
    """1234 -> '1.23K', 999999 -> '1,000K', -2.5e6 -> '-2.50M', 1.5e9 -> '1.5B', NULL -> 'N/A'."""
    return F.expr(magnitude_sql(c))


def coarse_label(c: str, mode: str) -> Column:
    """Coarse volume label: millions with one decimal, else whole thousands (rail from 10,000)."""
    return F.expr(coarse_sql(c, mode))


def impact_label(c: str) -> Column:
    """Signed impact label: '-260.6M', '-683K' or a whole number."""
    return F.expr(impact_sql(c))


def ranking_label(c: str, mode: str) -> Column:
    return F.expr(ranking_sql(c, mode))


def suffixed_label(c: str, suffix: str, decimals: int = 1, grouping: bool = False) -> Column:
    """One-decimal text plus a suffix such as '%' or 'M'; NULL stays NULL."""
    return F.expr(sql.suffixed(c, suffix, decimals, grouping))


def threshold_band(c: str, cuts: list[tuple[float, str]], lowest: str) -> Column:
    """First label whose cut the value exceeds (cuts checked in the given order), else ``lowest``.

    NULL falls in ``lowest``; +infinity exceeds every cut.
    """
    return F.expr(sql.threshold_band(c, cuts, lowest))


def map_values(c: str, mapping: dict, default) -> Column:
    """Look a value up in a literal map; unmatched values (NULL included) give ``default``."""
    return F.expr(sql.map_values(c, mapping, default))
