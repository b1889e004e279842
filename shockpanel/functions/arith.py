"""Arithmetic with spreadsheet-style division semantics.

Under ANSI mode Spark raises on ``x / 0``; the analyses instead need ``x / 0`` to be an
infinity signed like ``x`` and ``0 / 0`` to be missing.  ``div`` gives exactly that.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockpanel.functions import sql


def div(num: str, den: str) -> Column:
    """num / den; +-infinity (sign of num) when den is 0 and num is not; NULL for 0/0 or NULL input."""
    return F.expr(sql.div(num, den))


def pct_change(base: str, current: str) -> Column:
    """100 * (current - base) / base with ``div`` semantics (a zero base gives a signed infinity)."""
    return F.expr(sql.pct_change(base, current))


def round_half_even(c: str, digits: int = 2) -> Column:
    """Scale by 10^digits, round half to even, scale back (the NumPy ``round`` rule)."""
    return F.expr(sql.round_half_even(c, digits))


def log10_floor(c: str, floor: float = 1.0) -> Column:
    """log10 of the value clipped below at ``floor``; NULL stays NULL."""
    return F.expr(sql.log10_floor(c, floor))


def weighted_magnitude(weighted: list[tuple[str, float]]) -> Column:
    """Sum of weight * |value| with NULL values counted as 0 (0.7*|air| + 0.3*|rail| for the impact score)."""
    return F.expr(sql.weighted_magnitude(weighted))
