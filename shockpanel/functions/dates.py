"""Strict date parsing and calendar helpers.

Raw date text comes in several shapes (``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``,
``DD/MM/YYYY``, junk, impossible days such as ``2020-02-30``).  Only real calendar dates
written ``YYYY-MM-DD`` (optionally followed by a valid ``HH:MM:SS``) are accepted; anything
else parses to NULL instead of raising, so bad rows can be quarantined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockpanel.functions import sql

YMD_PATTERN = sql.YMD_PATTERN
YMD_HMS_PATTERN = sql.YMD_HMS_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str) -> Column:
    """DATE from text written exactly YYYY-MM-DD and naming a real day, else NULL."""
    return F.expr(sql.parse_ymd(c))


def parse_ymd_hms(c: str) -> Column:
    """TIMESTAMP_NTZ from YYYY-MM-DD (midnight) or YYYY-MM-DD HH:MM:SS text, else NULL.

    The parts are assembled with ``make_timestamp_ntz`` so the result never depends on the
    session time zone.
    """
    return F.expr(sql.parse_ymd_hms(c))


def month_start(year, month) -> Column:
    """The first day of the given year and month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def year_month_label(year, month) -> Column:
    """Unpadded ``YYYY-M`` label such as ``2020-3``."""
    return F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"))


# Pandemic periods: (label, first day, last day), bounds inclusive.  Dates before the first
# period's end are 'Period 1'; dates after the last bound are 'Period 6'.
PERIODS = [
    ("Period 2", _dt.date(2021, 1, 1), _dt.date(2021, 6, 30)),
    ("Period 3", _dt.date(2021, 7, 1), _dt.date(2021, 12, 31)),
    ("Period 4", _dt.date(2022, 1, 1), _dt.date(2022, 6, 30)),
    ("Period 5", _dt.date(2022, 7, 1), _dt.date(2022, 12, 31)),
]


def period_bucket(date_col: str) -> Column:
    """Label a DATE with its pandemic period; NULL dates are 'Unknown'."""
    return F.expr(sql.period_bucket(date_col, PERIODS))
