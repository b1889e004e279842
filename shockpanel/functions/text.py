"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockpanel.functions import sql

# Outer white space as Python's str.strip() sees it: ASCII white space, every Unicode space
# separator (no-break space, em space, ideographic space, ...), NEL and the file/group/record/unit
# separators.
_SPACE_CLASS = r"[\s\p{Z}\u000B\u0085\u001C-\u001F]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def first_upper_rest_lower(c) -> Column:
    """'aIR' -> 'Air': first character upper-cased, the rest lower-cased."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def last_token(c, sep: str = ":") -> Column:
    """Text after the last ``sep`` (leading space kept); the whole text if ``sep`` is absent."""
    return F.substring_index(_col(c), sep, -1)


def truncate_text(c: str, n: int = 500, ellipsis: str = "...") -> Column:
    """Texts of ``n`` characters or more become their first ``n`` characters plus ``ellipsis``."""
    return F.expr(sql.truncate_text(c, n, ellipsis))


def ticker_currency(c) -> Column:
    """The base currency of a ticker: its first three characters."""
    return F.substring(_col(c), 1, 3)
