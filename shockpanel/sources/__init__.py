"""Readers for the raw tables (with declared schemas) and for the file layouts they arrive in."""

from shockpanel.sources.tables import ORDER_COL, read_table
from shockpanel.sources.schemas import SCHEMAS

__all__ = ["ORDER_COL", "SCHEMAS", "read_table"]
