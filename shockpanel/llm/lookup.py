"""Find the rows of some keys in a large table without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import store

#: Hash values that are sent to all tasks at most: about 70 MB in memory.
SLOTS = 1 << 22
_SLOT = "_slot"


def split_by_key(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is certainly not in ``wanted``, all others), both without moving any row.

    Keys can share a hash value, so the second table has a few rows too many and an exact join must
    follow. It has more of them the more keys are wanted, but no row of a wanted key is ever missed.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias(_SLOT)
    slots = F.broadcast(store(wanted.select(slot).distinct()))
    placed = rows.select("*", slot)
    return placed.join(slots, _SLOT, "left_anti").drop(_SLOT), placed.join(slots, _SLOT, "left_semi").drop(_SLOT)
