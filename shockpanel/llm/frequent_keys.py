"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are fewer frequent keys than that.
FREQUENT_SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key and its row ``count``.

    The facts of frequent keys, at most ``FREQUENT_SHARE`` rows, are sent to all tasks, so that the
    rows of such a key stay spread as they are; all others are brought together by key. Both tables
    are read twice, so they should be stored ones. ``count`` is not part of the result.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    is_frequent = F.col(count) * FREQUENT_SHARE > total
    frequent = F.broadcast(facts.where(is_frequent).drop(count))
    spread = rows.join(frequent, key)
    others = rows.join(frequent.select(key), key, "left_anti").join(facts.where(~is_frequent).drop(count), key)
    return spread.unionByName(others)
