"""Dimension joins.  Whether a dimension is broadcast is left to Spark, which compares its bytes
with ``spark.sql.autoBroadcastJoinThreshold`` and corrects the plan by the sizes met at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def latest_group_per_country(groups: DataFrame) -> DataFrame:
    """country -> group_name of the country's entry with the highest entry_no (later entries win)."""
    return groups.groupBy("country").agg(F.expr("max_by(group_name, entry_no) AS group_name"))


def join_latest_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose country (exact text) is in the group list, tagged with its latest group."""
    mapping = latest_group_per_country(groups)
    return df.join(mapping, "country", "inner")


def attach_iso3(df: DataFrame, name_col: str, aliases: DataFrame, out_col: str = "iso3") -> DataFrame:
    """Left-join the alias table on the lower-cased name (no trimming); NULL when nothing matches.

    Aliases are unique ignoring case, so the join never multiplies rows.
    """
    lookup = aliases.select(F.lower("alias").alias("_alias_key"), F.col("iso3").alias(out_col))
    joined = df.join(lookup, F.lower(F.col(name_col)) == F.col("_alias_key"), "left")
    return joined.drop("_alias_key")
