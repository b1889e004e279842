"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.session import new_run_dir


#: Spark removes the shuffle files of a query when it ends, instead of some time after the driver has forgotten it.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str = "components", compression: str = "snappy") -> DataFrame:
    """Cut the lineage with a table in the shared folder, which outlives any executor.

    What was shuffled to make the table is removed at once, so a job of many steps takes no more disk
    than its largest step.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    A node's neighbourhood is only ever reduced to its minimum, so a node with very many
    neighbours is combined before the shuffle and its join can be split.
    """
    around = edges if larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = around.join(smallest, "a")
    if larger_only:  # every smaller neighbour, and the node itself, to the smallest of them
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    else:  # every larger neighbour to the smallest
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def _only_stars(graph: DataFrame) -> bool:
    """Whether every node is either the centre of a star or linked to one centre."""
    roles = graph.select("a").union(graph.select("b").distinct()).groupBy("a").count()
    return roles.where("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    ``edges`` has two columns of one ordered type, without nulls. Alternates between linking the
    larger and the smaller neighbours of each node to the smallest one around it, until every
    component is a star; the number of passes grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    graph = store(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while not _only_stars(graph):
        graph = store(_to_smallest(_to_smallest(graph, larger_only=False), larger_only=True))
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(graph.select("b", "b").distinct())
