"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import drop_saved, save_table


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to its smallest neighbour (or to itself, if that is smaller)."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(smallest, "a")
    moved = moved.where("b > a") if larger_only else moved.select(F.explode(F.array("a", "b")).alias("b"), "low")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); the root is the component's smallest node.

    Alternates two steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014): each node's larger neighbours, then its smaller ones, are linked to
    the smallest.  The number of links never grows, and chains shorten by halves.
    Each round is saved, so the plan stays short and a lost executor costs one round."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, path = save_table(pairs, "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        following, new_path = save_table(_hang_on_smallest(_hang_on_smallest(both, True), False), "links")
        drop_saved(path)
        current, path, before = following, new_path, state
