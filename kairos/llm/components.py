"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from kairos.llm.tables import keep


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", passes: int | None = None) -> DataFrame:
    """Label every vertex of ``edges`` with the smallest vertex it can reach.

    Each pass takes the smallest label among a vertex and its neighbours and
    then follows labels one step further (pointer jumping), so distances halve
    and star-shaped graphs end after two or three passes.  Both are joins on
    plain columns, which adaptive execution can split at a vertex with very
    many edges, and a partial minimum.  Labels are written to a table after each pass.

    Edges with a null end are ignored; repeated edges and self-loops are
    harmless.  Returns ``vertex`` and ``component``; no edges give no rows.  After
    ``passes`` passes, if given, the labels are returned as they are: equal ones
    are connected, but a component may still have several.
    """
    pairs = edges.select(F.col(a).alias("vertex"), F.col(b).alias("near")).dropna()
    both = pairs.unionByName(pairs.select(F.col("near").alias("vertex"), F.col("vertex").alias("near")))
    loops = both.select("vertex", F.col("vertex").alias("near"))
    around = keep(both.unionByName(loops).distinct())
    labels = around.where("vertex = near").select("vertex", F.col("vertex").alias("component"))
    for done in itertools.count(1):
        known = labels.select(F.col("vertex").alias("near"), F.col("component"))
        least = around.join(known, "near").groupBy("vertex").agg(
            F.min("component").alias("component"),
            F.min(F.when(F.col("near") == F.col("vertex"), F.col("component"))).alias("before"))
        least = keep(least)
        if least.where("component <> before").isEmpty():
            return least.select("vertex", "component")
        jump = least.select(F.col("vertex").alias("component"), F.col("component").alias("further"))
        labels = keep(least.join(jump, "component").select("vertex", F.col("further").alias("component")))
        if done == passes:
            return labels
