"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, a and b. Alternates two steps until nothing
    changes: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The table never holds more rows than there are links
    and nodes; hubs are summed before they are shuffled. Each round is written
    to shared storage, so that a lost executor costs one round at most.

    Returns node and component for every node of a link. Loops are allowed.
    """
    def hook(pairs: DataFrame, larger: bool) -> DataFrame:
        """pairs: (node, other). Links the others, larger or not, to the node's smallest neighbour."""
        least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        joined = pairs.join(least, "node")
        if larger:
            moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        else:
            moved = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
                least.select("node", F.col("least").alias("other"))
            )
        return moved.where("node <> other").distinct()

    current = staging.stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    before = None
    while True:
        both = current.union(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        current = staging.stage(hook(hook(both, larger=True), larger=False), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("other").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select("node", F.col("other").alias("component")).union(roots)
