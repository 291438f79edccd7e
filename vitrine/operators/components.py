"""Connected components of a link table by repeated contraction.

In each round every node joins the neighbour that comes first in a random
order drawn for the round, and links between joined nodes disappear. A
constant share of the nodes goes per round, on chains as well as on stars, and
no round gathers the neighbours of a node in one place. Each round's tables are
checkpointed, so a lost executor does not replay the rounds before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long).

    A component is named by one of its nodes. Links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    found = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select(
        "node", F.col("node").alias("component"))
    turn = 0
    while not links.isEmpty():
        def rank(node: str) -> F.Column:
            return F.xxhash64(node, F.lit(turn))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("first"))
        joins = first.select("a", F.when(F.col("first.rank") < rank("a"), F.col("first.b")).otherwise(F.col("a"))
                             .alias("root")).checkpoint()
        found = (found.join(joins, F.col("component") == F.col("a"), "left")
                 .select("node", F.coalesce("root", "component").alias("component"))).checkpoint()
        left = joins.select("a", F.col("root").alias("x"))
        right = joins.select(F.col("a").alias("b"), F.col("root").alias("y"))
        links = (links.join(left, "a").join(right, "b").where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()).checkpoint()
        turn += 1
    return found
