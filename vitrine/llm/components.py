"""Connected components of a link table by repeated contraction.

In each round every node joins the neighbour that comes first in a random
order drawn for the round, and links between joined nodes disappear. A
constant share of the nodes goes per round, on chains as well as on stars, and
no round gathers the neighbours of a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long).

    A component is named by one of its nodes. Links of a node to itself and
    repeated links change nothing; no links give no rows.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = F.xxhash64("b", F.lit(turn))
        joins = stored(
            both.groupBy("a").agg(F.min(F.struct(order.alias("rank"), "b")).alias("first"))
            .select("a", F.when(F.col("first.rank") < F.xxhash64("a", F.lit(turn)), F.col("first.b"))
                    .otherwise(F.col("a")).alias("root")), "joins")
        if found is None:
            found = joins.select(F.col("a").alias("node"), F.col("root").alias("component"))
        else:
            found = (
                found.join(joins, F.col("component") == F.col("a"), "left")
                .select("node", F.coalesce("root", "component").alias("component")))
        found = stored(found, "components")
        left, right = joins.select("a", F.col("root").alias("x")), joins.select(F.col("a").alias("b"), F.col("root").alias("y"))
        links = stored(
            links.join(left, "a").join(right, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
