"""Connected components of a graph given as a table of links.

Randomised contraction: in each round every node joins the smallest node of
its closed neighbourhood, under an order that changes from round to round,
and the links are rewritten between the nodes that were joined.  The number
of nodes that still have links falls by a constant factor per round whatever
the shape of the graph, so a chain of length n needs about log(n) rounds.
Each round keeps its (node, representative) table; at the end the tables are
composed from the last to the first.

Nothing is collected: the only value that reaches the driver is the number
of links left.  All tables grow with the graph, so they are merged and never
broadcast, which would gather them there.  Every join has a stored table on
both sides, so adaptive execution can split the rows of a node with very many
links.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) for every node that ``links`` ties to another one.

    ``left`` and ``right`` are LONG columns; ``component`` is a node of the
    component.  Links with a null end and links from a node to itself tie
    nothing.  Nodes without links are not returned.
    """
    edges = stored(links.select(F.col(left).alias("u"), F.col(right).alias("v"))
                        .where(F.col("u") != F.col("v")), "links")
    order = random.Random(7)
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        mask = F.lit(order.getrandbits(63))
        ends = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        joined = (ends.groupBy("u").agg(F.min(F.col("v").bitwiseXOR(mask)).alias("least"))
                      .select(F.col("u").alias("node"),
                              F.least("least", F.col("u").bitwiseXOR(mask))
                               .bitwiseXOR(mask).alias("component")))
        joined = stored(joined, "representatives")
        rounds.append(joined)
        at_u = joined.select(F.col("node").alias("u"), F.col("component").alias("cu"))
        at_v = joined.select(F.col("node").alias("v"), F.col("component").alias("cv"))
        edges = stored(edges.join(at_u.hint("merge"), "u").join(at_v.hint("merge"), "v")
                            .where(F.col("cu") != F.col("cv"))
                            .select(F.least("cu", "cv").alias("u"),
                                    F.greatest("cu", "cv").alias("v"))
                            .distinct(), "links")
    if not rounds:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("final"))
        found = (rounds.pop().join(later.hint("merge"), "component", "left")
                 .select("node", F.coalesce("final", "component").alias("component")))
        found = stored(found, "components")
    return found
