"""Connected components of an undirected graph given as an edge frame.

Every link joins a higher to a lower node. A round has two steps. First each
node passes the lowest node it knows to its higher neighbours; then each node
links its lower neighbours to the lowest of them. Both keep components
intact, pull links towards the lowest node of each component, and need a
number of rounds that grows with the logarithm of the longest chain, whatever
the order of ids along it. The loop ends when a round changes nothing: each
component is then a star around its lowest node.

Lowest neighbours are found by a partially aggregated minimum, and the joins
that hand them out are followed by a shuffle on another key, so adaptive
execution can split a node with very many links over several tasks. Each
round's links are checkpointed to the shared folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospecta.session import shared_dir


def _pass_lowest_up(links: DataFrame) -> DataFrame:
    """Link the higher neighbours of each node to the lowest node around it."""
    lowest = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
    return (links.join(lowest, "low", "left")
                 .select("high", F.coalesce("lowest", "low").alias("low")).distinct())


def _gather_lower(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    between = (links.join(lowest, "high").where(F.col("low") > F.col("lowest"))
                    .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    return lowest.select("high", F.col("lowest").alias("low")).unionByName(between).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component = smallest
    node id of its connected component. Edges with a NULL end are ignored."""
    shared_dir(edges.sparkSession)
    ends = (edges.select(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high"))
                 .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint())
    links, before = ends.where("low < high"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        links, before = _gather_lower(_pass_lowest_up(links)).checkpoint(), state
    alone = ends.where("low = high").select(F.col("low").alias("node"), F.col("low").alias("component"))
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return (members.unionByName(centres).unionByName(alone)
                   .groupBy("node").agg(F.min("component").alias("component")))
