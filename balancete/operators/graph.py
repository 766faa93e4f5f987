"""Connected components of a link graph, in rounds that grow with the
logarithm of the longest chain.

Every node points at a parent with a label no larger than its own. A round
lets each link hook the larger of its two parents onto the smaller one and
then jumps every pointer to its parent's parent, which halves the depth of
the trees. Each round is a few joins and partial aggregations on the
cluster; a hot node's offers collapse before the shuffle. Rounds go on until
no pointer changes. The pointers are written to the shared checkpoint
folder each round, so lineage stays short and a lost executor costs one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import stored


def components_of_links(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node on a link; ``links`` has columns
    ``a`` and ``b``, in either order. ``component`` is the least node of the
    connected component. No links give no rows."""
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(links.where("a IS NOT NULL AND a != b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("parent"))
    parents = stored(ends.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
    while True:
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        open_links = links.join(left, "a").join(right, "b").where("pa != pb")
        offers = open_links.select(F.greatest("pa", "pb").alias("node"), F.least("pa", "pb").alias("offer"))
        offers = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        hooked = parents.join(offers, "node", "left").select(
            "node", F.col("parent").alias("old"), F.coalesce(F.least("parent", "offer"), "parent").alias("parent")
        )
        hooked = stored(hooked, "parents")
        up = hooked.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        jumped = hooked.join(up, "parent").select("node", "old", F.col("grandparent").alias("parent"))
        jumped = stored(jumped, "parents")
        parents = jumped.select("node", "parent")
        if jumped.where("old != parent").isEmpty():
            return parents.withColumnRenamed("parent", "component")


def connected_components(spark: SparkSession, nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, component) where two nodes are linked when they share a key.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and
    ``key``. Each member is linked to the least member of its key, never to
    every other one. Nodes without a shared key are their own component."""
    least = memberships.groupBy("key").agg(F.min("node").alias("a"))
    links = memberships.join(least, "key").select("a", F.col("node").alias("b")).where("a != b")
    found = components_of_links(spark, links)
    return (
        nodes.select("node")
        .distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
