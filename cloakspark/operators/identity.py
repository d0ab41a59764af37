"""Linking browser sessions to known contacts.

The graph has a node per distinct session id and per distinct contact id, and an edge for every event row
that holds both. Connected components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each step rewires every edge
towards the smallest node of a neighbourhood; the edge set shrinks to one star per component, centred on the
component's smallest node, in O(log^2 n) rounds whatever the component's diameter. Plain label propagation
would need as many rounds as the longest chain of shared events.

Every step is a grouped ``min`` (aggregated partially on the map side) and an equi-join on the node. The minima
are written out before the join, so that adaptive execution can split the edges of a contact shared by many
sessions (a kiosk account) over several tasks. The edge set is checkpointed to the shared checkpoint folder after
each round, so the lineage stays one round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakspark.session import checkpoint_root, written

# Node ids: a one-letter kind prefix keeps session and contact ids apart in one string key space.
SESSION_PREFIX = "s"
CONTACT_PREFIX = "c"


def _canonical(u, v) -> list:
    """An undirected edge as (greater node, smaller node)."""
    return [F.greatest(u, v).alias("u"), F.least(u, v).alias("v")]


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    adj = _both_ways(edges)
    least = written(adj.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "star")
    return adj.filter(F.col("b") > F.col("a")).join(least, "a").select(*_canonical(F.col("b"), F.col("m"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).filter(F.col("b") < F.col("a"))
    least = written(adj.groupBy("a").agg(F.min("b").alias("m")), "star")
    rewired = adj.join(least, "a").select(*_canonical(F.col("b"), F.col("m")))
    return (
        rewired.unionByName(least.select(*_canonical(F.col("a"), F.col("m"))))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list ``(u, v)``; ``root`` is the smallest node of
    the node's component. Nodes are any orderable type; self-loops and repeated edges are allowed."""
    checkpoint_root(edges.sparkSession)
    current = edges.select(*_canonical(F.col("u"), F.col("v"))).filter(F.col("u") != F.col("v"))
    current = current.distinct().checkpoint()
    same = False
    while not same:
        after = _small_star(_large_star(current).checkpoint()).checkpoint()
        # One job compares the two edge sets: any edge on only one side means the round changed something.
        same = (
            after.withColumn("_new", F.lit(True))
            .join(current.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
            .filter(F.col("_new").isNull() | F.col("_old").isNull())
            .isEmpty()
        )
        current = after
    # At convergence every component is a star: each non-root node has one edge, to its root.
    leaves = current.groupBy("u").agg(F.min("v").alias("root")).select(F.col("u").alias("node"), "root")
    roots = current.select(F.col("v").alias("node")).distinct().join(leaves, "node", "left_anti")
    return leaves.unionByName(roots.select("node", F.col("node").alias("root")))


def identity_components(
    df: DataFrame, session_col: str = "customer_id", contact_col: str = "contact_id"
) -> DataFrame:
    """One row per distinct non-null session: the smallest contact of its component and the component's size.

    ``component_contact`` is NULL for a session that never appears with a contact; such a session is a
    component of its own, of size 1. ``component_size`` counts the sessions of the component.
    """
    session_node = F.concat(F.lit(SESSION_PREFIX), F.col(session_col))
    contact_node = F.concat(F.lit(CONTACT_PREFIX), F.col(contact_col).cast("string"))
    linked = df.filter(F.col(session_col).isNotNull() & F.col(contact_col).isNotNull())
    parts = connected_components(linked.select(session_node.alias("u"), contact_node.alias("v")))
    is_session = F.col("node").startswith(SESSION_PREFIX)
    per_component = parts.groupBy("root").agg(
        F.min(F.when(~is_session, F.substring("node", 2, 1 << 30).cast("bigint"))).alias("component_contact"),
        F.count(F.when(is_session, 1)).alias("component_size"),
    )
    per_component = written(per_component, "components")
    sessions = df.select(F.col(session_col).alias("_session")).filter(F.col("_session").isNotNull()).distinct()
    members = parts.filter(is_session).select(F.substring("node", 2, 1 << 30).alias("_session"), "root")
    return (
        sessions.join(members, "_session", "left")
        .join(per_component, "root", "left")
        .select(
            F.col("_session").alias(session_col),
            F.col("component_contact"),
            F.coalesce(F.col("component_size"), F.lit(1)).cast("bigint").alias("component_size"),
        )
    )
