"""Graph analytics over the purchase network (cardholders pay payees)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import MISSING
from spendlake.operators.components import connected_components
from spendlake.operators.spend import purchases
from spendlake.sources.storage import checkpoint_root, staged


def shared_key_groups(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Groups of nodes that share a key, directly or over other nodes.

    ``memberships`` holds (node, key) pairs; a null key links nothing. Each
    node is linked to the smallest node of each of its keys, which connects
    the same nodes as linking all of a key's nodes to each other. Returns
    ``node, label`` with label = the smallest node of the group.
    """
    pairs = staged(memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct(), "memberships")
    smallest = pairs.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("node").alias("first"))
    groups = connected_components(pairs.join(smallest, "key"), "node", "first")
    nodes = pairs.select("node").distinct()
    return nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def payee_entity_groups(typed: DataFrame) -> DataFrame:
    """Group payee ids that share a real tax id (not FALTANDO, no ``*``) or an
    exact name (not FALTANDO), over purchase rows. ``group_id`` is the
    smallest payee id of the connected component, ``group_size`` its size."""
    tax_id, name = F.col("payee_tax_id"), F.col("payee_name")
    keys = F.array(
        F.when((tax_id != MISSING) & ~tax_id.contains("*"), F.concat(F.lit("t:"), tax_id)),
        F.when(name != MISSING, F.concat(F.lit("n:"), name)),
    )
    # All keys of a row come out of one pass over the purchases. Null keys stay:
    # a payee without a usable tax id or name is a group of its own.
    labels = shared_key_groups(purchases(typed).select("payee_id", F.explode(keys).alias("key")), "payee_id", "key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("payee_id"), F.col("label").alias("group_id"), "group_size"
    )


def spend_network_rank(typed: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of cardholders and payees in the purchase network.

    Edges run from cardholder to payee, weighted by purchase rows. The graph
    is bipartite and one-directional: cardholders have no in-edges and
    payees no out-edges (they are the dangling nodes). With C cardholders,
    P payees, N = C + P and d the damping, the fixed point is therefore
    closed-form:

    * every cardholder: ``r_c = (1 - d) / (N - d * (P + d * C))``
    * payee p: ``r_p = r_c * (1 + d * S_p)``, ``S_p`` the sum over its
      cardholders of the share of their purchase rows that go to p.

    (Dangling mass D = sum r_p = r_c (P + d C) and r_c = (1 - d)/N + d D / N.)
    This is the exact power-iteration limit, computed in two aggregations
    instead of an iterative loop.
    """
    checkpoint_root(typed.sparkSession)
    # The weighted edges feed three branches and two scalar subqueries; they
    # are written to the checkpoint folder once so the lines are parsed once.
    edges = (
        purchases(typed).groupBy("cardholder_id", "payee_id").agg(F.count(F.lit(1)).alias("w")).checkpoint()
    )
    out_weight = edges.groupBy("cardholder_id").agg(F.sum("w").alias("out_w"))
    shares = (
        edges.join(out_weight, "cardholder_id")
        .groupBy("payee_id")
        .agg(F.sum(F.col("w") / F.col("out_w")).alias("s"))
    )
    # Node counts enter as scalar subqueries: one value each, no driver round trip.
    c = out_weight.select(F.count(F.lit(1)).cast("double")).scalar()
    p = shares.select(F.count(F.lit(1)).cast("double")).scalar()
    d = F.lit(damping)
    r_c = F.lit(1.0 - damping) / ((c + p) - d * (p + d * c))
    cardholders = out_weight.select(
        F.lit("cardholder").alias("kind"), F.col("cardholder_id").alias("id"), F.lit(r_c).alias("rank")
    )
    payees = shares.select(
        F.lit("payee").alias("kind"),
        F.col("payee_id").alias("id"),
        (r_c * (F.lit(1.0) + d * F.col("s"))).alias("rank"),
    )
    return cardholders.unionByName(payees)
