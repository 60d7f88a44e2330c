"""Connected components over DataFrames, and the clustering jobs built on them.

Components are found by alternating two steps that only ever rewire links
towards smaller nodes: every node's larger neighbours, then its smaller ones,
are linked to the smallest node it knows.  The links end up as one star per
component, after a number of rounds that grows with the logarithm of the
longest chain, so there is no round limit.  Every round is a grouped minimum
(reduced map-side, so a hub node is never gathered in one task) joined back to
the links, and is checkpointed to the shared checkpoint folder.

Group links are expressed as stars (every member linked to the group's
smallest member), never as all pairs within a group, so edges grow linearly
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.screens import dated_payments
from ledgerscope.session import checkpoint_root, stored


def star_edges(df: DataFrame, group_cols, node_col: str) -> DataFrame:
    """Link every node of a group to the group's smallest node: (src, dst) pairs."""
    members = df.select(*group_cols, F.col(node_col).alias("src")).distinct()
    smallest = members.groupBy(*group_cols).agg(F.min("src").alias("dst"))
    return members.join(smallest, on=list(group_cols)).where(F.col("src") != F.col("dst")).select("src", "dst")


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows.

    ``links`` holds each link once, as (node, smaller).
    """
    around = links.select("node", F.col("smaller").alias("other"))
    if larger:
        around = around.unionByName(links.select(F.col("smaller").alias("node"), F.col("node").alias("other")))
    least = around.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = around.join(least, "node")
    if larger:
        return moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("smaller")).distinct()
    kept = moved.select(F.col("other").alias("node"), F.col("least").alias("smaller"))
    return kept.unionByName(least.select("node", F.col("least").alias("smaller"))).where("node != smaller").distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, smaller): every linked node but the smallest, with the smallest node of its component.

    ``edges`` has ``src`` and ``dst``; loops and links with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("smaller"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "smaller").cast("decimal(38,0)"))).first()
        if digest == state or digest[0] == 0:
            return links
        state = digest
        links = _towards_smallest(_towards_smallest(links, larger=True), larger=False).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component, in binary order).

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Edge
    endpoints missing from ``nodes`` are added.
    """
    stars = component_stars(edges)
    ends = stars.select("node").unionByName(stars.select(F.col("smaller").alias("node")))
    every = nodes.select("node").unionByName(ends).distinct()
    return every.join(stars, "node", "left").select("node", F.coalesce("smaller", "node").alias("component"))


def component_members(components: DataFrame, id_col: str) -> DataFrame:
    """Members of components with two or more nodes: ID, cluster ID and size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(
            F.col("node").alias(id_col),
            F.col("component").alias("cluster_id"),
            F.col("cluster_size").cast("bigint"),
        )
    )


def vendor_entity_clusters(clean: DataFrame, vendors_clean: DataFrame) -> DataFrame:
    """Vendor IDs that likely denote one supplier, linked transitively.

    Two IDs are linked when the master gives them the same cleaned name, or
    when one (invoice, amount) appears on ledger rows of both.
    """
    def usable(col):
        return F.col(col).isNotNull() & (F.col(col) != "")

    ledger_ids = clean.where(usable("vendor_id")).select(F.col("vendor_id").alias("node"))
    master_ids = vendors_clean.where(usable("vendor_id")).select(F.col("vendor_id").alias("node"))
    nodes = ledger_ids.unionByName(master_ids).distinct()
    by_name = star_edges(vendors_clean.where(usable("vendor_id") & usable("vendor_name")), ["vendor_name"], "vendor_id")
    by_invoice = star_edges(
        clean.where(usable("vendor_id") & F.col("invoice_number").isNotNull() & F.col("amount").isNotNull()),
        ["invoice_number", "amount"],
        "vendor_id",
    )
    return component_members(connected_components(nodes, by_name.unionByName(by_invoice)), "vendor_id")


def duplicate_payment_clusters(clean: DataFrame, window_days: int = 3) -> DataFrame:
    """Chains of near-duplicate payments, as clusters of transaction IDs.

    Postings of one vendor and amount belong together when each is at most
    ``window_days`` after the one before.  That needs no list of all pairs: days
    in reach of each other form a chain, and each of its postings is linked to the
    chain's smallest ID.  Only IDs that stand in several chains are left to join.
    """
    dated = dated_payments(clean)
    days = dated.groupBy("vendor_id", "amount", "_day").agg(F.min("transaction_id").alias("_least"))
    by_day = Window.partitionBy("vendor_id", "amount").orderBy("_day")
    gaps = days.withColumn("_gap", (F.datediff("_day", F.lag("_day").over(by_day)) > window_days).cast("int"))
    chains = gaps.withColumn("_chain", F.coalesce(F.sum("_gap").over(by_day), F.lit(0)))
    smallest = chains.select("vendor_id", "amount", "_day", F.min("_least").over(Window.partitionBy("vendor_id", "amount", "_chain")).alias("dst"))
    edges = dated.join(smallest, ["vendor_id", "amount", "_day"]).select(F.col("transaction_id").alias("src"), "dst").where("src != dst")
    edges = stored(edges, "payment-chains")
    return component_members(connected_components(edges.select(F.col("src").alias("node")), edges), "transaction_id")
