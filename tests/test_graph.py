"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from ledgerscope.operators import graph


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(0, 40)]  # a long chain
    edges += [("N050", f"N{i:03d}") for i in range(51, 70)]  # a star
    edges += [(rng.choice(nodes[70:]), rng.choice(nodes[70:])) for _ in range(25)]
    expected = _union_find(nodes, edges)
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in graph.connected_components(node_df, edge_df).collect()}
    assert got == {n: min(m for m in nodes if expected[m] == expected[n]) for n in nodes}


def test_long_shuffled_chain_and_one_large_cluster(spark):
    rng = random.Random(11)
    chain = list(range(10_000))
    rng.shuffle(chain)
    hub = [(20_000, n) for n in range(20_001, 24_000)]
    edges = list(zip(chain, chain[1:])) + hub + [(5, 5), (None, 7)]
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(spark.range(3).select(graph.F.lit(30_000).alias("node")), edge_df).collect()}
    expected = {n: 0 for n in chain} | {n: 20_000 for n in range(20_000, 24_000)} | {30_000: 30_000}
    assert got == expected


def test_star_edges_never_pair_all_members(spark):
    df = spark.createDataFrame([("g", f"V{i}") for i in range(50)], "grp string, vendor_id string")
    edges = graph.star_edges(df, ["grp"], "vendor_id")
    assert edges.count() == 49 and {r.dst for r in edges.collect()} == {"V0"}


def test_duplicate_payment_clusters_chain(spark):
    import datetime as dt
    from decimal import Decimal

    days = [("A", "V", 1), ("B", "V", 3), ("C", "V", 6), ("D", "V", 10), ("X", "W", 1), ("Y", "W", 1), ("Z", "U", 1), ("Z", "U", 2)]
    clean = spark.createDataFrame(
        [(i, v, Decimal(1), dt.datetime(2024, 1, d)) for i, v, d in days],
        "transaction_id string, vendor_id string, amount decimal(18,2), txn_date timestamp_ntz",
    )
    got = {r.transaction_id: (r.cluster_id, r.cluster_size) for r in graph.duplicate_payment_clusters(clean).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "X": ("X", 2), "Y": ("X", 2)}


def test_duplicate_payment_clusters_join_every_near_pair(spark, small_dir):
    from ledgerscope.plans.inputs import AuditInputs

    inputs = AuditInputs(spark, small_dir, materialize=True)
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for pair in inputs.near_pairs.collect():
        low, high = sorted((find(pair.first_id), find(pair.second_id)))
        root[high] = low
    got = {r.transaction_id: r.cluster_id for r in graph.duplicate_payment_clusters(inputs.clean).collect()}
    assert got and got == {node: find(node) for node in list(root)}


def test_vendor_entity_clusters(spark):
    import datetime as dt
    from decimal import Decimal

    clean = spark.createDataFrame(
        [("T1", "V3", "INV-1", dt.datetime(2024, 1, 1), Decimal(5)), ("T2", "V4", "INV-1", dt.datetime(2024, 1, 2), Decimal(5)),
         ("T3", "V5", "INV-2", dt.datetime(2024, 1, 2), Decimal(5)), ("T4", "", "INV-2", dt.datetime(2024, 1, 2), Decimal(5))],
        "transaction_id string, vendor_id string, invoice_number string, txn_date timestamp_ntz, amount decimal(18,2)",
    )
    vendors = spark.createDataFrame([("V1", "Acme", "IT"), ("V2", "Acme", "IT"), ("V3", "Acme", "IT"), ("V6", "", "IT")],
                                    "vendor_id string, vendor_name string, category string")
    got = {r.vendor_id: (r.cluster_id, r.cluster_size) for r in graph.vendor_entity_clusters(clean, vendors).collect()}
    assert got == {v: ("V1", 4) for v in ("V1", "V2", "V3", "V4")}


def test_long_payment_chain_takes_one_round(spark, monkeypatch):
    """Rounds don't grow with the length of a chain of payments."""
    steps = []
    towards = graph._towards_smallest
    monkeypatch.setattr(graph, "_towards_smallest", lambda links, larger: steps.append(larger) or towards(links, larger))
    rows = [(f"T{(i * 37) % 101:03d}", "V1", i) for i in range(101)]
    clean = spark.createDataFrame(rows, "transaction_id string, vendor_id string, day int").selectExpr(
        "transaction_id", "vendor_id", "cast(5 as decimal(18,2)) as amount", "cast(date_add(date'2024-01-01', day * 3) as timestamp_ntz) as txn_date"
    )
    got = graph.duplicate_payment_clusters(clean).collect()
    assert len(got) == 101 and {(r.cluster_id, r.cluster_size) for r in got} == {("T000", 101)}
    assert steps == [True, False]
