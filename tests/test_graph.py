"""Connected components and entity resolution against brute force.

The brute force links every pair that the rule links (all pairs are fine at
these sizes) and merges them with a union-find; the Spark jobs must give the
same components.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import regex

from plumbline.operators.graph import connected_components
from plumbline.plans import entities

from builders import line, order, write_tables


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        self.add(x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def smallest_member(self):
        best = {}
        for x in self.parent:
            r = self.find(x)
            best[r] = min(best.get(r, x), x)
        return {x: best[self.find(x)] for x in self.parent}


def brute_components(nodes, edges):
    uf = UnionFind()
    for n in nodes:
        uf.add(n)
    for a, b in edges:
        uf.union(a, b)
    return uf.smallest_member()


def spark_components(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    e = spark.createDataFrame(list(edges), "src string, dst string")
    return {r["node"]: r["component"] for r in connected_components(n, e).collect()}


def test_components_of_random_graphs(spark):
    rng = random.Random(7)
    for n_nodes, n_edges in [(1, 0), (40, 10), (300, 280), (300, 600)]:
        nodes = [f"n{rng.randrange(10_000):05d}" for _ in range(n_nodes)]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)]
        edges += edges[:5]  # repeated edges
        edges += [(nodes[0], nodes[0])]  # a self loop
        assert spark_components(spark, nodes, edges) == brute_components(nodes, edges)


def test_components_of_long_paths(spark):
    # Paths whose smallest id sits at one end or in the middle, so the
    # smallest label has to travel across many hops.
    for order_ in ("descending", "middle", "shuffled"):
        ids = [f"p{i:04d}" for i in range(200)]
        if order_ == "descending":
            ids = ids[::-1]
        elif order_ == "middle":
            ids = ids[100:] + ids[:100]
        else:
            random.Random(3).shuffle(ids)
        edges = list(zip(ids, ids[1:]))
        got = spark_components(spark, ids, edges)
        assert set(got.values()) == {"p0000"}
        assert got == brute_components(ids, edges)


def test_edge_ends_missing_from_nodes_are_added(spark):
    got = spark_components(spark, ["a"], [("b", "c"), ("c", "d")])
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b"}


# ------------------------------------------------------------ spellings


def spelling_key(raw: str) -> str:
    return regex.sub(r"[^\p{L}\p{Nd}]", "", raw.lower())


def within_one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def brute_spelling_families(values_by_field):
    want = {}
    for field, values in values_by_field.items():
        values = sorted({v for v in values if v is not None})
        edges = []
        for i, a in enumerate(values):
            for b in values[i + 1 :]:
                ka, kb = spelling_key(a), spelling_key(b)
                if ka == kb or (len(ka) >= 4 and len(kb) >= 4 and within_one_edit(ka, kb)):
                    edges.append((a, b))
        for raw, family in brute_components(values, edges).items():
            want[(field, raw)] = family
    return want


def spark_spelling_families(spark, root):
    return {(r["field"], r["raw_value"]): r["family"] for r in entities.spelling_components(spark, root).collect()}


def test_spelling_families_of_built_rows(spark, scratch):
    statuses = [
        "ship", "shipp", "shippe", "shipped", "Shipped!", "SHIPPED",  # insertion chain and equal keys
        "abcd", "abce", "abcf", "xbcf",  # substitutions, chained
        "on hold", "On-Hold", "on_hold", "onhold",
        "ups", "ups_", "UPS", "usps", "up",  # short keys link only when equal
        "Délivré", "delivre", "délivrée",  # letters outside ASCII
        "pending", "pending", None, "", "  ",
        "12345", "12346", "1234", "word½", "word", "wor½d¼ab",
    ]
    carriers = ["pending", "pendings", "FedEx", "fedex ", "fedx", "DHL", "dhl", None]
    root = write_tables(
        spark, scratch,
        lines=[line(order_id="o", item_status=s) for s in statuses],
        orders=[order(order_id="o", shipment_carrier=c) for c in carriers],
    )
    want = brute_spelling_families({"item_status": statuses, "shipment_carrier": carriers})
    assert spark_spelling_families(spark, root) == want
    assert want[("item_status", "SHIPPED")] == "SHIPPED"
    assert want[("item_status", "ship")] == "SHIPPED"
    assert want[("shipment_carrier", "pending")] == "pending"  # fields stay apart


def test_spelling_families_of_odd_tables(spark, odd):
    statuses = pq.read_table(os.path.join(odd, "order_lines.parquet"), columns=["item_status"]).column(0).to_pylist()
    carriers = pq.read_table(os.path.join(odd, "shop_orders.parquet"), columns=["shipment_carrier"]).column(0).to_pylist()
    want = brute_spelling_families({"item_status": statuses, "shipment_carrier": carriers})
    assert spark_spelling_families(spark, odd) == want


# ------------------------------------------------------------ order entities


def brute_order_entities(rows):
    """rows: (order_id, merchant_id, order_dt, total_cost) tuples."""
    ids = sorted({r[0] for r in rows if r[0] is not None})
    groups = {}
    for i in ids:
        canon = i.strip(" \t\n\r\f\x0b").lstrip("0")
        groups.setdefault(("text", canon), []).append(i)
    for oid, merchant, when, cost in rows:
        if oid is not None and merchant is not None and when is not None and cost is not None:
            groups.setdefault(("content", merchant, when, cost), []).append(oid)
    edges = [(g[0], x) for g in groups.values() for x in g[1:]]
    comp = brute_components(ids, edges)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {i: (c, size[c]) for i, c in comp.items()}


def spark_order_entities(spark, root):
    return {r["order_id"]: (r["entity"], r["entity_size"]) for r in entities.duplicate_order_entities(spark, root).collect()}


def test_order_entities_of_built_rows(spark, scratch):
    from builders import T0

    rows = [
        ("007", 1, T0, 5), (" 7", None, T0, 5), ("7\t", 2, T0, 9), ("0007", None, None, None),
        ("a1", 1, T0, 5),  # same content as 007
        ("b1", 3, T0, 1), ("b2", 3, T0, 1), ("b2", 3, T0, 2),
        ("c1", None, T0, 1), ("c2", None, T0, 1),  # NULL merchant never links
        ("000", 4, T0, 3), ("0", 5, T0, 4),  # all-zero ids share the empty canonical form
        (None, 1, T0, 5),
    ]
    root = write_tables(
        spark, scratch,
        orders=[order(order_id=i, merchant_id=m, order_dt=t, total_cost=c) for i, m, t, c in rows],
    )
    want = brute_order_entities(rows)
    assert spark_order_entities(spark, root) == want
    assert want["a1"] == (" 7", 5) and want["c1"] == ("c1", 1)


def test_order_entities_of_odd_tables(spark, odd):
    t = pq.read_table(
        os.path.join(odd, "shop_orders.parquet"), columns=["order_id", "merchant_id", "order_dt", "total_cost"]
    ).to_pylist()
    rows = [(r["order_id"], r["merchant_id"], r["order_dt"], r["total_cost"]) for r in t]
    assert spark_order_entities(spark, odd) == brute_order_entities(rows)


def test_very_long_spellings(spark, scratch):
    long = "status" * 5000
    statuses = [long, long + "x", long[:9000] + "-" + long[9001:], "y" + long[1:], "other"]
    root = write_tables(spark, scratch, lines=[line(order_id="1", item_status=s) for s in statuses])
    rows = entities.spelling_components(spark, root).collect()
    assert len({r["family"] for r in rows if r["raw_value"] != "other"}) == 1 and len({r["family"] for r in rows}) == 2
