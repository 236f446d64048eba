"""Entity clusters equal a union-find over the same hospital-email pairs."""

import os

from vetsift.operators import clusters
from vetsift.sources.tables import read_table


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for h, e in pairs:
        find(h)
        if e in by_email:
            a, b = find(h), find(by_email[e])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_email[e] = h
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    return {h: min(g) for g in groups.values() for h in g}


def test_clusters_match_union_find(spark, data_root):
    caps = read_table(spark, os.path.join(data_root, "sf0.01"), "captures")
    pairs = [((r.entry_id, r.listed_name), r.email) for r in clusters.hospital_emails(caps).collect()]
    extra = [((1, "A"), "x@s.example"), ((2, "B"), "x@s.example"), ((2, "B"), "y@s.example"), ((3, "C"), "y@s.example")]
    df = spark.createDataFrame([(h[0], h[1], e) for h, e in pairs + extra], "entry_id bigint, listed_name string, email string")
    labels = clusters.connected_labels(df.selectExpr("struct(entry_id, listed_name) AS node", "email"))
    got = {(r.node.entry_id, r.node.listed_name): (r.label.entry_id, r.label.listed_name) for r in labels.collect()}
    assert got == union_find(pairs + extra)
    assert got[(3, "C")] == (1, "A")


def test_long_chain_converges(spark):
    from vetsift.operators import clusters as C

    # a made-up chain of 300 hospitals, each sharing one address with the next
    rows = [(i, f"h{i}", f"e{i}@x.example") for i in range(300)] + [(i + 1, f"h{i + 1}", f"e{i}@x.example") for i in range(299)]
    df = spark.createDataFrame(rows, "entry_id bigint, listed_name string, email string")
    labels = C.connected_labels(df.selectExpr("struct(entry_id, listed_name) AS node", "email"))
    got = {r.label.entry_id for r in labels.collect()}
    assert got == {0}
