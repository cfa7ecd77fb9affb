"""Connected components against a brute-force union-find."""

from __future__ import annotations

from trendlens.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    out = {}
    for members in comps.values():
        for v in members:
            out[v] = (min(members), len(members))
    return out


def test_components_of_chains_stars_and_cycles(spark):
    # Made-up graph: a long chain (many rounds), a star, a cycle, a self-loop and a duplicate edge.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s0", f"s{i}") for i in range(1, 10)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1")]
    extra = [("z", "z"), ("s1", "s0"), ("#b", "#a")]
    edges = chain[::-1] + star + cycle + extra
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: (r.component, r.size) for r in connected_components(df).collect()}
    expected = union_find([(a, b) for a, b in edges if a != b])
    assert got == expected


def test_no_edges_no_components(spark):
    # Made-up edge table with only a self-loop, which is not an edge.
    df = spark.createDataFrame([("a", "a")], "src string, dst string")
    assert connected_components(df).count() == 0
