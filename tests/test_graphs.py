"""Graph jobs against direct computations: union-find for identities, a linear solve for PageRank."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from beaconlake.operators.graph import co_occurring_pairs, connected_components
from beaconlake.plans import graphs
from tests import bruteforce as B

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_graph_matches_union_find(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accounts = duckdb.sql(f"SELECT id, username FROM read_parquet('{d}/accounts.parquet')").fetchall()
    by_name = {}
    for i, u in accounts:
        if u is not None and (u not in by_name or int(i) < int(by_name[u])):
            by_name[u] = i
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (path,) in duckdb.sql(f"SELECT path FROM read_parquet('{d}/pixel_log.parquet')").fetchall():
        uid = B.field(path, "uid")
        user = uid if uid is not None else by_name.get(B.username(path))
        nodes = {n for n in ("fp:" + (B.field(path, "fp") or "\0"), "sid:" + (B.field(path, "sid") or "\0"),
                             "user:" + (user or "\0")) if not n.endswith("\0")}
        nodes |= {"device:" + f[6] for f in map(B.entry_fields, B.context_data(path) or []) if f[6] is not None}
        for n in nodes:
            parent.setdefault(n, n)
        nodes = sorted(nodes, key=lambda s: s.encode())
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    expected = {n: find(n) for n in parent}
    got = {r["node"]: r["identity"] for r in graphs.visitor_identity_graph_job(spark, d).collect()}
    assert got == expected


def test_pairs_split_hot_groups_exactly(spark):
    # A made-up membership table: one very large group plus small ones.
    rows = [("hot", f"i{k:03d}") for k in range(60)] + [("g1", "i001"), ("g1", "i002"), ("g2", "i001"),
                                                          ("g2", "i002"), ("g2", "i050"), ("g3", None)]
    df = spark.createDataFrame(rows, "g string, i string")
    got = {(r[0], r[1]): r[2] for r in co_occurring_pairs(df, "g", "i", block_members=10).collect()}
    assert got == {("i001", "i002"): 3, ("i001", "i050"): 2, ("i002", "i050"): 2}


def test_components_of_chain_and_isolated(spark):
    edges = spark.createDataFrame([(f"n{k:02d}", f"n{k + 1:02d}") for k in range(20)] + [("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{k:02d}",) for k in range(21)] + [("x",), ("y",), ("z",)], "node string")
    got = {r[0]: r[1] for r in connected_components(spark, nodes, edges).collect()}
    assert got == {**{f"n{k:02d}": "n00" for k in range(21)}, "x": "x", "y": "x", "z": "z"}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_coview_rank_solves_pagerank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    pairs = graphs.co_viewed_listings_job(spark, d).collect()
    nodes = sorted({p[0] for p in pairs} | {p[1] for p in pairs})
    idx = {n: k for k, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, s in pairs:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = s
    m = w / w.sum(axis=0, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["listing_id"]: (r["rank"], r["degree"]) for r in graphs.listing_coview_rank_job(spark, d).collect()}
    assert set(got) == set(nodes)
    for node, k in idx.items():
        assert got[node][0] == pytest.approx(exact[k], rel=1e-4)
        assert got[node][1] == int((w[k] > 0).sum())
