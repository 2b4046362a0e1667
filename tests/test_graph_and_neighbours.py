"""Graph jobs and nearest neighbours against brute-force answers computed in Python."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from encore.operators import graph, neighbours
from encore.operators.graph import co_membership_edges, connected_components, pagerank
from encore.operators.neighbours import k_nearest


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def recorded_plans(monkeypatch, module):
    """The plans of all frames that a module stores from now on."""
    plans, store = [], module.materialize

    def record(df, *label):
        plans.append(plan_of(df))
        return store(df, *label)

    monkeypatch.setattr(module, "materialize", record)
    return plans


def membership(spark):
    rng = random.Random(3)
    rows = {(f"a{rng.randrange(60):02d}", f"t{rng.randrange(40)}") for _ in range(90)}
    rows |= {("lonely", "t_alone"), ("a00", "t_hub"), ("a01", "t_hub"), ("a02", "t_hub")}
    return spark.createDataFrame(sorted(rows), "artist_id string, uri string"), sorted(rows)


def brute_components(rows):
    by_track = {}
    for a, t in rows:
        by_track.setdefault(t, []).append(a)
    parent = {a: a for a, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for artists in by_track.values():
        for other in artists[1:]:
            ra, rb = find(artists[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    members = {}
    for a, c in comp.items():
        members.setdefault(c, []).append(a)
    return {a: (min(members[c]), len(members[c])) for a, c in comp.items()}


def test_components_match_union_find(spark):
    df, rows = membership(spark)
    got = {r["artist_id"]: (r["component_id"], r["component_size"])
           for r in connected_components(df, "artist_id", "uri").collect()}
    assert got == brute_components(rows)


def test_pagerank_matches_power_iteration(spark):
    df, rows = membership(spark)
    edges = co_membership_edges(df, "artist_id", "uri")
    pairs = sorted({(r["src"], r["dst"]) for r in edges.collect()})
    nodes = sorted({s for s, _ in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    deg = np.zeros(n)
    for s, _ in pairs:
        deg[idx[s]] += 1
    m = np.zeros((n, n))
    for s, d in pairs:
        m[idx[d], idx[s]] = 1.0 / deg[idx[s]]
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = 0.15 / n + 0.85 * m @ x
    got = {r["node"]: (r["degree"], r["score"]) for r in pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(s for _, s in got.values()), 1.0, rel_tol=1e-9)
    for node in nodes:
        assert got[node][0] == deg[idx[node]]
        assert math.isclose(got[node][1], x[idx[node]], rel_tol=1e-7)


def test_pagerank_sends_no_scores_through_the_driver(spark, monkeypatch):
    plans = recorded_plans(monkeypatch, graph)
    df, _ = membership(spark)
    plans.append(plan_of(pagerank(co_membership_edges(df, "artist_id", "uri"))))
    assert len(plans) > 10 and not any("Broadcast" in p for p in plans[2:])


def brute_knn(points, k):
    out = {}
    for a, va in points.items():
        ds = sorted((math.dist(va, vb), b) for b, vb in points.items() if b != a)
        out[a] = [(b, d) for d, b in ds[:k]]
    return out


def test_k_nearest_is_exact_with_clusters_duplicates_and_outliers(spark):
    rng = random.Random(9)
    points = {}
    for i in range(300):
        centre = [0.2, 0.8, 0.5][i % 3]
        points[f"p{i:03d}"] = tuple(min(1.0, max(0.0, rng.gauss(centre, 0.05))) for _ in range(4))
    for i in range(5):
        points[f"dup{i}"] = (0.5, 0.5, 0.5, 0.5)  # exact ties
    points["far"] = (1.0, 0.0, 1.0, 0.0)
    rows = [(k, *v) for k, v in points.items()]
    df = spark.createDataFrame(rows, "id string, f1 double, f2 double, f3 double, f4 double")
    got = {}
    for r in k_nearest(df, "id", ["f1", "f2", "f3", "f4"], k=10).collect():
        got.setdefault(r["id"], []).append((r["neighbour_no"], r["neighbour_id"], r["distance"]))
    expected = brute_knn(points, 10)
    assert set(got) == set(expected)
    for key, want in expected.items():
        have = sorted(got[key])
        assert [n for n, _, _ in have] == list(range(1, 11))
        assert [b for _, b, _ in have] == [b for b, _ in want]
        assert all(math.isclose(d, e, abs_tol=1e-12) for (_, _, d), (_, e) in zip(have, want))


def test_k_nearest_multi_round_path_is_exact(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(0, 1, size=(6, 5))
    pts = np.clip(centres[rng.integers(0, 6, 1500)] + rng.normal(0, 0.08, size=(1500, 5)), 0, 1)
    pts[:40] = rng.uniform(0, 1, size=(40, 5))  # scattered outliers need wide blocks
    ids = [f"x{i:05d}" for i in range(len(pts))]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, pts)],
                               "id string, a double, b double, c double, d double, e double")
    got = {}
    for r in k_nearest(df, "id", ["a", "b", "c", "d", "e"], k=10, rows_per_cell=2).collect():
        got.setdefault(r["id"], {})[r["neighbour_no"]] = (r["neighbour_id"], r["distance"])
    order = np.array(ids)
    for start in range(0, len(pts), 300):
        block = pts[start:start + 300]
        dist = np.sqrt(((block[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
        for j, row in enumerate(dist):
            me = start + j
            row[me] = np.inf
            best = np.lexsort((order, row))[:10]
            have = got[ids[me]]
            assert [have[n][0] for n in range(1, 11)] == [ids[b] for b in best]
            assert all(math.isclose(have[n + 1][1], row[b], abs_tol=1e-12) for n, b in enumerate(best))


def test_k_nearest_keeps_isolated_rows_and_ends_on_regular_points(spark):
    points = [(a / 10, b / 10, c / 10) for a in range(6) for b in range(6) for c in range(4)] + [(40.0, 40.0, 40.0)]
    rows = [(f"t{i:04d}", *p) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    got = {}
    for r in k_nearest(df, "id", ["x", "y", "z"], k=8, rows_per_cell=0.2).collect():
        got.setdefault(r["id"], []).append(r["distance"])
    assert len(got) == len(points)
    for (key, *p) in rows:
        want = sorted(math.dist(p, q) for other, *q in rows if other != key)[:8]
        assert sorted(got[key]) == pytest.approx(want)


def test_k_nearest_joins_no_pairs_of_rows(spark, monkeypatch):
    """Rows are compared within a task; joins only look up single rows. Most rows lie in one place."""
    plans = recorded_plans(monkeypatch, neighbours)
    points = {f"p{i:03d}": (0.5, 0.5) if i % 4 else (i / 400, (i * i) % 17 / 17) for i in range(300)}
    df = spark.createDataFrame([(p, *v) for p, v in points.items()], "name string, x double, y double")
    found = k_nearest(df, "name", ["x", "y"], k=3, rows_per_cell=20)
    joined = {c for p in [*plans, plan_of(found)] for c in re.findall(r"Join \[(\w+)#", p)}
    assert joined and joined <= {"name", "row_id", "near"}
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r["name"], []).append(r["neighbour_id"])
    assert got == {p: [b for b, _ in near] for p, near in brute_knn(points, 3).items()}
