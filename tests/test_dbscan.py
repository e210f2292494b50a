"""Grid DBSCAN against a brute-force version, and the hand-made cases."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import dbscan_reference
from zipcontours.operators.dbscan import cluster_dbscan


def run(spark, pts, eps=2000.0, min_points=5):
    """pts: list of (group, key, x, y)."""
    df = spark.createDataFrame(pts, "g string, k long, x double, y double")
    return {(r.g, r.k): (r.cid, r.role) for r in cluster_dbscan(df, ["g"], ["k"], "x", "y", eps, min_points).collect()}


def test_five_close_points_cluster_four_do_not(spark):
    five = [("a", i, 100.0 * i, 0.0) for i in range(5)]
    four = [("b", i, 100.0 * i, 0.0) for i in range(4)]
    out = run(spark, five + four)
    assert all(out[("a", i)] == (0, "core") for i in range(5))
    assert all(out[("b", i)] == (None, "noise") for i in range(4))


def test_points_exactly_eps_away_are_neighbours(spark):
    pts = [("a", 0, 0.0, 0.0), ("a", 1, 2000.0, 0.0), ("a", 2, -2000.0, 0.0), ("a", 3, 0.0, 2000.0),
           ("a", 4, 0.0, -2000.0)]
    out = run(spark, pts)
    assert out[("a", 0)] == (0, "core")
    assert all(out[("a", i)] == (0, "border") for i in range(1, 5))


def test_border_point_between_two_clusters_joins_the_lower_id(spark):
    left = [("a", i, x, 0.0) for i, x in enumerate([-1990.0, -2200.0, -2250.0, -2300.0, -2350.0])]
    right = [("a", 10 + i, x, 0.0) for i, x in enumerate([1990.0, 2200.0, 2250.0, 2300.0, 2350.0])]
    mid = [("a", 99, 0.0, 0.0)]
    out = run(spark, left + right + mid)
    assert out[("a", 99)] == (0, "border")
    assert {out[("a", i)][0] for i in range(5)} == {0}
    assert {out[("a", 10 + i)][0] for i in range(5)} == {1}


def test_groups_are_clustered_separately_with_ids_per_numbering_group(spark):
    pts = [("c", "1", i, 10.0 * i, 0.0) for i in range(5)] + [("c", "2", 10 + i, 10.0 * i, 0.0) for i in range(5)]
    df = spark.createDataFrame(pts, "code string, srid string, k long, x double, y double")
    out = cluster_dbscan(df, ["code", "srid"], ["k"], "x", "y", 2000.0, 5, number_within=["code"]).collect()
    ids = {(r.srid, r.cid) for r in out}
    assert ids == {("1", 0), ("2", 1)}


def test_long_chain_is_one_cluster(spark):
    pts = [("a", i, 1500.0 * i, 0.0) for i in range(200)] + [("a", 1000 + i, 1500.0 * i, 10.0) for i in range(200)]
    out = run(spark, pts, min_points=3)
    assert {v for v in out.values()} == {(0, "core")}


def compare(spark, pts, eps, min_points):
    out = run(spark, pts, eps, min_points)
    for g in sorted({p[0] for p in pts}):
        sel = [p for p in pts if p[0] == g]
        xy = np.array([[p[2], p[3]] for p in sel], float)
        core, lab = dbscan_reference(xy, eps, min_points)
        for p, c, l in zip(sel, core, lab):
            cid, role = out[(g, p[1])]
            assert (role == "core") == bool(c)
            expected = None if l < 0 else int(l)
            assert cid == expected, (g, p, cid, expected)


coords = st.floats(min_value=0, max_value=12000, allow_nan=False, allow_infinity=False)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), coords, coords), min_size=1, max_size=120),
       st.integers(min_value=2, max_value=6))
def test_grid_dbscan_equals_brute_force(spark, raw, min_points):
    pts = [(g, i, x, y) for i, (g, x, y) in enumerate(raw)]
    compare(spark, pts, 2000.0, min_points)


def test_dense_city_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    centre = rng.normal(0, 700, size=(600, 2))
    sparse = rng.uniform(-15000, 15000, size=(150, 2))
    ring = np.stack([6000 * np.cos(np.linspace(0, 2 * math.pi, 120)), 6000 * np.sin(np.linspace(0, 2 * math.pi, 120))], 1)
    allp = np.concatenate([centre, sparse, ring])
    pts = [("a", i, float(x), float(y)) for i, (x, y) in enumerate(allp)]
    compare(spark, pts, 2000.0, 5)


def test_points_without_finite_coordinates_are_noise(spark):
    pts = [("a", i, 10.0 * i, 0.0) for i in range(5)] + [("a", 9, float("nan"), 0.0), ("a", 10, None, 1.0)]
    out = run(spark, pts)
    assert out[("a", 9)] == (None, "noise") and out[("a", 10)] == (None, "noise")
    assert all(out[("a", i)] == (0, "core") for i in range(5))


@pytest.mark.parametrize("gap, clusters", [(1999.9, 1), (2000.1, 2)])
def test_dense_groups_at_the_edge_of_reach(spark, gap, clusters):
    rng = np.random.default_rng(3)
    left = np.stack([rng.uniform(-400, 0, 4000), rng.uniform(0, 400, 4000)], 1)
    right = np.stack([rng.uniform(gap, gap + 400, 4000), rng.uniform(0, 400, 4000)], 1)
    left[0], right[0] = (0, 200), (gap, 200)  # the only two that may be within reach
    left[1:, 0] -= 5
    right[1:, 0] += 5
    pts = [("a", i, float(x), float(y)) for i, (x, y) in enumerate(np.concatenate([left, right]))]
    assert len({cid for cid, _ in run(spark, pts).values()}) == clusters
