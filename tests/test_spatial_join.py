"""The grid point-in-polygon join equals a brute-force test at any cell size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zipcontours.functions.geometry import st_bbox, st_geomfromwkt, st_makevalid
from zipcontours.operators.spatial import spatial_join_contains

AREAS = [
    ("tri_up", "POLYGON((0 0, 4 0, 4 4, 0 0))"),
    ("tri_dn", "POLYGON((0 0, 4 4, 0 4, 0 0))"),
    ("bowtie", "POLYGON((5 0, 7 2, 7 0, 5 2, 5 0))"),
    ("holed", "POLYGON((0 5, 6 5, 6 11, 0 11, 0 5), (2 7, 4 7, 4 9, 2 9, 2 7))"),
]


def reference(x, y):
    out = set()
    if 0 < y < x < 4:
        out.add("tri_up")
    if 0 < x < y < 4:
        out.add("tri_dn")
    # The bow-tie's lobes: triangles (5 0, 6 1, 5 2) and (7 0, 6 1, 7 2), meeting only at (6, 1).
    reach = min(y, 2 - y)
    if 5 < x < 7 and 0 < y < 2 and ((x - 5) < reach or (7 - x) < reach):
        out.add("bowtie")
    if 0 < x < 6 and 5 < y < 11 and not (2 <= x <= 4 and 7 <= y <= 9):
        out.add("holed")
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.sampled_from([0.3, 1.0, 2.5, 20.0]),
       st.lists(st.tuples(st.integers(0, 32), st.integers(0, 48)), min_size=1, max_size=80))
def test_grid_join_matches_brute_force(spark, cell, raw):
    pts = [(i, x / 4.0, y / 4.0) for i, (x, y) in enumerate(raw)]
    areas = (spark.createDataFrame(AREAS, "id string, wkt string")
             .withColumn("shape", st_makevalid(st_geomfromwkt("wkt"))).withColumn("bbox", st_bbox("shape")))
    points = spark.createDataFrame(pts, "k long, lon double, lat double")
    got = {}
    for r in spatial_join_contains(areas, points, "id", cell_size=cell).collect():
        got.setdefault(r.k, set()).add(r.id)
    for k, x, y in pts:
        assert got.get(k, set()) == reference(x, y), (x, y, cell)


def test_repeated_points_give_repeated_pairs(spark):
    areas = (spark.createDataFrame(AREAS[:1], "id string, wkt string")
             .withColumn("shape", st_geomfromwkt("wkt")))
    points = spark.createDataFrame([(1, 3.0, 1.0)] * 3 + [(2, None, 1.0)], "k long, lon double, lat double")
    assert spatial_join_contains(areas, points, "id", cell_size=0.5).count() == 3


def test_huge_area_goes_to_a_coarser_grid(spark):
    # A made-up zone with a stray far vertex, whose box would cover millions of fine cells.
    wide = "POLYGON((0 0, 60 0, 60 40, 0 40, 0 0))"
    areas = (spark.createDataFrame([("wide", wide), AREAS[0]], "id string, wkt string")
             .withColumn("shape", st_geomfromwkt("wkt")).withColumn("bbox", st_bbox("shape")))
    points = spark.createDataFrame([(1, 3.0, 1.0), (2, 30.0, 20.0), (3, 70.0, 20.0)], "k long, lon double, lat double")
    got = sorted((r.k, r.id) for r in spatial_join_contains(areas, points, "id", cell_size=0.02).collect())
    assert got == [(1, "tri_up"), (1, "wide"), (2, "wide")]
