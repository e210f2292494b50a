"""Geometry functions on hand-made shapes."""

import json

import pytest

SQUARE = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0))"


def one(spark, expr):
    return spark.sql(f"SELECT {expr} AS v").collect()[0]["v"]


def test_bow_tie_repair_keeps_both_lobes(spark):
    g = "st_makevalid(st_geomfromwkt('POLYGON((0 0,2 2,2 0,0 2,0 0))'))"
    assert one(spark, f"st_area({g})") == pytest.approx(2.0)
    assert one(spark, f"st_numpolygons({g})") == 2
    assert one(spark, f"st_isvalid({g})")


def test_overlapping_parts_union_by_nonzero_winding(spark):
    g = "st_makevalid(st_geomfromwkt('MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((1 1,3 1,3 3,1 3,1 1)))'))"
    assert one(spark, f"st_area({g})") == pytest.approx(7.0)


def test_valid_shape_is_unchanged_and_repeated_vertex_is_valid(spark):
    wkt = "POLYGON((0 0, 4 0, 4 0, 4 4, 0 4, 0 0))"
    assert one(spark, f"st_isvalid(st_geomfromwkt('{wkt}'))")
    assert one(spark, f"st_repeated_vertex(st_geomfromwkt('{wkt}'))")
    assert not one(spark, f"st_self_intersects(st_geomfromwkt('{wkt}'))")
    assert one(spark, f"st_area(st_makevalid(st_geomfromwkt('{wkt}')))") == pytest.approx(16.0)


def test_self_intersection_flag(spark):
    assert one(spark, "st_self_intersects(st_geomfromwkt('POLYGON((0 0,2 2,2 0,0 2,0 0))'))")
    assert not one(spark, f"st_self_intersects(st_geomfromwkt('{SQUARE}'))")


def test_point_on_edge_or_in_hole_is_not_inside(spark):
    g = f"st_geomfromwkt('{SQUARE}')"
    assert not one(spark, f"st_contains_xy({g}, 0D, 2D)")
    assert not one(spark, f"st_contains_xy({g}, 0D, 0D)")
    assert one(spark, f"st_contains_xy({g}, 1D, 2D)")
    holed = "st_geomfromwkt('POLYGON((0 0,10 0,10 10,0 10,0 0),(4 4,6 4,6 6,4 6,4 4))')"
    assert not one(spark, f"st_contains_xy({holed}, 5D, 5D)")
    assert one(spark, f"st_contains_xy({holed}, 2D, 2D)")


def test_unparsable_wkt_fails_and_try_form_gives_null(spark):
    assert one(spark, "st_try_geomfromwkt('POLYGON((0 0, 1')") is None
    with pytest.raises(Exception):
        one(spark, "st_geomfromwkt('POLYGON((0 0, 1')")


def test_dissolve_removes_shared_edge(spark):
    from pyspark.sql import functions as F

    from zipcontours.functions.geometry import st_area, st_geomfromwkt, st_numpolygons
    from zipcontours.operators.dissolve import dissolve

    df = spark.createDataFrame([("a", SQUARE), ("a", "POLYGON((4 0,8 0,8 4,4 4,4 0))"), ("b", SQUARE)],
                               "k string, wkt string").withColumn("shape", st_geomfromwkt("wkt"))
    out = {r["k"]: r for r in dissolve(df, ["k"], "shape", "geom").select(
        "k", st_area("geom").alias("a"), st_numpolygons("geom").alias("n")).collect()}
    assert out["a"]["a"] == pytest.approx(32.0) and out["a"]["n"] == 1
    assert out["b"]["a"] == pytest.approx(16.0)
    everything = dissolve(df, [], "shape", "geom").select(st_area("geom").alias("a")).collect()[0]["a"]
    assert everything == pytest.approx(32.0)
    empty = dissolve(df.where(F.lit(False)), ["k"], "shape", "geom").count()
    assert empty == 0


def test_union_aggregate_survives_partial_aggregation(spark):
    from zipcontours.functions.geometry import st_area, st_geomfromwkt
    from zipcontours.operators.dissolve import dissolve

    rows = [(f"POLYGON(({i} 0,{i + 1} 0,{i + 1} 1,{i} 1,{i} 0))",) for i in range(600)]
    df = spark.createDataFrame(rows, "wkt string").repartition(7).withColumn("shape", st_geomfromwkt("wkt"))
    area = dissolve(df, [], "shape", "geom").select(st_area("geom").alias("a")).collect()[0]["a"]
    assert area == pytest.approx(600.0)


@pytest.mark.parametrize("ratio,area", [(1.0, 36.0), (0.8, 22.0), (0.3, 18.0)])
def test_concave_hull_by_edge_length_ratio(spark, ratio, area):
    pts = [(0, 0), (2, 0), (4, 0), (6, 0), (6, 2), (6, 4), (6, 6), (5, 6), (5, 4), (5, 2), (3, 1), (1, 2), (1, 4),
           (1, 6), (0, 6), (0, 4), (0, 2)]
    arr = ", ".join(f"named_struct('lon', {x}D, 'lat', {y}D)" for x, y in pts)
    assert one(spark, f"st_area(st_concavehull(array({arr}), {ratio}D))") == pytest.approx(area)


def test_collinear_cluster_gives_a_line_and_carves_nothing(spark):
    arr = ", ".join(f"named_struct('lon', {i}D, 'lat', {i}D)" for i in range(5))
    hull = f"st_concavehull(array({arr}), 0.8D)"
    assert one(spark, f"st_geometrytype({hull})") == "LINESTRING"
    assert one(spark, f"st_polygonal({hull})") is None


def test_difference_to_empty(spark):
    g = f"st_geomfromwkt('{SQUARE}')"
    assert one(spark, f"st_astext(st_difference({g}, {g}))") == "POLYGON EMPTY"
    assert one(spark, f"st_isempty(st_difference({g}, {g}))")


def test_lambert93_reference_points(spark):
    a = one(spark, "st_project(3D, 46.5D, 2154)")
    assert a["x"] == pytest.approx(700000.0, abs=1e-6) and a["y"] == pytest.approx(6600000.0, abs=1e-6)
    b = one(spark, "st_project(2.3522D, 48.8566D, 2154)")
    assert b["x"] == pytest.approx(652469.02, abs=0.01) and b["y"] == pytest.approx(6862035.26, abs=0.01)


@pytest.mark.parametrize("srid,lon,lat", [(2154, -4.5, 43.0), (2970, -61.5, 16.2), (2973, -61.0, 14.6),
                                          (2972, -53.0, 4.9), (2975, 55.5, -21.1), (4471, 45.1, -12.8),
                                          (5490, -62.8, 17.9), (4467, -56.2, 46.8)])
def test_projections_invert(spark, srid, lon, lat):
    xy = one(spark, f"st_project({lon}D, {lat}D, {srid})")
    back = one(spark, f"st_unproject({xy['x']}D, {xy['y']}D, {srid})")
    assert back["lon"] == pytest.approx(lon, abs=1e-9) and back["lat"] == pytest.approx(lat, abs=1e-9)


def test_utm_central_meridian_false_easting(spark):
    xy = one(spark, "st_project(57D, -21D, 2975)")
    assert xy["x"] == pytest.approx(500000.0, abs=1e-6)
    assert 7_600_000 < xy["y"] < 7_700_000


def test_geojson_geometry_text(spark):
    g = one(spark, "st_asgeojson(st_geomfromwkt('POINT(1.1234567891234 2)'), 9)")
    assert json.loads(g) == {"type": "Point", "coordinates": [1.123456789, 2]}
    poly = json.loads(one(spark, f"st_asgeojson(st_geomfromwkt('{SQUARE}'), 9)"))
    assert poly["type"] == "Polygon" and len(poly["coordinates"][0]) == 5
    back = one(spark, f"st_area(st_geomfromgeojson(st_asgeojson(st_geomfromwkt('{SQUARE}'), 9)))")
    assert back == pytest.approx(16.0)




def test_covers_counts_the_boundary(spark):
    g = f"st_geomfromwkt('{SQUARE}')"
    assert one(spark, f"st_covers_xy({g}, 0D, 2D)")
    assert one(spark, f"st_covers_xy({g}, 2D, 2D)")
    assert not one(spark, f"st_covers_xy({g}, 5D, 2D)")
    line = "st_geomfromwkt('LINESTRING(0 0, 4 4)')"
    assert one(spark, f"st_covers_xy({line}, 2D, 2D)") and not one(spark, f"st_covers_xy({line}, 2D, 3D)")


def test_holes_and_smallest_part(spark):
    g = "st_geomfromwkt('MULTIPOLYGON(((0 0,10 0,10 10,0 10,0 0),(4 4,6 4,6 6,4 6,4 4)),((20 0,21 0,21 1,20 1,20 0)))')"
    assert one(spark, f"st_numholes({g})") == 1
    assert one(spark, f"st_smallest_polygon_area({g})") == pytest.approx(1.0)
    assert one(spark, "st_smallest_polygon_area(st_geomfromwkt('POINT(1 1)'))") is None
