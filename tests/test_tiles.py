"""Map tiles of made-up shapes: pieces add up, and each tile can be read alone."""

import math

import pytest

from zipcontours.functions.geometry import st_area, st_bbox, st_geomfromwkt
from zipcontours.operators.tiles import map_tiles, write_tiles


def tile(lon, lat, z):
    return (math.floor((lon + 180) / 360 * 2**z), math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2**z))


def test_pieces_add_up_at_every_zoom(spark, scratch):
    rows = [("a", "POLYGON ((-3 44, 4 43, 6 48, -1 49, -3 44), (0 45, 1 46, 2 45, 0 45))"), ("b", "POLYGON ((2.1 48.1, 2.2 48.1, 2.2 48.2, 2.1 48.1))"),
            ("line", "LINESTRING (1 45, 3 45.5)"), ("point", "POINT (2.35 48.85)"), ("empty", "POLYGON EMPTY"), ("none", None)]
    table = spark.createDataFrame([(c, "zone", w) for c, w in rows], "code_postal string, tier string, wkt string").withColumn("geom", st_geomfromwkt("wkt"))
    whole = {r.code_postal: r.a for r in table.select("code_postal", st_area("geom").alias("a")).collect()}
    write_tiles(map_tiles(table, [5, 8]), f"{scratch}/tiles")
    found = spark.read.parquet(f"{scratch}/tiles").withColumn("box", st_bbox("geom")).collect()
    assert len({(r.z, r.x, r.y, r.code_postal) for r in found}) == len(found)
    for z in (5, 8):
        own = [r for r in found if r.z == z]
        assert {r.code_postal for r in own} == {"a", "b", "line", "point"}
        for code in ("a", "b"):
            assert sum(r.area_deg2 for r in own if r.code_postal == code) == pytest.approx(whole[code], rel=1e-9)
        assert [(r.x, r.y) for r in own if r.code_postal == "point"] == [tile(2.35, 48.85, z)]
        for r in own:  # the middle of a piece's box lies in its tile
            assert tile((r.box.xmin + r.box.xmax) / 2, (r.box.ymin + r.box.ymax) / 2, z) == (r.x, r.y)
    x, y = tile(2.35, 48.85, 8)
    assert tile(2.15, 48.15, 8) == (x, y)  # the small polygon lies in the point's tile
    assert {r.code_postal for r in spark.read.parquet(f"{scratch}/tiles/z=8/x={x}/y={y}").collect()} == {"a", "b", "point"}
