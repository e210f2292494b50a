"""Cutting boundaries into web-map tiles."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_area, st_bbox, st_intersection, st_length, st_polygonal, st_rectangle
from zipcontours.session import cut_lineage

#: Zoom levels between one cut and the next; a piece has at most 16 parts then.
STEP = 2
#: Smaller parts of polygons (square degrees) are not worth a row.
SMALLEST = 1e-12


def tile_x(lon: Column, zoom: int) -> Column:
    return F.floor((lon + 180) / 360 * 2**zoom).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Row of the tile, growing southwards."""
    return F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * 2**zoom).cast("int")


def _tile(x: Column, y: Column, zoom: int) -> Column:
    def lat(row: Column) -> Column:
        return F.degrees(F.atan(F.sinh(math.pi * (1 - 2 * row / 2**zoom))))

    return st_rectangle(x / 2**zoom * 360 - 180, lat(y + 1), (x + 1) / 2**zoom * 360 - 180, lat(y))


def _cut(pieces: DataFrame, zoom: int) -> DataFrame:
    """``pieces`` cut along the tiles of ``zoom``; the part of each in each tile, with ``x`` and ``y``."""
    box = F.col("_box")
    spread = (pieces.withColumn("_box", st_bbox("geom")).where("_box is not null")
              .withColumn("x", F.explode(F.sequence(tile_x(box["xmin"], zoom), tile_x(box["xmax"], zoom))))
              .withColumn("y", F.explode(F.sequence(tile_y(box["ymax"], zoom), tile_y(box["ymin"], zoom)))))
    parts = spread.withColumn("geom", st_intersection("geom", _tile(F.col("x"), F.col("y"), zoom)))
    parts = parts.withColumn("geom", F.when(F.col("areal"), st_polygonal("geom")).otherwise(F.col("geom")))
    inside = F.when(F.col("areal"), st_area("geom") > 0).otherwise(st_length("geom") > 0)
    return parts.where(inside).select("code_postal", "tier", "areal", "x", "y", "geom")


def map_tiles(boundaries: DataFrame, zooms: list[int]) -> DataFrame:
    """One row per tile (``z``, ``x``, ``y``) and code of ``boundaries`` with a piece there: ``geom`` and ``area_deg2``.

    Shapes are cut step by step, from a few large tiles to many small ones, so a large shape is never compared
    with every small tile. A polygon has a piece where it covers an area, a line where it has a length, a point in the one
    tile that it falls in. NULL and empty shapes have none. The pieces of a code add up to its shape at every zoom.
    """
    area, length = st_area("geom"), st_length("geom")
    shapes = cut_lineage(boundaries.select("code_postal", "tier", "geom", (area > 0).alias("areal"), (length > 0).alias("long"), st_bbox("geom").alias("_box"))
                         .where("_box is not null"))
    lon, lat = F.col("_box.xmin"), F.col("_box.ymin")
    points = shapes.where("not areal and not long")
    out = [points.select(F.lit(z).alias("z"), tile_x(lon, z).alias("x"), tile_y(lat, z).alias("y"), "code_postal", "tier", F.lit(0.0).alias("area_deg2"), "geom")
           for z in zooms]
    pieces = shapes.where("areal or long").select("code_postal", "tier", "areal", "geom")
    for zoom in sorted({*zooms, *range(STEP, max(zooms), STEP)}):
        pieces = cut_lineage(_cut(pieces, zoom))
        if zoom in zooms:
            rows = pieces.select(F.lit(zoom).alias("z"), "x", "y", "code_postal", "tier", st_area("geom").alias("area_deg2"), "geom", "areal")
            out.append(rows.where(~F.col("areal") | (F.col("area_deg2") >= SMALLEST)).drop("areal"))
    return reduce(DataFrame.union, out)


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Write each tile to a folder of its own, ``z=../x=../y=..``, so that a map reads only those in view."""
    tiles.repartition("z", "x", "y").write.partitionBy("z", "x", "y").parquet(path)
