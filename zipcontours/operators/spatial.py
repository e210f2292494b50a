"""Zone shapes and the grid-indexed point-in-polygon join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcontours.functions.geometry import (
    ensure_geometry_functions,
    st_bbox,
    st_contains_xy,
    st_geomfromwkt,
    st_makevalid,
)

DEFAULT_CELL_DEG = 0.02


def zone_shapes(zones: DataFrame, wkt_col: str = "wkt") -> DataFrame:
    """Add ``geom`` (parsed WKT), ``shape`` (repaired by the non-zero winding rule) and its ``bbox``.

    An unparsable WKT fails the query. Valid shapes pass through repair unchanged.
    """
    ensure_geometry_functions(zones.sparkSession)
    parsed = zones.withColumn("geom", st_geomfromwkt(wkt_col))
    return repair_geometries(parsed, "geom", "shape").withColumn("bbox", st_bbox("shape"))


def repair_geometries(df: DataFrame, geom_col: str = "geom", out_col: str = "shape") -> DataFrame:
    """Add ``out_col``: ``geom_col`` made valid by the non-zero winding rule (valid input unchanged)."""
    ensure_geometry_functions(df.sparkSession)
    return df.withColumn(out_col, st_makevalid(geom_col))


def distinct_zone_shapes(zones: DataFrame, id_col: str = "code_iris") -> DataFrame:
    """One shape per zone id. Rows sharing an id are copies of one zone, so any of them serves."""
    return zone_shapes(zones.dropDuplicates([id_col]))


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def grid_index(areas: DataFrame, id_col: str, bbox_col: str = "bbox", cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """(id, cx, cy, bbox) for every grid cell an area's bounding box touches."""
    b = F.col(bbox_col)
    return (areas.where(b.isNotNull())
            .select(id_col, bbox_col,
                    F.explode(F.sequence(_cell(b.xmin, cell_size), _cell(b.xmax, cell_size))).alias("cx"),
                    _cell(b.ymin, cell_size).alias("_y0"), _cell(b.ymax, cell_size).alias("_y1"))
            .select(id_col, bbox_col, "cx", F.explode(F.sequence("_y0", "_y1")).alias("cy")))


GRID_LEVELS = 3
LEVEL_FACTOR = 16
MAX_CELLS_PER_AREA = 4096


def _level_of(bbox, cell_size: float):
    """Finest grid level (0, 1, 2 with cells 1, 16, 256 times ``cell_size``) where the box spans
    at most ``MAX_CELLS_PER_AREA`` cells; the coarsest level takes everything else."""
    expr = F.lit(GRID_LEVELS - 1)
    for level in reversed(range(GRID_LEVELS - 1)):
        size = cell_size * LEVEL_FACTOR ** level
        n = ((_cell(bbox.xmax, size) - _cell(bbox.xmin, size) + 1)
             * (_cell(bbox.ymax, size) - _cell(bbox.ymin, size) + 1))
        expr = F.when(n <= MAX_CELLS_PER_AREA, F.lit(level)).otherwise(expr)
    return expr


def leveled_grid_index(areas: DataFrame, id_col: str, bbox_col: str = "bbox",
                       cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """(id, level, cx, cy, bbox): each area indexed on the finest level where it stays small."""
    b = F.col(bbox_col)
    leveled = areas.where(b.isNotNull()).select(id_col, bbox_col, _level_of(b, cell_size).alias("level"))
    size = F.lit(cell_size) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("level"))

    def cell(c):
        return F.floor(c / size).cast("long")

    return (leveled.select(id_col, bbox_col, "level",
                           F.explode(F.sequence(cell(b.xmin), cell(b.xmax))).alias("cx"),
                           cell(b.ymin).alias("_y0"), cell(b.ymax).alias("_y1"))
            .select(id_col, bbox_col, "level", "cx", F.explode(F.sequence("_y0", "_y1")).alias("cy")))


def spatial_join_contains(areas: DataFrame, points: DataFrame, id_col: str, shape_col: str = "shape",
                    lon: str = "lon", lat: str = "lat", cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Pairs of (point row, area id) where the point lies strictly inside the area.

    ``areas`` holds one row per ``id_col`` with a WKB ``shape_col``. Points on an edge or in a
    hole match nothing, nor do points without finite coordinates. Every point row keeps its
    columns; repeated point rows give repeated pairs.

    Plan: the cell index holds only ids and boxes, so it stays small (Spark broadcasts it when
    its measured size allows). An area is indexed on the finest of three nested grids where its
    box covers at most ``MAX_CELLS_PER_AREA`` cells, so one huge or malformed area cannot blow
    the index up; points are keyed on each grid level in use (a handful of values, read back
    first). A point falls in one cell per level, so candidate pairs need no deduplication; they
    are cut to the bounding box and only then joined to the shapes by id for the exact JTS test,
    which parses each shape once per task while rows of one area arrive together.
    """
    ensure_geometry_functions(points.sparkSession)
    if "bbox" not in areas.columns:
        areas = areas.withColumn("bbox", st_bbox(shape_col))
    index = leveled_grid_index(areas, id_col, "bbox", cell_size)
    levels = sorted(r["level"] for r in index.select("level").distinct().collect())
    inf = F.lit(float("inf"))
    pts = points.where(F.coalesce((F.abs(lon) < inf) & (F.abs(lat) < inf), F.lit(False)))
    if len(levels) <= 1:
        level = levels[0] if levels else 0
        size = cell_size * LEVEL_FACTOR ** level
        pts = (pts.withColumn("level", F.lit(level))
               .withColumn("cx", _cell(F.col(lon), size)).withColumn("cy", _cell(F.col(lat), size)))
    else:
        keys = F.array(*[F.struct(F.lit(lv).alias("level"),
                                  _cell(F.col(lon), cell_size * LEVEL_FACTOR ** lv).alias("cx"),
                                  _cell(F.col(lat), cell_size * LEVEL_FACTOR ** lv).alias("cy"))
                         for lv in levels])
        pts = (pts.withColumn("_key", F.explode(keys))
               .withColumn("level", F.col("_key.level")).withColumn("cx", F.col("_key.cx"))
               .withColumn("cy", F.col("_key.cy")).drop("_key"))
    cand = (pts.join(index, ["level", "cx", "cy"], "inner")
            .where((F.col(lon) > F.col("bbox.xmin")) & (F.col(lon) < F.col("bbox.xmax"))
                   & (F.col(lat) > F.col("bbox.ymin")) & (F.col(lat) < F.col("bbox.ymax")))
            .drop("level", "cx", "cy", "bbox"))
    shapes = areas.select(F.col(id_col), F.col(shape_col).alias("_shape"))
    return (cand.join(shapes, id_col, "inner")
            .where(st_contains_xy("_shape", lon, lat))
            .drop("_shape"))


def addresses_in_zones(zones: DataFrame, addresses: DataFrame, cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every (zone row, address row) pair with the address strictly inside the zone's repaired shape.

    Repeated zone rows (copies) give repeated pairs, as do repeated address rows.
    """
    shapes = distinct_zone_shapes(zones).select("code_iris", "shape", "bbox")
    pairs = spatial_join_contains(shapes, addresses.select("id", "code_postal", "lon", "lat"), "code_iris",
                            cell_size=cell_size)
    copies = zones.groupBy("code_iris").agg(F.count(F.lit(1)).alias("_copies"))
    return (pairs.join(copies, "code_iris")
            .select("code_iris", "id", "code_postal",
                    F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_r"))
            .drop("_r"))
