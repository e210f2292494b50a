"""Subtracting cluster shapes from zone-tier boundaries, and the centroid fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcontours.functions.geometry import (
    ensure_geometry_functions,
    st_bbox,
    st_difference,
    st_point,
    st_polygonal,
    st_union_agg,
)
from zipcontours.operators.spatial import grid_index

DEFAULT_CARVE_CELL_DEG = 0.05


def overlapping_pairs(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                       cell_size: float) -> DataFrame:
    """(left_id, right_id) for every pair whose bounding boxes intersect, each pair once.

    Both sides are indexed on one grid and joined on the cell; a pair is kept only in the
    cell holding the lower-left corner of the two boxes' intersection, so no distinct is needed.
    """
    li = grid_index(left.select(left_id, F.col("bbox").alias("_lb")), left_id, "_lb", cell_size)
    ri = grid_index(right.select(right_id, F.col("bbox").alias("_rb")), right_id, "_rb", cell_size)
    pairs = li.join(ri, ["cx", "cy"])
    lb, rb = F.col("_lb"), F.col("_rb")
    ix0 = F.greatest(lb.xmin, rb.xmin)
    iy0 = F.greatest(lb.ymin, rb.ymin)
    hit = (ix0 <= F.least(lb.xmax, rb.xmax)) & (iy0 <= F.least(lb.ymax, rb.ymax))
    home = ((F.floor(ix0 / F.lit(cell_size)).cast("long") == F.col("cx"))
            & (F.floor(iy0 / F.lit(cell_size)).cast("long") == F.col("cy")))
    return pairs.where(hit & home).select(left_id, right_id)


def carve(boundaries: DataFrame, masks: DataFrame, mask_keys: list[str], key: str = "code_postal",
          geom_col: str = "geom", mask_col: str = "geom", cell_size: float = DEFAULT_CARVE_CELL_DEG) -> DataFrame:
    """Every boundary minus the union of all masks' polygonal parts.

    Subtracting the global union equals subtracting the union of the masks that reach the
    boundary's box, so each boundary only meets its neighbours: the grid join pairs them, a
    partial-aggregating union builds each boundary's local mask, and untouched boundaries pass
    through unchanged. No masks means no change; a fully covered boundary becomes empty.
    ``mask_keys`` identify a mask row and must be non-NULL.
    """
    ensure_geometry_functions(boundaries.sparkSession)
    b = boundaries.withColumn("bbox", st_bbox(geom_col))
    m = (masks.select(F.struct(*mask_keys).alias("_mid"), st_polygonal(mask_col).alias("_mask"))
         .where(F.col("_mask").isNotNull())
         .withColumn("bbox", st_bbox("_mask")))
    pairs = overlapping_pairs(b.select(key, "bbox"), m.select("_mid", "bbox"), key, "_mid", cell_size)
    local = (pairs.join(m.select("_mid", "_mask"), "_mid")
             .groupBy(key).agg(st_union_agg("_mask").alias("_local")))
    return (b.drop("bbox").join(local, key, "left")
            .withColumn(geom_col, st_difference(geom_col, "_local"))
            .drop("_local"))


def centroid_fallback(directory: DataFrame, covered: DataFrame, code_col: str = "code_postal") -> DataFrame:
    """Mean directory point of every non-NULL directory code absent from ``covered``.

    Rows missing either coordinate do not count; repeated rows count each time. A code with no
    usable row gets NULL ``lon``/``lat`` and ``n_points`` 0.
    """
    codes = covered.select(F.col(code_col).alias("_c")).where(F.col("_c").isNotNull()).distinct()
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (directory.where(F.col(code_col).isNotNull())
            .join(codes, F.col(code_col) == F.col("_c"), "left_anti")
            .groupBy(code_col)
            .agg(F.avg(F.when(both, F.col("longitude"))).alias("lon"),
                 F.avg(F.when(both, F.col("latitude"))).alias("lat"),
                 F.count(F.when(both, F.lit(1))).alias("n_points")))


def centroid_geometry(fallback: DataFrame) -> DataFrame:
    """``code_postal`` and a point geometry (NULL without coordinates)."""
    ensure_geometry_functions(fallback.sparkSession)
    return fallback.select("code_postal", st_point("lon", "lat").alias("geom"))
