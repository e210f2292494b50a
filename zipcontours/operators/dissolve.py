"""Dissolving geometries per group: union with shared edges removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcontours.functions.geometry import ensure_geometry_functions, st_union_agg


def dissolve(df: DataFrame, keys: list[str], geom_col: str = "shape", out_col: str = "geom",
             extra_aggs: list | None = None) -> DataFrame:
    """Union ``geom_col`` per ``keys`` (``keys=[]`` unions everything into one row).

    ``st_union_agg`` is a typed aggregate: each task folds its rows of a group into one
    partial union before the shuffle, and the reducer unions the partials, so a group's
    input geometries never gather in a single task. NULL geometries are ignored; a
    group with none gives NULL.
    """
    ensure_geometry_functions(df.sparkSession)
    aggs = [st_union_agg(geom_col).alias(out_col)] + list(extra_aggs or [])
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def zone_tier_boundaries(assigned: DataFrame) -> DataFrame:
    """One boundary per assigned postal code: the union of its zones' repaired shapes.

    ``assigned`` carries ``code_iris``, ``code_postal`` and the repaired ``shape``. Zones
    without a code are dropped; copies of a zone are taken once.
    """
    coded = assigned.where(F.col("code_postal").isNotNull()).dropDuplicates(["code_iris"])
    return dissolve(coded, ["code_postal"], "shape", "geom",
                    [F.count_distinct("code_iris").alias("n_zones")])
