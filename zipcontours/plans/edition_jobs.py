"""Jobs that lead from the boundaries of one edition of the inputs to those of the next.

Each is a function of (spark, tables_dir); the folder also holds the edition before as ``previous_zones``,
``previous_addresses`` and ``previous_directory``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_area, st_isempty, st_polygonal
from zipcontours.operators.spatial import spatial_join_contains
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.refresh import BoundaryStore
from zipcontours.session import cut_lineage, work_dir

#: Areas that differ by no more than this share of the earlier one count as equal.
AREA_TOLERANCE = 0.01


def refresh_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the boundaries of the edition before, refresh them with the current tables and return the stored table."""
    store = BoundaryStore(spark, work_dir(spark, "boundary-store"))
    store.save(new_build(spark, tables_dir, previous=True))
    store.refresh(new_build(spark, tables_dir))
    return store.table().select("code_postal", "tier", F.col("geom").isNull().alias("is_null"), st_isempty("geom").alias("is_empty"),
                                st_area("geom").alias("area_deg2"))


def compare_boundaries(old: DataFrame, new: DataFrame, area_tolerance: float = AREA_TOLERANCE) -> DataFrame:
    """Per code of two results (``code_postal``, ``tier``, ``geom``) how it changed, and its tiers and areas.

    ``change`` is the first that applies: ``added``, ``removed``, ``tier_changed``, ``area_changed`` (by more than
    ``area_tolerance`` of the earlier area) or ``unchanged``. Without polygons the area is 0.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("code_postal", F.col("tier").alias(f"{name}_tier"), F.coalesce(st_area("geom"), F.lit(0.0)).alias(f"{name}_area_deg2"))

    def changed(before: Column, after: Column) -> Column:
        return F.abs(after - before) > F.lit(area_tolerance) * before

    both = side(old, "old").join(side(new, "new"), "code_postal", "full")
    change = (F.when(F.col("old_tier").isNull(), "added").when(F.col("new_tier").isNull(), "removed")
              .when(F.col("old_tier") != F.col("new_tier"), "tier_changed")
              .when(changed(F.col("old_area_deg2"), F.col("new_area_deg2")), "area_changed").otherwise("unchanged"))
    return both.select("code_postal", change.alias("change"), "old_tier", "new_tier", "old_area_deg2", "new_area_deg2")


def postal_code_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the current tables change in the boundaries of the edition before."""
    return compare_boundaries(new_build(spark, tables_dir, previous=True).boundaries(), new_build(spark, tables_dir).boundaries())


def code_successors(old: DataFrame, new: DataFrame, boundaries: DataFrame) -> DataFrame:
    """What became of each postal code of the ``old`` addresses, with shares.

    An old address takes the most frequent code that the ``new`` addresses give its ``id`` (the lowest of equal ones).
    Without one it takes the code whose boundary (``code_postal``, ``geom``) holds it strictly inside, the lowest if
    several do, else NULL. Returns ``old_code``, ``new_code``, ``n_addresses``, ``n_by_position`` and ``share`` of the
    old code's addresses. Old addresses without a code are left out.
    """
    votes = new.where("code_postal is not null").groupBy("id", "code_postal").agg((-F.count(F.lit(1))).alias("_n"))
    by_id = votes.groupBy("id").agg(F.min(F.struct("_n", "code_postal")).getField("code_postal").alias("new_code"))
    rows = cut_lineage(old.where("code_postal is not null").groupBy("id", F.col("code_postal").alias("old_code"), "lon", "lat")
                       .agg(F.count(F.lit(1)).alias("n")).join(by_id, "id", "left"))
    unknown = F.col("new_code").isNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    places = rows.where(unknown).groupBy("old_code", "lon", "lat").agg(F.sum("n").alias("n"))
    shapes = boundaries.select(F.col("code_postal").alias("new_code"), st_polygonal("geom").alias("shape")).where("shape is not null")
    found = (spatial_join_contains(shapes, places.select("lon", "lat").distinct(), "new_code", cell_size=0.05)
             .groupBy("lon", "lat").agg(F.min("new_code").alias("new_code")))
    placed = places.join(found, ["lon", "lat"], "left").select("old_code", "new_code", "n", F.col("new_code").isNotNull().alias("placed"))
    pairs = (rows.where(~unknown).select("old_code", "new_code", "n", F.lit(False).alias("placed")).unionByName(placed)
             .groupBy("old_code", "new_code").agg(F.sum("n").alias("n_addresses"),
                                                  F.sum(F.when(F.col("placed"), F.col("n")).otherwise(0)).alias("n_by_position")))
    return pairs.withColumn("share", F.col("n_addresses") / F.sum("n_addresses").over(Window.partitionBy("old_code")))


def postal_code_successors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion table from the postal codes of the edition before to the current ones."""
    build = new_build(spark, tables_dir)
    before = new_build(spark, tables_dir, previous=True)
    return code_successors(before.addresses, build.addresses, build.boundaries())
