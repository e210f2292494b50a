"""Choosing the clustering radius and minimum count by how well the boundaries hold their own addresses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from zipcontours.functions.geometry import st_covers_xy, st_polygonal
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.build import BoundaryBuild
from zipcontours.session import cut_lineage

#: Pairs of radius in metres and minimum count that :func:`tune_clustering` compares.
SETTINGS = [(eps, min_points) for eps in (1000.0, 2000.0, 4000.0) for min_points in (5, 10)]


def score_settings(build: BoundaryBuild, settings: list[tuple[float, int]]) -> DataFrame:
    """Per setting, the clusters it finds and the share of coded addresses inside their own code's boundary.

    Zones, their codes and the points to cluster are the same for all settings and are computed once. Addresses are
    counted by code and position first, then all settings' boundaries are tested in one join on the code.
    """
    build.zone_tier(), build.cluster_points()

    def rebuilt(eps: float, min_points: int) -> tuple[DataFrame, DataFrame]:
        one = build.with_params(eps=eps, min_points=min_points)
        setting = F.lit(float(eps)).alias("eps"), F.lit(min_points).alias("min_points")
        return one.hulls().select(*setting), one.boundaries().select(*setting, "code_postal", "tier", "geom")

    # Clustering is a chain of short jobs, so the settings' chains run side by side.
    with ThreadPoolExecutor(len(settings)) as pool:
        hulls, boundaries = zip(*pool.map(inheritable_thread_target(build.spark)(rebuilt), *zip(*settings, strict=True)), strict=True)
    bounds = reduce(DataFrame.unionAll, boundaries)
    key = ["eps", "min_points"]
    clusters = reduce(DataFrame.unionAll, hulls).groupBy(key).agg(F.count(F.lit(1)).alias("n_clusters"))
    codes = bounds.groupBy(key).agg(F.count_if(F.col("tier") == "cluster").alias("n_cluster_codes"))

    places = cut_lineage(build.addresses.where("code_postal is not null and lon is not null and lat is not null")
                         .groupBy("code_postal", "lon", "lat").agg(F.count(F.lit(1)).alias("n")))
    total = places.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_addresses"))
    shapes = bounds.select(*key, "code_postal", st_polygonal("geom").alias("shape")).where("shape is not null")
    inside = (places.join(shapes, "code_postal").where(st_covers_xy("shape", "lon", "lat"))
              .groupBy(key).agg(F.sum("n").alias("n_in_own")))

    rows = build.spark.createDataFrame([(float(e), m) for e, m in settings], "eps double, min_points int")
    rows = rows.join(clusters, key, "left").join(codes, key, "left").join(inside, key, "left").fillna(0).crossJoin(F.broadcast(total))
    return rows.select(*key, "n_clusters", "n_cluster_codes", "n_addresses", "n_in_own",
                       F.try_divide("n_in_own", "n_addresses").alias("share"))


def tune_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundaries rebuilt with each of SETTINGS, and how many addresses lie in their own code's boundary."""
    return score_settings(new_build(spark, tables_dir), SETTINGS)
