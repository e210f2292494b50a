"""Jobs of the boundary build, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` holds the staged inputs as Parquet: census_zones, addresses,
postal_directory, municipalities and region_projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_area, st_astext, st_numpolygons
from zipcontours.operators.assign import assign_postal_codes
from zipcontours.operators.carve import centroid_fallback
from zipcontours.operators.clusters import distinct_cluster_points
from zipcontours.operators.dissolve import zone_tier_boundaries
from zipcontours.operators.fill import spread_codes
from zipcontours.operators.spatial import zone_shapes
from zipcontours.plans.build import STAGES, BoundaryBuild, BuildStopped, result_view
from zipcontours.session import cut_lineage, prepare, work_dir
from zipcontours.sources.tables import Tables


def new_build(spark: SparkSession, tables_dir: str, stage_dir: str | None = None, previous: bool = False, **kw) -> BoundaryBuild:
    """A build over the tables of ``tables_dir``, or over those of the ``previous`` edition there."""
    t = Tables(prepare(spark), tables_dir, previous)
    return BoundaryBuild(spark, t.zones, t.addresses, t.directory, t.municipalities, t.region_crs,
                         stage_dir=stage_dir, **kw)


def build_postal_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run into a fresh stage folder: result table, CSV and GeoJSON exports.

    Returns one row per postal code with its tier, WKT geometry and NULL / empty flags.
    """
    build = new_build(spark, tables_dir, work_dir(spark, "boundaries"))
    return result_view(build.run())


def resume_boundary_build(spark: SparkSession, tables_dir: str, stop_after: str = "clustered") -> DataFrame:
    """Stop a staged build after ``stop_after``, restart it on the same stage folder, run it once more.

    The restart reuses every finished stage and redoes only the rest; the third run finds all
    stages complete and changes nothing. Returns the final result's code, tier and flags.
    """
    if stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {STAGES}")
    stage_dir = work_dir(spark, "resume")
    try:
        new_build(spark, tables_dir, stage_dir, stop_after=stop_after).run()
    except BuildStopped:
        pass
    new_build(spark, tables_dir, stage_dir).run()
    final = new_build(spark, tables_dir, stage_dir)
    result = final.run()
    if final.ran:
        raise RuntimeError(f"a completed build redid stages {final.ran}")
    return result_view(result).select("code_postal", "tier", "is_null", "is_empty")


def assign_zone_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone row with its postal code and the method that gave it."""
    t = Tables(prepare(spark), tables_dir)
    return assign_postal_codes(t.zones, t.directory, t.addresses).select(
        "code_iris", "code_insee", "code_postal", "method")


def zone_tier_boundaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dissolved repaired zones per assigned postal code, before carving."""
    t = Tables(prepare(spark), tables_dir)
    assigned = zone_shapes(assign_postal_codes(t.zones, t.directory, t.addresses))
    z = zone_tier_boundaries(assigned)
    return z.select("code_postal", "n_zones", st_numpolygons("geom").alias("n_polygons"),
                    st_area("geom").alias("area_deg2"), st_astext("geom").alias("geom"))


def dbscan_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cluster point with its metric system, cluster id and role."""
    build = new_build(spark, tables_dir)
    return build.clustered().select("code_postal", "lon", "lat", "reg", "srid", "cid", "role")


def distinct_cluster_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated clustering input with the number of pairs collapsed into each point."""
    t = Tables(prepare(spark), tables_dir)
    assigned = assign_postal_codes(t.zones, t.directory, t.addresses)
    return distinct_cluster_points(t.addresses, t.municipalities, assigned.select("code_postal"))


def centroid_fallback_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean directory point of each directory code with neither a zone nor a cluster."""
    build = new_build(spark, tables_dir)
    covered = (build.zone_tier().select("code_postal")
               .union(build.clustered().where(F.col("cid").isNotNull()).select("code_postal")))
    return centroid_fallback(build.directory, covered).select("code_postal", "lon", "lat", "n_points")


def boundary_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes per tier with NULL and empty geometries, every tier present."""
    result = result_view(new_build(spark, tables_dir).boundaries())
    tiers = spark.createDataFrame([("zone",), ("cluster",), ("centroid",)], "tier string")
    counts = result.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.sum(F.col("is_null").cast("long")).alias("n_null"),
        F.sum(F.coalesce(F.col("is_empty"), F.lit(False)).cast("long")).alias("n_empty"))
    return (tiers.join(counts, "tier", "left")
            .select("tier", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_codes", "n_null", "n_empty")]))


def carve_zone_tier(spark: SparkSession, tables_dir: str, masks: DataFrame,
                    mask_keys: list[str] | None = None) -> DataFrame:
    """Zone-tier boundaries minus the union of ``masks`` (polygonal parts only).

    Returns one row per zone-tier code with the carved area, an empty flag and WKT.
    """
    from zipcontours.functions.geometry import st_isempty
    from zipcontours.operators.carve import carve

    build = new_build(spark, tables_dir)
    carved = carve(build.zone_tier().select("code_postal", "geom"), masks, mask_keys or ["code_postal", "cid"])
    return carved.select("code_postal", st_area("geom").alias("area_deg2"), st_isempty("geom").alias("is_empty"),
                         st_astext("geom").alias("geom"))


def fill_uncoded_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A postal code for each zone that rule and vote left without one, spread from its neighbours."""
    t = Tables(prepare(spark), tables_dir)
    assigned = assign_postal_codes(t.zones.dropDuplicates(["code_iris"]), t.directory, t.addresses)
    zones = cut_lineage(zone_shapes(assigned).select("code_iris", "code_insee", "code_postal", "shape", "bbox"))
    return spread_codes(zones).join(zones.select("code_iris", "code_insee"), "code_iris").select(
        "code_iris", "code_insee", "code_postal", "round", "border_deg")
