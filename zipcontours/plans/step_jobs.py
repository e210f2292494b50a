"""Jobs exposing single steps of the build, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.operators import assign as A
from zipcontours.operators.clusters import attach_region, project_points, resolve_metric_crs, uncovered_codes, with_points
from zipcontours.operators.spatial import addresses_in_zones as _addresses_in_zones
from zipcontours.session import prepare
from zipcontours.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(prepare(spark), tables_dir)


def uncovered_address_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address codes no zone received, with row and point counts and directory presence."""
    t = _tables(spark, tables_dir)
    assigned = A.assign_postal_codes(t.zones, t.directory, t.addresses).select("code_postal")
    a = t.addresses.where(F.col("code_postal").isNotNull())
    per_code = (uncovered_codes(a, assigned)
                .groupBy("code_postal")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count(F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), 1)).alias("n_points")))
    in_dir = t.directory.select(F.col("code_postal").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    return (per_code.join(in_dir, F.col("code_postal") == F.col("_d"), "left")
            .select("code_postal", "n_rows", "n_points", F.col("_d").isNotNull().alias("in_directory")))


def address_metric_crs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric SRID of each municipality record, zero-insensitive and literal."""
    t = _tables(spark, tables_dir)
    m = t.municipalities.select("typecom", "com", "reg")
    m = resolve_metric_crs(m, t.region_crs, "reg", "srid", normalize=True)
    m = resolve_metric_crs(m, t.region_crs, "reg", "srid_literal", normalize=False)
    return m.select("typecom", "com", "reg", "srid", "srid_literal")


def address_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with its point when both coordinates are present."""
    t = _tables(spark, tables_dir)
    return with_points(t.addresses).select("id", "code_postal", "lon", "lat", "has_point")


def project_address_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with a point, paired with their municipality rows, in metres of their region."""
    t = _tables(spark, tables_dir)
    a = t.addresses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("id", "code_insee", "lon", "lat")
    m = t.municipalities.select(F.col("com").alias("_com"), "reg")
    pairs = a.join(m, F.col("code_insee") == F.col("_com"), "inner").drop("_com")
    return project_points(resolve_metric_crs(pairs, t.region_crs)).select("id", "code_insee", "reg", "srid", "x", "y")


def zone_directory_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows paired with directory rows of the same zero-trimmed municipality key."""
    t = _tables(spark, tables_dir)
    return A.zone_directory_matches(t.zones, t.directory)


def addresses_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(zone, address) pairs with the address strictly inside the zone."""
    t = _tables(spark, tables_dir)
    return _addresses_in_zones(t.zones, t.addresses)


def address_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded addresses with the region of every matching municipality row."""
    t = _tables(spark, tables_dir)
    return attach_region(t.addresses.select("id", "code_postal", "code_insee"), t.municipalities).select(
        "id", "code_postal", "code_insee", "typecom", "reg")


def single_code_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory candidates per zone municipality and the code when it is the only one."""
    t = _tables(spark, tables_dir)
    return A.single_code_municipalities(t.zones, t.directory)


def zone_code_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses inside each zone per postal code."""
    t = _tables(spark, tables_dir)
    return A.zone_code_tallies(t.zones, t.addresses)


def zone_majority_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning code of each zone holding addresses, with totals and flags."""
    t = _tables(spark, tables_dir)
    return A.majority_codes(A.zone_code_tallies(t.zones, t.addresses)).select(
        "code_iris", "winner", "n_addresses", "n_winner", "null_won", "tied")


def repair_zone_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone row: whether its shape was valid, and the repaired shape's polygon count and area."""
    from zipcontours.functions.geometry import st_area, st_isvalid, st_numpolygons
    from zipcontours.operators.spatial import zone_shapes

    t = _tables(spark, tables_dir)
    z = zone_shapes(t.zones)
    return z.select("code_iris", st_isvalid("geom").alias("valid_before"),
                    st_numpolygons("shape").alias("n_polygons"), st_area("shape").alias("area_deg2"))
