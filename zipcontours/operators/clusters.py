"""Clustering stage: addresses of postal codes no zone received, grouped into dense areas.

The points are the distinct (code, position, region) of such addresses, projected to the
metric system of their region; DBSCAN then runs per postal code and metric system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcontours.functions.geometry import ensure_geometry_functions, st_concavehull, st_project
from zipcontours.operators.assign import strip_leading_zeros
from zipcontours.operators.dbscan import cluster_dbscan
from zipcontours.sources.tables import DEFAULT_METRIC_SRID

DEFAULT_EPS_M = 2000.0
DEFAULT_MIN_POINTS = 5
DEFAULT_HULL_RATIO = 0.8


def with_points(df: DataFrame, lon: str = "lon", lat: str = "lat", out_lon: str = "lon",
                out_lat: str = "lat") -> DataFrame:
    """Keep every row; the point is (lon, lat) only when both are present, else both NULL."""
    both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    lon_v, lat_v = F.col(lon), F.col(lat)
    return (df.withColumn(out_lon, F.when(both, lon_v)).withColumn(out_lat, F.when(both, lat_v))
            .withColumn("has_point", both))


def uncovered_codes(df: DataFrame, covered: DataFrame, code_col: str = "code_postal") -> DataFrame:
    """Rows of ``df`` whose code has no row in ``covered`` (exact text); NULL codes never match."""
    codes = covered.select(F.col(code_col).alias("_covered")).where(F.col("_covered").isNotNull()).distinct()
    return df.join(codes, F.col(code_col) == F.col("_covered"), "left_anti")


def attach_region(addresses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Coded addresses paired with every municipality row whose ``com`` equals ``code_insee`` exactly.

    Any ``typecom`` counts, so a municipality listed twice doubles its addresses; addresses of
    unlisted municipalities drop out.
    """
    m = municipalities.select(F.col("com").alias("_com"), "typecom", "reg")
    return (addresses.where(F.col("code_postal").isNotNull())
            .join(m, F.col("code_insee") == F.col("_com"), "inner").drop("_com"))


def distinct_cluster_points(addresses: DataFrame, municipalities: DataFrame, assigned_codes: DataFrame) -> DataFrame:
    """One row per distinct (code_postal, lon, lat, reg) among uncovered coded addresses with a point.

    ``n_pairs`` counts the (address, municipality row) pairs collapsed into the row.
    """
    a = (addresses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("code_postal").isNotNull())
         .select("code_postal", "code_insee", "lon", "lat"))
    a = uncovered_codes(a, assigned_codes)
    pairs = attach_region(a, municipalities)
    return pairs.groupBy("code_postal", "lon", "lat", "reg").agg(F.count(F.lit(1)).alias("n_pairs"))


def resolve_metric_crs(df: DataFrame, region_crs: DataFrame, reg_col: str = "reg", out_col: str = "srid",
                       normalize: bool = True, default: int = DEFAULT_METRIC_SRID) -> DataFrame:
    """Add the metric SRID of each row's region, ``default`` when NULL or unknown.

    With ``normalize`` the region codes are compared without leading zeros ('01' matches '1');
    otherwise as exact text.
    """
    if normalize:
        key, rkey = strip_leading_zeros(reg_col), strip_leading_zeros("region_code")
    else:
        key, rkey = F.col(reg_col), F.col("region_code")
    # One system per key, the smallest when two codes meet after zero trimming ('1' and '01').
    r = (region_crs.select(rkey.alias("_rk"), F.col("srid").alias("_srid"))
         .groupBy("_rk").agg(F.min("_srid").alias("_srid")))
    return (df.withColumn("_k", key).join(r, F.col("_k") == F.col("_rk"), "left")
            .withColumn(out_col, F.coalesce(F.col("_srid"), F.lit(default)).cast("int"))
            .drop("_k", "_rk", "_srid"))


def project_points(df: DataFrame, srid_col: str = "srid", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add metric ``x``, ``y`` in each row's system (Lambert-93 or the territory's UTM zone)."""
    ensure_geometry_functions(df.sparkSession)
    p = st_project(lon, lat, srid_col)
    return df.withColumn("_p", p).withColumn("x", F.col("_p.x")).withColumn("y", F.col("_p.y")).drop("_p")


def cluster_points(points: DataFrame, region_crs: DataFrame, eps: float = DEFAULT_EPS_M,
                   min_points: int = DEFAULT_MIN_POINTS, normalize_region: bool = True) -> DataFrame:
    """DBSCAN of distinct cluster points per (code_postal, srid); ids restart at 0 per code.

    ``normalize_region=False`` matches region codes as exact text ('01' then finds no system
    and falls back to Lambert-93), as a literal lookup would.
    """
    projected = project_points(resolve_metric_crs(points, region_crs, normalize=normalize_region))
    return cluster_dbscan(projected, ["code_postal", "srid"], ["lon", "lat", "reg"], "x", "y", eps, min_points,
                  number_within=["code_postal"])


def concave_hulls(clustered: DataFrame, ratio: float = DEFAULT_HULL_RATIO) -> DataFrame:
    """One concave hull (in degrees, no holes) per (code_postal, cid), noise dropped.

    A hull needs all of its cluster's points together, so each cluster is gathered in one task;
    the group is one cluster's distinct positions (a position listed under several region rows
    is taken once), not a whole postal code's rows.
    """
    ensure_geometry_functions(clustered.sparkSession)
    return (clustered.where(F.col("cid").isNotNull())
            .select("code_postal", "cid", "lon", "lat").distinct()
            .groupBy("code_postal", "cid")
            .agg(F.collect_list(F.struct("lon", "lat")).alias("_pts"))
            .select("code_postal", "cid", st_concavehull("_pts", ratio).alias("geom")))
