"""Validation, estimation and prediction jobs, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.operators import assign as A
from zipcontours.operators.impute import fit_code_votes, predict_codes
from zipcontours.operators.quality import address_reasons, directory_reasons, quarantine
from zipcontours.operators.surroundings import surrounding_codes
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.session import prepare, work_dir
from zipcontours.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(prepare(spark), tables_dir)


def address_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows breaking a validation rule, with reasons; passing rows are staged."""
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "address-quarantine")
    held = quarantine(t.addresses, address_reasons(), f"{out}/staged", f"{out}/quarantine")
    return held.select("id", "code_insee", "code_postal", "reasons")


def directory_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows with unusable codes or coordinates, with reasons; passing rows are staged."""
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "directory-quarantine")
    held = quarantine(t.directory, directory_reasons(), f"{out}/staged", f"{out}/quarantine")
    return held.select("code_commune_insee", "code_postal", "reasons")


def approx_distinct_addresses_per_code(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct address ids per postal code, with the exact row count."""
    t = _tables(spark, tables_dir)
    return (t.addresses.where(F.col("code_postal").isNotNull())
            .groupBy("code_postal")
            .agg(F.approx_count_distinct("id", rsd).alias("approx_ids"), F.count(F.lit(1)).alias("n_rows")))


def approx_zone_address_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of addresses per zone (zones without addresses count 0); exact maximum."""
    t = _tables(spark, tables_dir)
    per_zone = A.zone_code_tallies(t.zones, t.addresses).groupBy("code_iris").agg(F.sum("n").alias("n"))
    population = (t.zones.select("code_iris").distinct().join(per_zone, "code_iris", "left")
                  .select(F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    probs = [0.5, 0.9, 0.99]
    stats = population.agg(F.percentile_approx("n", probs, accuracy).alias("q"), F.max("n").alias("mx"),
                           F.count(F.lit(1)).alias("n_zones"))
    rows = [stats.select(F.lit(p).alias("p"), F.col("q")[i].cast("long").alias("value"), "n_zones")
            for i, p in enumerate(probs)]
    rows.append(stats.select(F.lit(1.0).alias("p"), F.col("mx").cast("long").alias("value"), "n_zones"))
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out


def approx_dbscan_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of the uncovered points within the relaxed-radius rules.

    The exact grid DBSCAN already avoids point self-joins in dense areas, and its result meets
    every relaxed rule (core at radius 2000 m, links at 2000 m), so it serves here unchanged.
    """
    build = new_build(spark, tables_dir)
    return build.clustered().select("code_postal", "lon", "lat", "reg", "srid", "cid", "role")


def impute_missing_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted postal code for every address with a point and no code."""
    t = _tables(spark, tables_dir)
    a = t.addresses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    training = a.where(F.col("code_postal").isNotNull()).select("code_insee", "lon", "lat", "code_postal")
    targets = a.where(F.col("code_postal").isNull()).select("id", "code_insee", "lon", "lat")
    return predict_codes(targets, fit_code_votes(training)).select("id", "code_insee", "predicted", "confidence")


def smooth_address_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address positions with the postal code that prevails around them, to find those that stray from it."""
    return surrounding_codes(_tables(spark, tables_dir).addresses)
