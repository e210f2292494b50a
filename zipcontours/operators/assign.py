"""Giving census zones a postal code: the directory rule, then the address vote.

A zone whose municipality has exactly one postal code in the directory takes it
(``rule``). Every other zone counts the addresses strictly inside it per postal
code, NULL included, and takes the most frequent one (``vote``); when NULL wins,
the zone stays without a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.operators.spatial import DEFAULT_CELL_DEG, distinct_zone_shapes, spatial_join_contains


def strip_leading_zeros(c):
    """Municipality key with all leading '0' removed ('01001' -> '1001', '000' -> '')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^0+", "")


def join_on_normalized_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           how: str = "inner") -> DataFrame:
    """Equi-join on municipality keys with leading zeros removed on both sides; both keys stay as
    written. NULL keys never match. Repeats on either side multiply pairs."""
    lk = left.withColumn("_nk", strip_leading_zeros(left_key))
    rk = right.withColumn("_nk", strip_leading_zeros(right_key))
    return lk.join(rk, "_nk", how).drop("_nk")


def zone_directory_matches(zones: DataFrame, directory: DataFrame) -> DataFrame:
    """Every (zone row, directory row) pair whose municipality keys match once leading zeros are removed."""
    return join_on_normalized_key(zones.select("code_iris", "code_insee"),
                                  directory.select("code_commune_insee", "code_postal"),
                                  "code_insee", "code_commune_insee")


def unique_code_per_key(pairs: DataFrame, key: str, code: str) -> DataFrame:
    """Per ``key``: the number of distinct ``code`` values (NULL counts as one) and the code when it is
    the only candidate and not NULL.

    Plain partial aggregates, so a key listed many times never gathers its rows in one task.
    """
    agg = (pairs.select(F.col(key).alias("key"), F.col(code).alias("code"))
           .groupBy("key")
           .agg(F.count_distinct("code").alias("_n"), F.max(F.col("code").isNull().cast("int")).alias("_null"),
                F.min("code").alias("_min")))
    n = (F.col("_n") + F.col("_null")).cast("int")
    return agg.select("key", n.alias("n_candidates"),
                      F.when((n == 1) & (F.col("_null") == 0), F.col("_min")).alias(code))


def directory_candidates(directory: DataFrame, key_col: str = "code_commune_insee",
                         code_col: str = "code_postal") -> DataFrame:
    """Directory candidates per zero-trimmed municipality key (see :func:`unique_code_per_key`)."""
    keyed = directory.select(strip_leading_zeros(key_col).alias("_trimmed"), F.col(code_col).alias("code_postal"))
    return unique_code_per_key(keyed, "_trimmed", "code_postal")


def single_code_municipalities(zones: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per zone municipality code with at least one directory match: candidates and single code."""
    z = zones.select("code_insee").distinct().withColumn("key", strip_leading_zeros("code_insee"))
    return z.join(directory_candidates(directory), "key", "inner").select("code_insee", "n_candidates", "code_postal")


def zone_code_tallies_from_pairs(pairs: DataFrame, zone_col: str = "code_iris",
                                 code_col: str = "code_postal") -> DataFrame:
    """Address count per (zone, code), NULL code being its own group."""
    return pairs.groupBy(zone_col, code_col).agg(F.count(F.lit(1)).alias("n"))


def rank_tallies(tallies: DataFrame, zone_col: str = "code_iris", code_col: str = "code_postal") -> DataFrame:
    """Rank each zone's codes: count descending, non-NULL before NULL, then lowest code.

    The window holds one row per distinct code of a zone, already aggregated, so even a
    zone holding most addresses sorts only a handful of rows.
    """
    w = Window.partitionBy(zone_col).orderBy(F.col("n").desc(), F.col(code_col).isNull().asc(),
                                             F.col(code_col).asc())
    return tallies.withColumn("rank", F.row_number().over(w))


def majority_codes(tallies: DataFrame, zone_col: str = "code_iris", code_col: str = "code_postal") -> DataFrame:
    """Winner per zone from its tallies, with totals, NULL-won and tie flags."""
    ranked = rank_tallies(tallies, zone_col, code_col)
    w = Window.partitionBy(zone_col)
    ranked = ranked.withColumn("_max", F.max("n").over(w)).withColumn("_total", F.sum("n").over(w))
    return (ranked.groupBy(zone_col)
            .agg(F.first(F.when(F.col("rank") == 1, F.col(code_col)), ignorenulls=True).alias("winner"),
                 F.first("_total").alias("n_addresses"),
                 F.max(F.when(F.col("rank") == 1, F.col("n"))).alias("n_winner"),
                 F.max(F.when(F.col("rank") == 1, F.col(code_col).isNull())).alias("null_won"),
                 (F.sum((F.col("n") == F.col("_max")).cast("int")) > 1).alias("tied")))


def majority_code(pairs: DataFrame, zone_id: str = "code_iris", code: str = "code_postal") -> DataFrame:
    """Most frequent ``code`` per ``zone_id`` among (zone, code) pairs, NULL counted as a value.

    Counts per (zone, code) are partial aggregates; the pick runs over those counts only.
    """
    return majority_codes(zone_code_tallies_from_pairs(pairs, zone_id, code), zone_id, code)


def vote_pairs(zones: DataFrame, addresses: DataFrame, cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """(code_iris, code_postal) for each address strictly inside a zone, each distinct zone once."""
    shapes = distinct_zone_shapes(zones).select("code_iris", "shape", "bbox")
    return spatial_join_contains(shapes, addresses.select("code_postal", "lon", "lat"), "code_iris",
                           cell_size=cell_size)


def zone_code_tallies(zones: DataFrame, addresses: DataFrame, cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """The raw vote table: addresses inside each zone per postal code, NULL included."""
    return zone_code_tallies_from_pairs(vote_pairs(zones, addresses, cell_size))


def assign_postal_codes(zones: DataFrame, directory: DataFrame, addresses: DataFrame,
                        cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every zone row with ``code_postal`` and ``method`` ('rule', 'vote' or NULL).

    Only zones the rule leaves open enter the point-in-polygon join.
    """
    cands = directory_candidates(directory).select(F.col("key").alias("_key"), F.col("code_postal").alias("_rule"))
    z = zones.withColumn("_key", strip_leading_zeros("code_insee")).join(cands, "_key", "left").drop("_key")
    open_zones = z.where(F.col("_rule").isNull()).drop("_rule")
    tallies = zone_code_tallies_from_pairs(vote_pairs(open_zones, addresses, cell_size))
    best = (rank_tallies(tallies).where(F.col("rank") == 1)
            .select("code_iris", F.col("code_postal").alias("_vote")))
    return (z.join(best, "code_iris", "left")
            .withColumn("code_postal", F.coalesce("_rule", "_vote"))
            .withColumn("method", F.when(F.col("_rule").isNotNull(), F.lit("rule"))
                        .when(F.col("_vote").isNotNull(), F.lit("vote")))
            .drop("_rule", "_vote"))
