"""Figures published per census zone, converted to figures per postal code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.operators.assign import directory_candidates, strip_leading_zeros, zone_code_tallies


def spread_figures(zones: DataFrame, figure: str, addresses: DataFrame, directory: DataFrame) -> DataFrame:
    """Spread the column ``figure`` of each zone evenly over the coded addresses strictly inside it, and sum by code.

    A zone without such addresses gives everything to the only code its municipality has in the directory, or to the
    NULL code. Rows that share a ``code_iris`` are copies of one zone and count once. Returns ``code_postal``,
    ``figure``, ``n_zones`` (zones that gave to the code) and ``n_whole`` (those without coded addresses).
    """
    tallies = zone_code_tallies(zones, addresses).where("code_postal is not null")
    shares = tallies.select("code_iris", F.col("code_postal").alias("_code"),
                            (F.col("n") / F.sum("n").over(Window.partitionBy("code_iris"))).alias("_share"))
    only = directory_candidates(directory).select("key", F.col("code_postal").alias("_only"))
    return (zones.dropDuplicates(["code_iris"]).select("code_iris", strip_leading_zeros("code_insee").alias("key"), F.col(figure).alias("_figure"))
            .join(only, "key", "left").join(shares, "code_iris", "left")
            .groupBy(F.when(F.col("_share").isNull(), F.col("_only")).otherwise(F.col("_code")).alias("code_postal"))
            .agg(F.sum(F.col("_figure") * F.coalesce("_share", F.lit(1.0))).alias("figure"),
                 F.count(F.lit(1)).alias("n_zones"), F.count_if(F.col("_share").isNull()).alias("n_whole")))
