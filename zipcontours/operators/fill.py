"""Spreading postal codes to neighbouring zones that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_shared_boundary
from zipcontours.operators.carve import overlapping_pairs
from zipcontours.operators.spatial import DEFAULT_CELL_DEG
from zipcontours.session import cut_lineage

#: Border lengths that differ by no more than this count as equal.
LENGTH_TOLERANCE = 1e-9


def borders(zones: DataFrame, cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``zone``, ``other`` and the ``length`` of their common border, in both directions, where one has no code.

    ``zones`` has ``code_iris`` (unique), ``code_postal``, ``shape`` and ``bbox``. Lengths are the costly part, so
    they are measured once, for pairs whose boxes meet; two zones with codes are never compared.
    """
    coded = F.col("code_postal").isNotNull()
    open_zones = zones.where(~coded).select(F.col("code_iris").alias("zone"), "bbox")
    pairs = overlapping_pairs(open_zones, zones.select(F.col("code_iris").alias("other"), "bbox"), "zone", "other", cell_size)
    # Of two zones without code each finds the other.
    pairs = pairs.where("zone != other")
    shapes = zones.select(F.col("code_iris").alias("zone"), F.col("shape").alias("_a"))
    others = zones.select(F.col("code_iris").alias("other"), F.col("shape").alias("_b"))
    return (pairs.join(shapes, "zone").join(others, "other")
            .select("zone", "other", st_shared_boundary("_a", "_b").alias("length")).where("length > 0"))


def spread_codes(zones: DataFrame, cell_size: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Give each zone without a code that of the neighbours it shares the longest border with, round by round.

    In each round every open zone looks at the zones that had a code before it, sums its border with them by code and
    takes the code with the longest; of equal ones the lowest. Rounds end when one fills nothing, so their number is
    that of zones in the longest chain to fill. Each round reads only the borders of zones still open.

    Input as for :func:`borders`. Returns a row per zone without code: ``code_iris``, and ``code_postal``, ``round``
    (from 1) and ``border_deg``, NULL where no chain of borders leads to a code.
    """
    edges = cut_lineage(borders(zones, cell_size))
    codes = cut_lineage(zones.where("code_postal is not null").select(F.col("code_iris").alias("other"), "code_postal"))
    filled = []
    while True:
        sums = edges.join(codes, "other").groupBy("zone", "code_postal").agg(F.sum("length").alias("border_deg"))
        longest = F.max("border_deg").over(Window.partitionBy("zone"))
        best = (sums.withColumn("_longest", longest).where(F.col("border_deg") >= F.col("_longest") - LENGTH_TOLERANCE)
                .groupBy("zone").agg(F.min(F.struct("code_postal", "border_deg")).alias("_best")))
        won = cut_lineage(best.select("zone", "_best.*", F.lit(len(filled) + 1).alias("round")))
        filled.append(won)
        if won.isEmpty():
            break
        taken = won.select("zone")
        codes = codes.union(won.select("zone", "code_postal"))
        edges = cut_lineage(edges.join(taken, "zone", "left_anti"))
    rounds = filled[0]
    for won in filled[1:]:
        rounds = rounds.union(won)
    return (zones.where("code_postal is null").select("code_iris")
            .join(rounds.withColumnRenamed("zone", "code_iris"), "code_iris", "left")
            .select("code_iris", "code_postal", "round", "border_deg"))
