"""Joining neighbouring areas until each group is large enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.operators.fill import LENGTH_TOLERANCE
from zipcontours.operators.graph import connected_components
from zipcontours.session import cut_lineage

#: Up to so many picks of a round are joined by one task.
SMALL_GRAPH = 200_000


def join_small_areas(areas: DataFrame, borders: DataFrame, least: int) -> DataFrame:
    """Add ``territory`` and ``territory_addresses`` to ``areas`` (``code_postal``, unique, and ``n_addresses``).

    ``borders`` has each pair of neighbours once: ``code_a``, ``code_b`` and ``shared_deg``. In each round every
    territory with fewer than ``least`` addresses picks the neighbour it shares the longest border with, of
    equal ones that with the lowest code, and all territories linked by picks become one, named by its lowest code.
    Rounds end when no small territory has a neighbour. Each one at least halves the number of small territories
    that have one, so there are few rounds, and borders inside a territory are dropped on the way.
    """
    areas = cut_lineage(areas.select("code_postal", "n_addresses", F.col("code_postal").alias("territory"),
                                     F.monotonically_increasing_id().alias("node")))
    nodes = areas.select(F.col("code_postal").alias("territory"), "node")
    links = cut_lineage(borders.select(F.col("code_a").alias("a"), F.col("code_b").alias("b"), F.col("shared_deg").alias("length"))
                        .union(borders.select("code_b", "code_a", "shared_deg")))
    while True:
        totals = areas.groupBy("territory").agg(F.sum("n_addresses").alias("territory_addresses"))
        small = totals.where(F.col("territory_addresses") < least).select(F.col("territory").alias("a"))
        longest = F.max("length").over(Window.partitionBy("a"))
        picks = cut_lineage(links.join(small, "a").withColumn("longest", longest)
                            .where(F.col("length") >= F.col("longest") - LENGTH_TOLERANCE).groupBy("a").agg(F.min("b").alias("b")))
        if picks.isEmpty():
            return areas.join(totals, "territory").select("code_postal", "territory", "n_addresses", "territory_addresses")
        edges = (picks.join(nodes.select(F.col("territory").alias("a"), F.col("node").alias("src")), "a")
                 .join(nodes.select(F.col("territory").alias("b"), F.col("node").alias("dst")), "b")
                 .select(F.lit(0).alias("graph"), "src", "dst"))
        current = nodes.join(areas.select("territory").distinct(), "territory").withColumn("graph", F.lit(0))
        joined = connected_components(current.select("graph", "node"), edges, ["graph"], small=SMALL_GRAPH)
        labels = current.join(joined.select("node", "label"), "node")
        names = labels.groupBy("label").agg(F.min("territory").alias("name"))
        named = cut_lineage(labels.join(names, "label").select("territory", "name"))
        areas = cut_lineage(areas.join(named, "territory").select("code_postal", "n_addresses", F.col("name").alias("territory")))
        links = cut_lineage(
            links.join(named.select(F.col("territory").alias("a"), F.col("name").alias("_a")), "a")
            .join(named.select(F.col("territory").alias("b"), F.col("name").alias("_b")), "b").where("_a != _b")
            .groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("length").alias("length")))
