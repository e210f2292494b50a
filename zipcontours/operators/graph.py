"""Connected components over an edge table, as iterated DataFrame joins.

The rounds alternate the Large-Star and Small-Star steps of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014). Each step rewires every edge toward the
smallest node it can see: a min-aggregate per node and a join, with no node's neighbours
gathered in one place. When the edge set stops changing, every component is a star around
its smallest node. Nodes are ordered by a hash of their id (then the id), which keeps the
number of rounds small whatever the layout of the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label every node of the edges with its component's smallest one, by (``p``, ``n``) within its group."""
    edges = pd.concat(batches, ignore_index=True)
    group = [c for c in edges.columns if c not in ("ap", "an", "bp", "bn")]
    ends = pd.concat([edges[[*group, "ap", "an"]].set_axis([*group, "p", "n"], axis=1),
                      edges[[*group, "bp", "bn"]].set_axis([*group, "p", "n"], axis=1)], ignore_index=True)
    nodes = ends.drop_duplicates().sort_values(["p", "n"], ignore_index=True)
    number = ends.merge(nodes.reset_index(names="_i"), how="left")["_i"].to_numpy()
    above = list(range(len(nodes)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for a, b in zip(number[: len(edges)].tolist(), number[len(edges) :].tolist()):
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    found = nodes[group].copy()
    found["node"], found["label"] = nodes["n"], nodes["n"].to_numpy()[[top(i) for i in range(len(nodes))]]
    yield found


def connected_components(nodes: DataFrame, edges: DataFrame, group_cols: list[str],
                         node: str = "node", src: str = "src", dst: str = "dst", small: int = 0) -> DataFrame:
    """Label every node with one node id of its component, the same for the whole component.

    ``nodes`` has ``group_cols`` + ``node`` (a long, unique within its group); ``edges`` has
    ``group_cols`` + ``src`` + ``dst``. Every round's edge set is written to the
    shared work folder, so lineage does not grow with the rounds. As soon as the counted edges are no more than
    ``small``, one task joins them and saves the remaining rounds. Returns ``group_cols``, ``node``, ``label``.
    """
    g = list(group_cols)

    def key(c):
        return F.struct(F.xxhash64(*[F.col(x) for x in g], c).alias("p"), c.alias("n"))

    def edge_state(df):
        """Size and checksum of an edge set, in one pass: equal sets have equal ones."""
        h = F.xxhash64(*g, "a", "b")
        return df.agg(F.count("*").alias("n"), F.sum(h.cast("decimal(38,0)")).alias("sum"), F.bit_xor(h).alias("xor")).first()

    base = nodes.select(*g, F.col(node).alias("node")).distinct()
    e = (edges.select(*g, key(F.col(src)).alias("a"), key(F.col(dst)).alias("b"))
         .where(F.col("a") != F.col("b")))
    e = cut_lineage(e.select(*g, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = edge_state(e)
    if not state["n"]:
        return base.withColumn("label", F.col("node"))

    def labelled(star):
        return (base.join(star, g + ["node"], "left")
                .select(*g, "node", F.coalesce("label", "node").alias("label")))

    def in_one_task(df):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in g)
        flat = df.select(*g, F.col("a.p").alias("ap"), F.col("a.n").alias("an"), F.col("b.p").alias("bp"), F.col("b.n").alias("bn"))
        return cut_lineage(flat.coalesce(1).mapInPandas(_joined, f"{schema}{', ' if schema else ''}node bigint, label bigint"))

    def both(df):
        return df.select(*g, F.col("a").alias("u"), F.col("b").alias("v")).union(
            df.select(*g, F.col("b").alias("u"), F.col("a").alias("v")))

    def normalised(df):
        return (df.where(F.col("a") != F.col("b"))
                .select(*g, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def large_star(df):
        b = both(df)
        m = b.groupBy(*g, "u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
        return normalised(b.where(F.col("v") > F.col("u")).join(m, g + ["u"])
                          .select(*g, F.col("v").alias("a"), F.col("_m").alias("b")))

    def small_star(df):
        b = both(df).where(F.col("v") < F.col("u"))
        m = b.groupBy(*g, "u").agg(F.min("v").alias("_m"))
        moved = b.join(m, g + ["u"]).select(*g, F.col("v").alias("a"), F.col("_m").alias("b"))
        own = m.select(*g, F.col("u").alias("a"), F.col("_m").alias("b"))
        return normalised(moved.union(own))

    while True:
        if state["n"] <= small:
            return labelled(in_one_task(e))
        nxt = cut_lineage(small_star(large_star(e)))
        seen, state = state, edge_state(nxt)
        e = nxt
        if state == seen:
            break
    star = both(e).groupBy(*g, "u").agg(F.min("v").alias("_m")).select(
        *g, F.col("u.n").alias("node"), F.least("u", "_m").getField("n").alias("label"))
    return labelled(star)
