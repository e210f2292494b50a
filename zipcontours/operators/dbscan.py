"""Exact grid-based DBSCAN on projected points, built from joins and aggregates.

Semantics: within each group, a point is *core* when at least ``min_points`` points
(itself included) lie within ``eps`` (inclusive). Cores within ``eps`` of each other share
a cluster, transitively. A non-core point within ``eps`` of a core is *border* and joins the
lowest-numbered such cluster; any other point is *noise* with a NULL ``cid``. Clusters are
numbered from 0 within ``number_within`` by the remaining group columns, then by their
smallest core point (x, then y).

No point self-join over a whole group and no group collected into one task:

* Core test. On a grid of side eps/sqrt(2) any two points of one cell are within eps, so a
  cell holding ``min_points`` points is all core. Only points of sparser cells (fewer than
  ``min_points`` each) count neighbours in the 21 cells that can reach them, so the pairs
  formed are at most about 21 * ``min_points`` per point of the data.
* Connectivity. Core points are put on a finer grid of side eps/(2*sqrt(2)). Cores of one
  fine cell are within eps/2 of each other; two fine cells whose farthest points are within
  eps are certainly linked; cells that can never be within eps are never linked. Components
  of the certain links are found first; only cell pairs in the uncertain band that still lie
  in different components are checked, by ever smaller parts of the cells.
* Borders. Non-core points test the core cells around them, by whole cell where the cell is
  certainly in reach and point by point only in the uncertain band.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.operators.graph import connected_components
from zipcontours.session import cut_lineage

_MASK32 = 0xFFFFFFFF

#: Links between cells that one task may join to components.
SMALL_GRAPH = 200_000
#: Two cells with no more pairs of points than this are compared point by point.
FEW_PAIRS = 4096


def _offsets(pred) -> list[tuple[int, int]]:
    return [(dx, dy) for dx in range(-4, 5) for dy in range(-4, 5) if pred(dx, dy)]


# Coarse cells (side eps/sqrt(2)) that can hold a point within eps: the 5x5 block minus corners.
COARSE_REACH = _offsets(lambda dx, dy: abs(dx) <= 2 and abs(dy) <= 2 and not (abs(dx) == 2 and abs(dy) == 2))
# Fine cells (side eps/(2*sqrt(2))): certainly within eps when the farthest corners are, i.e.
# (|dx|+1)^2 + (|dy|+1)^2 <= 8; possibly within eps up to a gap of eps, i.e. |dx|, |dy| <= 3.
FINE_CERTAIN = _offsets(lambda dx, dy: (dx, dy) != (0, 0) and (abs(dx) + 1) ** 2 + (abs(dy) + 1) ** 2 <= 8)
FINE_REACH = _offsets(lambda dx, dy: max(abs(dx) - 1, 0) ** 2 + max(abs(dy) - 1, 0) ** 2 <= 8)
FINE_UNCERTAIN = [o for o in FINE_REACH if o not in FINE_CERTAIN and o != (0, 0)]


def _half(offs):
    return [(dx, dy) for dx, dy in offs if (dx, dy) > (0, 0)]


def _offset_array(offs):
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offs])


def _node(cx, cy):
    """Pack two int cell indices into one long id."""
    return F.shiftleft(cx.cast("long"), 32).bitwiseOR(cy.cast("long").bitwiseAND(F.lit(_MASK32)))


def _linked_cells(pairs: DataFrame, core: DataFrame, g: list[str], side: float, eps2: float) -> DataFrame:
    """Those of ``pairs`` of cells (``_fx``, ``_fy`` and ``_bx``, ``_by``) that hold two points within reach.

    The boxes around the cells' points decide most pairs. Where they don't and there are many points, both cells are
    cut in four and their parts compared: only parts along the edge of reach stay open, so the work grows with the
    points and not with their pairs. Pairs of few points are compared one by one.
    """
    a, b = F.col("_a"), F.col("_b")
    gap = (F.greatest(F.lit(0.0), a["x0"] - b["x1"], b["x0"] - a["x1"]) ** 2 + F.greatest(F.lit(0.0), a["y0"] - b["y1"], b["y0"] - a["y1"]) ** 2)
    reach = (F.greatest(a["x1"] - b["x0"], b["x1"] - a["x0"]) ** 2 + F.greatest(a["y1"] - b["y0"], b["y1"] - a["y0"]) ** 2)
    near = ((F.col("_x") - F.col("_x2")) ** 2 + (F.col("_y") - F.col("_y2")) ** 2) <= F.lit(eps2)
    found = []
    points = core.select(*g, "_fx", "_fy", "_x", "_y")
    while True:
        boxes = points.groupBy(*g, "_fx", "_fy").agg(F.struct(
            F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1"), F.count("*").alias("n")).alias("_a"))
        others = boxes.withColumnsRenamed({"_fx": "_bx", "_fy": "_by", "_a": "_b"})
        judged = cut_lineage(pairs.join(boxes, g + ["_fx", "_fy"]).join(others, g + ["_bx", "_by"]).where(gap <= eps2).select(
            *pairs.columns, (reach <= eps2).alias("_sure"), (a["n"] * b["n"]).alias("_n")))
        found.append(judged.where("_sure").select(*g, "_la", "_lb"))
        few = judged.where(~F.col("_sure") & (F.col("_n") <= FEW_PAIRS))
        second = points.withColumnsRenamed({"_fx": "_bx", "_fy": "_by", "_x": "_x2", "_y": "_y2"})
        found.append(few.join(points, g + ["_fx", "_fy"]).join(second, g + ["_bx", "_by"]).where(near).select(*g, "_la", "_lb"))
        many = judged.where(~F.col("_sure") & (F.col("_n") > FEW_PAIRS))
        if many.isEmpty():
            return reduce(DataFrame.union, found)
        # Components already joined need no further look.
        many = many.join(judged.where("_sure").select(*g, "_la", "_lb").distinct(), g + ["_la", "_lb"], "left_anti")
        side /= 2
        quarters = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
        pairs = many.withColumn("_p", F.explode(quarters)).withColumn("_q", F.explode(quarters)).select(
            *g, (2 * F.col("_fx") + F.col("_p.i")).alias("_fx"), (2 * F.col("_fy") + F.col("_p.j")).alias("_fy"),
            (2 * F.col("_bx") + F.col("_q.i")).alias("_bx"), (2 * F.col("_by") + F.col("_q.j")).alias("_by"), "_la", "_lb")
        points = points.select(*g, F.floor(F.col("_x") / side).cast("long").alias("_fx"), F.floor(F.col("_y") / side).cast("long").alias("_fy"), "_x", "_y")


def cluster_dbscan(points: DataFrame, group_cols: list[str], key_cols: list[str], x: str = "x", y: str = "y",
           eps: float = 2000.0, min_points: int = 5, number_within: list[str] | None = None) -> DataFrame:
    """Cluster ``points`` per ``group_cols``; returns the input columns plus ``cid`` and ``role``.

    ``group_cols`` must be non-NULL; ``group_cols`` + ``key_cols`` identify a row (key values may
    be NULL). ``number_within`` (default: ``group_cols``) is the prefix of groups inside which
    cluster ids restart at 0.
    """
    g = list(group_cols)
    k = list(key_cols)
    number_within = list(number_within or g)
    order_rest = [c for c in g if c not in number_within]
    eps2 = float(eps) * float(eps)
    coarse = float(eps) / math.sqrt(2.0)
    fine = float(eps) / (2.0 * math.sqrt(2.0))

    everything = points.select(*g, *k, F.col(x).alias("_x"), F.col(y).alias("_y"))
    # A point without finite coordinates is within eps of nothing: it is noise.
    finite = F.coalesce((F.abs("_x") < F.lit(float("inf"))) & (F.abs("_y") < F.lit(float("inf"))), F.lit(False))
    unplaced = everything.where(~finite).select(*g, *k, "_x", "_y", F.lit(None).cast("int").alias("cid"),
                                                  F.lit("noise").alias("role"))
    pts = everything.where(finite)
    pts = (pts.withColumn("_ccx", F.floor(F.col("_x") / coarse).cast("long"))
           .withColumn("_ccy", F.floor(F.col("_y") / coarse).cast("long")))

    # ---- core test ---------------------------------------------------------
    cell_n = pts.groupBy(*g, "_ccx", "_ccy").agg(F.count(F.lit(1)).alias("_n"))
    pts_n = pts.join(cell_n, g + ["_ccx", "_ccy"])
    dense_core = pts_n.where(F.col("_n") >= min_points).select(*g, *k, "_x", "_y")
    sparse = pts_n.where(F.col("_n") < min_points).drop("_n")
    probe = (sparse.select("*", F.explode(_offset_array(COARSE_REACH)).alias("_o"))
             .select(*g, *k, "_x", "_y", (F.col("_ccx") + F.col("_o.dx")).alias("_ccx"),
                     (F.col("_ccy") + F.col("_o.dy")).alias("_ccy")))
    others = pts.select(*g, "_ccx", "_ccy", F.col("_x").alias("_x2"), F.col("_y").alias("_y2"))
    near = ((F.col("_x") - F.col("_x2")) ** 2 + (F.col("_y") - F.col("_y2")) ** 2) <= F.lit(eps2)
    counts = (probe.join(others, g + ["_ccx", "_ccy"]).where(near)
              .groupBy(*g, *k, "_x", "_y").agg(F.count(F.lit(1)).alias("_nn")))
    counts = cut_lineage(counts)
    sparse_core = counts.where(F.col("_nn") >= min_points).select(*g, *k, "_x", "_y")
    non_core = counts.where(F.col("_nn") < min_points).select(*g, *k, "_x", "_y")

    core = (dense_core.union(sparse_core)
            .withColumn("_fx", F.floor(F.col("_x") / fine).cast("long"))
            .withColumn("_fy", F.floor(F.col("_y") / fine).cast("long")))
    core = cut_lineage(core)

    # ---- connectivity on the fine grid --------------------------------------------
    cells = (core.groupBy(*g, "_fx", "_fy")
             .agg(F.min(F.struct("_x", "_y")).alias("_first"))
             .withColumn("node", _node(F.col("_fx"), F.col("_fy"))))
    cells = cut_lineage(cells)
    cell_ids = cells.select(*g, F.col("_fx").alias("_bx"), F.col("_fy").alias("_by"), F.col("node").alias("dst"))

    def cell_pairs(offs):
        return (cells.select(*g, "_fx", "_fy", F.col("node").alias("src"),
                             F.explode(_offset_array(_half(offs))).alias("_o"))
                .select(*g, "_fx", "_fy", "src", (F.col("_fx") + F.col("_o.dx")).alias("_bx"),
                        (F.col("_fy") + F.col("_o.dy")).alias("_by"))
                .join(cell_ids, g + ["_bx", "_by"]))

    certain = cell_pairs(FINE_CERTAIN).select(*g, "src", "dst")
    first = connected_components(cells.select(*g, "node"), certain, g, small=SMALL_GRAPH)

    lab_a = first.select(*g, F.col("node").alias("src"), F.col("label").alias("_la"))
    lab_b = first.select(*g, F.col("node").alias("dst"), F.col("label").alias("_lb"))
    open_pairs = (cell_pairs(FINE_UNCERTAIN).join(lab_a, g + ["src"]).join(lab_b, g + ["dst"])
                  .where(F.col("_la") != F.col("_lb"))
                  .select(*g, "_fx", "_fy", "_bx", "_by", "_la", "_lb"))
    linked = _linked_cells(open_pairs, core, g, fine, eps2).select(
        *g, F.col("_la").alias("src"), F.col("_lb").alias("dst")).distinct()
    comp_nodes = first.select(*g, F.col("label").alias("node")).distinct()
    second = connected_components(comp_nodes, linked, g, small=SMALL_GRAPH)
    cell_label = (first.join(second.select(*g, F.col("node").alias("label"), F.col("label").alias("_final")),
                             g + ["label"])
                  .select(*g, "node", F.col("_final").alias("_comp")))

    # ---- numbering -----------------------------------------------------------------
    comps = (cells.join(cell_label, g + ["node"])
             .groupBy(*g, "_comp").agg(F.min("_first").alias("_first")))
    w = Window.partitionBy(*number_within).orderBy(*order_rest, F.col("_first._x"), F.col("_first._y"))
    comps = comps.withColumn("cid", (F.row_number().over(w) - 1).cast("int")).select(*g, "_comp", "cid")
    cell_cid = cut_lineage(cells.join(cell_label, g + ["node"]).join(comps, g + ["_comp"])
                           .select(*g, "_fx", "_fy", "cid"))

    core_out = core.join(cell_cid, g + ["_fx", "_fy"]).select(*g, *k, "_x", "_y", "cid",
                                                               F.lit("core").alias("role"))

    # ---- borders -----------------------------------------------------------------
    nc = (non_core.withColumn("_px", F.floor(F.col("_x") / fine).cast("long"))
          .withColumn("_py", F.floor(F.col("_y") / fine).cast("long")))
    around = (nc.select("*", F.explode(_offset_array(FINE_REACH)).alias("_o"))
              .select(*g, *k, "_x", "_y", (F.col("_px") + F.col("_o.dx")).alias("_fx"),
                      (F.col("_py") + F.col("_o.dy")).alias("_fy"))
              .join(cell_cid, g + ["_fx", "_fy"]))
    far_x = F.greatest(F.abs(F.col("_x") - F.col("_fx") * fine), F.abs(F.col("_x") - (F.col("_fx") + 1) * fine))
    far_y = F.greatest(F.abs(F.col("_y") - F.col("_fy") * fine), F.abs(F.col("_y") - (F.col("_fy") + 1) * fine))
    whole = (far_x ** 2 + far_y ** 2) <= F.lit(eps2)
    sure = around.where(whole).select(*g, *k, "_x", "_y", "cid")
    check = (around.where(~whole)
             .join(core.select(*g, "_fx", "_fy", F.col("_x").alias("_x2"), F.col("_y").alias("_y2")),
                   g + ["_fx", "_fy"])
             .where(near).select(*g, *k, "_x", "_y", "cid"))
    border_out = (non_core.withColumn("cid", F.lit(None).cast("int")).union(sure).union(check)
                  .groupBy(*g, *k, "_x", "_y").agg(F.min("cid").alias("cid"))
                  .withColumn("role", F.when(F.col("cid").isNull(), F.lit("noise")).otherwise(F.lit("border"))))

    return (core_out.union(border_out.select(*g, *k, "_x", "_y", "cid", "role")).union(unplaced)
            .withColumnRenamed("_x", x).withColumnRenamed("_y", y))
