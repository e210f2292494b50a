"""Reports over the inputs, the intermediate stages and the finished boundaries.

Each job is a function of (spark, tables_dir) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipcontours.functions.geometry import (
    st_area,
    st_astext,
    st_bbox,
    st_centroid,
    st_geometrytype,
    st_intersects,
    st_numparts,
    st_numpolygons,
    st_overlap_area,
    st_polygonal,
    st_shared_boundary,
)
from zipcontours.operators import assign as A
from zipcontours.operators.carve import overlapping_pairs
from zipcontours.operators.dissolve import dissolve
from zipcontours.operators.graph import connected_components
from zipcontours.operators.spatial import distinct_zone_shapes, spatial_join_contains
from zipcontours.operators.territories import join_small_areas
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.session import cut_lineage, prepare
from zipcontours.sources.tables import ADDRESSES_SCHEMA, Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(prepare(spark), tables_dir)


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with a row number ``_row``, materialised so every later use sees the same numbers."""
    return cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))


# ---- finished boundaries -----------------------------------------------------------


def boundary_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, parts, area and bounding box of every finished boundary."""
    r = new_build(spark, tables_dir).boundaries()
    b = st_bbox("geom")
    return (r.withColumn("_b", b)
            .select("code_postal", "tier", st_geometrytype("geom").alias("geom_type"),
                    F.when(F.col("geom").isNotNull(), st_numparts("geom")).alias("n_parts"),
                    F.when(F.col("geom").isNotNull(), st_area("geom")).alias("area_deg2"),
                    F.col("_b.xmin").alias("xmin"), F.col("_b.ymin").alias("ymin"),
                    F.col("_b.xmax").alias("xmax"), F.col("_b.ymax").alias("ymax")))


def _polygonal_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = new_build(spark, tables_dir).boundaries()
    return (r.select("code_postal", st_polygonal("geom").alias("shape"))
            .where(F.col("shape").isNotNull())
            .withColumn("bbox", st_bbox("shape")).where(F.col("bbox").isNotNull()))


OVERLAP_TOLERANCE = 1e-9


def boundary_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of codes whose finished boundaries share area.

    Up to OVERLAP_TOLERANCE of the smaller boundary is rounding along a common edge, not an overlap.
    """
    polys = cut_lineage(_polygonal_boundaries(spark, tables_dir).withColumn("area", st_area("shape")))
    a = polys.select(F.col("code_postal").alias("code_a"), "bbox")
    b = polys.select(F.col("code_postal").alias("code_b"), "bbox")
    pairs = overlapping_pairs(a, b, "code_a", "code_b", 0.05).where(F.col("code_a") < F.col("code_b"))
    ga = polys.select(F.col("code_postal").alias("code_a"), F.col("shape").alias("_ga"), F.col("area").alias("_aa"))
    gb = polys.select(F.col("code_postal").alias("code_b"), F.col("shape").alias("_gb"), F.col("area").alias("_ab"))
    return (pairs.join(ga, "code_a").join(gb, "code_b")
            .withColumn("overlap_deg2", st_overlap_area("_ga", "_gb"))
            .where(F.col("overlap_deg2") > OVERLAP_TOLERANCE * F.least("_aa", "_ab"))
            .select("code_a", "code_b", "overlap_deg2",
                    (F.col("overlap_deg2") / F.col("_aa")).alias("share_a"),
                    (F.col("overlap_deg2") / F.col("_ab")).alias("share_b")))


def reverse_geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address point located in the finished boundaries, compared with its own code."""
    t = _tables(spark, tables_dir)
    polys = _polygonal_boundaries(spark, tables_dir).select(F.col("code_postal").alias("found_code"), "shape", "bbox")
    pts = _numbered(t.addresses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                    .select("id", "code_postal", "lon", "lat"))
    found = spatial_join_contains(polys, pts, "found_code", cell_size=0.05).select("_row", "id", "code_postal", "found_code")
    missing = pts.join(found.select("_row"), "_row", "left_anti").select(
        "_row", "id", "code_postal", F.lit(None).cast("string").alias("found_code"))
    return (found.unionByName(missing)
            .select("id", "code_postal", "found_code",
                    F.coalesce(F.col("found_code") == F.col("code_postal"), F.lit(False)).alias("agrees")))


def postal_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources of every postal code seen anywhere and how it reached the result."""
    build = new_build(spark, tables_dir)
    t = _tables(spark, tables_dir)
    addr = (t.addresses.where(F.col("code_postal").isNotNull())
            .groupBy("code_postal").agg(F.count(F.lit(1)).alias("n_addresses")))
    dire = (t.directory.where(F.col("code_postal").isNotNull()).select("code_postal").distinct()
            .withColumn("in_directory", F.lit(True)))
    zones = (build.assigned().where(F.col("code_postal").isNotNull())
             .groupBy("code_postal").agg(F.count_distinct("code_iris").alias("n_zones")))
    clusters = (build.clustered().where(F.col("cid").isNotNull())
                .groupBy("code_postal").agg(F.count_distinct("cid").alias("n_clusters")))
    tiers = build.boundaries().select("code_postal", "tier")
    codes = addr.select("code_postal").union(dire.select("code_postal")).distinct()
    return (codes.join(addr, "code_postal", "left").join(dire, "code_postal", "left")
            .join(zones, "code_postal", "left").join(clusters, "code_postal", "left")
            .join(tiers, "code_postal", "left")
            .select("code_postal",
                    F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses"),
                    F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
                    F.coalesce("n_zones", F.lit(0)).cast("long").alias("n_zones"),
                    F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"),
                    "tier"))


def cluster_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: metric system, core and border counts and the bounds of its points."""
    c = new_build(spark, tables_dir).clustered().where(F.col("cid").isNotNull())
    return c.groupBy("code_postal", "cid").agg(
        F.first("srid").alias("srid"),
        F.count(F.when(F.col("role") == "core", 1)).alias("n_core"),
        F.count(F.when(F.col("role") == "border", 1)).alias("n_border"),
        F.min("lon").alias("lon_min"), F.min("lat").alias("lat_min"),
        F.max("lon").alias("lon_max"), F.max("lat").alias("lat_max"))


def boundary_hole_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-tier boundaries changed by carving or holding holes, to review before publication.

    One row per zone-tier code whose carved geometry lost area to the cluster hulls or has
    interior rings: its polygon and hole counts, the area of its smallest polygon (slivers left
    by carving show up here) and the area carved away, all in square degrees.
    """
    from zipcontours.functions.geometry import st_numholes, st_smallest_polygon_area

    build = new_build(spark, tables_dir)
    before = build.zone_tier().select("code_postal", st_area("geom").alias("_before"))
    after = build.boundaries().where(F.col("tier") == "zone")
    out = (after.join(before, "code_postal")
           .select("code_postal", st_numpolygons("geom").alias("n_polygons"), st_numholes("geom").alias("n_holes"),
                   st_smallest_polygon_area("geom").alias("smallest_part_deg2"),
                   (F.col("_before") - st_area("geom")).alias("carved_deg2")))
    return out.where((F.col("carved_deg2") > 0) | (F.col("n_holes") > 0))


def hull_point_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: its hull's type and how many of its points the hull fails to cover.

    A concave hull must contain every point of its cluster (on the boundary counts); any
    ``n_outside`` above 0 flags a hull that would drop addresses from the cluster tier.
    """
    from zipcontours.functions.geometry import st_covers_xy

    build = new_build(spark, tables_dir)
    hulls = build.hulls().select("code_postal", "cid", F.col("geom").alias("_hull"))
    pts = build.clustered().where(F.col("cid").isNotNull()).select("code_postal", "cid", "lon", "lat")
    return (pts.join(hulls, ["code_postal", "cid"])
            .groupBy("code_postal", "cid")
            .agg(F.first(st_geometrytype("_hull")).alias("hull_type"),
                 F.count(F.lit(1)).alias("n_points"),
                 F.count(F.when(~st_covers_xy("_hull", "lon", "lat"), 1)).alias("n_outside")))


# ---- zone-based analyses -------------------------------------------------------


def postal_code_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of zone-tier codes whose dissolved boundaries share an edge of positive length."""
    z = new_build(spark, tables_dir).zone_tier().select("code_postal", "geom").withColumn("bbox", st_bbox("geom"))
    a = z.select(F.col("code_postal").alias("code_a"), "bbox")
    b = z.select(F.col("code_postal").alias("code_b"), "bbox")
    pairs = overlapping_pairs(a, b, "code_a", "code_b", 0.05).where(F.col("code_a") < F.col("code_b"))
    ga = z.select(F.col("code_postal").alias("code_a"), F.col("geom").alias("_ga"))
    gb = z.select(F.col("code_postal").alias("code_b"), F.col("geom").alias("_gb"))
    return (pairs.join(ga, "code_a").join(gb, "code_b")
            .withColumn("shared_deg", st_shared_boundary("_ga", "_gb"))
            .where(F.col("shared_deg") > 0).select("code_a", "code_b", "shared_deg"))


def prospecting_territories(spark: SparkSession, tables_dir: str, least: int = 2000) -> DataFrame:
    """Neighbouring postal codes joined to territories with at least ``least`` addresses inside their zones."""
    t = _tables(spark, tables_dir)
    zones = t.zones.dropDuplicates(["code_iris"])
    assigned = A.assign_postal_codes(zones, t.directory, t.addresses).where("code_postal is not null")
    inside = A.zone_code_tallies(zones, t.addresses).groupBy("code_iris").agg(F.sum("n").alias("n"))
    codes = (assigned.select("code_iris", "code_postal").join(inside, "code_iris", "left")
             .groupBy("code_postal").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_addresses")))
    return join_small_areas(codes, postal_code_adjacency(spark, tables_dir), least)


def zone_code_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose zones form several disconnected pieces (zones touching are connected)."""
    assigned = new_build(spark, tables_dir).assigned()
    z = (assigned.where(F.col("code_postal").isNotNull()).dropDuplicates(["code_iris"])
         .select("code_postal", "code_iris", "shape").withColumn("bbox", st_bbox("shape")))
    z = cut_lineage(z.withColumn("node", F.dense_rank().over(Window.partitionBy("code_postal").orderBy("code_iris"))
                                 .cast("long")))
    a = z.select("code_postal", F.col("node").alias("src"), F.col("bbox"))
    b = z.select("code_postal", F.col("node").alias("dst"), F.col("bbox"))
    touching = _same_group_overlaps(a, b, "code_postal", "src", "dst", 0.05)
    ga = z.select("code_postal", F.col("node").alias("src"), F.col("shape").alias("_ga"))
    gb = z.select("code_postal", F.col("node").alias("dst"), F.col("shape").alias("_gb"))
    edges = (touching.join(ga, ["code_postal", "src"]).join(gb, ["code_postal", "dst"])
             .where(st_intersects("_ga", "_gb")).select("code_postal", "src", "dst"))
    comp = connected_components(z.select("code_postal", "node"), edges, ["code_postal"])
    labelled = comp.join(z.select("code_postal", "node", "code_iris"), ["code_postal", "node"])
    first_label = labelled.where(F.col("node") == 1).select("code_postal", F.col("label").alias("_first"))
    return (labelled.join(first_label, "code_postal")
            .groupBy("code_postal")
            .agg(F.count(F.lit(1)).alias("n_zones"), F.count_distinct("label").alias("n_pieces"),
                 F.min(F.when(F.col("label") != F.col("_first"), F.col("code_iris"))).alias("detached_zone")))


def _same_group_overlaps(a: DataFrame, b: DataFrame, group: str, left_id: str, right_id: str,
                         cell_size: float) -> DataFrame:
    """Pairs within ``group`` whose bounding boxes intersect (inclusive), left id below right id."""
    li = _group_index(a, group, left_id, "_lb", cell_size)
    ri = _group_index(b, group, right_id, "_rb", cell_size)
    pairs = li.join(ri, [group, "cx", "cy"]).where(F.col(left_id) < F.col(right_id))
    lb, rb = F.col("_lb"), F.col("_rb")
    ix0 = F.greatest(lb.xmin, rb.xmin)
    iy0 = F.greatest(lb.ymin, rb.ymin)
    hit = (ix0 <= F.least(lb.xmax, rb.xmax)) & (iy0 <= F.least(lb.ymax, rb.ymax))
    home = ((F.floor(ix0 / F.lit(cell_size)).cast("long") == F.col("cx"))
            & (F.floor(iy0 / F.lit(cell_size)).cast("long") == F.col("cy")))
    return pairs.where(hit & home).select(group, left_id, right_id)


def _group_index(df: DataFrame, group: str, id_col: str, box_name: str, cell_size: float) -> DataFrame:
    b = F.col(box_name)

    def cell(c):
        return F.floor(c / F.lit(cell_size)).cast("long")

    return (df.select(group, id_col, F.col("bbox").alias(box_name))
            .select(group, id_col, box_name, F.explode(F.sequence(cell(b.xmin), cell(b.xmax))).alias("cx"),
                    cell(b.ymin).alias("_y0"), cell(b.ymax).alias("_y1"))
            .select(group, id_col, box_name, "cx", F.explode(F.sequence("_y0", "_y1")).alias("cy")))


def municipality_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dissolved outline per municipality code."""
    t = _tables(spark, tables_dir)
    z = distinct_zone_shapes(t.zones).select("code_insee", "code_iris", "shape")
    o = dissolve(z, ["code_insee"], "shape", "geom", [F.count_distinct("code_iris").alias("n_zones")])
    return o.select("code_insee", "n_zones", st_numpolygons("geom").alias("n_polygons"),
                    st_area("geom").alias("area_deg2"), st_astext("geom").alias("geom"))


def municipality_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area centroid of each municipality outline."""
    t = _tables(spark, tables_dir)
    z = distinct_zone_shapes(t.zones).select("code_insee", "code_iris", "shape")
    o = dissolve(z, ["code_insee"], "shape", "geom", [F.count_distinct("code_iris").alias("n_zones")])
    return (o.withColumn("_c", st_centroid("geom"))
            .select("code_insee", "n_zones", F.col("_c.x").alias("lon"), F.col("_c.y").alias("lat")))


def zone_vote_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two leading codes of each zone's vote and how far apart they are."""
    t = _tables(spark, tables_dir)
    ranked = A.rank_tallies(A.zone_code_tallies(t.zones, t.addresses))
    w = Window.partitionBy("code_iris")
    ranked = ranked.withColumn("_total", F.sum("n").over(w))
    out = ranked.groupBy("code_iris").agg(
        F.first(F.when(F.col("rank") == 1, F.col("code_postal")), ignorenulls=True).alias("first"),
        F.max(F.when(F.col("rank") == 1, F.col("n"))).alias("n_first"),
        F.first(F.when(F.col("rank") == 2, F.col("code_postal")), ignorenulls=True).alias("second"),
        F.max(F.when(F.col("rank") == 2, F.col("n"))).alias("n_second"),
        F.first("_total").alias("_total"))
    return out.select("code_iris", "first", "n_first", "second", "n_second",
                      (F.col("n_first") - F.coalesce("n_second", F.lit(0))).alias("margin"),
                      (F.col("n_first") / F.col("_total")).alias("share_first"))


def address_zone_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose code differs from the code their zone received."""
    t = _tables(spark, tables_dir)
    zones = A.assign_postal_codes(t.zones, t.directory, t.addresses).dropDuplicates(["code_iris"]).where(
        F.col("code_postal").isNotNull()).select("code_iris", F.col("code_postal").alias("zone_code"))
    shapes = distinct_zone_shapes(t.zones).select("code_iris", "shape", "bbox")
    pairs = spatial_join_contains(shapes, t.addresses.select("id", "code_postal", "lon", "lat"), "code_iris")
    return (pairs.join(zones, "code_iris")
            .where(F.col("code_postal").isNull() | (F.col("code_postal") != F.col("zone_code")))
            .select("id", "code_postal", "code_iris", "zone_code"))


def addresses_outside_own_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address points lying in no zone of their own municipality, with the municipality found."""
    t = _tables(spark, tables_dir)
    shapes = distinct_zone_shapes(t.zones).select("code_iris", F.col("code_insee").alias("zone_insee"), "shape", "bbox")
    pts = _numbered(t.addresses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                    .select("id", "code_insee", "lon", "lat"))
    found = spatial_join_contains(shapes, pts, "code_iris").join(shapes.select("code_iris", "zone_insee"), "code_iris")
    per_row = found.groupBy("_row").agg(
        F.max((F.col("zone_insee") == F.col("code_insee")).cast("int")).alias("_own"),
        F.min("zone_insee").alias("found_code_insee"))
    return (pts.join(per_row, "_row", "left")
            .where(F.coalesce(F.col("_own"), F.lit(0)) == 0)
            .select("id", "code_insee", "lon", "lat", "found_code_insee"))


def unassigned_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones left without a code, with the reason and the evidence."""
    t = _tables(spark, tables_dir)
    assigned = A.assign_postal_codes(t.zones, t.directory, t.addresses)
    open_zones = assigned.where(F.col("code_postal").isNull()).dropDuplicates(["code_iris"]).select(
        "code_iris", "code_insee")
    inside = (A.zone_code_tallies(t.zones, t.addresses).groupBy("code_iris")
              .agg(F.sum("n").alias("n_addresses")))
    cands = A.directory_candidates(t.directory).select(F.col("key").alias("_key"), "n_candidates")
    return (open_zones.join(inside, "code_iris", "left")
            .withColumn("_key", A.strip_leading_zeros("code_insee"))
            .join(cands, "_key", "left")
            .select("code_iris", "code_insee",
                    F.when(F.col("n_addresses") > 0, F.lit("null_won")).otherwise(F.lit("no_address")).alias("reason"),
                    F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses"),
                    F.coalesce("n_candidates", F.lit(0)).cast("int").alias("n_candidates")))


def codes_lost_by_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory codes of municipalities that went to the vote and that no zone received."""
    t = _tables(spark, tables_dir)
    assigned = A.assign_postal_codes(t.zones, t.directory, t.addresses)
    voted = (assigned.where(F.col("method").isNull() | (F.col("method") == "vote"))
             .select("code_insee").distinct().withColumn("_key", A.strip_leading_zeros("code_insee")))
    cands = (t.directory.where(F.col("code_postal").isNotNull())
             .select(A.strip_leading_zeros("code_commune_insee").alias("_key"), "code_postal").distinct())
    won = assigned.where(F.col("code_postal").isNotNull()).select(F.col("code_postal").alias("_won")).distinct()
    addr = (t.addresses.where(F.col("code_postal").isNotNull())
            .groupBy(A.strip_leading_zeros("code_insee").alias("_key"), "code_postal")
            .agg(F.count(F.lit(1)).alias("n_addresses")))
    return (voted.join(cands, "_key")
            .join(won, F.col("code_postal") == F.col("_won"), "left_anti")
            .join(addr, ["_key", "code_postal"], "left")
            .select("code_insee", "code_postal", F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses")))


# ---- municipality and directory checks --------------------------------------------


def municipality_postal_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality / postal code pairs from addresses and directory, with address shares."""
    t = _tables(spark, tables_dir)
    addr = (t.addresses.where(F.col("code_postal").isNotNull())
            .groupBy(A.strip_leading_zeros("code_insee").alias("code_insee"), "code_postal")
            .agg(F.count(F.lit(1)).alias("n_addresses")))
    dire = (t.directory.where(F.col("code_postal").isNotNull())
            .select(A.strip_leading_zeros("code_commune_insee").alias("code_insee"), "code_postal").distinct()
            .withColumn("in_directory", F.lit(True)))
    both = addr.join(dire, ["code_insee", "code_postal"], "full")
    w = Window.partitionBy("code_insee")
    n = F.coalesce("n_addresses", F.lit(0)).cast("long")
    total = F.sum(n).over(w)
    return both.select("code_insee", "code_postal", n.alias("n_addresses"),
                       F.when(total > 0, n / total).alias("share"),
                       F.coalesce("in_directory", F.lit(False)).alias("in_directory"))


def directory_address_code_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes found only in the directory or only in the addresses."""
    t = _tables(spark, tables_dir)
    addr = (t.addresses.where(F.col("code_postal").isNotNull())
            .groupBy(A.strip_leading_zeros("code_insee").alias("code_insee"), "code_postal")
            .agg(F.count(F.lit(1)).alias("n_addresses")))
    dire = (t.directory.where(F.col("code_postal").isNotNull())
            .select(A.strip_leading_zeros("code_commune_insee").alias("code_insee"), "code_postal").distinct()
            .withColumn("_d", F.lit(True)))
    both = addr.join(dire, ["code_insee", "code_postal"], "full")
    return (both.where(F.col("n_addresses").isNull() | F.col("_d").isNull())
            .select("code_insee", "code_postal",
                    F.when(F.col("_d").isNull(), F.lit("addresses_only")).otherwise(F.lit("directory_only")).alias("side"),
                    F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses")))


def municipality_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes listed more than once, with their types and regions."""
    t = _tables(spark, tables_dir)
    return (t.municipalities.groupBy("com")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("typecom")).alias("typecoms"),
                 F.array_sort(F.collect_set("reg")).alias("regs"),
                 F.max(F.col("reg").isNull()).alias("has_null_reg"))
            .where(F.col("n_rows") > 1))


def duplicate_address_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ids occurring more than once: exact repeats versus conflicting records.

    Only plain aggregates: per column the minimum, maximum and non-NULL count tell whether
    the id's values differ (NULLs equal to each other), so no group is gathered in one task.
    """
    t = _tables(spark, tables_dir)
    a = t.addresses
    dup = a.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    rows = a.join(dup.select("id"), "id", "left_semi")
    cols = [f.name for f in ADDRESSES_SCHEMA.fields]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_nn_{c}")]
    per = rows.groupBy("id").agg(*aggs)
    differs = [F.when((F.col(f"_mn_{c}") != F.col(f"_mx_{c}"))
                      | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("n_rows"))), F.lit(c))
               for c in sorted(cols)]
    distinct_rows = rows.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (per.join(distinct_rows, "id")
            .select("id", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"),
                    F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing")))


def zone_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones needing attention: invalid rings, repeated vertices, repeated deliveries."""
    from zipcontours.functions.geometry import st_geomfromwkt, st_repeated_vertex, st_self_intersects

    t = _tables(spark, tables_dir)
    z = t.zones
    distinct_rows = z.distinct().groupBy("code_iris").agg(F.count(F.lit(1)).alias("_variants"))
    shapes = (z.dropDuplicates(["code_iris", "wkt"])
              .withColumn("_g", st_geomfromwkt("wkt"))
              .groupBy("code_iris")
              .agg(F.max(st_self_intersects("_g")).alias("self_intersects"),
                   F.max(st_repeated_vertex("_g")).alias("repeated_vertex")))
    counts = z.groupBy("code_iris").agg(F.count(F.lit(1)).alias("n_rows"))
    out = (counts.join(distinct_rows, "code_iris").join(shapes, "code_iris")
           .select("code_iris", "n_rows", (F.col("n_rows") > 1).alias("duplicated"),
                   (F.col("_variants") > 1).alias("conflicting"), "self_intersects", "repeated_vertex"))
    return out.where(F.col("duplicated") | F.col("conflicting") | F.col("self_intersects") | F.col("repeated_vertex"))

