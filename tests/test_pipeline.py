"""The staged boundary build on small hand-made tables and on the smallest test tables."""

import os

import pytest
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_area, st_astext, st_geomfromwkt, st_isempty, st_overlap_area, st_polygonal
from zipcontours.operators.carve import carve, centroid_fallback
from zipcontours.operators.merge import ConstraintViolation, validate_codes
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.build import BoundaryBuild, BuildStopped, result_view
from zipcontours.sources.tables import SCHEMAS


def square(x0, y0, s=0.01):
    return f"MULTIPOLYGON ((({x0} {y0}, {x0 + s} {y0}, {x0 + s} {y0 + s}, {x0} {y0 + s}, {x0} {y0})))"


def write_tables(spark, folder, zones, addresses, directory, municipalities):
    region = [("Guadeloupe", "1", 2970), ("Martinique", "2", 2973), ("Guyane", "3", 2972),
              ("La Réunion", "4", 2975), ("Mayotte", "6", 4471)]
    data = {"census_zones": zones, "addresses": addresses, "postal_directory": directory,
            "municipalities": municipalities, "region_projections": region}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def address(code_postal, code_insee, lon, lat, i):
    return (f"{code_insee}_{i}", None, str(i), None, "Rue", code_postal, code_insee, "Ville", None, None,
            None, None, lon, lat, "entrée", None, None, "VILLE", "RUE", "src", "src", "1", None)


def muni(com, reg="11"):
    return ("COM", com, reg, "01", None, None, "0", "VILLE", "Ville", "Ville", None, None)


def small_tables(spark, folder):
    # Made-up zones, addresses, directory rows and municipalities for the test.
    zones = [(square(2.0, 45.0), "01001", "Ville", "0000", "010010000", "Ville"),
             (square(2.01, 45.0), "01002", "Autre", "0000", "010020000", "Autre")]
    addrs = []
    # A dense group of a code no zone receives: it becomes a cluster inside zone 01001.
    for i in range(8):
        addrs.append(address("01999", "01001", 2.002 + 0.0005 * i, 45.002 + 0.0003 * (i % 3), i))
    # Zone 01002 votes for 01200.
    for i in range(3):
        addrs.append(address("01200", "01002", 2.015, 45.005, 100 + i))
    # A code seen only in two addresses, far from everything: no zone, no cluster.
    addrs.append(address("01777", "01002", 2.5, 45.5, 200))
    addrs.append(address("01777", "01002", 2.6, 45.6, 201))
    directory = [("1001", "VILLE", "01100", "VILLE", None, "45.0, 2.0", 45.0, 2.0),
                 ("1002", "AUTRE", "01200", "AUTRE", None, None, None, None),
                 ("1002", "AUTRE", "01201", "AUTRE", None, None, None, None),
                 ("1003", "LOIN", "01300", "LOIN", None, None, 0.0, 0.0),
                 ("1003", "LOIN", "01300", "LOIN", None, None, 0.0, 0.0),
                 ("1003", "LOIN", "01300", "LOIN", None, None, 3.0, 3.0),
                 ("1004", "VIDE", "01400", "VIDE", None, None, None, None)]
    write_tables(spark, folder, zones, addrs, directory, [muni("01001"), muni("01002")])


def test_three_tiers_on_hand_made_tables(spark, scratch):
    small_tables(spark, scratch)
    build = new_build(spark, scratch, os.path.join(scratch, "stages"))
    rows = {r.code_postal: r for r in result_view(build.run()).collect()}
    assert rows["01100"].tier == "zone" and not rows["01100"].is_empty
    assert rows["01200"].tier == "zone"
    assert rows["01999"].tier == "cluster"
    assert rows["01300"].tier == "centroid" and rows["01300"].geom == "POINT (1 1)"
    assert rows["01400"].tier == "centroid" and rows["01400"].is_null and rows["01400"].is_empty is None
    assert rows["01201"].tier == "centroid" and rows["01201"].is_null
    assert "01777" not in rows
    carved = build.boundaries().where("code_postal = '01100'").select(st_area("geom").alias("a")).collect()[0].a
    assert carved < 0.0001 - 1e-9
    hull = build.hulls().select(st_polygonal("geom").alias("h")).collect()[0].h
    zone = build.boundaries().where("code_postal = '01100'").select("geom").collect()[0].geom
    overlap = spark.createDataFrame([(zone, hull)], "a binary, b binary").select(
        st_overlap_area("a", "b").alias("o")).collect()[0].o
    assert overlap == pytest.approx(0.0, abs=1e-15)
    csv_files = os.listdir(build.output_path("export_csv"))
    assert any(f.startswith("part-") for f in csv_files)
    assert build.output_path("export_geojson") is not None


def test_resume_after_each_stage_gives_the_same_result(spark, scratch):
    small_tables(spark, scratch)
    whole = sorted(result_view(new_build(spark, scratch, os.path.join(scratch, "once")).run()).collect())
    for stage in ["assigned", "clustered", "boundaries", "export_csv"]:
        d = os.path.join(scratch, f"resume-{stage}")
        with pytest.raises(BuildStopped):
            new_build(spark, scratch, d, stop_after=stage).run()
        second = new_build(spark, scratch, d)
        assert sorted(result_view(second.run()).collect()) == whole
        assert stage not in second.ran
        third = new_build(spark, scratch, d)
        assert sorted(result_view(third.run()).collect()) == whole
        assert third.ran == []


def test_over_long_codes_are_never_committed(spark, scratch):
    small_tables(spark, scratch)
    build = new_build(spark, scratch, os.path.join(scratch, "stages"))
    # A directory code that is made up too long for the test.
    build.directory = build.directory.withColumn("code_postal", F.regexp_replace("code_postal", "^01400$", "0140000"))
    with pytest.raises(ConstraintViolation):
        build.boundaries()
    assert not build.is_complete("boundaries")


def test_incomplete_stage_is_redone(spark, scratch):
    small_tables(spark, scratch)
    d = os.path.join(scratch, "partial")
    with pytest.raises(BuildStopped):
        new_build(spark, scratch, d, stop_after="zone_tier").run()
    for marker in [f for f in os.listdir(os.path.join(d, "zone_tier")) if f.startswith("_COMMITTED-")]:
        os.remove(os.path.join(d, "zone_tier", marker))
    b = new_build(spark, scratch, d)
    b.run()
    assert "zone_tier" in b.ran and "assigned" not in b.ran
    attempts = [f for f in os.listdir(os.path.join(d, "zone_tier")) if f.startswith("attempt-")]
    assert len(attempts) == 2


def test_no_masks_means_no_change(spark):
    b = spark.createDataFrame([("a", square(0, 0))], "code_postal string, wkt string").select(
        "code_postal", st_geomfromwkt("wkt").alias("geom"))
    masks = spark.createDataFrame([], "code_postal string, cid int, geom binary")
    out = carve(b, masks, ["code_postal", "cid"]).select(st_area("geom").alias("a")).collect()
    assert out[0].a == pytest.approx(0.0001)


def test_fully_covered_boundary_stays_empty(spark):
    b = spark.createDataFrame([("a", square(0, 0))], "code_postal string, wkt string").select(
        "code_postal", st_geomfromwkt("wkt").alias("geom"))
    masks = b.select("code_postal", F.lit(0).alias("cid"), "geom")
    r = carve(b, masks, ["code_postal", "cid"]).select(st_astext("geom").alias("w"), st_isempty("geom").alias("e")).collect()
    assert r[0].w == "POLYGON EMPTY" and r[0].e


def test_centroid_counts_repeats_and_skips_missing_coordinates(spark):
    d = spark.createDataFrame([("A", 0.0, 0.0), ("A", 0.0, 0.0), ("A", 3.0, 3.0), ("A", None, 5.0), ("B", None, None),
                               (None, 1.0, 1.0)], "code_postal string, latitude double, longitude double")
    covered = spark.createDataFrame([("C",)], "code_postal string")
    out = {r.code_postal: r for r in centroid_fallback(d, covered).collect()}
    assert (out["A"].lon, out["A"].lat, out["A"].n_points) == (1.0, 1.0, 3)
    assert out["B"].lon is None and out["B"].n_points == 0
    assert None not in out


@pytest.mark.parametrize("rows", [[("a",), ("a",)], [(None,)], [("123456",)]])
def test_result_constraints_raise(spark, rows):
    with pytest.raises(ConstraintViolation):
        validate_codes(spark.createDataFrame(rows, "code_postal string"))


def test_build_on_smallest_tables(spark, sf001, scratch):
    build = new_build(spark, sf001, os.path.join(scratch, "sf"))
    result = result_view(build.run())
    n = result.count()
    assert n == result.select("code_postal").distinct().count() > 0
    assert {r.tier for r in result.select("tier").distinct().collect()} <= {"zone", "cluster", "centroid"}
    zones_area = build.assigned().dropDuplicates(["code_iris"]).where("code_postal IS NOT NULL").groupBy(
        "code_postal").agg(F.sum(st_area("shape")).alias("s"))
    tier = build.zone_tier().select("code_postal", st_area("geom").alias("a"))
    bad = tier.join(zones_area, "code_postal").where(F.col("a") > F.col("s") * (1 + 1e-9)).count()
    assert bad == 0


def test_stop_after_unknown_stage_is_rejected(spark, sf001):
    from zipcontours.plans.boundary_jobs import resume_boundary_build

    with pytest.raises(ValueError):
        resume_boundary_build(spark, sf001, stop_after="nope")


def test_build_class_is_exported():
    assert BoundaryBuild.__name__ == "BoundaryBuild"


def test_region_codes_with_leading_zero(spark):
    from zipcontours.operators.clusters import resolve_metric_crs
    from zipcontours.sources.tables import REGION_CRS_ROWS, REGION_CRS_SCHEMA

    regions = spark.createDataFrame(REGION_CRS_ROWS, REGION_CRS_SCHEMA)
    df = spark.createDataFrame([("01",), ("1",), ("84",), (None,)], "reg string")
    norm = {r.reg: r.srid for r in resolve_metric_crs(df, regions).collect()}
    literal = {r.reg: r.srid for r in resolve_metric_crs(df, regions, normalize=False).collect()}
    assert norm == {"01": 2970, "1": 2970, "84": 2154, None: 2154}
    assert literal == {"01": 2154, "1": 2970, "84": 2154, None: 2154}


def test_municipality_listed_twice_doubles_points(spark):
    from zipcontours.operators.clusters import distinct_cluster_points

    a = spark.createDataFrame([("A", "01001", 1.0, 1.0)] * 3, "code_postal string, code_insee string, lon double, lat double")
    m = spark.createDataFrame([("01001", "COM", "11"), ("01001", "COMD", None)], "com string, typecom string, reg string")
    covered = spark.createDataFrame([], "code_postal string")
    rows = sorted((r.reg or "", r.n_pairs) for r in distinct_cluster_points(a, m, covered).collect())
    assert rows == [("", 3), ("11", 3)]


def test_tier_summary_lists_every_tier(spark, sf001):
    from zipcontours.plans.boundary_jobs import boundary_tier_summary, build_postal_boundaries

    rows = {r.tier: r for r in boundary_tier_summary(spark, sf001).collect()}
    assert set(rows) == {"zone", "cluster", "centroid"}
    total = build_postal_boundaries(spark, sf001).count()
    assert sum(r.n_codes for r in rows.values()) == total
    assert all(r.n_null <= r.n_codes and r.n_empty <= r.n_codes for r in rows.values())


def test_hole_report_on_hand_made_tables(spark, scratch):
    from zipcontours.plans.report_jobs import boundary_hole_report

    small_tables(spark, scratch)
    rows = {r.code_postal: r for r in boundary_hole_report(spark, scratch).collect()}
    assert "01100" in rows
    r = rows["01100"]
    assert r.carved_deg2 > 0 and r.n_polygons >= 1 and r.smallest_part_deg2 > 0
