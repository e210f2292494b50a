"""Builds from delivered files: what a changed file or parameter redoes, and what a bad file leaves behind."""

import os

import pytest
from pyspark.sql import functions as F
from test_geopackage import ATTRS, write_gpkg
from test_pipeline import small_tables

from zipcontours.functions.geometry import st_geomfromwkt, st_transform
from zipcontours.plans.build import BuildParams, result_view
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.deliveries import Deliveries, build_from_deliveries, published_boundaries
from zipcontours.sources.delimited import write_delimited
from zipcontours.sources.geojson import read_geojson
from zipcontours.sources.tables import Tables


def deliver(spark, tables_dir, folder):
    t = Tables(spark, tables_dir)
    os.makedirs(f"{folder}/layers/mainland")
    os.makedirs(f"{folder}/layers/empty")
    rows = t.zones.withColumn("g", st_transform(st_geomfromwkt("wkt"), 4326, 2154)).collect()
    write_gpkg(f"{folder}/layers/mainland/zones.gpkg", 2154, [([r[c] for c in ATTRS], r.g) for r in rows])
    write_delimited(t.addresses, f"{folder}/addresses", sep=";", compression="gzip")
    write_delimited(t.directory, f"{folder}/directory")
    write_delimited(t.municipalities, f"{folder}/municipalities")
    return Deliveries([f"{folder}/layers/mainland", f"{folder}/layers/empty"], *(f"{folder}/{n}" for n in ("addresses", "directory", "municipalities")))


def test_changes_redo_the_stages_they_affect(spark, scratch):
    small_tables(spark, scratch)
    files, stages = deliver(spark, scratch, f"{scratch}/delivery"), f"{scratch}/stages"
    build = build_from_deliveries(spark, files, stages)
    build.run()
    whole = {r.code_postal: (r.tier, r.is_null, r.is_empty) for r in result_view(new_build(spark, scratch).boundaries()).collect()}
    got = published_boundaries(build).collect()
    assert {r.code_postal: (r.tier, r.is_null, r.is_empty) for r in got} == whole and len(got) == len(whole)
    assert all((r.area_deg2 is None) == r.is_null for r in got)
    assert any(f.endswith(".csv.gz") for f in os.listdir(build.output_path("export_csv")))
    exported = read_geojson(spark, build.output_path("export_geojson"), Tables(spark, scratch).directory.select("code_postal").schema)
    assert sorted(r.code_postal for r in exported.collect()) == sorted(whole)

    assert (again := build_from_deliveries(spark, files, stages)).run().count() == len(whole) and again.ran == []
    gzipped = {"csv_compression": "gzip", "geojson_compression": "gzip"}
    wider = build_from_deliveries(spark, files, stages, params=BuildParams(hull_ratio=1.0, **gzipped))
    wider.run()
    assert wider.ran == ["hulls", "boundaries", "export_csv", "export_geojson"]
    assert {m["parameters"]["hull_ratio"] for m in wider.manifest()["hulls"]} == {0.8, 1.0}

    # Another point of one directory row (made up) moves only centroids.
    moved = Tables(spark, scratch).directory.withColumn("latitude", F.col("latitude") + 1)
    write_delimited(moved, f"{scratch}/delivery/moved")
    later = build_from_deliveries(spark, Deliveries(files.zone_layers, files.addresses, f"{scratch}/delivery/moved", files.municipalities), stages)
    later.run()
    assert later.ran == ["boundaries", "export_csv", "export_geojson"]


def test_a_short_row_fails_the_run_and_leaves_no_export(spark, scratch):
    small_tables(spark, scratch)
    files = deliver(spark, scratch, f"{scratch}/delivery")
    os.makedirs(f"{scratch}/short")
    with open(f"{scratch}/short/part.csv", "w") as f:  # a row made up with too few fields
        f.write("a,b,c,d,e,f,g,h\n1001,VILLE,01100\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        build_from_deliveries(spark, Deliveries(files.zone_layers, files.addresses, f"{scratch}/short", files.municipalities), f"{scratch}/stages").run()
    assert not os.path.exists(f"{scratch}/stages/export_csv") and not os.path.exists(f"{scratch}/stages/boundaries")
