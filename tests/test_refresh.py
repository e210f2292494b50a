"""Refreshed stores against full builds, on tables made up for the tests."""

import pytest
from pyspark.sql import functions as F
from test_pipeline import address, small_tables, square

from zipcontours.functions.geometry import st_area
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.edition_jobs import compare_boundaries
from zipcontours.plans.refresh import BoundaryStore
from zipcontours.sources.tables import SCHEMAS


def shapes(df):
    return sorted((r.code_postal, r.tier, None if r.a is None else round(r.a, 12)) for r in df.withColumn("a", st_area("geom")).collect())


def with_rows(spark, df, name, rows):
    return df.unionByName(spark.createDataFrame(rows, SCHEMAS[name]))


def changed_build(spark, folder, changes):
    build = new_build(spark, folder)
    if "new zone" in changes:
        build.zones = with_rows(spark, build.zones, "census_zones", [(square(2.02, 45.0), "01003", "Loin", "0000", "010030000", "Loin")])
    if "votes" in changes:  # one zone now has most of its addresses in another code
        build.addresses = with_rows(spark, build.addresses, "addresses", [address("01201", "01002", 2.016, 45.006, 300 + i) for i in range(5)])
    if "cluster gone" in changes:
        build.addresses = build.addresses.where("code_postal != '01999' or lon > 2.004")
    if "directory" in changes:
        build.directory = build.directory.where("code_postal not in ('01100', '01400')")
    return build


@pytest.mark.parametrize("change", ["new zone, directory", "votes, cluster gone"])
def test_refresh_equals_a_full_build(spark, scratch, change):
    small_tables(spark, scratch)
    store = BoundaryStore(spark, f"{scratch}/store")
    store.save(new_build(spark, scratch))
    before = shapes(store.table())
    assert store.refresh(changed_build(spark, scratch, change))
    after = shapes(store.table())
    assert after == shapes(changed_build(spark, scratch, change).boundaries()) and after != before
    shuffled = changed_build(spark, scratch, change)
    shuffled.addresses = shuffled.addresses.orderBy(F.desc("id"))
    assert not store.refresh(shuffled)


def test_a_refresh_that_stops_leaves_the_old_version(spark, scratch):
    small_tables(spark, scratch)
    store = BoundaryStore(spark, f"{scratch}/store")
    store.save(new_build(spark, scratch))
    before = shapes(store.table())
    failing = changed_build(spark, scratch, "votes")
    failing.directory = with_rows(spark, failing.directory, "postal_directory", [("1009", "LONG", "0140000", "LONG", None, None, 1.0, 1.0)])
    with pytest.raises(ValueError):
        store.refresh(failing)
    assert shapes(store.table()) == before


def test_comparison_of_two_results(spark):
    def result(rows):
        return spark.createDataFrame(rows, "code_postal string, tier string, wkt string").selectExpr("code_postal", "tier", "st_geomfromwkt(wkt) geom")

    old = result([("a", "zone", square(0, 0)), ("b", "zone", square(0, 0)), ("c", "zone", square(0, 0)), ("d", "centroid", None), ("e", "zone", square(0, 0))])
    new = result([("a", "zone", square(0, 0)), ("b", "zone", square(0, 0, 0.02)), ("c", "cluster", square(0, 0)), ("d", "centroid", None), ("f", "zone", square(0, 0))])
    got = {r.code_postal: r.change for r in compare_boundaries(old, new).collect()}
    assert got == {"a": "unchanged", "b": "area_changed", "c": "tier_changed", "d": "unchanged", "e": "removed", "f": "added"}
    back = {r.code_postal: r.change for r in compare_boundaries(new, old).collect()}
    assert (back["e"], back["f"]) == ("added", "removed")
