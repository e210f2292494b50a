"""Conversion of earlier postal codes over made-up addresses."""

import pytest

from zipcontours.functions.geometry import st_geomfromwkt
from zipcontours.plans.edition_jobs import code_successors
from zipcontours.session import prepare


def test_codes_follow_the_id_and_then_the_position(spark):
    prepare(spark)
    schema = "id string, code_postal string, lon double, lat double"
    old = [("a", "1", 0.5, 0.5), ("a", "1", 0.5, 0.5), ("b", "1", 0.5, 0.5), ("c", "1", 0.5, 0.5), ("d", "1", 9.0, 9.0), ("e", "2", None, 0.5),
           ("f", None, 0.5, 0.5), (None, "2", 0.5, 0.5)]
    new = [("a", "5", 0.0, 0.0), ("a", "4", 0.0, 0.0), ("b", "6", 0.0, 0.0), ("b", "6", 0.0, 0.0), ("b", "4", 0.0, 0.0), ("c", None, 0.0, 0.0)]
    shapes = [(code, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))") for code in ("8", "7")] + [("3", "POINT (0.5 0.5)")]
    boundaries = spark.createDataFrame(shapes, "code_postal string, wkt string").withColumn("geom", st_geomfromwkt("wkt"))
    got = code_successors(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), boundaries).collect()
    assert {(r.old_code, r.new_code): (r.n_addresses, r.n_by_position, pytest.approx(r.share)) for r in got} == {
        ("1", "4"): (2, 0, 0.4), ("1", "6"): (1, 0, 0.2), ("1", "7"): (1, 1, 0.2), ("1", None): (1, 0, 0.2),
        ("2", None): (1, 0, 0.5), ("2", "7"): (1, 1, 0.5)}
