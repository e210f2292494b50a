"""Figures of made-up square zones, spread to postal codes."""

import pytest

from zipcontours.operators.figures import spread_figures


def square(x):
    return f"POLYGON (({x} 0, {x + 1} 0, {x + 1} 1, {x} 1, {x} 0))"


def test_figures_follow_the_coded_addresses(spark):
    zones = [("a", "01001", square(0), 90.0), ("a", "01001", square(0), 90.0), ("b", "01002", square(2), 7.0), ("c", "01003", square(4), 5.0),
             ("d", "01001", square(6), 10.0)]
    inside = [(0.5, "10000")] * 2 + [(0.2, "20000"), (0.3, None), (4.5, None), (1.0, "20000"), (6.5, "20000"), (None, "20000")]
    directory = [("1001", "10000"), ("1002", "10000"), ("1003", "10000"), ("1003", "20000")]
    got = spread_figures(
        spark.createDataFrame(zones, "code_iris string, code_insee string, wkt string, people double"), "people",
        spark.createDataFrame([(x, 0.5, code) for x, code in inside], "lon double, lat double, code_postal string"),
        spark.createDataFrame(directory, "code_commune_insee string, code_postal string"))
    assert {r.code_postal: (pytest.approx(r.figure), r.n_zones, r.n_whole) for r in got.collect()} == {
        "10000": (67.0, 2, 1), "20000": (40.0, 2, 0), None: (5.0, 1, 1)}
