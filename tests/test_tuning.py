"""Clustering settings compared over a made-up town whose addresses stand 1.5 km apart."""

from zipcontours.plans.build import BoundaryBuild
from zipcontours.plans.tuning import score_settings
from zipcontours.sources import tables


def table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = tables.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_settings_find_what_their_radius_reaches(spark):
    zone = {"code_insee": "01001", "code_iris": "010010000", "iris": "0000", "wkt": "POLYGON ((4 46, 4.1 46, 4.1 46.1, 4 46.1, 4 46))"}
    town = [{"code_insee": "01002", "code_postal": "01200", "id": f"t{i}{j}", "lon": 5 + 0.0194 * i, "lat": 46 + 0.0135 * j}
            for i in range(5) for j in range(5)]
    own = [{"code_insee": "01001", "code_postal": "01100", "id": "a", "lon": 4.05, "lat": 46.05}] * 3
    outside = [{"code_insee": "01001", "code_postal": "01100", "id": "b", "lon": 4.5, "lat": 46.05},
               {"code_insee": "01001", "id": "c", "lon": 4.05, "lat": 46.05}]
    build = BoundaryBuild(
        spark, table(spark, "census_zones", [zone]), table(spark, "addresses", town + own + outside),
        table(spark, "postal_directory", [{"code_commune_insee": "01001", "code_postal": "01100"}]),
        table(spark, "municipalities", [{"com": "01001", "reg": "84"}, {"com": "01002", "reg": "84"}]),
        table(spark, "region_projections", []))
    got = {(r.eps, r.min_points): tuple(r)[2:6] for r in score_settings(build, [(1000.0, 5), (2000.0, 5), (2000.0, 10), (4000.0, 10)]).collect()}
    # At 2 km only straight neighbours count, so the town's four corners touch no core point.
    assert got == {(1000.0, 5): (0, 0, 29, 3), (2000.0, 5): (1, 1, 29, 24), (2000.0, 10): (0, 0, 29, 3), (4000.0, 10): (1, 1, 29, 28)}
