"""Physical plans: no cartesian products or nested-loop joins, and pushed-down scans."""

from zipcontours.operators.assign import assign_postal_codes
from zipcontours.plans.boundary_jobs import new_build
from zipcontours.plans.step_jobs import addresses_in_zones
from zipcontours.sources.tables import Tables

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_in_polygon_join_is_an_equi_join(spark, sf001):
    text = plan_text(addresses_in_zones(spark, sf001))
    assert not any(b in text for b in BAD)
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat)]" in text or "IsNotNull(lon)" in text


def test_assignment_reads_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    text = plan_text(assign_postal_codes(t.zones, t.directory, t.addresses).select("code_iris", "code_postal"))
    assert not any(b in text for b in BAD)
    assert "cad_parcelles" not in text and "nom_voie" not in text


def test_carve_and_clusters_have_no_cartesian_join(spark, sf001):
    b = new_build(spark, sf001)
    for df in (b.clustered(), b.boundaries()):
        assert not any(x in plan_text(df) for x in BAD)
