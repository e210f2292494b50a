"""Connected components against a union-find, on random graphs and long chains."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zipcontours.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def partition(labels):
    groups = {}
    for n, lab in labels.items():
        groups.setdefault(lab, set()).add(n)
    return sorted(sorted(s) for s in groups.values())


def run(spark, nodes, edges, group="g"):
    nd = spark.createDataFrame([(group, n) for n in nodes], "g string, node long")
    ed = spark.createDataFrame([(group, a, b) for a, b in edges], "g string, src long, dst long")
    return {r.node: r.label for r in connected_components(nd, ed, ["g"]).collect()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(min_value=1, max_value=60).flatmap(
    lambda n: st.tuples(st.just(n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)), max_size=80))))
def test_components_equal_union_find(spark, case):
    n, edges = case
    nodes = list(range(n))
    got = run(spark, nodes, edges)
    assert set(got) == set(nodes)
    assert partition(got) == partition(union_find(nodes, edges))
    for n_, lab in got.items():
        assert lab in nodes


def test_long_path_with_scattered_ids_converges(spark):
    # A 3000-node path whose ids jump around, so small ids do not lead anywhere.
    order = [(i * 7919) % 3001 for i in range(1, 3001)]
    edges = list(zip(order, order[1:]))
    got = run(spark, order, edges)
    assert len(set(got.values())) == 1


def test_groups_stay_apart(spark):
    nd = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2)], "g string, node long")
    ed = spark.createDataFrame([("a", 1, 2)], "g string, src long, dst long")
    got = {(r.g, r.node): r.label for r in connected_components(nd, ed, ["g"]).collect()}
    assert got[("a", 1)] == got[("a", 2)]
    assert got[("b", 1)] != got[("b", 2)]


def test_small_graphs_get_the_same_labels_in_one_task(spark):
    nodes = spark.createDataFrame([(g, s, n) for g in "ab" for s in (1, 2) for n in range(30)], "g string, s int, node long")
    edges = spark.createDataFrame([(g, s, n, (n * 7 + s) % 30) for g in "ab" for s in (1, 2) for n in range(0, 30, 3)], "g string, s int, src long, dst long")
    rounds = sorted(connected_components(nodes, edges, ["g", "s"]).collect())
    assert sorted(connected_components(nodes, edges, ["g", "s"], small=1000).collect()) == rounds
