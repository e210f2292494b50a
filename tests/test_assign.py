"""Zone code assignment: the directory rule and the address vote, on hand-made rows."""


from zipcontours.operators.assign import (
    assign_postal_codes,
    directory_candidates,
    majority_codes,
    single_code_municipalities,
    zone_directory_matches,
)

# Made-up square zones and rows for the test.
SQ = "MULTIPOLYGON(((0 0, 4 0, 4 4, 0 4, 0 0)))"
SQ2 = "MULTIPOLYGON(((4 0, 8 0, 8 4, 4 4, 4 0)))"


def zones(spark, rows):
    return spark.createDataFrame(rows, "wkt string, code_insee string, nom_commune string, iris string, "
                                       "code_iris string, nom_iris string")


def directory(spark, rows):
    return spark.createDataFrame([(k, "X", c, "X", None, None, None, None) for k, c in rows],
                                 "code_commune_insee string, nom_de_la_commune string, code_postal string, "
                                 "libelle_d_acheminement string, ligne_5 string, geopoint string, "
                                 "latitude double, longitude double")


def addresses(spark, rows):
    return spark.createDataFrame(rows, "code_postal string, lon double, lat double")


def test_key_trimming_matches_leading_zeros(spark):
    z = zones(spark, [(SQ, "01001", "A", "0000", "010010000", "A"), (SQ2, "2A004", "B", "0000", "2A0040000", "B")])
    d = directory(spark, [("1001", "01100"), ("2A004", "20000"), ("000", "99999")])
    got = {(r.code_insee, r.code_commune_insee) for r in zone_directory_matches(z, d).collect()}
    assert got == {("01001", "1001"), ("2A004", "2A004")}


def test_null_candidate_sends_zone_to_vote(spark):
    d = directory(spark, [("1001", "A"), ("1001", None), ("1002", "B"), ("1002", "B")])
    c = {r.key: (r.n_candidates, r.code_postal) for r in directory_candidates(d).collect()}
    assert c["1001"] == (2, None)
    assert c["1002"] == (1, "B")
    z = zones(spark, [(SQ, "01001", "A", "0000", "010010000", "A")])
    s = single_code_municipalities(z, d).collect()
    assert [(r.code_insee, r.n_candidates, r.code_postal) for r in s] == [("01001", 2, None)]


def tallies(spark, rows):
    return spark.createDataFrame(rows, "code_iris string, code_postal string, n long")


def test_null_can_win_the_vote(spark):
    r = majority_codes(tallies(spark, [("z", None, 3), ("z", "A", 2)])).collect()[0]
    assert r.winner is None and r.null_won and r.n_winner == 3 and r.n_addresses == 5 and not r.tied


def test_ties_prefer_non_null_then_lowest_code(spark):
    r = majority_codes(tallies(spark, [("z", "B", 2), ("z", "A", 2), ("z", None, 2)])).collect()[0]
    assert r.winner == "A" and r.tied and not r.null_won


def test_vote_counts_repeats_and_ignores_municipality(spark):
    z = zones(spark, [(SQ, "01001", "A", "0001", "010010001", "A")])
    d = directory(spark, [("1001", "B"), ("1001", "C")])
    a = addresses(spark, [("A", 1.0, 1.0)] * 3 + [("B", 2.0, 2.0), ("B", 3.0, 1.0), ("B", 0.0, 2.0)])
    out = assign_postal_codes(z, d, a).collect()
    assert [(r.code_postal, r.method) for r in out] == [("A", "vote")]


def test_rule_then_vote_then_unassigned(spark):
    z = zones(spark, [(SQ, "01001", "A", "0000", "010010000", "A"),
                      (SQ2, "01002", "B", "0000", "010020000", "B"),
                      ("MULTIPOLYGON(((8 0, 12 0, 12 4, 8 4, 8 0)))", "01003", "C", "0000", "010030000", "C"),
                      (SQ, "01001", "A", "0000", "010010000", "A")])
    d = directory(spark, [("1001", "10000"), ("1002", "20000"), ("1002", "20001")])
    a = addresses(spark, [(None, 5.0, 1.0), (None, 6.0, 1.0), ("20001", 7.0, 2.0)])
    got = sorted((r.code_iris, r.code_postal, r.method) for r in assign_postal_codes(z, d, a).collect())
    assert got == [("010010000", "10000", "rule"), ("010010000", "10000", "rule"),
                   ("010020000", None, None), ("010030000", None, None)]


def test_generic_operators(spark):
    from zipcontours.operators.assign import join_on_normalized_key, majority_code, unique_code_per_key

    left = spark.createDataFrame([("01001", 1), ("2A004", 2), (None, 3)], "k string, a int")
    right = spark.createDataFrame([("1001", "x"), ("2A004", "y"), (None, "z")], "j string, b string")
    assert sorted((r.a, r.b) for r in join_on_normalized_key(left, right, "k", "j").collect()) == [(1, "x"), (2, "y")]
    pairs = spark.createDataFrame([("m", "A"), ("m", "A"), ("n", "A"), ("n", None)], "key string, code string")
    u = {r.key: (r.n_candidates, r.code) for r in unique_code_per_key(pairs, "key", "code").collect()}
    assert u == {"m": (1, "A"), "n": (2, None)}
    votes = spark.createDataFrame([("z", "B"), ("z", "A"), ("z", "A"), ("y", None)], "code_iris string, code_postal string")
    w = {r.code_iris: r.winner for r in majority_code(votes).collect()}
    assert w == {"z": "A", "y": None}
