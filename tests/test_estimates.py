"""Approximate estimates within their stated error, and code imputation by held-out accuracy."""

import math

from pyspark.sql import functions as F

from zipcontours.operators.impute import fit_code_votes, predict_codes
from zipcontours.plans.extra_jobs import approx_distinct_addresses_per_code, approx_zone_address_quantiles
from zipcontours.operators.assign import zone_code_tallies
from zipcontours.sources.tables import Tables


def test_distinct_ids_per_code_within_error(spark, sf01):
    t = Tables(spark, sf01)
    exact = {r.code_postal: (r.d, r.n) for r in t.addresses.where("code_postal IS NOT NULL").groupBy("code_postal").agg(
        F.count_distinct("id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    est = {r.code_postal: r for r in approx_distinct_addresses_per_code(spark, sf01).collect()}
    assert set(est) == set(exact)
    for code, (d, n) in exact.items():
        r = est[code]
        assert r.n_rows == n
        allowed = 0.05 * d if d >= 1000 else max(0.05 * d, 10)
        assert abs(r.approx_ids - d) <= allowed, (code, r.approx_ids, d)


def test_zone_quantiles_within_rank_error(spark, sf01):
    t = Tables(spark, sf01)
    per = zone_code_tallies(t.zones, t.addresses).groupBy("code_iris").agg(F.sum("n").alias("n"))
    pop = sorted(r.n for r in t.zones.select("code_iris").distinct().join(per, "code_iris", "left")
                 .select(F.coalesce("n", F.lit(0)).alias("n")).collect())
    out = {r.p: r for r in approx_zone_address_quantiles(spark, sf01).collect()}
    size = len(pop)
    assert {r.n_zones for r in out.values()} == {size}
    assert out[1.0].value == pop[-1]
    for p in (0.5, 0.9, 0.99):
        rank = math.ceil(p * size)
        lo, hi = max(1, rank - math.floor(0.01 * size)), min(size, rank + math.floor(0.01 * size))
        assert pop[lo - 1] <= out[p].value <= pop[hi - 1]


def test_imputation_beats_municipality_majority_on_held_out_rows(spark, sf01):
    t = Tables(spark, sf01)
    coded = t.addresses.where("lon IS NOT NULL AND lat IS NOT NULL AND code_postal IS NOT NULL").select(
        "id", "code_insee", "lon", "lat", "code_postal")
    held = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    train, test = coded.where(~held), coded.where(held)
    pred = predict_codes(test.withColumnRenamed("code_postal", "truth"), fit_code_votes(train))
    acc = pred.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).collect()[0][0]
    muni = (train.groupBy("code_insee", "code_postal").count()
            .withColumn("r", F.row_number().over(
                __import__("pyspark.sql.window", fromlist=["Window"]).Window.partitionBy("code_insee")
                .orderBy(F.col("count").desc(), "code_postal"))).where("r = 1")
            .select("code_insee", F.col("code_postal").alias("base")))
    base = test.join(muni, "code_insee", "left").agg(
        F.avg(F.coalesce((F.col("base") == F.col("code_postal")).cast("double"), F.lit(0.0)))).collect()[0][0]
    assert acc >= base
    assert acc >= 0.85
    conf = pred.agg(F.min("confidence"), F.max("confidence")).collect()[0]
    assert 0 <= conf[0] <= conf[1] <= 1
