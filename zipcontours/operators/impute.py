"""Predicting a postal code for addresses that lack one, from coded addresses nearby.

A neighbourhood vote at several scales: the coded addresses of the same municipality in
the address's fine grid cell, then in a coarser cell, then in the whole municipality, then
all addresses. The first scale with at least ``min_support`` coded addresses decides, by the
most frequent code (ties to the lowest code); ``confidence`` is that code's share there.
Everything is plain aggregation keyed by municipality and cell, so a crowded municipality is
combined map-side instead of gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SCALES_DEG = (0.002, 0.01)
DEFAULT_MIN_SUPPORT = 3


def _cell(c, size: float):
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def _best(counts: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("code_postal").asc())
    total = F.sum("n").over(Window.partitionBy(*keys))
    return (counts.withColumn("_total", total).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*keys, F.col("code_postal").alias("_code"), (F.col("n") / F.col("_total")).alias("_conf"),
                    F.col("_total")))


def fit_code_votes(training: DataFrame, scales: tuple[float, ...] = DEFAULT_SCALES_DEG) -> dict[str, DataFrame]:
    """Vote tables per scale from training rows (code_insee, lon, lat, code_postal all set)."""
    tables = {}
    for i, s in enumerate(scales):
        keyed = training.select("code_insee", "code_postal", _cell("lon", s).alias("_cx"), _cell("lat", s).alias("_cy"))
        counts = keyed.groupBy("code_insee", "_cx", "_cy", "code_postal").agg(F.count(F.lit(1)).alias("n"))
        tables[f"cell{i}"] = _best(counts, ["code_insee", "_cx", "_cy"])
    muni = training.groupBy("code_insee", "code_postal").agg(F.count(F.lit(1)).alias("n"))
    tables["municipality"] = _best(muni, ["code_insee"])
    overall = training.groupBy("code_postal").agg(F.count(F.lit(1)).alias("n")).withColumn("_all", F.lit(1))
    tables["all"] = _best(overall, ["_all"])
    return tables


def predict_codes(targets: DataFrame, votes: dict[str, DataFrame], scales: tuple[float, ...] = DEFAULT_SCALES_DEG,
                  min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to target rows (code_insee, lon, lat set)."""
    out = targets
    picks = []
    for i, s in enumerate(scales):
        v = votes[f"cell{i}"].select("code_insee", "_cx", "_cy", F.col("_code").alias(f"_c{i}"),
                                     F.col("_conf").alias(f"_f{i}"), F.col("_total").alias(f"_t{i}"))
        out = (out.withColumn("_cx", _cell("lon", s)).withColumn("_cy", _cell("lat", s))
               .join(v, ["code_insee", "_cx", "_cy"], "left").drop("_cx", "_cy"))
        picks.append((F.col(f"_t{i}") >= min_support, F.col(f"_c{i}"), F.col(f"_f{i}")))
    m = votes["municipality"].select("code_insee", F.col("_code").alias("_cm"), F.col("_conf").alias("_fm"))
    # The nationwide fallback is a single aggregated row, so it travels as a literal.
    overall = votes["all"].select("_code", "_conf").first()
    fallback_code = F.lit(overall["_code"] if overall else None).cast("string")
    fallback_conf = F.lit(overall["_conf"] if overall else None).cast("double")
    out = out.join(m, "code_insee", "left")
    pred = F.coalesce(*[F.when(ok, c) for ok, c, _ in picks], F.col("_cm"), fallback_code)
    conf = F.coalesce(*[F.when(ok, f) for ok, _, f in picks], F.col("_fm"), fallback_conf)
    drop = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("predicted", pred).withColumn("confidence", conf.cast("double")).drop(*drop)
