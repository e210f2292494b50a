"""Validation rules for delivered rows: reasons to set a row aside before processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exactly five ASCII digits; a municipality key may also be 2A/2B plus three digits (Corsica).
POSTAL_CODE_PATTERN = r"^[0-9]{5}\z"
INSEE_CODE_PATTERN = r"^([0-9]{5}|2[AB][0-9]{3})\z"


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]), lambda x: x.isNotNull())


def address_reasons() -> Column:
    """Reasons, in rule order, that make an address row unusable."""
    lon, lat, code, insee = F.col("lon"), F.col("lat"), F.col("code_postal"), F.col("code_insee")
    return _reasons(
        (lon.isNull() | lat.isNull(), "no_point"),
        ((lon == 0) & (lat == 0), "zero_point"),
        (code.isNull(), "no_code"),
        (code.isNotNull() & ~code.rlike(POSTAL_CODE_PATTERN), "bad_code"),
        (insee.isNull() | ~insee.rlike(INSEE_CODE_PATTERN), "bad_insee"),
    )


def directory_reasons() -> Column:
    """Reasons, in rule order, that make a postal directory row unusable."""
    lat, lon, code, key, gp = (F.col("latitude"), F.col("longitude"), F.col("code_postal"),
                               F.col("code_commune_insee"), F.col("geopoint"))
    parts = F.split(gp, ",")
    gp_lat = F.trim(F.get(parts, 0)).try_cast("double")
    gp_lon = F.trim(F.get(parts, 1)).try_cast("double")
    same = (F.size(parts) == 2) & (gp_lat == lat) & (gp_lon == lon)
    return _reasons(
        (lat.isNull() | lon.isNull(), "no_point"),
        (code.isNotNull() & ~code.rlike(POSTAL_CODE_PATTERN), "bad_code"),
        (key.isNull() | (F.length(key) < 5), "short_key"),
        (gp.isNotNull() & ~F.coalesce(same, F.lit(False)), "point_mismatch"),
    )


def quarantine(df: DataFrame, reasons: Column, staged_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to ``staged_path`` and failing ones with reasons to ``quarantine_path`` (new folders).

    Raises when the written counts do not add up to the input rows. Returns the quarantine table.
    """
    spark = df.sparkSession
    checked = df.withColumn("reasons", reasons)
    checked.where(F.size("reasons") == 0).drop("reasons").write.parquet(staged_path)
    checked.where(F.size("reasons") > 0).write.parquet(quarantine_path)
    staged = spark.read.parquet(staged_path)
    held = spark.read.parquet(quarantine_path)
    n_in, n_ok, n_bad = df.count(), staged.count(), held.count()
    if n_ok + n_bad != n_in:
        raise RuntimeError(f"quarantine counts do not reconcile: {n_ok} + {n_bad} != {n_in}")
    return held
