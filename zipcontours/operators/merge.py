"""Appending layers and enforcing the result's key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """The result breaks its key rules (NULL, repeated or over-long code)."""


def merge_layers(layers: list[DataFrame], columns: list[str]) -> DataFrame:
    """Append layers by column name without deduplication; missing columns become NULL."""
    picked = [df.select(*[c for c in columns if c in df.columns]) for df in layers]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), picked)
    return merged.select(*columns)


def validate_codes(df: DataFrame, key: str = "code_postal", max_length: int | None = 5) -> None:
    """Raise :class:`ConstraintViolation` when ``key`` is NULL, repeated or longer than ``max_length``.

    One aggregate job: a partial count per key, then totals over the keys.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1).otherwise(0)).alias("repeats"),
        F.max(F.length(key)).alias("longest")).collect()[0]
    problems = []
    if stats["nulls"]:
        problems.append(f"{stats['nulls']} NULL {key}")
    if stats["repeats"]:
        problems.append(f"{stats['repeats']} repeated {key}")
    if max_length is not None and stats["longest"] is not None and stats["longest"] > max_length:
        problems.append(f"{key} longer than {max_length} characters")
    if problems:
        raise ConstraintViolation("; ".join(problems))
