"""Bounded samples of labelled or plain documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, n: int, at_most: int) -> DataFrame:
    """The ``at_most`` of ``n`` rows with the lowest hash of ``doc_id``, whatever their order and partitions.

    The task that sorts them gets about twice as many rows, however large the table is: the others are dropped
    where they are read, by a bound on the hash.
    """
    order = F.xxhash64("doc_id")
    if n > 4 * at_most:
        rows = rows.where(order < -2**63 + 2**65 * at_most // n)
    return rows.orderBy(order, "doc_id").limit(at_most)
