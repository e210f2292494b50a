"""Pack documents into training sequences by vector best fit.

A sequence (bin) has three capacities: tokens, documents and attention cost (the sum of squared
lengths). A piece is put where it fits under all of them and leaves the least weighted residual
norm, or has the greatest weighted dot product with the residual capacities.

What a piece needs depends on its length alone, so bins are planned from the histogram of lengths:
at most as many numbers as a sequence has tokens, however many documents there are. Equal bins are
planned together. Spark then deals the pieces of each length out to the planned places by their
rank.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipcontours.llm.tokens import token_ids
from zipcontours.session import cut_lineage

#: Weights of what is left of tokens, documents and attention cost when a bin is chosen; tokens come first.
WEIGHTS = (1.0, 0.01, 0.01)

PLACES = "length bigint, first_rank bigint, places bigint, per_bin bigint, first_bin bigint, first_offset bigint"


class _Bins:
    """Groups of equal open bins: how many, what is left of each capacity, and which lengths they hold."""

    def __init__(self, capacity: np.ndarray):
        self.capacity = capacity
        self.left = np.empty((0, len(capacity)))
        self.count: list[int] = []
        self.holds: list[tuple[tuple[int, int], ...]] = []

    def add(self, left: np.ndarray, count: int, holds: tuple) -> None:
        self.left = np.vstack([self.left, left])
        self.count.append(count)
        self.holds.append(holds)


def plan_bins(histogram: dict[int, int], tokens: int, documents: int | None = None, attention: int | None = None,
              weights: tuple[float, float, float] = WEIGHTS, score: str = "norm"
              ) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan bins for ``histogram`` (pieces by length, each at most ``tokens``), longest first.

    Returns (number of bins, [(length, pieces of it per bin)]) for each kind of bin. ``documents``
    and ``attention`` default to what any full sequence stays within. ``score`` is ``norm`` or
    ``dot``; capacities count as shares of the whole under the ``weights``.
    """
    capacity = np.array([tokens, documents or max(tokens, 1), attention or tokens**2], dtype=float)
    bins, weigh = _Bins(capacity), np.array(weights) / capacity**2
    for length in sorted(histogram, reverse=True):
        todo, need = histogram[length], np.array([length, 1, length**2], dtype=float)
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while todo:
            fits = np.flatnonzero((bins.left >= need).all(axis=1) & (np.array(bins.count) > 0)) if bins.count else []
            if len(fits):
                left = bins.left[fits]
                value = ((left - need) ** 2 @ weigh) if score == "norm" else -(left * need) @ weigh
                best = int(fits[np.argmin(value)])
                used = min(bins.count[best], todo)
                bins.count[best] -= used
                bins.add(bins.left[best] - need, used, _with(bins.holds[best], length, 1))
                todo -= used
                continue
            # New bins, each filled with as many pieces of this length as fit.
            each = int(min(capacity[i] // need[i] for i in range(3) if need[i])) if length else int(capacity[1])
            each = min(each, todo)
            bins.add(capacity - each * need, todo // each, ((length, each),))
            todo %= each
        _drop_empty(bins)
    return [(n, list(h)) for n, h in zip(bins.count, bins.holds, strict=True) if n]


def _with(holds: tuple, length: int, n: int) -> tuple:
    return (*holds[:-1], (length, holds[-1][1] + n)) if holds and holds[-1][0] == length else (*holds, (length, n))


def _drop_empty(bins: _Bins) -> None:
    """Forget emptied groups and join groups that hold the same."""
    same: dict[tuple, list[int]] = defaultdict(list)
    for i, n in enumerate(bins.count):
        if n:
            same[bins.holds[i]].append(i)
    bins.left = bins.left[[i[0] for i in same.values()]] if same else bins.left[:0]
    bins.count, bins.holds = [sum(bins.count[k] for k in i) for i in same.values()], list(same)


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple]:
    """Rows of PLACES: for the pieces of one length, which ranks go to which bins and offsets."""
    rows, ranks, first_bin = [], defaultdict(int), 0
    for bins, holds in plan:
        offset = 0
        for length, each in holds:
            rows.append((length, ranks[length], bins * each, each, first_bin, offset))
            ranks[length] += bins * each
            offset += length * each
        first_bin += bins
    return rows


def pack(pieces: DataFrame, tokens: int, documents: int | None = None, attention: int | None = None,
         length: str = "length", score: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the token at which each starts in its sequence.

    Sequences have no gaps and keep every capacity (see ``plan_bins``). Pieces are written once and
    read for the histogram and for the result. NULL lengths count as 0.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = cut_lineage(pieces.select(
        F.struct(*names).alias("row"), F.coalesce(F.col(length).cast("long"), F.lit(0).cast("long")).alias("length"),
        F.monotonically_increasing_id().alias("_id")))
    counts = rows.groupBy("length").count().collect()  # at most one row per length up to ``tokens``
    plan = plan_bins({r["length"]: r["count"] for r in counts}, tokens, documents, attention, weights, score)
    places = spark.createDataFrame(_places(plan), PLACES)

    # A piece's rank among those of its length: its rank within its task, and the counts of tasks before.
    task = F.shiftright("_id", 33)
    rows = rows.withColumn("_task", task)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("length", "_task").count()
              .select("length", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    own = Window.partitionBy("length", "_task").orderBy("_id")
    ranked = (rows.withColumn("_own", F.row_number().over(own) - 1).join(before, ["length", "_task"])
              .withColumn("rank", F.col("_own") + F.col("_before")).drop("_task", "_own", "_before", "_id"))
    # The plan has at most a few kinds of bin per length, each with under sqrt(2 tokens) lengths.
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(places.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & nth.between(0, F.col("places") - 1))
            .select("row.*", (F.col("first_bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
                    (F.col("first_offset") + F.pmod(nth, F.col("per_bin")) * F.col("length")).alias("offset")))


def cut_pieces(ids: Column, tokens: int) -> Column:
    """Cut a document's ids (binary, 4 bytes each) into an array of ``piece``, ``start``, ``length`` and
    ``ids``. Only documents of over ``tokens`` ids are cut; their first piece takes what is left over."""
    n = F.floor(F.length(ids) / 4)
    pieces = F.greatest(F.ceil(n / tokens), F.lit(1))
    first = n - (pieces - 1) * tokens

    def piece(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(first + (i - 1) * tokens)
        length = F.when(i == 0, first).otherwise(F.lit(tokens))
        return F.struct(i.cast("int").alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                        F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))

    return F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), piece)


def document_pieces(docs: DataFrame, tokenizer: str, tokens: int, end_id: int | None = None) -> DataFrame:
    """The token ids of every whole text, each document's followed by ``end_id``, in pieces of at most
    ``tokens``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``. NULL texts count as empty."""
    encoded = docs.select("doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("_ids"))
    return encoded.select("doc_id", F.inline(cut_pieces(F.col("_ids"), tokens)))
