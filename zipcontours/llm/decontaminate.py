"""Find passages of benchmark items in documents, as a prefix-filtered set join.

An item is cut into windows of ``window`` consecutive words (a shorter item is one window). A document
that holds a window holds each of its words, so it is enough to join on one of them: the rarest in the
documents, which few other documents have. Where it occurs, its place in the window gives the only
possible start; windows that would not lie within the document are ruled out, and the words of the
rest are compared.

The items' windows are sent to the documents in blocks of bounded size, so neither side is shuffled and
long lists of items work as well.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

#: Words of items sent to the executors at a time.
BLOCK_WORDS = 500_000

#: Digits, letters and everything outside ASCII make up words.
TO_SPACE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

HITS = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint, item: string>>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return (text or "").encode().lower().translate(TO_SPACE).split()


class Windows:
    """The windows of some items, by their rarest word, its place and the window's length.

    Equal windows are kept once, so a word that an item repeats many times costs no more than a rare one.
    """

    def __init__(self, items: list[tuple[str, str]], window: int, seen_in: dict[bytes, int]):
        self.by_word: dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], list[str]]]] = {}
        for item, text in dict.fromkeys(items):
            words = words_of(text)
            parts = (tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1) if words else 0))
            for part in dict.fromkeys(parts):
                at = min(range(len(part)), key=lambda k: (seen_in.get(part[k], 0), part[k]))
                self.by_word.setdefault(part[at], {}).setdefault((at, len(part)), {}).setdefault(part, []).append(item)
        self.anchors = frozenset(self.by_word)

    def hits(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Stretches (start, end, item) of a document that occurrences of an item's windows cover."""
        if self.anchors.isdisjoint(words):
            return []
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for place in (i for i, w in enumerate(words) if w in self.anchors):
            for (at, length), parts in self.by_word[words[place]].items():
                start, end = place - at, place - at + length
                if start >= 0 and end <= len(words):
                    for item in parts.get(tuple(words[start:end]), ()):
                        spans = found[item]
                        if spans and start <= spans[-1][1] and end >= spans[-1][0]:
                            spans[-1] = min(start, spans[-1][0]), max(end, spans[-1][1])
                        else:
                            spans.append((start, end))
        return [(a, b, item) for item, spans in found.items() for a, b in _merged(spans)]


def _merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    start = end = None
    for a, b in sorted(spans):
        if end is None or a > end:
            if end is not None:
                yield start, end
            start, end = a, b
        end = max(end, b)
    yield start, end


def _documents_with(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


def _find(text: Column, windows: Windows) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())])))])

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        def one(text: str | None) -> dict:
            words = words_of(text)
            return {"n_words": len(words), "hits": [{"start": a, "end": b, "item": i} for a, b, i in windows.hits(words)]}

        return pa.array((one(t.as_py()) for t in texts), kind)

    return find(text)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the stretches (``start``, ``end``, ``item``) of the document,
    in words, that occurrences of an item's windows cover.

    ``items`` has ``item_id`` and ``text``; items without words or id are left out, and repeated items
    count once. Columns of ``docs`` with the names of the results are replaced.
    """
    docs = docs.drop("n_words", "hits")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    items = cut_lineage(items.distinct())  # copies of one item would all fall into one block
    size = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    blocks = max(1, math.ceil(size / 4 / block_words))  # words are rarely shorter than three letters and a space

    def found(i: int) -> Column:
        given = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()]
        seen_in = _documents_with(docs, frozenset(w for _, text in given for w in words_of(text)))
        return _find(F.col("text"), Windows(given, window, seen_in))

    if blocks == 1:
        return docs.withColumn("_found", found(0)).select("*", "_found.*").drop("_found")
    docs = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    parts = [cut_lineage(docs.select("_row", found(i).alias("_found")).select("_row", "_found.*")
                         .where(F.lit(i == 0) | (F.size("hits") > 0))) for i in range(blocks)]
    merged = reduce(DataFrame.unionAll, parts).groupBy("_row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"))
    return docs.join(merged, "_row").drop("_row")


def words_hit(hits: Column) -> Column:
    """How many words lie in at least one stretch."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(hits), start, lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["end"]))).alias("n"),
        F.greatest(a["end"], h["end"]).alias("end")), lambda a: a["n"])


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words, and one, are covered by benchmark items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
