"""Near-duplicate documents by SimHash fingerprints, linked through deletion variants.

Fingerprints that differ in at most ``max_bits`` bits are linked. Cut into ``max_bits // 2 + 1``
segments, two linked fingerprints have a segment in which they differ by one bit at most, so they
share a variant of it with that bit left out. Every fingerprint is indexed under all such variants;
those with an equal key are compared.

A key with very many fingerprints (one text in many slightly changed copies) is not compared pair by
pair: its fingerprints are indexed again by variants of the bits that the key leaves open, until
groups are small. This loses no link and bounds what a task holds. Groups give just enough links to
connect what belongs together, not all pairs. Equal fingerprints are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.operators.graph import connected_components
from zipcontours.session import cut_lineage

#: Fingerprints under one key that are compared with each other; keys with more are cut finer.
MAX_GROUP = 2048

#: With so few bits left open a group has at most 2 ** FEW_OPEN fingerprints and is compared anyway.
FEW_OPEN = 11

VARIANTS = "key bigint, open bigint, fp bigint"
FOUND = "key bigint, open bigint, fp bigint, other bigint"


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z are lower-cased and ASCII white space separates words. Texts of fewer words are one shingle;
    without any word the fingerprint is 0. Shingles are hashed by XXH64 with seed 42.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, k = b" ".join(words), min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column as a long; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or "", shingle) for t in texts), pa.int64())

    return of(text)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def variants(key: np.ndarray, open_bits: int, fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Index fingerprints that share ``key`` anew: for each segment of the bits it leaves open and each
    bit of that segment, a key of the segment's other bits, and the bits then still open."""
    bits = [b for b in range(64) if open_bits >> b & 1]
    for segment in np.array_split(bits, max_bits // 2 + 1):
        whole = sum(1 << int(b) for b in segment)
        for b in segment.tolist():
            fixed = whole & ~(1 << b)
            yield _mixed(_mixed(key ^ np.uint64(fixed)) ^ (fp & np.uint64(fixed))), open_bits & ~fixed, fp


def group_links(fp: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints that connect all that are connected within the group."""
    links, rest = [], np.arange(1, len(fp))
    queue = [0]
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(fp[rest] ^ fp[at]) <= max_bits
        found = rest[near].tolist()
        links += [(at, x) for x in found]
        queue += found
        rest = rest[~near]
    return links


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _expand(max_bits: int):
    """Replace each row by its variants."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, left, fp = (batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("key", "open", "fp"))
            for bits in np.unique(left).tolist():
                here = left == bits
                for k, still, f in variants(key[here], bits, fp[here], max_bits):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(k), _signed(np.full(len(k), still, np.uint64)), _signed(f)], ["key", "open", "fp"])

    return expand


def _resolve(max_bits: int, max_group: int):
    """From rows sorted by key: links within small groups (``fp``, ``other``), and the rows of larger
    groups as they came (``other`` NULL)."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.empty((3, 0), np.uint64), None  # the last key's rows so far; a key known as large

        def later(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(_signed, rows), pa.nulls(rows.shape[1], pa.int64())],
                                              ["key", "open", "fp", "other"])

        def small(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            a, b = [], []
            for i, j in zip(starts.tolist(), ends.tolist(), strict=True):
                fp = rows[2, i:j]
                links = group_links(fp, max_bits)
                a += [fp[x] for x, _ in links]
                b += [fp[y] for _, y in links]
            none = pa.nulls(len(a), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, _signed(np.array(a, np.uint64)), _signed(np.array(b, np.uint64))],
                                              ["key", "open", "fp", "other"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("key", "open", "fp")])
            if large is not None:
                same = rows[0] == large
                if same.any():
                    yield later(np.ascontiguousarray(rows[:, same]))
                rows = rows[:, ~same]
                if not rows.shape[1]:
                    continue
                large = None
            rows = np.ascontiguousarray(np.hstack([held, rows]))
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
            ends = np.append(starts[1:], rows.shape[1])
            held = rows[:, starts[-1]:].copy()
            size = ends - starts
            size[-1] = 0  # may go on in the next batch
            few = np.bitwise_count(rows[1, starts]) <= FEW_OPEN
            over = (size > max_group) & ~few
            for i in np.flatnonzero(over):
                yield later(np.ascontiguousarray(rows[:, starts[i]:ends[i]]))
            some = (size > 1) & ~over
            yield small(rows, starts[some], ends[some])
            if held.shape[1] > max_group and not few[-1]:
                yield later(held)
                held, large = held[:, :0], held[0, 0]
        if held.shape[1] > 1:
            yield small(held, np.array([0]), np.array([held.shape[1]]))

    return resolve


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, max_group: int = MAX_GROUP) -> DataFrame:
    """Links ``fp``, ``other`` that connect all fingerprints (distinct longs in ``fp``) within reach of
    each other by steps of at most ``max_bits`` bits."""
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = fingerprints.select(F.lit(0).cast("long").alias("key"), F.lit(-1).cast("long").alias("open"), "fp")
    links = None
    while True:
        found = cut_lineage(rows.mapInArrow(_expand(max_bits), VARIANTS).repartition(parts, "key")
                            .sortWithinPartitions("key").mapInArrow(_resolve(max_bits, max_group), FOUND))
        new = found.where("other is not null").select("fp", "other")
        links = new if links is None else links.unionByName(new)
        rows = found.where("other is null").select("key", "open", "fp")
        if rows.isEmpty():
            return links.distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document: the smallest
    ``doc_id`` reachable over links, itself included. NULL and blank texts have fingerprint 0."""
    prints = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    joined = connected_components(nodes.select(F.col("fp").alias("node")), fingerprint_links(nodes.select("fp"), max_bits),
                                  [], src="fp", dst="other")
    members = nodes.join(joined, F.col("fp") == F.col("node"))
    smallest = members.groupBy("label").agg(F.min("first").alias("component_id"))
    return (prints.join(members.join(smallest, "label").select("fp", "component_id"), "fp")
            .select("doc_id", F.col("fp").alias("fingerprint"), "component_id"))
