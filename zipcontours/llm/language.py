"""Tell the language of texts by the nearest of several centroids per language.

Texts become vectors of letter sequences: how often each pair and triple of letters occurs, on a logarithmic
scale, times how rare it is among the learned texts, brought to length one. The learned texts of each language are
parted into a few clusters, as one language is written in more than one way, and a new text gets the language of
the centroid with the smallest angle. A text too far from all of them has no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 13
#: Letter sequences are told apart by so many numbers.
BUCKETS = 2**BITS
#: Learned texts per language that its centroids are fitted to, about; rarity is counted over all.
SAMPLE = 400
CENTROIDS = 4
ROUNDS = 12
#: Characters worked on at a time.
SLICE = 1_000_000
SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Occurrences of letter pairs and triples, word borders included; None for texts without letters."""
    counts, found = np.zeros(BUCKETS, np.int64), False
    for start in range(0, len(text or ""), SLICE):
        codes = np.frombuffer(text[start : start + SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = _letters()[codes]
        if not is_letter.any():
            continue
        found = True
        codes = np.concatenate(([SPACE], np.where(is_letter, codes, SPACE), [SPACE])).astype(np.uint32)
        codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        for hashed in (pairs, triples):
            counts += np.bincount((hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return counts if found else None


@dataclass
class Languages:
    """Weights of letter sequences, and centroids with their languages."""

    rarity: np.ndarray
    centroids: np.ndarray
    names: list[str]

    def nearest(self, text: str | None) -> tuple[str, float] | None:
        """(language, cosine) of the nearest centroid; None without letters or without languages."""
        counts = ngram_counts(text)
        if counts is None or not self.names:
            return None
        cosines = self.centroids @ _unit(np.log1p(counts) * self.rarity)
        best = int(cosines.argmax())
        return self.names[best], min(1.0, max(0.0, float(cosines[best])))


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` centroids of vectors of length one, by cosine; each first one is the vector farthest from those before."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    centroids = vectors[[int((vectors @ centroids[0]).argmax())]]
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        if nearest.min() > 0.9999:
            break  # all that is left are copies
        centroids = np.vstack([centroids, vectors[int(nearest.argmin())]])
    for _ in range(ROUNDS):
        member = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(vectors[member == i].mean(axis=0)) if (member == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                seen += counts > 0
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("lang", pa.string()), ("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
    for batch in batches:
        rows = []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                found = np.flatnonzero(counts)
                rows.append({"lang": lang, "buckets": found, "counts": counts[found]})
        yield pa.RecordBatch.from_pylist(rows, kind)


def learn_languages(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Languages:
    """Learn from ``text`` and ``lang`` of ``docs``.

    Rows without language are left out, texts without letters count for nothing, repeated rows weigh more. The driver
    gets one row for each letter sequence and about ``sample`` vectors for each language; these are chosen by a hash
    of the text, so copies are chosen together. A language with fewer texts gives all of them.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    rarity = np.full(BUCKETS, np.log(2.0 * (1 + sum(sizes.values()))))  # never seen: rarer than seen once
    for r in docs.select("text").mapInArrow(_count_texts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        rarity[r["bucket"]] = np.log((1 + sum(sizes.values())) / r["n"])
    if not sizes:
        return Languages(rarity, np.zeros((0, BUCKETS), np.float32), [])
    shares = docs.sparkSession.createDataFrame([(k, min(1.0, sample / n)) for k, n in sizes.items()], "lang string, share double")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = docs.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")
    rows = chosen.mapInArrow(_vectors, "lang string, buckets array<int>, counts array<bigint>").toArrow()
    names, found = np.array(rows.column("lang").to_pylist(), object), []
    buckets, counts = rows.column("buckets").to_pylist(), rows.column("counts").to_pylist()
    for lang in sorted(set(names)):
        members = np.flatnonzero(names == lang)
        vectors = np.zeros((len(members), BUCKETS), np.float32)
        for i, row in enumerate(members):
            vectors[i, buckets[row]] = np.log1p(counts[row]) * rarity[buckets[row]]
        found += [(lang, c) for c in clustered(_unit(vectors), centroids)]
    return Languages(rarity, np.array([c for _, c in found], np.float32).reshape(-1, BUCKETS), [lang for lang, _ in found])


def language_of(text: Column, languages: Languages, max_distance: float = 1.0) -> Column:
    """``lang`` and ``score`` of a text: the language of the nearest centroid and the cosine with it (0 to 1).

    The language is ``und``, with a score of 0, for NULL, for texts without letters, and where the distance (1 less the
    cosine) is more than ``max_distance``. At equal distance the first language of the alphabet is taken.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def tell(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            lang, score = languages.nearest(text.as_py()) or (UNKNOWN, 0.0)
            near = 1 - score <= max_distance
            names.append(lang if near else UNKNOWN)
            scores.append(score if near else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return tell(text)
