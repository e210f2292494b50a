"""Log probability of texts, spelled from the pieces of an existing subword vocabulary.

A text is a row of words and one end. A word's probability is the sum over all ways to cut it into
pieces (a lattice), computed by forward recursion in log space. The vocabulary's own ranking gives the
pieces' first weights; expectation maximisation over all training words, each as often as it occurs,
then fits them. Characters outside the vocabulary are spelled by their UTF-8 bytes, so every text has a
probability, and the probabilities of all texts add up to at most 1.

Words are parted by ASCII white space; A-Z count as lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from zipcontours.session import cut_lineage

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START = " "  # stands before a word's first piece

#: Places of weights: one for each byte, one for the end of a word, then the pieces.
STOP, PIECES = 256, 257

#: Words whose scores are sent to every executor; rarer ones are joined. Results do not depend on it.
FREQUENT_WORDS = 1 << 17


def vocabulary(model_file: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a sentencepiece vocabulary in lower case, and the first log weights of bytes, end and pieces.

    Its scores rank the pieces (0, -1, -2, ...); weights fall off with the rank, as word counts do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = {START: -math.log(100)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", START)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or START in piece[1:]) and piece == piece.translate(
                str.maketrans(UPPER, LOWER)):
            scores[piece] = -math.log(10 - model.get_score(i))
    return list(scores), np.array([-math.log(40_000)] * 256 + [math.log(0.2), *scores.values()])


class Lattice:
    """Spelling probabilities of words. A word's first piece starts with START (which is a piece itself);
    after each piece comes another, without START, or the end of the word."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.pieces = pieces
        first = np.array([False] * PIECES + [p.startswith(START) for p in pieces])
        self.weights = weights - np.where(first, np.log(np.exp(weights[first]).sum()), np.log(np.exp(weights[~first]).sum()))
        # For each length, hashes of what pieces begin with, and the piece if that is all of it.
        begins: list[dict[int, int]] = [{} for _ in range(max(map(len, pieces)))]
        for place, piece in enumerate(pieces, PIECES):
            key = 0
            for i, c in enumerate(piece):
                key = self._hash(key, ord(c)) % 2**64
                begins[i].setdefault(key, -1)
            begins[len(piece) - 1][key] = place
        self.begins = [(np.array(sorted(b), np.uint64), np.array([b[k] for k in sorted(b)])) for b in begins]

    @staticmethod
    def _hash(before, char):
        return before * 0x9E3779B97F4A7C15 + char + 1

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in a row of characters (start, length, place of the weight), and -1 for characters without a piece."""
        at, key = np.arange(len(chars)), self._hash(np.zeros(1, np.uint64), chars)
        found = []
        for length, (keys, places) in enumerate(self.begins, 1):
            i = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[i] == key
            place = np.where(same, places[i], -1)
            hit = place >= 0 if length > 1 else slice(None)
            found.append((at[hit], np.full(len(at[hit]), length), place[hit]))
            more = same & (at + length < len(chars))
            at = at[more]
            key = self._hash(key[more], chars[at + length])
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def spell(self, words: list[str], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log of the probability that each word is spelled as it is.

        With ``counts`` of the words, return instead how often each weight is expected to be used in them.
        """
        if not words:
            return np.zeros(0 if counts is None else len(self.weights))
        chars = np.frombuffer((START + START.join(words)).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word = np.repeat(np.arange(len(words)), size)
        begin = np.cumsum(size) - size
        start, length, place = self._edges(chars)
        odd, which = np.unique(chars[start[place < 0]], return_inverse=True)
        odd_bytes = [list(chr(c).encode("utf-8", "surrogatepass")) for c in odd.tolist()]
        place[place < 0] = len(self.weights) + which
        weight = np.append(self.weights, [self.weights[b].sum() for b in odd_bytes])[place]

        # Places between characters, one more than characters in each word; all words advance together.
        source = start + word[start]
        target = source + length
        step = start - begin[word[start]] + length
        order = np.lexsort((target, step))
        source, target, step, place, weight = (x[order] for x in (source, target, step, place, weight))
        head = np.flatnonzero(np.diff(target, prepend=-1))
        ways = np.diff(head, append=len(target))
        edge_cut = np.searchsorted(step, np.arange(1, size.max() + 1)).tolist()
        head_cut = np.searchsorted(head, edge_cut).tolist()
        cuts = list(zip(edge_cut, [*edge_cut[1:], len(target)], head_cut, [*head_cut[1:], len(head)], strict=True))
        reach = np.zeros(len(chars) + len(words))
        for a, b, c, d in cuts:
            way = reach[source[a:b]] + weight[a:b]
            most = np.maximum.reduceat(way, head[c:d] - a)
            total = np.add.reduceat(np.exp(way - np.repeat(most, ways[c:d])), head[c:d] - a)
            reach[target[head[c:d]]] = most + np.log(total)
        last = begin + size + np.arange(len(words))
        if counts is None:
            return reach[last] + self.weights[STOP]

        share = np.zeros(len(reach))
        share[last] = counts
        used = np.exp(reach[source] + weight - reach[target])
        for a, b, _, _ in reversed(cuts):
            used[a:b] *= share[target[a:b]]
            share[source[a:b]] += used[a:b]  # pieces that end at one place start at different ones
        expected = np.bincount(place, used, len(self.weights) + len(odd))
        for n, parts in zip(expected[len(self.weights):], odd_bytes, strict=True):
            np.add.at(expected, parts, n)
        expected[STOP] += counts.sum()
        return expected[:len(self.weights)]


def fit_lattice(words: DataFrame, pieces: list[str], weights: np.ndarray, rounds: int = 3) -> Lattice:
    """Fit the weights to all rows of ``word`` and ``count``. Each task returns one number per weight."""
    for _ in range(rounds):
        lattice = Lattice(pieces, weights)

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.weights))
            for batch in batches:
                total += lattice.spell(batch.column("word").to_pylist(), batch.column("count").to_numpy().astype(float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

        rows = words.select("word", "count").mapInArrow(expect, "place bigint, n double").groupBy("place").agg(F.sum("n").alias("n"))
        expected = np.full(len(weights), 0.01)
        for r in rows.collect():
            expected[r["place"]] += r["n"]
        weights = np.log(expected)
    return Lattice(pieces, weights)


def _word_table(docs: DataFrame, learn: str) -> DataFrame:
    text = F.btrim(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(SPACE))
    return (docs.select(learn, F.explode(F.split(text, "[ \t-\r]+")).alias("word")).where("word != ''")
            .groupBy("word").agg(F.sum(F.col(learn).cast("long")).alias("count")))


def _most_frequent(words: DataFrame, at_most: int) -> DataFrame:
    """The words above the lowest count that no more than ``at_most`` words reach."""
    level = F.floor(F.log2(F.col("count") + 1) * 16)  # a few hundred levels, whatever the corpus
    left, cut = at_most, None
    for r in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= r["count"]
        if left < 0:
            break
        cut = r["level"]
    return words.where(level >= cut if cut is not None else F.lit(False))


def text_scores(docs: DataFrame, learn: str, vocabulary_file: str, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` without ``text``, and with ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10, smoothed word shares) and ``score`` (log10 probability by the
    lattice). Columns of ``docs`` with the names of the results are replaced.

    ``learn`` is a boolean column: documents to learn from (NULL: not). ``vocabulary_file`` is the path of
    a sentencepiece model. NULL texts are empty; they have one token, the end.
    """
    docs = docs.withColumn(learn, F.coalesce(learn, F.lit(False)))
    counted = cut_lineage(_word_table(docs, learn))
    total = counted.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = docs.where(learn).count()
    tokens, distinct = total["n"] + ends, total["v"] + (ends > 0)
    lattice = fit_lattice(counted.where("count > 0"), *vocabulary(vocabulary_file))
    end_share = (ends + 0.5) / (tokens + 1)

    def base_share(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = lattice.spell(batch.column("word").to_pylist()) / math.log(10) + math.log10(1 - end_share)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(
                base_share(batch.column("count").to_numpy())), pa.array(model)], ["word", "count", "base", "model"])

    words = cut_lineage(counted.mapInArrow(score_words, "word string, count bigint, base double, model double"))
    top = _most_frequent(words, frequent).toPandas()
    place = {w.encode("utf-8", "surrogatepass"): i for i, w in enumerate(top["word"])}
    known, base, model = (top[c].to_numpy(float) for c in ("count", "base", "model"))
    end = float(base_share(np.array(ends))), math.log10(end_share)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = place.get
        for batch in batches:
            rows, rare = [], []
            for text in batch.column("text"):
                tokens = (text.as_py() or "").encode().lower().split()
                at = np.fromiter((get(w, -1) for w in tokens), np.int64, len(tokens))
                rare.append([tokens[i].decode() for i in np.flatnonzero(at < 0).tolist()])
                at = at[at >= 0]
                rows.append((len(tokens) + 1, int((known[at] > 0).sum()) + (ends > 0), base[at].sum() + end[0], model[at].sum() + end[1]))
            sums = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums, kinds), pa.array(rare, pa.list_(pa.string()))],
                                             ["row", "n_tokens", "_known", "_base", "_model", "_rare"])

    others = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = (rows.select("row").schema.add("n_tokens", "long").add("_known", "long").add("_base", "double")
              .add("_model", "double").add("_rare", ArrayType(StringType())))
    sums = cut_lineage(rows.mapInArrow(add_up, schema).withColumn("_id", F.monotonically_increasing_id()))
    rest = (sums.select("_id", F.explode("_rare").alias("word")).join(words, "word").groupBy("_id")
            .agg(F.count_if(F.col("count") > 0).alias("_k"), F.sum("base").alias("_b"), F.sum("model").alias("_m")))

    def add(frequent: str, rare: str) -> Column:
        return F.col(frequent) + F.coalesce(rare, F.lit(0))

    return sums.drop("_rare").join(rest, "_id", "left").select(
        "row.*", "n_tokens", add("_known", "_k").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        add("_base", "_b").alias("base_score"), add("_model", "_m").alias("score"))
