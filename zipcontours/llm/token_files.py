"""Token ids in compact files: frequency-ranked, byte-aligned codes of variable length.

Documents are stored in blocks. A block lists its distinct ids by falling frequency (the codebook)
and writes each id as its rank in that list, in as few whole bytes as the rank needs. Two bits per
code, in bytes kept apart from the codes, give the number of bytes less one. Reading a block takes
one table lookup per control byte and numpy gathers, no loop over ids. Blocks are rows of Parquet
files, so Spark reads and writes them wherever its tables may lie.

Columns: shard (files in ascending order of document id), start (ids of its shard before the block),
doc_id and n_tokens (arrays), codebook, control and data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipcontours.llm.tokens import text_encoder

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 20

#: Ids below this are ranked by a table of counts.
VOCABULARY_IDS = 1 << 20

BLOCKS = ("shard int, start bigint, doc_id array<bigint>, n_tokens array<bigint>, codebook binary, control binary, "
          "data binary")

#: The four code lengths that each control byte stands for.
CODE_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Codebook, control bytes and code bytes of an array of unsigned 32-bit ids."""
    if ids.max(initial=0) < VOCABULARY_IDS:  # counting ids is much faster than sorting them
        counts, place = np.bincount(ids), ids
    else:
        codebook, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    codes = rank[place]
    length = 1 + (codes > 0xFF) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    data = codes.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    two_bits = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    two_bits[: len(codes)] = length - 1
    control = (two_bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return (order if place is ids else codebook[order]).astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(codebook: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    length = CODE_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(length, dtype=np.int64) - length
    raw = np.frombuffer(data, np.uint8)
    codes = raw[start].astype(np.uint32)
    for i in range(1, int(length.max(initial=1))):
        longer = np.flatnonzero(length > i)
        codes[longer] |= raw[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(codebook, "<u4")[codes]


def _blocks(batches: Iterator[pa.RecordBatch], encoded: Callable[[str | None], bytes]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                        ("n_tokens", pa.list_(pa.int64())), ("codebook", pa.binary()), ("control", pa.binary()),
                        ("data", pa.binary())])
    docs, lengths, texts, held, start, shard = [], [], [], 0, 0, None

    def finished() -> pa.RecordBatch:
        row = [shard, start, docs, lengths, *encode_block(np.frombuffer(b"".join(texts), "<u4"))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    for batch in batches:
        for s, doc, text in zip(*(batch.column(c) for c in ("shard", "doc_id", "text")), strict=True):
            shard, ids = s.as_py(), encoded(text.as_py())
            docs.append(doc.as_py())
            lengths.append(len(ids) // 4)
            texts.append(ids)
            held += lengths[-1]
            if held >= BLOCK_IDS:
                yield finished()
                docs, lengths, texts, held, start = [], [], [], 0, start + held
    if docs:
        yield finished()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``; NULL: empty) and write the ids, each
    document's followed by ``end_id``, in ascending order of ``doc_id`` to files in ``path``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = text_encoder(tokenizer, end_id)
    # Texts are sorted, not ids: dealing rows out by range reads its input twice. One process encodes and writes.
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
     .mapInArrow(lambda batches: _blocks(batches, encoded), BLOCKS).write.option("compression", "uncompressed").parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["n_tokens"], np.int64)
            ids = decode_block(row["codebook"], row["control"], row["data"], int(lengths.sum()))
            ends = np.cumsum(lengths)
            starts = ends - lengths
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(lengths), row["shard"], np.int32)), pa.array(row["doc_id"], pa.int64()),
                pa.array(starts + row["start"]), pa.array(lengths),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            ], ["shard", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (unsigned 32-bit little-endian numbers)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row per written file: few enough to sort in one task and to send to every executor.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum(total).alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    docs = blocks.mapInArrow(_documents, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("_before") + F.col("start")).alias("start"), "n_tokens", "ids")
