"""Trie of conversation beginnings: which turns conversations share, and what sharing them saves.

Conversations are cut at half their depth, and each half again. Stretches of turns get a name from what
they hold, so the name of an upper half tells which lower halves grow from the same place. All upper and
lower halves of one size are named at the same time, and long conversations take a few rounds more than
short ones, whatever their number. A node of the trie is a name; each conversation then adds what it brings
below its own branch to all nodes above it.

Turns of a very long conversation are never gathered: they are dealt out in stretches of ``STRETCH`` turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

#: Turns that one row holds.
STRETCH = 32
#: Conversation ids joined to one text at a time for the digest of a node's ends.
CHUNK = 512
ROOT = b""

STEPS = "array<struct<parent: binary, name: binary, words: bigint, before: bigint>>"


def _name(*parts: Column) -> Column:
    """Sixteen bytes that stand for the bytes of all ``parts``."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def numbered(df: DataFrame, group: str, order: list[Column], name: str = "place") -> DataFrame:
    """``df`` with the place (from 0) of each row in its ``group`` by ``order``; equal rows in any order.

    Rows are sorted over all partitions at once, so a group may hold most of them.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(F.col(group), *order, F.col("_row")).sortWithinPartitions(F.col(group), *order, F.col("_row"))
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = sorted((r["part"], r["n"]) for r in rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    starts, n = [], 0
    for p, size in sizes:
        starts.append((p, n - (p << 33)))
        n += size
    starts = df.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    rows = rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("_row", F.col("_row") + F.col("_start"))
    first = rows.groupBy(group).agg(F.min("_row").alias("_first"))
    return rows.join(first, group).withColumn(name, F.col("_row") - F.col("_first")).drop("_part", "_start", "_row", "_first")


def _stretches(turns: DataFrame, size: int) -> DataFrame:
    """conv_id, block, turns: each conversation's turns in order, ``size`` to a row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        _name(F.length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary")).alias("item"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = numbered(turns, "conv_id", [F.asc_nulls_first("turn"), F.col("role"), F.col("start"), F.col("item")])
    return (placed.groupBy("conv_id", F.floor(F.col("place") / size).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "item", "words"))).alias("turns")))


def _beginnings(blocks: DataFrame, last: int, size: int) -> DataFrame:
    """conv_id, block, name, before: the name and the words of all that comes before each block but the first."""
    whole = blocks.where(F.size("turns") == size).select(
        "conv_id", "block", _name(F.aggregate("turns", F.lit(b""), lambda a, t: F.concat(a, t["item"]))).alias("half"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t["words"]).alias("brings"))
    halves = [cut_lineage(whole)]
    while 2 ** len(halves) <= last:
        left, right = halves[-1].where("block % 2 = 0"), halves[-1].where("block % 2 = 1").withColumn("block", F.col("block") - 1)
        both = left.join(right.select("conv_id", "block", F.col("half").alias("lower"), F.col("brings").alias("more")), ["conv_id", "block"])
        halves.append(cut_lineage(both.select(
            "conv_id", F.shiftright("block", 1).alias("block"), _name(F.col("half"), F.col("lower")).alias("half"),
            (F.col("brings") + F.col("more")).alias("brings"))))
    begun = blocks.where("block = 1").select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(ROOT).alias("name"),
                                             F.lit(0).cast("long").alias("before"))
    for half in reversed(halves):
        upper = begun.withColumn("block", 2 * F.col("block"))
        lower = upper.join(half, ["conv_id", "block"]).select(
            "conv_id", F.col("block") + 1, _name(F.col("name"), F.col("half")), F.col("before") + F.col("brings"))
        begun = upper.union(lower)
    return begun.where("block > 0")


def _paths(blocks: DataFrame, size: int) -> DataFrame:
    """conv_id, block, above, steps: for each turn the node it leads to, its parent, its words and those before it.

    ``above`` is the parent of the first one; the name that a stretch begins with tells places apart, but is no node.
    """
    last = blocks.agg(F.max("block")).first()[0] or 0
    begun = blocks.where("block = 0").withColumns({"name": F.lit(ROOT), "before": F.lit(0).cast("long")})
    if last:
        begun = begun.unionByName(blocks.where("block > 0").join(_beginnings(blocks, last, size), ["conv_id", "block"]))

    def step(done: Column, turn: Column) -> Column:
        name = _name(done["name"], turn["item"])
        here = F.struct(done["name"].alias("parent"), name.alias("name"), turn["words"].alias("words"), done["before"].alias("before"))
        return F.struct(name.alias("name"), (done["before"] + turn["words"]).alias("before"), F.concat(done["steps"], F.array(here)).alias("steps"))

    start = F.struct(F.col("name"), F.col("before"), F.array().cast(STEPS).alias("steps"))
    steps = begun.select("conv_id", "block", F.aggregate("turns", start, step, lambda done: done["steps"]).alias("steps"))
    if not last:
        return steps.withColumn("above", F.lit(ROOT))
    steps = cut_lineage(steps)
    above = steps.select("conv_id", F.col("block") + 1, F.element_at("steps", -1)["name"]).toDF("conv_id", "block", "above")
    return steps.where("block = 0").withColumn("above", F.lit(ROOT)).unionByName(steps.where("block > 0").join(above, ["conv_id", "block"]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (name, conv_id) rows to texts of at most CHUNK ids."""
    for batch in batches:
        names, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
        out: list[tuple[bytes, int, str]] = []
        start = 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or names[i] != names[start] or i - start == CHUNK:
                out.append((names[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.binary(), pa.int64(), pa.string()))], ["name", "first", "ids"]) if out else pa.RecordBatch.from_pylist(
                [], pa.schema([("name", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each name's texts, joined by commas; a name may go on over many batches."""
    name = digest = None
    for batch in batches:
        done = []
        for here, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if digest is not None and here == name:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = here, hashlib.sha256()
            digest.update(ids.encode())
        yield _named_digests(done)
    if digest is not None:
        yield _named_digests([(name, digest.hexdigest())])


def _named_digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["name", "digest"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """name, digest: SHA-256 of the comma-joined, ascending ``conv_id`` of each ``name``.

    Ids are joined to texts where they lie after a sort over all partitions, so that the one task that has to
    hash a large group in order reads few rows.
    """
    texts = (ends.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
             .mapInArrow(_chunks, "name binary, first bigint, ids string"))
    return texts.repartition("name").sortWithinPartitions("name", "first").mapInArrow(_digests, "name binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are left out.
    ``conversations`` may list further ``conv_id`` that have no turns. Turns go by ``turn``, NULL first; equal ones
    by role and text. A NULL role or text is the empty one. Rows without ``conv_id`` are left out, repeated rows
    are turns of their own. Without any conversation there is no row.

    - ``conv_id``: smallest conversation that begins like this; with ``depth`` it identifies the row
    - ``parent_conv_id``: the same of the beginning one turn shorter; NULL at the root
    - ``n_convs``: conversations that begin like this; ``n_children``: ways in which they go on
    - ``n_leaves``: ends of branches from here on
    - ``saved_tokens``: words of turns from here on that need not be repeated for each conversation
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas
    """
    blocks = cut_lineage(_stretches(turns, stretch))
    paths = cut_lineage(_paths(blocks, stretch))
    last = F.element_at("steps", -1)
    lasts = paths.groupBy("conv_id").agg(F.max("block").alias("block"))
    ends = paths.join(lasts, ["conv_id", "block"]).select(
        "conv_id", last["name"].alias("name"), (last["before"] + last["words"]).alias("total"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = listed.join(ends, "conv_id", "full").select(
            "conv_id", F.coalesce("name", F.lit(ROOT)).alias("name"), F.coalesce("total", F.lit(0)).alias("total"))
    ends = cut_lineage(ends.select("conv_id", "name", "total"))

    steps = paths.select("conv_id", "block", "above", F.posexplode("steps").alias("at", "step")).select(
        "conv_id", (F.col("block") * stretch + F.col("at") + 1).alias("depth"),
        F.when(F.col("at") == 0, F.col("above")).otherwise(F.col("step.parent")).alias("parent"), "step.name", "step.words", "step.before")
    root = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("name"),
                       F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("before"))
    rows = root.unionByName(steps)
    # All but the name follow from the name, and keep the grouping free of sorts.
    nodes = rows.groupBy("name", "parent", "depth", "before").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = cut_lineage(nodes.join(above, "parent", "left"))

    # From here on a conversation is the smallest of its node; above, it repeats what smaller ones hold.
    branch = nodes.where("parent_conv_id is null or parent_conv_id != conv_id").select("conv_id", F.col("before").alias("from"))
    inner = nodes.select(F.col("parent").alias("name")).where("name is not null").distinct()
    leaf = nodes.join(inner, "name", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    brings = ends.join(branch, "conv_id", "left").join(leaf, "conv_id", "left").select(
        "conv_id", F.coalesce("from", "total").alias("from"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    none = F.lit(0).cast("long")
    grafted = rows.select("conv_id", "name", "before").join(brings, "conv_id").select(
        "name", F.col("leaf").cast("long").alias("n_leaves"), F.greatest(F.col("from") - F.col("before"), none).alias("saved_tokens"),
        none.alias("n_children"), none.alias("n_ends"), F.lit(None).cast("long").alias("end"))
    children = nodes.where("parent is not null").select(F.col("parent").alias("name"), none, none, F.lit(1).cast("long"), none, F.lit(None))
    ending = ends.select("name", none, none, none, F.lit(1).cast("long"), "conv_id")
    totals = cut_lineage(grafted.union(children).union(ending).groupBy("name").agg(
        *[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children", "n_ends")], F.max("end").alias("end")))
    several = ends_digests(ends.join(totals.where("n_ends > 1").select("name"), "name"))
    alone = F.sha2(F.when(F.col("n_ends") == 1, F.col("end").cast("string")).otherwise("").cast("binary"), 256)
    return nodes.join(totals, "name").join(several, "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", alone).alias("ends_sha256"))
