"""The postal code that prevails around each address position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcontours.session import cut_lineage

EARTH_RADIUS_M = 6_371_000.0

#: Positions further away than this are no neighbours.
SEARCH_M = 2000.0

#: Neighbours no more than this further away than the last one wanted are neighbours, too.
TIE_M = 0.001

#: Most positions of a block.
BLOCK_ROWS = 512

PLACE = ["code_insee", "lon", "lat"]


def address_positions(addresses: DataFrame) -> DataFrame:
    """Distinct ``code_insee``, ``lon``, ``lat`` with the most frequent code there (of equal ones the lowest)."""
    counts = addresses.dropna(subset=["lon", "lat", "code_postal"]).select(*PLACE, "code_postal").repartition(*PLACE).groupBy(
        *PLACE, "code_postal").count()
    return counts.groupBy(*PLACE).agg(F.min(F.struct(-F.col("count"), "code_postal")).alias("_best")).select(
        *PLACE, F.col("_best.code_postal").alias("code_postal"))


def _on_sphere(lib, lon, lat) -> tuple:
    """x, y and z in metres of angles in radians; ``lib`` has the functions, numpy or Spark's."""
    return lib.cos(lat) * lib.cos(lon) * EARTH_RADIUS_M, lib.cos(lat) * lib.sin(lon) * EARTH_RADIUS_M, lib.sin(lat) * EARTH_RADIUS_M


#: Bits of the curve's cells of about 3 km; a block stays within one of them.
_WIDEST_BITS = 27


def _along_curve(positions: DataFrame) -> DataFrame:
    """Add ``key``, the place on a curve (Morton order) that keeps each cube of a halved and halved again space together."""
    cells = positions.select("*", *[F.floor((v / EARTH_RADIUS_M + 1) * 2**20).alias(f"_{k}") for k, v in enumerate(
        _on_sphere(F, F.radians("lon"), F.radians("lat")))])
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        cells = cells.withColumns({f"_{k}": F.col(f"_{k}").bitwiseOR(F.shiftleft(f"_{k}", shift)).bitwiseAND(F.lit(mask)) for k in range(3)})
    return cells.withColumn("key", F.col("_0").bitwiseOR(F.shiftleft("_1", 1)).bitwiseOR(F.shiftleft("_2", 2))).drop("_0", "_1", "_2")


def _pieces(key: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Cut rows ``low`` to ``high`` of a sorted ``key`` into compact blocks: the cube around them is halved until few are left."""
    bits = int(key[low] ^ key[high - 1]).bit_length()
    if high - low <= BLOCK_ROWS and bits <= _WIDEST_BITS:
        yield low, high
    elif bits == 0:
        yield from ((i, min(i + BLOCK_ROWS, high)) for i in range(low, high, BLOCK_ROWS))
    else:
        middle = low + int(np.searchsorted(key[low:high], key[high - 1] >> (bits - 1) << (bits - 1)))
        yield from _pieces(key, low, middle)
        yield from _pieces(key, middle, high)


def _points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(_on_sphere(np, *(np.radians(rows.column(c).to_numpy()) for c in ("lon", "lat"))), axis=1)


def _squares(points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Squared distance through the earth from each ``chosen`` point to all; none to itself."""
    squares = sum((points[chosen, k, None] - points[None, :, k]) ** 2 for k in range(3))
    squares[np.arange(len(chosen)), chosen] = np.inf
    return squares


def _last_wanted(squares: np.ndarray, wanted: int) -> np.ndarray:
    """Square of the distance to the ``wanted``-th nearest, infinite where there are fewer."""
    return np.partition(squares, wanted - 1, axis=1)[:, wanted - 1] if squares.shape[1] >= wanted else np.full(len(squares), np.inf)


def _blocks(wanted: int):
    """Give sorted positions the number of their ``block`` and the distance ``reach`` that holds enough neighbours of each of it."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points, place = _points(batch), batch.column("place").to_numpy()
            town = batch.column("code_insee").dictionary_encode().indices.to_numpy()
            key, block, reach = batch.column("key").to_numpy(), place.copy(), np.full(len(place), np.inf)
            starts = [0, *(np.flatnonzero(np.diff(town)) + 1).tolist(), len(town)]
            for start, end in zip(starts, starts[1:], strict=False):
                for low, high in _pieces(key, start, end):
                    last = np.sqrt(_last_wanted(_squares(points[low:high], np.arange(high - low)), wanted))
                    # A position far from the others stays a block of its own, so that it doesn't widen their search.
                    near = last <= 4 * np.median(last)
                    block[low:high][near] = place[low:high][near][0]
                    reach[low:high] = np.where(near, last[near].max(), last)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*PLACE, "code_postal")), pa.array(block), pa.array(reach)],
                                             names=[*PLACE, "code_postal", "block", "reach"])

    return number


def _votes(wanted: int, within: float):
    """Votes around the block's ``own`` positions; the other rows are positions of other blocks in reach."""

    def count(rows: pa.Table) -> pa.Table:
        points, own = _points(rows), np.flatnonzero(rows.column("own").to_numpy())
        names, code = np.unique(rows.column("code_postal").to_numpy(), return_inverse=True)
        found = []
        for chosen in np.array_split(own, max(1, min(len(own), len(own) * len(points) // 2**21))):
            squares = _squares(points, chosen)
            last = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(_last_wanted(squares, wanted)) / (2 * EARTH_RADIUS_M), 1)) + TIE_M
            limit = 2 * EARTH_RADIUS_M * np.sin(np.minimum(last, within) / (2 * EARTH_RADIUS_M))
            who, other = np.nonzero(squares <= limit[:, None] ** 2)
            votes = np.bincount(who * len(names) + code[other], minlength=len(chosen) * len(names)).reshape(len(chosen), -1)
            each, mine = np.arange(len(chosen)), code[chosen]
            total, agree = votes.sum(axis=1), votes[each, mine]
            votes[each, mine] = -1
            rival = votes.argmax(axis=1)
            stray = votes[each, rival] > agree + 1
            found.append((np.where(stray, rival, mine), total, agree, stray))
        surrounding, total, agree, stray = (np.concatenate(c) for c in zip(*found, strict=True))
        mine = rows.select([*PLACE, "code_postal"]).take(pa.array(own))
        return pa.table([*mine.columns, pa.array(names[surrounding], pa.string()), pa.array(total, pa.int32()), pa.array(agree, pa.int32()),
                         pa.array(stray)], names=[*mine.column_names, "surrounding_code", "n_neighbours", "n_agree", "stray"])

    return count


def _length(*sides: tuple[Column, Column]) -> Column:
    """Length of the diagonal whose extent on each axis is the larger of two values, zero at least."""
    return F.sqrt(sum(F.greatest(F.lit(0.0), *s) ** 2 for s in sides))


def place_in_blocks(positions: DataFrame, wanted: int) -> DataFrame:
    """Written table of ``positions`` with their ``block`` and the distance ``reach`` that its positions have to look.

    A block lies in one ``code_insee`` and is compact. Within ``reach`` each of its positions has ``wanted`` others;
    it is infinite where the block has too few itself.
    """
    ordered = _along_curve(positions).repartitionByRange("code_insee", "key").sortWithinPartitions("code_insee", "key")
    return cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()).mapInArrow(
        _blocks(wanted), "code_insee string, lon double, lat double, code_postal string, block long, reach double"))


def rows_in_reach(placed: DataFrame, wanted: int, within: float) -> DataFrame:
    """Rows for each ``block`` of ``placed``: its ``own`` positions, and those of others that may be neighbours of them.

    Blocks of too few positions find their reach by the nearest block that has enough.
    """
    xyz = dict(zip("xyz", _on_sphere(F, F.radians("lon"), F.radians("lat")), strict=True))
    blocks = cut_lineage(placed.groupBy("code_insee", "block").agg(
        F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach"),
        *[f(v).alias(f"{c}{e}") for c, v in xyz.items() for e, f in enumerate((F.min, F.max))]))
    others = blocks.select("code_insee", F.col("block").alias("other"), F.col("n").alias("_n"),
                           *[F.col(f"{c}{e}").alias(f"_{c}{e}") for c in "xyz" for e in "01"])
    across = _length(*[(F.col(f"{c}1") - F.col(f"_{c}0"), F.col(f"_{c}1") - F.col(f"{c}0")) for c in "xyz"])
    between = _length(*[(F.col(f"{c}0") - F.col(f"_{c}1"), F.col(f"_{c}0") - F.col(f"{c}1")) for c in "xyz"])
    few = blocks.where(F.col("n") <= wanted).join(others.where(F.col("_n") >= wanted), "code_insee").where("block != other")
    bounds = few.groupBy("block").agg(F.min(across).alias("_bound"))
    known = blocks.join(bounds, "block", "left").withColumn("reach", F.least("reach", "_bound", F.lit(within)) + 2 * TIE_M)
    pairs = known.join(others, "code_insee").where(between <= F.col("reach")).select(
        "block", "other", "reach", *[f"{c}{e}" for c in "xyz" for e in "01"])
    away = _length(*[(F.col(f"{c}0") - v, v - F.col(f"{c}1")) for c, v in xyz.items()])
    return (placed.select(*PLACE, "code_postal", F.col("block").alias("other")).join(pairs, "other").where(away <= F.col("reach"))
            .select("block", (F.col("block") == F.col("other")).alias("own"), *PLACE, "code_postal"))


def surrounding_codes(addresses: DataFrame, wanted: int = 8, within: float = SEARCH_M) -> DataFrame:
    """One row per position of ``addresses`` with the code that most of it and its nearest neighbours have.

    Neighbours are the ``wanted`` nearest positions of the same ``code_insee``, and ties with the last, none
    further away than ``within`` metres. Of equal codes the position's own wins, then the lowest.
    ``n_neighbours`` counts the neighbours, ``n_agree`` those with the position's own ``code_postal``, and
    ``stray`` marks positions whose surroundings have another. Rows without a code or a coordinate take no
    part; a position without neighbours keeps its code.

    Positions are dealt into compact blocks of at most ``BLOCK_ROWS``, small where they are crowded. The
    neighbours within its block tell how far a position has to look; each block then gets the positions of
    other blocks that are so near and settles its own. So a position moves a few times, whatever the density.
    """
    finite = F.coalesce(F.greatest(F.abs("lon"), F.abs("lat")) < float("inf"), F.lit(True)) & F.col("code_insee").isNotNull()
    alone = address_positions(addresses.where(~finite)).select(
        *PLACE, "code_postal", F.col("code_postal").alias("surrounding_code"), F.lit(0).alias("n_neighbours"), F.lit(0).alias("n_agree"),
        F.lit(False).alias("stray"))
    met = rows_in_reach(place_in_blocks(address_positions(addresses.where(finite)), wanted), wanted, within)
    # A set number of partitions, as counting takes longer than the size of the rows suggests.
    dealt = met.repartition(int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")
    return dealt.groupBy("block").applyInArrow(
        _votes(wanted, within), "code_insee string, lon double, lat double, code_postal string, surrounding_code string, "
        "n_neighbours int, n_agree int, stray boolean").union(alone)
