"""Streaming jobs give the batch result whatever the batch split, across restarts."""

import os

from pyspark.sql import functions as F

from support import rows_of

from zipcontours.operators.assign import majority_codes, zone_code_tallies
from zipcontours.sources.tables import Tables
from zipcontours.streaming import addresses as S


def deliver(addresses, folder, parts, n):
    a = addresses.withColumn("_p", F.pmod(F.xxhash64("id", "lon", "lat", "numero"), F.lit(n)))
    for p in parts:
        a.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_staging_stream_is_exactly_once_across_restarts(spark, sf001, scratch):
    t = Tables(spark, sf001)
    src, staged, held, cp = (os.path.join(scratch, x) for x in ("in", "staged", "held", "cp"))
    deliver(t.addresses, src, range(0, 3), 5)
    S.stage_address_stream(spark, src, staged, held, cp, max_files_per_trigger=2)
    S.stage_address_stream(spark, src, staged, held, cp, max_files_per_trigger=2)
    deliver(t.addresses, src, range(3, 5), 5)
    S.stage_address_stream(spark, src, staged, held, cp, max_files_per_trigger=1)
    n_in = t.addresses.count()
    n_ok = S.read_batched(spark, staged).count()
    n_bad = S.read_batched(spark, held).count()
    assert n_ok + n_bad == n_in
    cols = [c for c in t.addresses.columns]
    assert S.read_batched(spark, staged).select(*cols).union(
        S.read_batched(spark, held).select(*cols)).exceptAll(t.addresses).count() == 0


def test_running_tallies_and_winners_equal_the_batch_result(spark, sf001, scratch):
    t = Tables(spark, sf001)
    for split, per_trigger in ((3, 1), (7, 3)):
        root = os.path.join(scratch, f"s{split}")
        src, tallies, winners, cp = (os.path.join(root, x) for x in ("in", "tallies", "winners", "cp"))
        deliver(t.addresses, src, range(0, split - 2), split)
        S.zone_tally_stream(spark, t.zones, src, tallies, cp, winners, max_files_per_trigger=per_trigger)
        deliver(t.addresses, src, range(split - 2, split), split)
        S.zone_tally_stream(spark, t.zones, src, tallies, cp, winners, max_files_per_trigger=per_trigger)
        batch = zone_code_tallies(t.zones, t.addresses)
        streamed = S.current_tallies(spark, tallies).select("code_iris", "code_postal", "n")
        assert rows_of(streamed, streamed.columns) == rows_of(batch, streamed.columns)
        want = majority_codes(batch).select("code_iris", "winner", "n_addresses", "n_winner", "null_won")
        got = S.current_winners(spark, winners).select(*want.columns)
        assert rows_of(got, want.columns) == rows_of(want, want.columns)
