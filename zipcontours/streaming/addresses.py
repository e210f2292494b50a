"""Streaming jobs over address deliveries arriving as files.

Each micro-batch is written as a committed attempt keyed by its batch id (see
``zipcontours.sources.commits``). A batch that Spark replays after a failure or restart writes
a second attempt under the same key, and readers take exactly one attempt per key: together
with the checkpointed source offsets every input row lands exactly once, and nothing already
written is deleted. Running aggregates keep their state in the checkpoint, so a restart
continues the counts instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zipcontours.operators import assign as A
from zipcontours.operators.quality import address_reasons
from zipcontours.session import prepare
from zipcontours.sources.commits import read_all_committed, write_committed
from zipcontours.sources.tables import ADDRESSES_SCHEMA


def address_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet address deliveries dropped into ``source_dir``, read as a stream with the fixed schema."""
    r = spark.readStream.schema(ADDRESSES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _key(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def read_batched(spark: SparkSession, path: str) -> DataFrame:
    """A table written one committed batch at a time, without its batch column."""
    df = read_all_committed(spark, path)
    if df is None:
        raise FileNotFoundError(f"no committed batch under {path}")
    return df.drop("batch")


def stage_address_stream(spark: SparkSession, source_dir: str, staged_path: str, quarantine_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Validate streamed addresses: passing rows to ``staged_path``, others with reasons to ``quarantine_path``."""
    prepare(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reasons", address_reasons()).withColumn("batch", F.lit(batch_id).cast("long"))
        checked.persist()
        write_committed(checked.where(F.size("reasons") == 0).drop("reasons"), staged_path, _key(batch_id))
        write_committed(checked.where(F.size("reasons") > 0), quarantine_path, _key(batch_id))
        checked.unpersist()

    w = (address_stream(spark, source_dir, max_files_per_trigger).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    return _run(w, available_now)


def latest_by_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """Upserted table view: per key, the row written by the latest batch."""
    cols = [c for c in table.columns if c not in keys and c != "batch"]
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def zone_tally_stream(spark: SparkSession, zones: DataFrame, source_dir: str, tallies_path: str,
                      checkpoint_path: str, winners_path: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running per-zone, per-code address counts over an address stream (zones are static).

    The point-in-polygon join is a stream-static join; the count is a streaming aggregate
    emitting changed keys each batch (update mode), which are upserted into ``tallies_path``.
    With ``winners_path`` the zones whose tallies changed get their winner recomputed from the
    full tallies of those zones and upserted there.
    """
    prepare(spark)
    pairs = A.vote_pairs(zones, address_stream(spark, source_dir, max_files_per_trigger))
    counts = pairs.groupBy("code_iris", "code_postal").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = write_committed(batch.withColumn("batch", F.lit(batch_id).cast("long")), tallies_path,
                                  _key(batch_id))
        if winners_path is None:
            return
        changed = spark.read.parquet(written).select("code_iris").distinct()
        current = latest_by_key(read_all_committed(spark, tallies_path), ["code_iris", "code_postal"])
        current = current.join(changed, "code_iris", "left_semi")
        winners = A.majority_codes(current).select("code_iris", "winner", "n_addresses", "n_winner", "null_won")
        write_committed(winners.withColumn("batch", F.lit(batch_id).cast("long")), winners_path, _key(batch_id))

    w = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_path))
    return _run(w, available_now)


def current_tallies(spark: SparkSession, tallies_path: str) -> DataFrame:
    return latest_by_key(read_all_committed(spark, tallies_path), ["code_iris", "code_postal"])


def current_winners(spark: SparkSession, winners_path: str) -> DataFrame:
    return latest_by_key(read_all_committed(spark, winners_path), ["code_iris"])
