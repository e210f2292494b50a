"""Spark session setup and lineage helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from zipcontours.functions.geometry import ensure_geometry_functions

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "zipcontours", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with adaptive execution on and the geometry functions registered."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_geometry_functions(spark)
    return spark


def adopt_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet in use."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def prepare(spark: SparkSession) -> SparkSession:
    """Register the geometry functions and adopt ``spark.checkpoint.dir`` when it is set."""
    ensure_geometry_functions(spark)
    adopt_checkpoint_dir(spark)
    return spark


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later uses and iterations then start from the written table instead of replaying the plan,
    read only the columns they need, and survive the loss of an executor. See ``work_dir`` for the
    folder.
    """
    path = work_dir(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_WORK_FOLDER: ContextVar[str | None] = ContextVar("work_folder", default=None)


@contextmanager
def working_in(folder: str | None) -> Iterator[None]:
    """Use ``folder`` for written tables inside the block, where the session names no work location."""
    token = _WORK_FOLDER.set(folder)
    try:
        yield
    finally:
        _WORK_FOLDER.reset(token)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, under the shared work location.

    The location is ``spark.zipcontours.workDir`` when set, else the session's checkpoint
    directory, else the folder given to :func:`working_in`. A local session with none gets its own
    temporary checkpoint directory; a cluster session with none is an error, since executors need a
    shared folder.
    """
    base = spark.conf.get("spark.zipcontours.workDir", None) or adopt_checkpoint_dir(spark) or _WORK_FOLDER.get()
    if base is None:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir (or spark.zipcontours.workDir) to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zipcontours-"))
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
