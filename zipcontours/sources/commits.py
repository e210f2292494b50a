"""Write-then-commit tables: every write goes to a fresh attempt folder, a marker commits it.

A table folder holds ``attempt-<key>-<id>`` sub-folders and ``_COMMITTED-<key>-<id>`` markers.
An attempt counts only once its marker exists, so an attempt cut short by a failure or a
stop is never read; a rerun writes a new attempt beside it instead of deleting anything.
When several committed attempts share a key (a micro-batch replayed after a restart, say),
readers take the one with the smallest id, so each key is read exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_ATTEMPT = "attempt-"
_MARKER = "_COMMITTED-"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _mark(spark: SparkSession, folder: str, name: str, note: str = "") -> None:
    jpath, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    if note:
        # Written aside and renamed, so that a marker never holds half a note.
        aside = spark._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{name}")
        out = fs.create(aside, False)
        out.write(bytearray(note.encode()))
        out.close()
        fs.rename(aside, jpath)
    else:
        fs.create(jpath, False).close()


def committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Committed attempt folder per key (smallest attempt id when there are several)."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return {}
    picked: dict[str, str] = {}
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if not name.startswith(_MARKER):
            continue
        key, _, attempt_id = name[len(_MARKER):].rpartition("-")
        path = f"{folder.rstrip('/')}/{_ATTEMPT}{key}-{attempt_id}"
        if key not in picked or path < picked[key]:
            picked[key] = path
    return picked


def write_committed(df: DataFrame, folder: str, key: str = "table", fmt: str = "parquet", writer=None,
                    note: str = "") -> str:
    """Write ``df`` as a new attempt under ``folder`` and commit it; returns the attempt path.

    ``writer`` (a function of (df, path)) replaces the plain ``fmt`` write, e.g. for CSV options. The
    commit marker holds ``note`` (see :func:`committed_notes`).
    """
    if "-" in key:
        raise ValueError("commit keys may not contain '-'")
    attempt_id = uuid.uuid4().hex
    path = f"{folder.rstrip('/')}/{_ATTEMPT}{key}-{attempt_id}"
    if writer is None:
        df.write.format(fmt).save(path)
    else:
        writer(df, path)
    _mark(df.sparkSession, folder, f"{_MARKER}{key}-{attempt_id}", note)
    return path


def committed_notes(spark: SparkSession, folder: str) -> dict[str, str]:
    """Note per committed attempt folder."""
    def note(path: str) -> str:
        # Spark's readers skip files whose name begins like this.
        jpath, fs = _fs(spark, f"{folder.rstrip('/')}/{_MARKER}{path.rpartition(_ATTEMPT)[2]}")
        opened = fs.open(jpath)
        try:
            return spark._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
        finally:
            opened.close()

    return {path: note(path) for path in committed(spark, folder).values()}


def committed_path(spark: SparkSession, folder: str, key: str = "table") -> str | None:
    return committed(spark, folder).get(key)


def read_committed(spark: SparkSession, folder: str, key: str = "table") -> DataFrame | None:
    path = committed_path(spark, folder, key)
    return None if path is None else spark.read.parquet(path)


def read_all_committed(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """Every committed key of ``folder`` read together (one attempt per key)."""
    paths = sorted(committed(spark, folder).values())
    if not paths:
        return None
    r = spark.read.schema(schema) if schema is not None else spark.read
    return r.parquet(*paths)
