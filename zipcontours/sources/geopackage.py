"""GeoPackage source: zone layers delivered per territory as SQLite GeoPackage files.

Registered as the Spark data source ``geopackage``. Every file is split into rowid ranges,
one input partition each, so executors read a large layer in parallel; each task opens the
file with ``sqlite3`` and turns the GeoPackage geometry blobs into plain WKB (the blob is a
small header with the SRS id and an optional envelope, then standard WKB). Executors must be
able to open the files by path (local or a mounted shared folder).

Options: ``columns`` (comma-separated attributes to keep), ``table`` (feature table; default:
the first one listed in ``gpkg_contents``), ``rows_per_partition``.
Output: the attributes as text, ``geom`` (WKB), ``srid`` (the layer's SRS id) and ``source``.
"""

from __future__ import annotations

import os
import sqlite3
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

# Envelope size in bytes by the envelope indicator of the header flags (0 to 4).
_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


def gpkg_blob_to_wkb(blob: bytes | None) -> tuple[bytes | None, int | None]:
    """(WKB, SRS id) of a GeoPackage geometry blob; (None, None) for NULL or an empty geometry flag."""
    if blob is None:
        return None, None
    b = bytes(blob)
    if b[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry blob")
    flags = b[3]
    if flags & 0x10:
        return None, None
    order = "<" if flags & 0x01 else ">"
    srid = struct.unpack(order + "i", b[4:8])[0]
    env = _ENVELOPE_BYTES.get((flags >> 1) & 0x07)
    if env is None:
        raise ValueError("bad GeoPackage envelope indicator")
    return b[8 + env:], srid


def _feature_table(con: sqlite3.Connection, table: str | None) -> tuple[str, str, int]:
    if table:
        row = con.execute("SELECT table_name, column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?",
                          (table,)).fetchone()
    else:
        row = con.execute(
            "SELECT g.table_name, g.column_name, g.srs_id FROM gpkg_geometry_columns g "
            "JOIN gpkg_contents c ON c.table_name = g.table_name ORDER BY c.table_name LIMIT 1").fetchone()
    if row is None:
        raise ValueError("no feature table found")
    return row[0], row[1], int(row[2])


class _Range(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        super().__init__((path, lo, hi))
        self.path, self.lo, self.hi = path, lo, hi


class GeoPackageReader(DataSourceReader):
    def __init__(self, paths: list[str], columns: list[str], table: str | None, rows_per_partition: int):
        self.paths, self.columns, self.table, self.rows = paths, columns, table, rows_per_partition

    def partitions(self):
        parts = []
        for p in self.paths:
            con = sqlite3.connect(f"file:{p}?mode=ro", uri=True)
            try:
                t, _, _ = _feature_table(con, self.table)
                lo, hi = con.execute(f'SELECT MIN(rowid), MAX(rowid) FROM "{t}"').fetchone()
            finally:
                con.close()
            if lo is None:
                continue
            start = lo
            while start <= hi:
                parts.append(_Range(p, start, min(start + self.rows - 1, hi)))
                start += self.rows
        return parts

    def read(self, partition) -> Iterator[tuple]:
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        try:
            t, gcol, layer_srid = _feature_table(con, self.table)
            cols = ", ".join(f'"{c}"' for c in self.columns)
            sql = f'SELECT {cols}{", " if cols else ""}"{gcol}" FROM "{t}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid'
            for row in con.execute(sql, (partition.lo, partition.hi)):
                attrs = [None if v is None else str(v) for v in row[:-1]]
                wkb, srid = gpkg_blob_to_wkb(row[-1])
                yield (*attrs, wkb, srid if srid is not None else layer_srid, partition.path)
        finally:
            con.close()


class GeoPackageDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "geopackage"

    def _columns(self) -> list[str]:
        raw = self.options.get("columns", "")
        return [c.strip() for c in raw.split(",") if c.strip()]

    def schema(self) -> StructType:
        return StructType([StructField(c, StringType()) for c in self._columns()] + [
            StructField("geom", BinaryType()), StructField("srid", IntegerType()), StructField("source", StringType())])

    def reader(self, schema: StructType) -> DataSourceReader:
        paths = [p for p in self.options.get("paths", self.options.get("path", "")).split("|") if p]
        return GeoPackageReader(paths, self._columns(), self.options.get("table"),
                                int(self.options.get("rows_per_partition", "50000")))


def first_geopackages(folders: list[str]) -> list[str]:
    """The first ``.gpkg`` file (by name) in each folder; folders without one are skipped."""
    out = []
    for f in (f.removeprefix("file://").removeprefix("file:") for f in folders):
        if os.path.isfile(f) and f.endswith(".gpkg"):
            out.append(f)
            continue
        if not os.path.isdir(f):
            continue
        found = sorted(x for x in os.listdir(f) if x.lower().endswith(".gpkg"))
        if found:
            out.append(os.path.join(f, found[0]))
    return out


def read_geopackage(spark: SparkSession, paths: list[str], columns: list[str], table: str | None = None,
                    rows_per_partition: int = 50000) -> DataFrame:
    """Zone layers of several territories: one row per feature with attributes, WKB and SRS id.

    ``paths`` are GeoPackage files or territory folders (the first ``.gpkg`` of each is read).
    """
    spark.dataSource.register(GeoPackageDataSource)
    files = first_geopackages(paths)
    if not files:
        raise FileNotFoundError("no GeoPackage file found")
    r = (spark.read.format("geopackage").option("paths", "|".join(files)).option("columns", ",".join(columns))
         .option("rows_per_partition", str(rows_per_partition)))
    if table:
        r = r.option("table", table)
    return r.load()
