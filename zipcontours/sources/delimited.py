"""Delimited-text sources and sinks for the delivered inputs and the exports.

Inputs bind by position under a fixed schema with a header line. An unquoted empty field
reads as NULL and ``""`` as the empty string; a row of the wrong width fails the read.
Loaders read every column, so a short row cannot slip through by column pruning, and the
staging helpers write the typed rows to Parquet once so later stages never re-parse text.
Gzipped files are read directly (each gzip file is one task; stage them once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipcontours.functions.geometry import ensure_geometry_functions, st_astext, st_bbox, st_geomfromwkt, st_npoints
from zipcontours.operators.clusters import with_points
from zipcontours.sources.tables import ADDRESSES_SCHEMA, DIRECTORY_SCHEMA, MUNICIPALITIES_SCHEMA, ZONES_SCHEMA

# Sentinel that never occurs in the data, so "" keeps meaning the empty string.
_NULL_SENTINEL = "\u0001"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read header-led delimited text by position with ``schema``; malformed rows fail the query."""
    return (spark.read.schema(schema)
            .option("header", "true").option("enforceSchema", "true")
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", "false").option("encoding", "UTF-8")
            .option("nullValue", _NULL_SENTINEL).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str | None = None) -> None:
    """Write with a header to a new folder; NULL as an empty field, the empty string as ``""``."""
    w = (df.write.option("header", "true").option("sep", sep)
         .option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


# ---- the four inputs ---------------------------------------------------------


def read_addresses(spark: SparkSession, path: str) -> DataFrame:
    """National address file: semicolon-separated, 23 columns; ``has_point`` when lon and lat are set."""
    df = read_delimited(spark, path, ADDRESSES_SCHEMA, sep=";")
    return df.withColumn("has_point", F.col("lon").isNotNull() & F.col("lat").isNotNull())


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Postal directory: 8 columns, latitude before longitude; adds ``lon``, ``lat``, ``has_point``."""
    df = read_delimited(spark, path, DIRECTORY_SCHEMA, sep=",")
    return with_points(df, lon="longitude", lat="latitude", out_lon="lon", out_lat="lat")


def read_municipalities(spark: SparkSession, path: str) -> DataFrame:
    """Official municipality list: 12 text columns."""
    return read_delimited(spark, path, MUNICIPALITIES_SCHEMA, sep=",")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Merged zone CSV, WKT first; adds the parsed ``geom`` and its measures.

    Unparsable WKT fails the read; invalid rings are kept as delivered.
    """
    ensure_geometry_functions(spark)
    df = read_delimited(spark, path, ZONES_SCHEMA, sep=",").withColumn("geom", st_geomfromwkt("wkt"))
    return geometry_measures(df, "geom")


def geometry_measures(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Add ``geom_type`` (upper case), ``n_vertices`` and the bounding box columns."""
    from zipcontours.functions.geometry import st_geometrytype

    b = st_bbox(geom_col)
    return (df.withColumn("geom_type", st_geometrytype(geom_col))
            .withColumn("n_vertices", st_npoints(geom_col))
            .withColumn("_b", b)
            .withColumn("xmin", F.col("_b.xmin")).withColumn("ymin", F.col("_b.ymin"))
            .withColumn("xmax", F.col("_b.xmax")).withColumn("ymax", F.col("_b.ymax"))
            .drop("_b"))


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at the new folder ``path`` and return the staged table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- exports -------------------------------------------------------------------


def write_wkt_csv(df: DataFrame, path: str, columns: list[str], geom_col: str = "geom",
                  wkt_name: str = "wkt_geom", wkt_first: bool = False, compression: str | None = None,
                  wkt_text_col: str | None = None) -> None:
    """Write the chosen attributes and the geometry as WKT (NULL geometry as an empty field).

    ``wkt_text_col`` writes an existing WKT text column as delivered instead of re-encoding.
    """
    ensure_geometry_functions(df.sparkSession)
    wkt = (F.col(wkt_text_col) if wkt_text_col else st_astext(geom_col)).alias(wkt_name)
    cols = [wkt] + [F.col(c) for c in columns] if wkt_first else [F.col(c) for c in columns] + [wkt]
    write_delimited(df.select(*cols), path, sep=",", compression=compression)
