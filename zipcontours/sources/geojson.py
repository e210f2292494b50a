"""GeoJSON FeatureCollection sink and source.

The sink writes one valid FeatureCollection per output part file: feature text is built
on the JVM, and each partition is framed (header, commas, footer) as it streams through
its own task, so no global collect is needed. The source reads collections back as one
row per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from zipcontours.functions.geometry import ensure_geometry_functions, st_asgeojson

_HEADER = '{"type":"FeatureCollection","features":['
_FOOTER = "]}"
_EMPTY = _HEADER + _FOOTER


def _frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    started = False
    for b in batches:
        if b.empty:
            continue
        feats = b["feature"]
        sep = pd.Series([","] * len(feats), index=feats.index)
        if not started:
            sep.iloc[0] = _HEADER
            started = True
        yield pd.DataFrame({"value": sep + feats})
    # A partition without rows may still get a file, which has to be valid too.
    yield pd.DataFrame({"value": [_FOOTER if started else _EMPTY]})


def feature_text(df: DataFrame, geom_col: str, properties: list[str], decimals: int = 9) -> DataFrame:
    """One GeoJSON Feature text per row; NULL geometry is written as ``"geometry": null``."""
    ensure_geometry_functions(df.sparkSession)
    geom = F.coalesce(st_asgeojson(geom_col, decimals), F.lit("null"))
    props = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    return df.select(F.concat(F.lit('{"type":"Feature","geometry":'), geom, F.lit(',"properties":'), props,
                              F.lit("}")).alias("feature"))


def write_geojson(df: DataFrame, path: str, geom_col: str = "geom", properties: list[str] | None = None,
                  decimals: int = 9, compression: str | None = None) -> None:
    """Write ``df`` as FeatureCollection files in the new folder ``path`` (one per partition).

    ``properties`` default to every column except the geometry. An empty input still writes
    one file holding ``"features": []``.
    """
    spark = df.sparkSession
    props = properties if properties is not None else [c for c in df.columns if c != geom_col]
    feats = feature_text(df, geom_col, props, decimals)
    writer_opts = {"compression": compression} if compression else {}
    if feats.isEmpty():
        spark.createDataFrame([(_EMPTY,)], "value string").coalesce(1).write.options(**writer_opts).text(path)
        return
    framed = feats.mapInPandas(_frame, "value string")
    framed.write.options(**writer_opts).text(path)


def read_geojson(spark: SparkSession, path: str, property_schema: StructType) -> DataFrame:
    """One row per feature of every FeatureCollection file under ``path``.

    Columns: the properties in ``property_schema``, ``geometry_json`` (the geometry object as
    text, NULL for a JSON null) and ``geometry_type``. Each file is parsed whole in one task.
    """
    geometry = StructType([StructField("type", StringType())])
    feature = StructType([
        StructField("type", StringType()),
        StructField("geometry", StringType()),
        StructField("properties", property_schema),
    ])
    schema = StructType([StructField("type", StringType()), StructField("features", ArrayType(feature))])
    raw = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    f = raw.select(F.explode("features").alias("f"))
    return f.select("f.properties.*", F.col("f.geometry").alias("geometry_json"),
                    F.from_json(F.col("f.geometry"), geometry).getField("type").alias("geometry_type"))
