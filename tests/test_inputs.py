import glob
import json

import pytest
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_point
from zipcontours.sources.geojson import write_geojson
from zipcontours.sources.tables import read_table


def test_missing_column_is_an_error(spark, sf001, scratch):
    read_table(spark, sf001, "addresses").drop("lon").write.parquet(f"{scratch}/addresses.parquet")
    with pytest.raises(ValueError, match="lon"):
        read_table(spark, scratch, "addresses")


def test_every_geojson_file_is_valid_with_an_empty_first_partition(spark, scratch):
    rows = spark.range(0, 8, 1, 4).where("id >= 6").select(
        F.col("id").cast("string").alias("code"), st_point(F.lit(1.0), F.lit(2.0)).alias("geom"))
    write_geojson(rows, f"{scratch}/out")
    found = [json.load(open(f)) for f in glob.glob(f"{scratch}/out/part-*")]
    assert sorted(x["properties"]["code"] for f in found for x in f["features"]) == ["6", "7"]
