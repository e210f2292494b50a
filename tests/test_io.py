"""Round trips through the delimited and GeoJSON sources and sinks."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_geomfromwkt
from zipcontours.sources.delimited import read_addresses, read_delimited, read_directory, read_zones, write_delimited
from zipcontours.sources.geojson import read_geojson, write_geojson
from zipcontours.sources.tables import ADDRESSES_SCHEMA, MUNICIPALITIES_SCHEMA


def test_delimited_round_trip_keeps_nulls_empties_and_text(spark, scratch):
    # Made-up municipality rows exercising NULL versus empty text, zeros, accents and spacing.
    rows = [("COM", "01001", "84", None, "", "011", "5", "L ABERGEMENT", "L'Abergement", "L'Abergement", "0108", None),
            ("COMD", "2A004", None, None, None, None, "1", "AJACCIO", "Ajaccio", " Ajaccio ", None, "2A004"),
            ("COM", "97101", "1", "971", "971", "1", "0", "ABYMES", "Les Abymes", "Les Abymes", "9701", None),
            ("COM", "00010", "11", "75", "75C", "751", "0", "PARIS", "Paris é", "Parés \"q\"", "7599", None)]
    df = spark.createDataFrame(rows, MUNICIPALITIES_SCHEMA)
    path = os.path.join(scratch, "m")
    write_delimited(df.repartition(2), path, sep=",", compression="gzip")
    back = read_delimited(spark, path, MUNICIPALITIES_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_wrong_width_fails_the_read(spark, scratch):
    p = os.path.join(scratch, "bad.csv")
    with open(p, "w") as f:
        f.write("a;b\n1;2\n")
    with pytest.raises(Exception):
        read_addresses(spark, p).collect()


def test_address_loader_keeps_raw_coordinates(spark, scratch):
    vals = [None] * 23
    vals[0], vals[6], vals[12] = "01001_a_1", "01001", 2.5
    df = spark.createDataFrame([tuple(vals)], ADDRESSES_SCHEMA)
    path = os.path.join(scratch, "a")
    write_delimited(df, path, sep=";")
    r = read_addresses(spark, path).collect()[0]
    assert r.lon == 2.5 and r.lat is None and not r.has_point


def test_directory_loader_points(spark, scratch):
    p = os.path.join(scratch, "d.csv")
    with open(p, "w") as f:
        f.write("code_commune_insee,nom,code_postal,lib,ligne_5,geopoint,latitude,longitude\n"
                "1001,A,01100,A,,\"45.0, 2.0\",45.0,2.0\n01002,B,01200,B,HAMEAU,,,3.0\n")
    rows = {r.code_commune_insee: r for r in read_directory(spark, p).collect()}
    assert (rows["1001"].lon, rows["1001"].lat, rows["1001"].has_point) == (2.0, 45.0, True)
    assert rows["01002"].lon is None and not rows["01002"].has_point and rows["01002"].ligne_5 == "HAMEAU"


def test_zone_loader_fails_on_unparsable_wkt(spark, scratch):
    p = os.path.join(scratch, "z.csv")
    with open(p, "w") as f:
        f.write("wkt,code_insee,nom_commune,iris,code_iris,nom_iris\n\"POLYGON((0 0, 1\",01001,A,0000,010010000,A\n")
    with pytest.raises(Exception):
        read_zones(spark, p).collect()


def test_geojson_files_are_valid_collections(spark, scratch):
    df = spark.createDataFrame([("01100", "POLYGON((0 0,1 0,1 1,0 0))"), ("01200", None), ("01300", "POINT(1 2)")],
                               "code_postal string, wkt string").withColumn("geom", st_geomfromwkt("wkt"))
    path = os.path.join(scratch, "g")
    write_geojson(df.repartition(2), path, "geom", ["code_postal"])
    feats = []
    for f in glob.glob(os.path.join(path, "part-*")):
        doc = json.load(open(f))
        assert doc["type"] == "FeatureCollection"
        feats += doc["features"]
    assert sorted(f["properties"]["code_postal"] for f in feats) == ["01100", "01200", "01300"]
    by = {f["properties"]["code_postal"]: f for f in feats}
    assert by["01200"]["geometry"] is None and by["01100"]["geometry"]["type"] == "Polygon"
    assert list(by["01100"]["properties"]) == ["code_postal"]
    props = spark.createDataFrame([], "code_postal string").schema
    back = read_geojson(spark, path, props)
    assert back.where(F.col("geometry_type").isNull()).count() == 1


def test_empty_input_writes_an_empty_collection(spark, scratch):
    df = spark.createDataFrame([], "code_postal string, geom binary")
    path = os.path.join(scratch, "e")
    write_geojson(df, path, "geom", ["code_postal"])
    docs = [json.load(open(f)) for f in glob.glob(os.path.join(path, "part-*"))]
    assert docs == [{"type": "FeatureCollection", "features": []}]


def test_package_archive_holds_the_python_sources():
    import zipfile

    from zipcontours.functions.geometry import package_archive

    names = zipfile.ZipFile(package_archive()).namelist()
    assert "zipcontours/sources/geojson.py" in names
    assert not any("/build/" in n for n in names)
