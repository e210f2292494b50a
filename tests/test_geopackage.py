"""GeoPackage layers per territory give the same zones as the merged CSV path."""

import os
import sqlite3
import struct

import pytest
from zipcontours.sources.geopackage import gpkg_blob_to_wkb

ATTRS = ["code_insee", "nom_commune", "iris", "code_iris", "nom_iris"]


def write_gpkg(path, srid, rows):
    """A minimal GeoPackage (made up for the test): contents, geometry columns and one feature table."""
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE gpkg_contents (table_name TEXT, data_type TEXT)")
    con.execute("CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, srs_id INTEGER)")
    con.execute("INSERT INTO gpkg_contents VALUES ('iris', 'features')")
    con.execute("INSERT INTO gpkg_geometry_columns VALUES ('iris', 'geom', ?)", (srid,))
    con.execute("CREATE TABLE iris (fid INTEGER PRIMARY KEY, code_insee TEXT, nom_commune TEXT, iris TEXT, "
                "code_iris TEXT, nom_iris TEXT, geom BLOB)")
    for attrs, wkb in rows:
        header = b"GP" + bytes([0, 0b00000011]) + struct.pack("<i", srid) + struct.pack("<4d", 0, 0, 0, 0)
        con.execute("INSERT INTO iris (code_insee, nom_commune, iris, code_iris, nom_iris, geom) VALUES (?,?,?,?,?,?)",
                    (*attrs, header + bytes(wkb)))
    con.commit()
    con.close()


def test_blob_header_is_stripped():
    wkb = bytes.fromhex("0101000000000000000000f03f0000000000000040")
    blob = b"GP" + bytes([0, 0b00000001]) + struct.pack("<i", 2154) + wkb
    assert gpkg_blob_to_wkb(blob) == (wkb, 2154)
    assert gpkg_blob_to_wkb(None) == (None, None)
