"""From delivered files to published boundaries.

The territories' zone layers are merged into one zone table, each delivered file is loaded once with its
fixed schema, and the boundaries are built from the staged tables. A staged table is found by its files'
names, sizes and times of change, so inputs already prepared are reused and a replaced file is read again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zipcontours.functions.geometry import st_area, st_astext, st_geomfromwkt
from zipcontours.plans.build import BoundaryBuild, BuildParams, result_view
from zipcontours.plans.io_jobs import ZONE_ATTRIBUTES, read_boundaries_csv, reproject_zones
from zipcontours.session import prepare
from zipcontours.sources.commits import committed_path, write_committed
from zipcontours.sources.delimited import geometry_measures, read_addresses, read_directory, read_municipalities
from zipcontours.sources.geopackage import first_geopackages, read_geopackage
from zipcontours.sources.tables import REGION_CRS_ROWS, REGION_CRS_SCHEMA


@dataclass(frozen=True)
class Deliveries:
    """Paths of delivered files: territory folders (or files) of GeoPackage zone layers, and three CSV deliveries."""

    zone_layers: list[str]
    addresses: str
    directory: str
    municipalities: str


def merged_zone_layers(spark: SparkSession, layers: list[str]) -> DataFrame:
    """All territories' zones in lon/lat: the five attributes, the shape as ``wkt`` and its measures.

    Each layer is converted from its own metric system. Rings and vertices keep their order, also those of
    invalid shapes, and repeated zones stay; vertices that neighbours share remain equal, as equal metres give
    equal degrees. A territory folder without a GeoPackage is skipped.
    """
    zones = reproject_zones(read_geopackage(prepare(spark), layers, ZONE_ATTRIBUTES))
    return geometry_measures(zones, "geom").select(
        st_astext("geom").alias("wkt"), *ZONE_ATTRIBUTES, "n_vertices", "xmin", "ymin", "xmax", "ymax")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of change of all files under ``paths``; a missing path is an error."""
    found = []
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def _staged(spark: SparkSession, folder: str, paths: list[str], load) -> DataFrame:
    """The table that ``load`` reads from ``paths``, written once for each state of the files."""
    state = files_state(spark, paths)
    key = hashlib.sha256(state.encode()).hexdigest()[:24]
    return spark.read.parquet(committed_path(spark, folder, key) or write_committed(load(), folder, key, note=state))


def merge_territory_layers(spark: SparkSession, layers: list[str], stage_dir: str) -> DataFrame:
    """:func:`merged_zone_layers` as a staged table under ``stage_dir``."""
    return _staged(prepare(spark), f"{stage_dir.rstrip('/')}/census_zones", first_geopackages(layers),
                   lambda: merged_zone_layers(spark, layers))


def stage_deliveries(spark: SparkSession, files: Deliveries, stage_dir: str) -> dict[str, DataFrame]:
    """One staged table per input: ``zones``, ``addresses``, ``directory`` and ``municipalities``.

    A row of the wrong width or an unreadable shape fails the run before its table is committed.
    """
    base = stage_dir.rstrip("/")
    return {
        "zones": merge_territory_layers(spark, files.zone_layers, base),
        "addresses": _staged(spark, f"{base}/addresses", [files.addresses], lambda: read_addresses(spark, files.addresses)),
        "directory": _staged(spark, f"{base}/postal_directory", [files.directory], lambda: read_directory(spark, files.directory)),
        "municipalities": _staged(spark, f"{base}/municipalities", [files.municipalities],
                                  lambda: read_municipalities(spark, files.municipalities)),
    }


def build_from_deliveries(spark: SparkSession, files: Deliveries, stage_dir: str, region_crs: DataFrame | None = None,
                          params: BuildParams | None = None, stop_after: str | None = None) -> BoundaryBuild:
    """A boundary build over the staged deliveries; ``run()`` computes it and writes gzipped exports.

    Inputs are staged under ``<stage_dir>/inputs``. Without ``region_crs`` the usual metric systems of the
    overseas regions hold.
    """
    spark = prepare(spark)
    region_crs = region_crs if region_crs is not None else spark.createDataFrame(REGION_CRS_ROWS, REGION_CRS_SCHEMA)
    inputs = stage_deliveries(spark, files, f"{stage_dir.rstrip('/')}/inputs")
    return BoundaryBuild(spark, **inputs, region_crs=region_crs, stage_dir=stage_dir, stop_after=stop_after,
                         params=params or BuildParams(csv_compression="gzip", geojson_compression="gzip"))


def published_boundaries(build: BoundaryBuild) -> DataFrame:
    """Codes, tiers and flags of a finished build, with the area of each shape as the CSV export holds it."""
    shapes = read_boundaries_csv(build.spark, build.output_path("export_csv")).select(
        "code_postal", st_area(st_geomfromwkt("wkt_geom")).alias("area_deg2"))
    return (result_view(build.boundaries()).select("code_postal", "tier", "is_null", "is_empty")
            .join(shapes, "code_postal", "left"))
