"""The full boundary build: zone, cluster and centroid tiers, staged and resumable.

Stages (in order):

``assigned``        every zone row with its postal code, method and repaired shape
``zone_tier``       repaired zones dissolved per assigned code
``cluster_points``  distinct points of coded addresses whose code no zone received
``clustered``       DBSCAN of those points per code and metric system
``hulls``           one concave hull per cluster
``boundaries``      zone tier minus the hulls, then the cluster tier, then the centroid fallback
``export_csv``      ``code_postal,wkt_geom`` CSV
``export_geojson``  FeatureCollection files

With a ``stage_dir`` each stage is written as a new attempt folder under ``<stage_dir>/<stage>``
and counts as finished only once its commit marker exists; a rerun reads finished stages back
and redoes the rest in fresh attempts, so a stopped build resumes without repeating or
duplicating work and without deleting anything. Without one, stages are materialised in the
session's checkpoint directory.

A finished stage is found by what it was made from: the rows of the input columns it reads, its
parameters, and the stages before it (``RECIPES``). A rerun with another input or parameter
therefore redoes the stages that depend on it and no others, and going back finds the old ones.
The commit markers hold these recipes in readable form; :meth:`BoundaryBuild.manifest` lists them.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_astext, st_isempty
from zipcontours.operators.assign import assign_postal_codes
from zipcontours.operators.carve import carve, centroid_fallback, centroid_geometry
from zipcontours.operators.clusters import (
    DEFAULT_EPS_M,
    DEFAULT_HULL_RATIO,
    DEFAULT_MIN_POINTS,
    cluster_points,
    concave_hulls,
    distinct_cluster_points,
)
from zipcontours.operators.dissolve import dissolve, zone_tier_boundaries
from zipcontours.operators.merge import merge_layers, validate_codes
from zipcontours.operators.spatial import DEFAULT_CELL_DEG, zone_shapes
from zipcontours.session import cut_lineage, prepare, working_in
from zipcontours.sources.commits import committed_notes, committed_path, write_committed
from zipcontours.sources.delimited import write_wkt_csv
from zipcontours.sources.geojson import write_geojson

STAGES = ["assigned", "zone_tier", "cluster_points", "clustered", "hulls", "boundaries", "export_csv",
          "export_geojson"]


#: Part of every recipe: to be raised when a stage is computed in a new way.
RECIPE_VERSION = 1

_POINTS = ["code_postal", "lon", "lat"]
#: Per stage: the input columns it reads (None: all), the stages before it, and its parameters.
RECIPES: dict[str, tuple[dict[str, list[str] | None], list[str], list[str]]] = {
    "assigned": ({"zones": None, "directory": ["code_commune_insee", "code_postal"], "addresses": _POINTS}, [], []),
    "zone_tier": ({}, ["assigned"], []),
    "cluster_points": ({"addresses": [*_POINTS, "code_insee"], "municipalities": ["com", "reg"]}, ["assigned"], []),
    "clustered": ({"region_crs": ["region_code", "srid"]}, ["cluster_points"], ["eps", "min_points", "normalize_region"]),
    "hulls": ({}, ["clustered"], ["hull_ratio"]),
    "boundaries": ({"directory": ["code_postal", "longitude", "latitude"]}, ["zone_tier", "hulls"], []),
    "export_csv": ({}, ["boundaries"], ["csv_compression"]),
    "export_geojson": ({}, ["boundaries"], ["geojson_compression"]),
}


def content_of(df: DataFrame, column_sets: list[list[str] | None]) -> list[str]:
    """For each set of columns a text that two tables share when they hold the same rows of it, in any order.

    Repeated rows count. One pass for all sets: counts, sums and exclusive ors of row hashes.
    """
    aggs = [F.count(F.lit(1))]
    for columns in column_sets:
        # Hashing skips NULL, so the row also tells which columns are NULL.
        cols = [F.col(c) for c in sorted(columns or df.columns)]
        h = F.xxhash64(*cols, F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in cols]))
        aggs += [F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)]
    n, *sums = df.agg(*aggs).first()
    return [f"{n} rows, {sums[2 * i]}, {sums[2 * i + 1]}" for i in range(len(column_sets))]


class BuildStopped(Exception):
    """Raised when a build was asked to stop after a given stage."""


@dataclass
class BuildParams:
    eps: float = DEFAULT_EPS_M
    min_points: int = DEFAULT_MIN_POINTS
    hull_ratio: float = DEFAULT_HULL_RATIO
    cell_size: float = DEFAULT_CELL_DEG
    csv_compression: str | None = None
    geojson_compression: str | None = None
    normalize_region: bool = True


@dataclass
class BoundaryBuild:
    """One build over the five inputs; ``stage_dir`` makes it resumable."""

    spark: SparkSession
    zones: DataFrame
    addresses: DataFrame
    directory: DataFrame
    municipalities: DataFrame
    region_crs: DataFrame
    stage_dir: str | None = None
    params: BuildParams = field(default_factory=BuildParams)
    stop_after: str | None = None
    ran: list[str] = field(default_factory=list)

    def __post_init__(self):
        prepare(self.spark)
        self._cache: dict[str, DataFrame] = {}
        self._contents: dict[str, dict[str, str]] = {}
        self._recipes: dict[str, str] = {}

    def with_params(self, **changes) -> BoundaryBuild:
        """This build with other parameters. Stages that do not depend on them are shared, if they have run."""
        other = replace(self, params=replace(self.params, **changes), ran=[])
        changed = {p for p, value in changes.items() if value != getattr(self.params, p)}
        redone: set[str] = set()
        for name in STAGES:
            _, stages, params = RECIPES[name]
            if changed.intersection(params) or redone.intersection(stages):
                redone.add(name)
        other._cache = {name: df for name, df in self._cache.items() if name not in redone}
        other._contents = self._contents
        return other

    # ---- stage bookkeeping ----------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.stage_dir.rstrip('/')}/{name}"

    def _content(self, source: str, stage: str) -> str:
        """What the columns of ``source`` that ``stage`` reads hold; all stages' columns are read in one pass."""
        if source not in self._contents:
            sets = {name: inputs[source] for name, (inputs, _, _) in RECIPES.items() if source in inputs}
            self._contents[source] = dict(zip(sets, content_of(getattr(self, source), list(sets.values()))))
        return self._contents[source][stage]

    def _recipe(self, name: str) -> str:
        if name not in self._recipes:
            inputs, stages, params = RECIPES[name]
            self._recipes[name] = json.dumps({
                "stage": name, "version": RECIPE_VERSION, "inputs": {s: self._content(s, name) for s in inputs},
                "stages": {s: self._key(s) for s in stages}, "parameters": {p: getattr(self.params, p) for p in params}})
        return self._recipes[name]

    def _key(self, name: str) -> str:
        return hashlib.sha256(self._recipe(name).encode()).hexdigest()[:24]

    def manifest(self) -> dict[str, list[dict]]:
        """Per stage, every finished attempt in the stage folder: its ``path`` and what it was made from."""
        return {name: [{"path": path, **json.loads(note)} for path, note in committed_notes(self.spark, self._path(name)).items()]
                for name in STAGES} if self.stage_dir else {}

    def is_complete(self, name: str) -> bool:
        return self.output_path(name) is not None

    def output_path(self, name: str) -> str | None:
        """Folder holding the files of a stage (or export) finished with these inputs and parameters, or None."""
        return None if self.stage_dir is None else committed_path(self.spark, self._path(name), self._key(name))

    def _commit(self, name: str, compute, writer=None) -> str:
        with working_in(self._path("work")):
            path = write_committed(compute(), self._path(name), self._key(name), writer=writer, note=self._recipe(name))
        self.ran.append(name)
        return path

    def _finish(self, name: str) -> None:
        if self.stop_after == name:
            raise BuildStopped(name)

    def _stage(self, name: str, compute) -> DataFrame:
        if name in self._cache:
            return self._cache[name]
        if self.stage_dir is None:
            df = cut_lineage(compute())
            self.ran.append(name)
        else:
            df = self.spark.read.parquet(self.output_path(name) or self._commit(name, compute))
        self._cache[name] = df
        self._finish(name)
        return df

    def _export(self, name: str, write) -> None:
        if self.stage_dir is not None and not self.is_complete(name):
            self._commit(name, lambda: self._result, write)
        self._finish(name)

    # ---- stages ---------------------------------------------------------------

    def assigned(self) -> DataFrame:
        def run():
            a = assign_postal_codes(self.zones, self.directory, self.addresses, self.params.cell_size)
            return zone_shapes(a).drop("geom", "bbox")
        return self._stage("assigned", run)

    def zone_tier(self) -> DataFrame:
        return self._stage("zone_tier", lambda: zone_tier_boundaries(self.assigned()))

    def cluster_points(self) -> DataFrame:
        # Covered codes come from the assignment, so clustering need not wait for the union.
        return self._stage("cluster_points", lambda: distinct_cluster_points(
            self.addresses, self.municipalities, self.assigned().select("code_postal")))

    def clustered(self) -> DataFrame:
        return self._stage("clustered", lambda: cluster_points(
            self.cluster_points(), self.region_crs, self.params.eps, self.params.min_points,
            self.params.normalize_region))

    def hulls(self) -> DataFrame:
        return self._stage("hulls", lambda: concave_hulls(self.clustered(), self.params.hull_ratio))

    def boundaries(self) -> DataFrame:
        def run():
            # Written before the check, which would compute everything once more; only valid codes are committed.
            merged = cut_lineage(tiers_merged(self.zone_tier(), self.hulls(), self.hulls(), self.directory))
            validate_codes(merged, "code_postal", max_length=5)
            return merged
        return self._stage("boundaries", run)

    def run(self) -> DataFrame:
        """Run every unfinished stage and write the exports."""
        result = self.boundaries()
        self._result = result
        self._export("export_csv", lambda df, p: write_wkt_csv(df, p, ["code_postal"], "geom",
                                                               compression=self.params.csv_compression))
        self._export("export_geojson", lambda df, p: write_geojson(df, p, "geom", ["code_postal"],
                                                                 compression=self.params.geojson_compression))
        return result


def tiers_merged(zone_tier: DataFrame, masks: DataFrame, hulls: DataFrame, directory: DataFrame) -> DataFrame:
    """``code_postal``, ``tier`` and ``geom``: the zone tier without ``masks``, the union of each code's ``hulls``, and
    centroids of the directory codes that neither has."""
    zone = (carve(zone_tier.select("code_postal", "geom"), masks, ["code_postal", "cid"])
            .withColumn("tier", F.lit("zone")))
    cluster = dissolve(hulls, ["code_postal"], "geom", "geom").withColumn("tier", F.lit("cluster"))
    covered = zone_tier.select("code_postal").union(hulls.select("code_postal"))
    centroid = centroid_geometry(centroid_fallback(directory, covered)).withColumn("tier", F.lit("centroid"))
    return merge_layers([zone, cluster, centroid], ["code_postal", "tier", "geom"])


def result_view(result: DataFrame) -> DataFrame:
    """``code_postal``, ``tier``, WKT ``geom`` and the NULL / empty flags."""
    return result.select(
        "code_postal", "tier", st_astext("geom").alias("geom"),
        F.col("geom").isNull().alias("is_null"),
        F.when(F.col("geom").isNotNull(), st_isempty("geom")).alias("is_empty"))


def build_boundaries(zones: DataFrame, addresses: DataFrame, directory: DataFrame, municipalities: DataFrame,
                     region_crs: DataFrame, stage_dir: str | None = None,
                     params: BuildParams | None = None) -> DataFrame:
    """Run the whole build over the five inputs and return ``code_postal``, ``tier`` and WKB ``geom``.

    With ``stage_dir`` finished stages are reused, so a stopped build resumes; the exports are
    written there too (see :meth:`BoundaryBuild.output_path`).
    """
    build = BoundaryBuild(zones.sparkSession, zones, addresses, directory, municipalities, region_crs,
                          stage_dir=stage_dir, params=params or BuildParams())
    return build.run()
