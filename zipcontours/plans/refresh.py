"""Keeping stored boundaries up to date with new deliveries, at the cost of what changed.

A store holds numbered versions. Each has the finished boundaries, the tables between them and the inputs
(zones with their codes, uncarved zone boundaries, cluster hulls), and what was read from addresses, directory
and municipalities, as counted rows. A version counts once its marker exists, and readers take the highest one,
so a refresh that stops midway leaves the store as it was.

A refresh compares the new deliveries with the counted rows. What differs spreads along the steps of the build:

- zones that changed, whose municipality's directory codes changed, or that hold a changed address are given a
  code again;
- codes that gained, lost or changed a zone are dissolved again;
- codes without a zone are clustered again where their addresses or municipalities changed, or if they just lost
  their last zone;
- boundaries touched by a changed hull are carved again, and directory codes whose points changed, or that gained or
  lost another boundary, get a new centroid.

All other codes keep their stored rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcontours.functions.geometry import st_bbox, st_polygonal
from zipcontours.operators.assign import assign_postal_codes, strip_leading_zeros
from zipcontours.operators.carve import overlapping_pairs
from zipcontours.operators.carve import DEFAULT_CARVE_CELL_DEG
from zipcontours.operators.clusters import cluster_points, concave_hulls, distinct_cluster_points
from zipcontours.operators.dissolve import zone_tier_boundaries
from zipcontours.operators.merge import validate_codes
from zipcontours.operators.spatial import spatial_join_contains, zone_shapes
from zipcontours.plans.build import BoundaryBuild, content_of, tiers_merged
from zipcontours.session import cut_lineage, working_in
from zipcontours.sources.commits import committed, committed_notes, write_committed

#: Columns of the inputs that boundaries depend on.
SOURCES = {
    "addresses": ["code_postal", "code_insee", "lon", "lat"],
    "directory": ["code_commune_insee", "code_postal", "longitude", "latitude"],
    "municipalities": ["com", "reg"],
}
RESULTS = ["zones", "zone_tier", "hulls", "boundaries"]


def _counted(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that two counted tables don't hold equally often."""
    columns = [c for c in old.columns if c != "n"]
    both = new.select(*columns, "n").union(old.select(*columns, -F.col("n")))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").drop("n")


def _codes(*tables: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [t.select("code_postal") for t in tables]).where("code_postal is not null").distinct()


def _without(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns[0], "left_anti")


def _within(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(keys, keys.columns[0], "left_semi")


def _zones(assigned: DataFrame) -> DataFrame:
    """Each zone once, with its code, repaired shape and a digest of what was delivered."""
    return assigned.dropDuplicates(["code_iris"]).select(
        "code_iris", "code_insee", "code_postal", "shape", F.sha2(F.concat_ws(":", "code_insee", "wkt"), 256).alias("delivered"))


class BoundaryStore:
    """Versions of stored boundaries under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def version(self) -> str | None:
        """Name of the version that readers see."""
        return max(committed(self.spark, self.folder), default=None)

    def table(self, name: str = "boundaries") -> DataFrame:
        """A table of the newest version; ``boundaries`` has ``code_postal``, ``tier`` and ``geom``."""
        path = committed(self.spark, self.folder)[self.version()]
        return self.spark.read.parquet(f"{path}/{name}")

    def _settings(self, build: BoundaryBuild) -> str:
        """What makes all codes change: parameters and the metric systems."""
        params = {k: v for k, v in asdict(build.params).items() if "compression" not in k}
        return json.dumps({"parameters": params, "region_crs": content_of(build.region_crs, [["region_code", "srid"]])[0]})

    def _commit(self, build: BoundaryBuild, tables: dict[str, DataFrame]) -> None:
        def write(_: DataFrame, path: str) -> None:
            for name in [*RESULTS, *SOURCES]:
                tables[name].write.parquet(f"{path}/{name}")

        number = int(self.version() or 0) + 1
        write_committed(tables["boundaries"], self.folder, f"{number:09d}", writer=write, note=self._settings(build))

    def save(self, build: BoundaryBuild) -> None:
        """Store a whole build as the next version."""
        self._commit(build, {
            "zones": _zones(build.assigned()), "zone_tier": build.zone_tier(), "hulls": build.hulls(), "boundaries": build.boundaries(),
            **{name: _counted(getattr(build, name), columns) for name, columns in SOURCES.items()}})

    def refresh(self, build: BoundaryBuild) -> bool:
        """Bring the store to what ``build`` would give over its inputs, without running it.

        Returns whether a new version was written: the same deliveries again change nothing, whatever the order of
        their rows. With other parameters or metric systems than the stored ones, or an empty store, everything is built.
        """
        seen = self.version()
        if seen is None or committed_notes(self.spark, self.folder)[committed(self.spark, self.folder)[seen]] != self._settings(build):
            self.save(build)
            return True
        with working_in(f"{self.folder}/work"):
            tables = self._refreshed(build)
            if tables is not None:
                self._commit(build, tables)
        return tables is not None

    def _refreshed(self, build: BoundaryBuild) -> dict[str, DataFrame] | None:
        old = {name: self.table(name) for name in [*RESULTS, *SOURCES]}
        new = {name: cut_lineage(_counted(getattr(build, name), columns)) for name, columns in SOURCES.items()}
        changed = {name: cut_lineage(_differences(old[name], new[name])) for name in SOURCES}
        delivered = build.zones.dropDuplicates(["code_iris"])
        digest = F.sha2(F.concat_ws(":", "code_insee", "wkt"), 256)
        zone_changes = cut_lineage(
            delivered.select("code_iris", digest.alias("now")).join(old["zones"].select("code_iris", "delivered"), "code_iris", "full")
            .where("now is null or delivered is null or now != delivered").select("code_iris", F.col("now").isNull().alias("gone")))
        if all(df.isEmpty() for df in [*changed.values(), zone_changes]):
            return None

        zones = self._zones_refreshed(build, old["zones"], delivered, zone_changes, changed)
        moved = _codes(_differences(*(_counted(z, ["code_iris", "code_postal", "delivered"]) for z in (old["zones"], zones))))
        moved = cut_lineage(moved)
        shaped = zones.where("code_postal is not null")
        zone_tier = cut_lineage(_without(old["zone_tier"], moved).unionByName(zone_tier_boundaries(_within(shaped, moved))))

        # Codes with a zone have no clusters, so only those without one now or before can change theirs.
        lost_or_gained = _codes(_without(old["zone_tier"], _codes(zone_tier)), _without(zone_tier, _codes(old["zone_tier"])))
        coms = changed["municipalities"].select(F.col("com").alias("code_insee")).distinct()
        addressed = _without(_codes(changed["addresses"], _within(build.addresses, coms)), _codes(zone_tier))
        clustered = cut_lineage(_codes(lost_or_gained, addressed))
        points = distinct_cluster_points(_within(build.addresses, clustered), build.municipalities, zone_tier.select("code_postal"))
        found = cluster_points(cut_lineage(points), build.region_crs, build.params.eps, build.params.min_points, build.params.normalize_region)
        fresh = cut_lineage(concave_hulls(found, build.params.hull_ratio))
        stale = _within(old["hulls"], clustered)
        hulls = cut_lineage(_without(old["hulls"], clustered).unionByName(fresh))

        hull_changes = _differences(_counted(stale, ["geom"]), _counted(fresh, ["geom"])).select(
            F.monotonically_increasing_id().alias("hull"), st_bbox(st_polygonal("geom")).alias("bbox"))
        carved = overlapping_pairs(zone_tier.select("code_postal", st_bbox("geom").alias("bbox")), cut_lineage(hull_changes),
                                   "code_postal", "hull", DEFAULT_CARVE_CELL_DEG)
        affected = cut_lineage(_codes(moved, clustered, carved, changed["directory"]))
        redone = tiers_merged(_within(zone_tier, affected), hulls, _within(hulls, affected), _within(build.directory, affected))
        boundaries = cut_lineage(_without(old["boundaries"], affected).unionByName(redone))
        validate_codes(boundaries, "code_postal", max_length=5)
        return {"zones": zones, "zone_tier": zone_tier, "hulls": hulls, "boundaries": boundaries, **new}

    def _zones_refreshed(self, build: BoundaryBuild, old: DataFrame, delivered: DataFrame, zone_changes: DataFrame,
                         changed: dict[str, DataFrame]) -> DataFrame:
        """All current zones with their codes, given again only to those that something changed for."""
        keys = _differences(*(_counted(df, ["code_commune_insee", "code_postal"]) for df in (
            self._rows(self.table("directory")), build.directory))).select(strip_leading_zeros("code_commune_insee").alias("key")).distinct()
        ruled = old.withColumn("key", strip_leading_zeros("code_insee")).join(keys, "key", "left_semi")
        spots = changed["addresses"].select("lon", "lat").distinct()
        kept = _without(old, zone_changes.select("code_iris"))
        hit = spatial_join_contains(kept.select("code_iris", "shape"), spots, "code_iris", cell_size=build.params.cell_size)
        again = cut_lineage(zone_changes.select("code_iris").union(ruled.select("code_iris")).union(hit.select("code_iris")).distinct())
        given = zone_shapes(assign_postal_codes(_within(delivered, again), build.directory, build.addresses, build.params.cell_size))
        return cut_lineage(_without(old, again).unionByName(_zones(given)))

    @staticmethod
    def _rows(counted: DataFrame) -> DataFrame:
        """The rows that a counted table stands for."""
        return counted.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("_i", "n")
