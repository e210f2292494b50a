"""Geometry functions for Spark columns, backed by JTS on the JVM.

Geometries are WKB ``binary`` columns. The functions are Java UDFs (and one
aggregate, ``st_union_agg``) compiled from the sources in ``jvm/src`` against the
JTS jar that ships with Spark. They run inside the executors' JVMs, so polygon
work never crosses into Python. ``ensure_geometry_functions`` builds the jar on
first use, adds it to the session (Spark ships it to executors) and registers
the functions; it is idempotent per session.

Set ``ZIPCONTOURS_JAR`` to a prebuilt jar to skip compilation, e.g. on a
cluster whose driver has no JDK. The Python package itself is zipped and added to the
context with ``addPyFile``, so executors' Python workers can run its pandas functions
without a separate install.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import subprocess
import tempfile
import threading
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_SRC = Path(__file__).parent / "jvm" / "src"
_LOCK = threading.Lock()
_REGISTERED: set[str] = set()


def _spark_jars_dir() -> Path:
    home = os.environ.get("SPARK_HOME")
    if home and (Path(home) / "jars").is_dir():
        return Path(home) / "jars"
    import pyspark

    return Path(pyspark.__file__).parent / "jars"


def _sources() -> list[Path]:
    return sorted(_SRC.rglob("*.java"))


def _source_digest() -> str:
    h = hashlib.sha256()
    for p in _sources():
        h.update(p.name.encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:16]


def _build_dirs() -> list[Path]:
    dirs = [Path(__file__).parent / "jvm" / "build"]
    cache = os.environ.get("XDG_CACHE_HOME") or str(Path.home() / ".cache")
    dirs.append(Path(cache) / "zipcontours")
    return dirs


def geometry_jar() -> str:
    """Path of the compiled geometry jar, building it when the sources changed."""
    prebuilt = os.environ.get("ZIPCONTOURS_JAR")
    if prebuilt:
        if not Path(prebuilt).is_file():
            raise FileNotFoundError(f"ZIPCONTOURS_JAR points to a missing file: {prebuilt}")
        return prebuilt
    name = f"zipcontours-geometry-{_source_digest()}.jar"
    for d in _build_dirs():
        if (d / name).is_file():
            return str(d / name)
    last_error: Exception | None = None
    for d in _build_dirs():
        try:
            d.mkdir(parents=True, exist_ok=True)
            return _compile(d, name)
        except OSError as e:
            last_error = e
    raise RuntimeError(f"cannot build the geometry jar: {last_error}")


def _compile(out_dir: Path, name: str) -> str:
    target = out_dir / name
    work = Path(tempfile.mkdtemp(prefix="zc-javac-", dir=out_dir))
    classes = work / "classes"
    classes.mkdir()
    cp = str(_spark_jars_dir() / "*")
    try:
        subprocess.run(
            ["javac", "-nowarn", "-encoding", "UTF-8", "-cp", cp, "-d", str(classes)]
            + [str(p) for p in _sources()],
            check=True,
            capture_output=True,
        )
        tmp_jar = work / name
        subprocess.run(["jar", "cf", str(tmp_jar), "-C", str(classes), "."], check=True, capture_output=True)
        os.replace(tmp_jar, target)
    finally:
        shutil.rmtree(work, ignore_errors=True)
    return str(target)


_PACKAGE = Path(__file__).resolve().parent.parent
_SHIPPED: set[str] = set()


def package_archive() -> str:
    """A zip of the ``zipcontours`` package (Python files only), rebuilt when the sources change."""
    import zipfile

    files = sorted(p for p in _PACKAGE.rglob("*.py") if "build" not in p.relative_to(_PACKAGE).parts)
    h = hashlib.sha256()
    for p in files:
        h.update(str(p.relative_to(_PACKAGE)).encode())
        h.update(p.read_bytes())
    name = f"zipcontours-py-{h.hexdigest()[:16]}.zip"
    for d in _build_dirs():
        if (d / name).is_file():
            return str(d / name)
    last_error: Exception | None = None
    for d in _build_dirs():
        try:
            d.mkdir(parents=True, exist_ok=True)
            fd, tmp = tempfile.mkstemp(prefix="zc-py-", suffix=".zip", dir=d)
            os.close(fd)
            with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
                for p in files:
                    z.write(p, str(Path("zipcontours") / p.relative_to(_PACKAGE)))
            os.replace(tmp, d / name)
            return str(d / name)
        except OSError as e:
            last_error = e
    raise RuntimeError(f"cannot build the package archive: {last_error}")


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors' Python workers once per Spark context."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    with _LOCK:
        if app not in _SHIPPED:
            spark.sparkContext.addPyFile(package_archive())
            _SHIPPED.add(app)


def ensure_geometry_functions(spark: SparkSession) -> None:
    """Make the ``st_*`` functions available in ``spark`` and ship the package (idempotent)."""
    key = spark.sparkContext.applicationId + "/" + str(id(spark._jsparkSession))
    if key in _REGISTERED:
        return
    ship_package(spark)
    with _LOCK:
        if key in _REGISTERED:
            return
        jar = geometry_jar()
        spark.sql(f"ADD JAR '{jar}'")
        spark._jvm.zipcontours.jvm.GeoFunctions.register(spark._jsparkSession)
        _REGISTERED.add(key)


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *[c if isinstance(c, Column) else F.col(c) for c in cols])


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.col(v) if isinstance(v, str) else F.lit(v)


# ---- constructors and encoders ---------------------------------------------


def st_geomfromwkt(c) -> Column:
    """Parse WKT to WKB; an unparsable value fails the query."""
    return _call("st_geomfromwkt", c)


def st_try_geomfromwkt(c) -> Column:
    """Parse WKT to WKB; NULL when unparsable."""
    return _call("st_try_geomfromwkt", c)


def st_geomfromgeojson(c) -> Column:
    return _call("st_geomfromgeojson", c)


def st_astext(c) -> Column:
    return _call("st_astext", c)


def st_asgeojson(c, decimals: int = 9) -> Column:
    return F.call_function("st_asgeojson", c if isinstance(c, Column) else F.col(c), F.lit(decimals))


def _dbl(c) -> Column:
    return (c if isinstance(c, Column) else F.col(c)).cast("double")


def st_point(x, y) -> Column:
    return F.call_function("st_point", _dbl(x), _dbl(y))


def st_rectangle(xmin, ymin, xmax, ymax) -> Column:
    """Axis-aligned rectangle; a zero-width box degrades to a line or point."""
    return F.call_function("st_rectangle", _dbl(xmin), _dbl(ymin), _dbl(xmax), _dbl(ymax))


# ---- measures and predicates -------------------------------------------------


def st_geometrytype(c) -> Column:
    return _call("st_geometrytype", c)


def st_npoints(c) -> Column:
    return _call("st_npoints", c)


def st_bbox(c) -> Column:
    """struct<xmin, ymin, xmax, ymax>, NULL for NULL or empty geometry."""
    return _call("st_bbox", c)


def st_isempty(c) -> Column:
    return _call("st_isempty", c)


def st_isvalid(c) -> Column:
    return _call("st_isvalid", c)


def st_makevalid(c) -> Column:
    """Non-zero winding repair of invalid polygons; valid ones pass unchanged."""
    return _call("st_makevalid", c)


def st_self_intersects(c) -> Column:
    return _call("st_self_intersects", c)


def st_repeated_vertex(c) -> Column:
    return _call("st_repeated_vertex", c)


def st_area(c) -> Column:
    return _call("st_area", c)


def st_length(c) -> Column:
    return _call("st_length", c)


def st_numpolygons(c) -> Column:
    return _call("st_numpolygons", c)


def st_numparts(c) -> Column:
    return _call("st_numparts", c)


def st_numholes(c) -> Column:
    """Interior rings over all polygons of the geometry."""
    return _call("st_numholes", c)


def st_smallest_polygon_area(c) -> Column:
    """Area of the geometry's smallest polygon; NULL without polygons."""
    return _call("st_smallest_polygon_area", c)


def st_polygonal(c) -> Column:
    """Polygon parts only; NULL when there are none."""
    return _call("st_polygonal", c)


def st_centroid(c) -> Column:
    """struct<x, y> area centroid."""
    return _call("st_centroid", c)


def st_difference(a, b) -> Column:
    return _call("st_difference", a, b)


def st_intersection(a, b) -> Column:
    return _call("st_intersection", a, b)


def st_intersects(a, b) -> Column:
    return _call("st_intersects", a, b)


def st_overlap_area(a, b) -> Column:
    """Area shared by the polygonal parts of two geometries."""
    return _call("st_overlap_area", a, b)


def st_shared_boundary(a, b) -> Column:
    """Length of the boundary two areal geometries share."""
    return _call("st_shared_boundary", a, b)


def st_contains_xy(geom, x, y) -> Column:
    """Point strictly inside the geometry's interior (edges and holes excluded)."""
    return F.call_function("st_contains_xy", geom if isinstance(geom, Column) else F.col(geom), _dbl(x), _dbl(y))


def st_covers_xy(geom, x, y) -> Column:
    """Point inside the geometry or on its boundary (for lines and points: on them)."""
    return F.call_function("st_covers_xy", geom if isinstance(geom, Column) else F.col(geom), _dbl(x), _dbl(y))


def st_union_list(c) -> Column:
    return _call("st_union_list", c)


def st_concavehull(points, ratio: float) -> Column:
    """Concave hull (edge-length ratio, no holes) of an array<struct<lon, lat>>."""
    return F.call_function("st_concavehull", points if isinstance(points, Column) else F.col(points),
                           F.lit(float(ratio)))


def st_transform(c, from_srid, to_srid) -> Column:
    return F.call_function("st_transform", c if isinstance(c, Column) else F.col(c),
                           _lit_or_col(from_srid).cast("int"), _lit_or_col(to_srid).cast("int"))


def st_project(lon, lat, srid) -> Column:
    """struct<x, y> in metres of ``srid`` from lon/lat degrees."""
    return F.call_function("st_project", _dbl(lon), _dbl(lat), _lit_or_col(srid).cast("int"))


def st_unproject(x, y, srid) -> Column:
    """struct<lon, lat> from metres of ``srid``."""
    return F.call_function("st_unproject", _dbl(x), _dbl(y), _lit_or_col(srid).cast("int"))


def st_ring_vertices(c) -> Column:
    """array<struct<x, y, x0, y0, x1, y1>>: every vertex of all rings with its two neighbours, the lower one first."""
    return _call("st_ring_vertices", c)


def st_simplify_shared(c, fixed, tolerance: float) -> Column:
    """Polygons with fewer vertices, none of the old ones farther than ``tolerance`` from the new outline.

    ``fixed`` (array<struct<x, y>>) lists vertices to keep. Between them, equal stretches of two geometries come out
    equal. NULL when a ring would collapse.
    """
    return F.call_function("st_simplify_shared", c if isinstance(c, Column) else F.col(c),
                           fixed if isinstance(fixed, Column) else F.col(fixed), F.lit(float(tolerance)))


def st_union_agg(c) -> Column:
    """Aggregate union with map-side partial unions."""
    return _call("st_union_agg", c)
