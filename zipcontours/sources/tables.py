"""Fixed schemas of the inputs and readers for staged Parquet tables.

Every identifier is text: municipality and postal codes keep leading zeros and
the Corsican ``2A``/``2B`` keys. Reading with an explicit schema makes a table
whose column types differ fail instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ZONES_SCHEMA = StructType(_strings("wkt", "code_insee", "nom_commune", "iris", "code_iris", "nom_iris"))

ADDRESSES_SCHEMA = StructType(
    _strings("id", "id_fantoir", "numero", "rep", "nom_voie", "code_postal", "code_insee", "nom_commune",
             "code_insee_ancienne_commune", "nom_ancienne_commune")
    + [StructField(n, DoubleType(), True) for n in ("x", "y", "lon", "lat")]
    + _strings("type_position", "alias", "nom_ld", "libelle_acheminement", "nom_afnor", "source_position",
               "source_nom_voie", "certification_commune", "cad_parcelles")
)

DIRECTORY_SCHEMA = StructType(
    _strings("code_commune_insee", "nom_de_la_commune", "code_postal", "libelle_d_acheminement", "ligne_5",
             "geopoint")
    + [StructField("latitude", DoubleType(), True), StructField("longitude", DoubleType(), True)]
)

MUNICIPALITIES_SCHEMA = StructType(
    _strings("typecom", "com", "reg", "dep", "ctcd", "arr", "tncc", "ncc", "nccenr", "libelle", "can", "comparent")
)

REGION_CRS_SCHEMA = StructType([
    StructField("region_name", StringType(), True),
    StructField("region_code", StringType(), True),
    StructField("srid", IntegerType(), True),
])

SCHEMAS = {
    "census_zones": ZONES_SCHEMA,
    "addresses": ADDRESSES_SCHEMA,
    "postal_directory": DIRECTORY_SCHEMA,
    "municipalities": MUNICIPALITIES_SCHEMA,
    "region_projections": REGION_CRS_SCHEMA,
    "previous_zones": ZONES_SCHEMA,
    "previous_addresses": ADDRESSES_SCHEMA,
    "previous_directory": DIRECTORY_SCHEMA,
}

# Metric system per overseas region code, used when no region table is given:
# Guadeloupe, Martinique, Guyane, La Reunion, Mayotte. Other regions use Lambert-93.
REGION_CRS_ROWS = [
    ("Guadeloupe", "1", 2970),
    ("Martinique", "2", 2973),
    ("Guyane", "3", 2972),
    ("La Réunion", "4", 2975),
    ("Mayotte", "6", 4471),
]
DEFAULT_METRIC_SRID = 2154


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema; a missing column is an error."""
    schema, path = SCHEMAS[name], f"{folder.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path).columns
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The five inputs of a boundary build, read lazily from one folder.

    With ``previous`` the zones, addresses and directory are those of the edition before.
    """

    def __init__(self, spark: SparkSession, folder: str, previous: bool = False):
        self.spark = spark
        self.folder = folder
        self.previous = previous

    @property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.folder, "previous_zones" if self.previous else "census_zones")

    @property
    def addresses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "previous_addresses" if self.previous else "addresses")

    @property
    def directory(self) -> DataFrame:
        return read_table(self.spark, self.folder, "previous_directory" if self.previous else "postal_directory")

    @property
    def municipalities(self) -> DataFrame:
        return read_table(self.spark, self.folder, "municipalities")

    @property
    def region_crs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "region_projections")
