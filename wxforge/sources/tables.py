"""Readers for the stored tables and the landed-responses table.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).  A
table that has not been written yet reads as an empty DataFrame with its
declared schema, so first runs need no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wxforge import schemas

SCHEMAS: dict[str, T.StructType] = {
    "weather": schemas.WEATHER,
    "weather_hour": schemas.WEATHER_HOUR,
    "area": schemas.AREA,
    "station": schemas.STATION,
    "responses": schemas.RESPONSES,
    "area_tree": schemas.AREA_TREE,
    "readings": schemas.READINGS,
    "slug_overrides": schemas.SLUG_OVERRIDES,
    "word_readings": schemas.WORD_READINGS,
    "city_list": schemas.CITY_LIST,
    "station_seeds": schemas.STATION_SEEDS,
    "rejected_stations": schemas.REJECTED_STATIONS,
    "quarantine": schemas.QUARANTINE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-name glob in its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders that have replaced the table at ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.version-*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().toString() for status in found or [])


def current_version(spark: SparkSession, path: str) -> str:
    """Where the rows of the table at ``path`` are now: its newest version, or ``path`` itself if it was never replaced."""
    return (table_versions(spark, path) or [path])[-1]


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan the current version of the table at ``path``; empty with ``schema`` if nothing is there yet."""
    path = current_version(spark, path)
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table by name.  Filters and projections reach the Parquet scan."""
    return read_parquet(spark, table_path(root, name), SCHEMAS.get(name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Scan a stored table over JDBC; filters on the result are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {})


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).weather``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def responses_of(self, kind: str) -> DataFrame:
        """Landed responses of one kind; the filter reaches the scan (or prunes a ``kind=`` partition)."""
        from pyspark.sql import functions as F
        return self.responses.where(F.col("kind") == kind)
