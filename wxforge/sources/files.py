"""Readers for landed files: archive JSON folders, the area tree, geocoder dumps and CSV lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxforge import schemas
from wxforge.operators.responses import is_json_object
from wxforge.sources.tables import path_exists


def read_history_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive files laid out as ``<root>/<area>/<year>-<month>.json`` (indented JSON).

    One row per file with ``area`` (the folder name), ``month`` and ``observations``.
    Multi-line JSON cannot be split, so parallelism comes from the file count.
    """
    df = (spark.read.schema(schemas.HISTORY_BODY).option("multiLine", True)
          .json(f"{root.rstrip('/')}/*/*.json")
          .withColumn("_path", F.col("_metadata.file_path")))
    parts = F.split(F.col("_path"), "/")
    folder = F.element_at(parts, -2)
    stem = F.regexp_extract(F.element_at(parts, -1), r"^(\d{4})-(\d{1,2})\.json$", 0)
    return df.select(
        F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("area"),
        F.try_to_date(F.regexp_replace(stem, r"\.json$", ""), "yyyy-M").alias("month"),
        "observations",
    )


def read_archive_responses(spark: SparkSession, root: str) -> DataFrame:
    """The same archive files as rows of the ``responses`` table, ready for the archive load.

    The file's modification time stands for the time it was fetched.  Characters that a folder name cannot
    hold are read back from their percent-encoded form.
    """
    folder = F.url_decode(F.replace(F.element_at("parts", -2), F.lit("+"), F.lit("%2B")))
    files = spark.read.text(f"{root.rstrip('/')}/*/*.json", wholetext=True).select(
        "value", F.split("_metadata.file_path", "/").alias("parts"), F.col("_metadata.file_modification_time").alias("fetched_at"))
    return files.select(
        F.lit("history").alias("kind"),
        F.coalesce(F.try_url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))), folder).alias("key"),
        F.try_to_date(F.regexp_extract(F.element_at("parts", -1), r"^(\d{4}-\d{1,2})\.json$", 1), "yyyy-M").alias("month"),
        F.lit(200).alias("status"), "fetched_at", F.col("value").alias("body"))


def read_area_tree(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of root areas, each with nested ``children`` kept as raw JSON text."""
    return (spark.read.schema(schemas.AREA_NODE).option("multiLine", True).json(path)
            .select("code", "name", "level", "pcode",
                    F.when(F.col("children").isNotNull(),
                           F.concat(F.lit("["), F.array_join("children", ","), F.lit("]"))).alias("children")))


def read_place_dump(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object mapping a station query name to its ranked candidate list.

    One row per station: ``key`` and ``pois``.  A dump with one entry on each line is read in parallel; in any
    other layout the whole file is one value, which one task parses.
    """
    entries = T.MapType(T.StringType(), T.ArrayType(schemas.PLACE))
    parsed = spark.read.text(path).select(F.regexp_replace("value", r",?\s*$", "").alias("line")).where(~F.col("line").isin("{", "}", ""))
    alone = parsed.select(F.when(is_json_object(F.concat(F.lit("{"), "line", F.lit("}"))),
                                 F.from_json(F.concat(F.lit("{"), "line", F.lit("}")), entries)).alias("m"))
    if not alone.where(F.col("m").isNull()).isEmpty():
        alone = spark.read.text(path, wholetext=True).select(F.from_json("value", entries).alias("m"))
    return alone.select(F.explode("m").alias("key", "pois")).repartition("key")


# The legacy hourly CSV header, with its misspelled temperature column.
LEGACY_HOURLY_HEADER = ["area", "code", "obs_time", "temprature", "feels_like", "dewpoint", "humidity",
                        "wind", "wind_dir", "wind_speed", "pressure", "precip", "weather", "source"]


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly rows from CSV, legacy layout accepted: a ``temprature`` header and ``None`` for null.

    ``code`` and ``source`` stay text, so leading zeros survive.
    """
    schema = T.StructType([
        T.StructField("temperature" if f.name == "temperature" else f.name, f.dataType)
        for f in schemas.HOURLY_ROW.fields
    ])
    df = (spark.read.schema(schema).option("header", True).option("nullValue", "None").option("emptyValue", "")
          .option("escape", '"').option("multiLine", True)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("enforceSchema", True)
          .option("mode", "PERMISSIVE").csv(path))
    return df.select(*schemas.HOURLY_ROW.fieldNames())


def read_legacy_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly rows from the legacy text layout: unquoted comma-joined fields, ``None`` for null.

    The legacy writer never quoted, so a line is split on every comma; empty
    text stays empty and only the literal ``None`` is null.  Header lines
    (legacy or corrected spelling) are skipped.
    """
    headers = [",".join(LEGACY_HOURLY_HEADER), ",".join(schemas.HOURLY_COLUMNS)]
    lines = spark.read.text(path).where(~F.col("value").isin(headers) & (F.col("value") != ""))
    parts = F.split(F.col("value"), ",", -1)
    cols = []
    for i, f in enumerate(schemas.HOURLY_ROW.fields):
        raw = F.get(parts, F.lit(i))
        raw = F.when(raw != "None", raw)
        if f.dataType.simpleString() != "string":
            raw = raw.try_cast(f.dataType)
        cols.append(raw.alias(f.name))
    return lines.select(*cols)


def read_seed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A seed or city CSV by header name, plus ``input_order``, captured at the scan.

    ``input_order`` sorts rows in file order (file path, split offset, row within
    the split), which is what "the first line wins" needs; it is an ordering key,
    not a dense line number, so no global sort is required.  Quoted fields may hold commas, quotes and line
    breaks, so a file is read by one task.  An empty field is null, a quoted empty one is ''.
    """
    df = spark.read.option("header", True).option("nullValue", "\0").option("multiLine", True).option("escape", '"').csv(path)
    return df.select(
        *columns,
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("offset"),
                 F.monotonically_increasing_id().alias("row")).alias("input_order"),
    )


def read_station_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Station seeds from a CSV, with the file order as ``line_no``."""
    return read_seed_csv(spark, path, ["station_name", "city_name"]).withColumnRenamed("input_order", "line_no")


def read_name_list(spark: SparkSession, path: str, column: str = "station_name") -> DataFrame:
    """One name per line; a missing file gives an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([T.StructField(column, T.StringType())]))
    return spark.read.text(path).select(F.col("value").alias(column)).where(F.col(column) != "")
