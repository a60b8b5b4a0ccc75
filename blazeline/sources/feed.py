"""Landed current-feed snapshots: one JSON object per record.

Records are parsed with ``from_json`` against a fixed all-text schema, so a field
that is absent or JSON null reads as null and a non-text value keeps its JSON text.
Records that are not one JSON object are routed to a quarantine instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.schemas import FEED_FIELDS

# The parser ignores text behind a closing bracket, so a marker is put after what is
# read: it is found in its place only if the text before it is complete and ends there.
_MARKER = "_end"
_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in [*FEED_FIELDS, _MARKER]])


def _only_element(text: str, marker: str, schema: T.DataType) -> Column:
    """The JSON value that makes up all of ``text``, or null. ``marker`` is JSON of the same type."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f",{marker}]")), T.ArrayType(schema),
                           {"allowSingleQuotes": "false"})
    last = F.get(elements, F.lit(1))
    end = (last if isinstance(schema, T.StructType) else F.get(last, F.lit(0))).getField(_MARKER)
    return F.when((F.size(elements) == 2) & (end == "1"), F.get(elements, F.lit(0)))


def read_feed_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed snapshots: ``snapshot_id, landed_at, record_pos, record`` (Parquet)."""
    return spark.read.parquet(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed downloads, each a file with one JSON array of reports, as (path, snapshot_id, landed_at, content).

    The snapshot id is the first number in the file's name. An array cannot be split, so
    each file is read whole by one task; parallelism comes from many landed files.
    """
    files = spark.read.text(path, wholetext=True)
    name = F.regexp_extract("_metadata.file_name", "[0-9]+", 0)
    return files.select(F.col("_metadata.file_path").alias("path"), name.try_cast("bigint").alias("snapshot_id"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                        F.col("value").alias("content"))


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Add ``reports``, the array of a file's reports; null unless it is one array of objects."""
    array = _only_element("content", f'[{{"{_MARKER}":"1"}}]', T.ArrayType(_RECORD_SCHEMA))
    return files.withColumn("reports", array).withColumn(
        "reports", F.when(~F.exists("reports", lambda report: report.isNull()), F.col("reports")))


def check_feed_files(parsed: DataFrame) -> DataFrame:
    """Per file of :func:`parse_feed_files`, whether it could be read and its number of reports."""
    count = F.size("reports")
    status = F.when(F.col("reports").isNull(), "failed").when(count == 0, "empty").otherwise("ok")
    return parsed.select("path", "snapshot_id", status.alias("status"),
                         F.when(F.col("reports").isNull(), 0).otherwise(count).cast("bigint").alias("records"))


def flatten_feed_files(parsed: DataFrame) -> DataFrame:
    """The reports of readable files, one text column per known field.

    ``record_pos`` orders them by file path and place in the file.
    """
    reports = parsed.select("path", "snapshot_id", "landed_at", F.posexplode("reports").alias("pos", "report"))
    fields = [F.col("report").getField(f).alias(f.lower()) for f in FEED_FIELDS]
    return reports.select("snapshot_id", "landed_at", F.struct("path", "pos").alias("record_pos"), *fields)


def read_json_lines_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw snapshot files in JSON Lines form (one record per line), split freely.

    ``record_pos`` increases with the line's position in its file (it numbers rows
    split by split, so it is ordered but not contiguous); empty lines are skipped.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"),
                                         F.col("value").alias("record"))
    lines = lines.where(F.length(F.trim("record")) > 0)
    return lines.withColumn("record_pos", F.monotonically_increasing_id()).select(
        "file", "record_pos", "record")


def _parsed(records: DataFrame) -> DataFrame:
    record = _only_element("record", f'{{"{_MARKER}":"1"}}', _RECORD_SCHEMA)
    return records.withColumn("_json", record).withColumn("_is_object", F.col("_json").isNotNull())


def flatten_feed_records(records: DataFrame) -> DataFrame:
    """One text column per known field (lower-case name) for every readable record.

    Repeated rows (a snapshot landed twice) stay repeated.
    """
    p = _parsed(records).where("_is_object")
    fields = [F.col("_json").getField(f).alias(f.lower()) for f in FEED_FIELDS]
    return p.select("snapshot_id", "landed_at", "record_pos", *fields)


def quarantine_feed_records(records: DataFrame) -> DataFrame:
    """Records that are not exactly one JSON object, once per (snapshot, position)."""
    bad = _parsed(records).where(~F.col("_is_object"))
    return (bad.select("snapshot_id", "landed_at", "record_pos", "record")
               .dropDuplicates(["snapshot_id", "record_pos"]))
