"""Raw CSV exports of the yearly databases -> per-table, per-year Parquet.

Input is one row per exported file with ``path`` and the file's text ``content``,
which is what ``spark.read.format("binaryFile")`` yields (after casting the bytes to
text) and what an export table stores. A CSV file whose quoted fields may hold line
breaks cannot be split, so each file is one unit of work: the files are spread
over tasks and each task parses its files with Python's ``csv`` module inside
``mapInPandas`` (Arrow batches in and out). Discovery, header catalogs, typing and
the partitioned writes are Spark expressions and Spark writers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions import lenient_number, lenient_whole_number
from blazeline.functions.text import normalize_space
from blazeline.sources import csv_records
from blazeline.sources.csv_records import STATUS_EMPTY, STATUS_FAILED, STATUS_OK

# A chunked export is named <prefix_><TABLE>.p<NNN>c<NN>.csv.
_CHUNK_SUFFIX = r"(\.p[0-9]{3}c[0-9]{2})?\.csv$"
_NUMERIC_PREFIX = r"^[0-9]+_"

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("names", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def read_export_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Raw export files under ``root`` as (path, modified_at, length, content)."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).load(root))
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                     "length", F.col("content").cast("string").alias("content"))


def file_name(path: str = "path"):
    return F.regexp_extract(F.col(path), r"[^/]+$", 0)


def table_name() -> Column:
    """The table of an export file: its name without number, chunk suffix and extension."""
    return F.regexp_replace(F.regexp_replace(file_name(), _NUMERIC_PREFIX, ""), _CHUNK_SUFFIX, "")


def archive_manifest(files: DataFrame) -> DataFrame:
    """CSV exports with their year (first four digits of the path) and table name."""
    csv_files = files.where(F.col("path").endswith(".csv"))
    return csv_files.select(
        "path",
        F.regexp_extract("path", r"[0-9]{4}", 0).try_cast("int").alias("data_year"),
        table_name().alias("table_name"),
        F.col("length").cast("bigint").alias("length"),
        (F.col("length") == 0).alias("is_empty"))


def schema_catalog(files: DataFrame) -> DataFrame:
    """One row per export file and header field, as written (trimmed, case kept)."""
    manifest = archive_manifest(files).select("path", "data_year", "table_name")
    content = files.select("path", "content").where(F.length("content") > 0)
    header = F.split(F.substring_index("content", "\n", 1), ",")
    cells = content.select("path", F.posexplode(header).alias("pos", "name"))
    return (manifest.join(cells, "path")
            .select("path", "data_year", "table_name", (F.col("pos") + 1).cast("int").alias("position"),
                    normalize_space("name").alias("column_name")))


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse every CSV export: one header row (``record_no`` 0) per file, then its records.

    The header row carries the file's status, record count and lower-cased column
    names; record rows carry the fields in header order.
    """
    csv_files = files.where(F.col("path").endswith(".csv")).select("path", "content")
    return csv_files.mapInPandas(csv_records.parse_partition, PARSED_SCHEMA)


def stage_exports(files: DataFrame, path: str) -> DataFrame:
    """Parse every export once into a written table, partitioned by ``file_table``.

    Later steps read the staged rows, those of one table without the other tables'.
    """
    parsed = parse_exports(files).withColumn("file_table", table_name())
    parsed.write.mode("overwrite").partitionBy("file_table").parquet(path)
    return files.sparkSession.read.schema(parsed.schema).parquet(path)


def file_status(parsed: DataFrame) -> DataFrame:
    """One status row per export file: (path, data_year, table_name, rows, status)."""
    heads = parsed.where(F.col("record_no") == 0)
    return heads.select(
        "path", F.regexp_extract("path", r"[0-9]{4}", 0).try_cast("int").alias("data_year"),
        table_name().alias("table_name"), F.col("rows").cast("bigint").alias("rows"), "status")


def table_columns(parsed: DataFrame) -> dict[str, list[str]]:
    """Union of header names per table over the files that parsed, in first-seen order.

    Spark reduces the headers to one row per (table, column) before anything reaches
    the Spark driver, so the collected size depends on the number of table layouts, not
    on the number of export files.
    """
    heads = (file_status(parsed).where(F.col("status") == STATUS_OK).select("path", "table_name")
             .join(parsed.where(F.col("record_no") == 0).select("path", "names"), "path"))
    cols = (heads.select("table_name", "path", F.posexplode("names").alias("pos", "name"))
            .groupBy("table_name", "name")
            .agg(F.min(F.struct("path", "pos")).alias("_first"))
            .collect())
    out: dict[str, list[str]] = {}
    for row in sorted(cols, key=lambda r: (r["table_name"], r["_first"]["path"],
                                           r["_first"]["pos"])):
        out.setdefault(row["table_name"], []).append(row["name"])
    return out


# Columns that converted tables have besides the exported ones; a header of that name is renamed.
BOOKKEEPING = frozenset({"path", "record_no", "data_year", "batch_id"})


def records_as_text(parsed: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One table's records with one text column per name, plus path, line number and year."""
    if table and "file_table" in parsed.columns:  # partitions keep an empty name as null
        parsed = parsed.where(F.col("file_table") == table)
    status = file_status(parsed).where((F.col("table_name") == table)
                                       & (F.col("status") == STATUS_OK))
    heads = (parsed.where(F.col("record_no") == 0).select("path", "names")
             .join(status.select("path", "data_year"), "path"))
    recs = parsed.where(F.col("record_no") > 0).select("path", "record_no", "fields")
    joined = recs.join(heads, "path")
    m = F.map_from_arrays("names", "fields")
    return joined.select("path", "record_no", "data_year",
                         *[F.element_at(m, F.lit(c)).alias(f"{c}_exported" if c in BOOKKEEPING else c)
                           for c in columns])


def write_tables(parsed: DataFrame, out_root: str) -> dict[str, str]:
    """Write one text table per export table name, partitioned by ``data_year``.

    Dynamic partition overwrite replaces the years present in this run and keeps
    the others, so a rerun over the same exports replaces rows instead of adding
    them. Returns table name -> path.
    """
    paths = {}
    for table, cols in table_columns(parsed).items():
        path = f"{out_root.rstrip('/')}/{table}"
        (records_as_text(parsed, table, cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("data_year").parquet(path))
        paths[table] = path
    return paths


def typed_columns(df: DataFrame, schema: T.StructType) -> list:
    """Typed column expressions for a schema, matching text columns by name ignoring case.

    Numbers are read from trimmed decimal text (other text is null); whole-number
    columns must hold whole numbers. Missing columns are typed nulls.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(lenient_whole_number(src).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(lenient_number(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return cols


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*typed_columns(df, schema))
