"""Reading archive tables.

Two layouts are supported:

* a flat table per family, ``<root>/<name>.parquet`` (a file or a directory, possibly
  partitioned by ``data_year``), carrying ``data_year`` and ``src_row`` columns;
* yearly folders, ``<root>/<year>/<TABLE>.parquet``, as the conversion of the yearly
  databases leaves them. The year is taken from the path. Columns and their types
  differ from year to year, so every folder is read by its own declarations.

Year ranges are applied as filters on ``data_year``, which Spark pushes into the
Parquet scan (row-group skipping, or partition pruning on a partitioned table); of
yearly folders, those outside the range are not opened.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions import lenient_number, lenient_whole_number

# Folders whose declarations are read at the same time, each by a small Spark job.
CATALOG_JOBS = 16


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               years: tuple[int, int] | None = None) -> DataFrame:
    """Read one table family, optionally only the archive years ``years`` (inclusive)."""
    df = spark.read.parquet(table_path(root, name))
    if years is not None:
        df = df.where(F.col("data_year").between(years[0], years[1]))
    return df


class YearlyFolder(NamedTuple):
    """One table of one year, with the columns that its files declare."""

    table: str          # in lower case
    year: int
    path: str
    schema: T.StructType


def yearly_folders(spark: SparkSession, root: str, tables: Collection[str] | None = None,
                   years: tuple[int, int] | None = None) -> list[YearlyFolder]:
    """The tables under ``<root>/<year>/<TABLE>.parquet``, optionally only some, and their columns.

    Spark tasks read the footers of a folder's files and merge them, several folders at a
    time. What comes back follows the number of folders, not that of files or rows.
    """
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/[0-9][0-9][0-9][0-9]/*.parquet")
    found = []
    for status in glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob) or []:
        path = status.getPath()
        table, year = path.getName().removesuffix(".parquet").lower(), int(path.getParent().getName())
        if (tables is None or table in tables) and (years is None or years[0] <= year <= years[1]):
            found.append((table, year, path.toString()))

    def declared(path: str) -> T.StructType:
        return spark.read.option("mergeSchema", "true").parquet(path).schema

    with ThreadPoolExecutor(CATALOG_JOBS) as jobs:
        schemas = jobs.map(declared, [path for _, _, path in found])
        return sorted(YearlyFolder(*folder, schema) for folder, schema in zip(found, schemas))


def _as_type(column: str, declared: T.DataType, wanted: T.DataType) -> Column:
    """A column in the wanted type; numbers may have been written as text."""
    if isinstance(declared, T.StringType) and isinstance(wanted, T.IntegralType):
        return lenient_whole_number(column).cast(wanted)
    if isinstance(declared, T.StringType) and isinstance(wanted, T.FractionalType):
        return lenient_number(column).cast(wanted)
    return F.col(column).cast(wanted)


def scan_yearly_folders(spark: SparkSession, folders: Sequence[YearlyFolder], schema: T.StructType) -> DataFrame:
    """The rows of some yearly folders in the columns of ``schema``, with ``data_year`` and ``src_row``.

    Columns match by name, ignoring case, in any order; those that a year lacks are null, others
    are ignored. Folders whose declarations agree are read by one scan, so their number does
    not lengthen the plan. Without a column ``src_row``, a row's place in its file takes its place.
    """
    wanted = {f.name.lower(): f for f in schema.fields} | {"src_row": T.StructField("src_row", T.LongType())}
    scans: list[tuple[dict[str, T.DataType], list[str]]] = []
    for folder in folders:
        declared = {f.name.lower(): f.dataType for f in folder.schema.fields if f.name.lower() in wanted}
        for types, paths in scans:
            if all(types.get(name, data_type) == data_type for name, data_type in declared.items()):
                types.update(declared)
                paths.append(folder.path)
                break
        else:
            scans.append((declared, [folder.path]))
    parts = [spark.createDataFrame([], T.StructType([
        *schema.fields, T.StructField("data_year", T.IntegerType()), wanted["src_row"]]))]
    for types, paths in scans:
        files = spark.read.schema(T.StructType([T.StructField(*column) for column in types.items()])).parquet(*paths)
        columns = {name: _as_type(name, types[name], f.dataType) if name in types else F.lit(None).cast(f.dataType)
                   for name, f in wanted.items()}
        columns["src_row"] = F.coalesce(columns["src_row"], "_metadata.row_index")
        year = F.regexp_extract("_metadata.file_path", r"/(\d{4})/[^/]+\.parquet(/|$)", 1).cast("int")
        parts.append(files.select(*[columns[f.name.lower()].alias(f.name) for f in schema.fields],
                                  year.alias("data_year"), columns["src_row"].alias("src_row")))
    return reduce(DataFrame.unionByName, parts)


def declared_columns(spark: SparkSession, folders: Sequence[YearlyFolder]) -> DataFrame:
    """One row per folder and column that it declares."""
    rows = [(f.table, f.year, c.name, c.dataType.simpleString()) for f in folders for c in f.schema.fields]
    return spark.createDataFrame(rows, "table_name string, data_year int, column_name string, data_type string")


def with_sequence(df: DataFrame) -> DataFrame:
    """Add ``_seq``, the row-order key used to break ties between equal reports.

    Table rows order by ``src_row``; rows appended from converted export files
    carry their own ``_seq`` and rank after every table row.
    """
    if "_seq" in df.columns:
        return df
    pos = F.col("src_row") if "src_row" in df.columns else F.lit(None)
    return df.withColumn(
        "_seq", F.struct(F.lit(0).alias("origin"), F.lit("").alias("path"),
                         pos.cast("bigint").alias("pos")))
