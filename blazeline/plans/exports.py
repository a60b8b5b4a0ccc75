"""Archive conversion jobs and the 2013+ harmonization extended by converted exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.config import new_work_dir
from blazeline.plans import era_c
from blazeline.schemas import (
    SIT_CASUALTY_SCHEMA,
    SIT_CODE_SCHEMA,
    SIT_INCIDENT_SCHEMA,
    SIT_REPORT_SCHEMA,
    SIT_STRUCTURE_SCHEMA,
)
from blazeline.sources import exports as ex
from blazeline.sources import split_csv
from blazeline.sources.sinks import path_exists, read_current, write_version
from blazeline.sources.tables import with_sequence

# Export table names of the 2013+ layout, the archive table each one extends, and
# the typed schema of its rows.
LAYOUT_C_EXPORTS = {
    "sit_reports": ("SIT209_HISTORY_INCIDENT_209_REPORTS", SIT_REPORT_SCHEMA),
    "sit_structures": ("SIT209_HISTORY_INCIDENT_209_AFFECTED_STRUCTS", SIT_STRUCTURE_SCHEMA),
    "sit_casualties": ("SIT209_HISTORY_INCIDENT_209_CSLTY_ILLNESSES", SIT_CASUALTY_SCHEMA),
    "sit_codes": ("SIT209_HISTORY_SIT209_LOOKUP_CODES", SIT_CODE_SCHEMA),
    "sit_incidents": ("SIT209_HISTORY_INCIDENTS", SIT_INCIDENT_SCHEMA),
}
REPORTS_EXPORT = LAYOUT_C_EXPORTS["sit_reports"][0]


def stage_parsed(spark: SparkSession, files: DataFrame, work_dir: str) -> DataFrame:
    """Parse every export once and keep the result as a written table.

    Later steps (status, per-table writes, typing) read the staged rows instead of
    re-running the parser, and the written stage survives executor loss.
    """
    return ex.stage_exports(files, f"{work_dir.rstrip('/')}/_parsed")


def convert(spark: SparkSession, files: DataFrame | str, out_root: str,
            after_year: int | None = None) -> tuple[DataFrame, str]:
    """Convert exports to per-table text tables under ``<out_root>/tables``.

    ``files`` is a table of export files, or a folder of large ones, each of which many tasks
    parse. With ``after_year``, only later years are converted. Returns the per-file status
    and the folder of converted tables. A failed file is reported and skipped; the other
    files are still converted.
    """
    if isinstance(files, str):
        parsed = split_csv.parse_large_exports(spark, files, f"{out_root.rstrip('/')}/_parsed")
        later = F.regexp_extract("path", r"[0-9]{4}", 0).try_cast("int") > F.lit(after_year)
        parsed = parsed if after_year is None else parsed.where(later)
    else:
        wanted = ex.archive_manifest(files).where(F.col("data_year") > F.lit(after_year)).select("path")
        parsed = stage_parsed(spark, files if after_year is None else files.join(wanted, "path", "left_semi"), out_root)
    tables_root = f"{out_root.rstrip('/')}/tables"
    ex.write_tables(parsed, tables_root)
    return ex.file_status(parsed), tables_root


# What is known of every export file: the digest of its text and what became of it.
MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("data_year", T.IntegerType()),
    T.StructField("table_name", T.StringType()), T.StructField("digest", T.StringType()),
    T.StructField("rows", T.LongType())])


def yearly_table_root(out_root: str, table: str, year: int | None) -> str:
    return f"{out_root.rstrip('/')}/tables/{table}/{year}"


def refresh(spark: SparkSession, files: DataFrame, out_root: str) -> DataFrame:
    """Bring converted tables up to date with a delivery of export files; one row per file.

    A manifest keeps the digest of every file's text. Files that are new or changed are
    converted, and replace the rows of their path; the others are neither parsed nor written.
    Each table and year is versioned on its own, so only those with changed files are written
    again. The manifest is written last: an interrupted refresh is simply repeated.
    """
    manifest_root, work_dir = f"{out_root.rstrip('/')}/manifest", new_work_dir(spark, "delivery")
    known = read_current(spark, manifest_root, MANIFEST_SCHEMA)
    if known is None:
        known = spark.createDataFrame([], MANIFEST_SCHEMA)
    delivered = (ex.archive_manifest(files).select("path", "data_year", "table_name")
                 .join(files.select("path", F.sha2(F.coalesce("content", F.lit("")), 256).alias("digest")), "path"))
    before = known.select("path", F.col("digest").alias("_digest"), F.col("rows").alias("rows_before"))
    change = (F.when(F.col("_digest").isNull(), "added")
              .when(F.col("_digest") != F.col("digest"), "replaced").otherwise("unchanged"))
    delivered.join(before, "path", "left").withColumn("change", change).write.parquet(f"{work_dir}/changes")
    changes = spark.read.parquet(f"{work_dir}/changes")
    changed = changes.where("change <> 'unchanged'")

    parsed = stage_parsed(spark, files.join(changed, "path", "left_semi"), work_dir)
    columns = ex.table_columns(parsed)
    for table, year in changed.select("table_name", "data_year").distinct().collect():
        root = yearly_table_root(out_root, table, year)
        rows = ex.records_as_text(parsed, table, columns.get(table, [])).where(F.col("data_year").eqNullSafe(F.lit(year)))
        old = read_current(spark, root)
        if old is not None:
            rows = old.join(changed, "path", "left_anti").unionByName(rows, allowMissingColumns=True)
        write_version(rows, root)

    converted = ex.file_status(parsed).select("path", F.col("rows").alias("_rows"))
    result = changes.join(converted, "path", "left").withColumn(
        "rows_after", F.coalesce("_rows", "rows_before", F.lit(0).cast("bigint")))
    now = result.select("path", "data_year", "table_name", "digest", F.col("rows_after").alias("rows"))
    write_version(known.join(now, "path", "left_anti").unionByName(now), manifest_root)
    return result.select("path", "data_year", "table_name", "change",
                         F.coalesce("rows_before", F.lit(0).cast("bigint")).alias("rows_before"), "rows_after")


def reports_typed(parsed: DataFrame) -> DataFrame:
    """Exported report files in the typed report schema, with year, path and record number."""
    cols = ex.table_columns(parsed).get(REPORTS_EXPORT, [])
    text = ex.records_as_text(parsed, REPORTS_EXPORT, cols)
    return text.select(*ex.typed_columns(text, SIT_REPORT_SCHEMA),
                       F.col("data_year").cast("int").alias("data_year"), "path",
                       F.col("record_no").cast("bigint").alias("record_no"))


def exported_rows(spark: SparkSession, tables_root: str, export_name: str,
                  schema: T.StructType) -> DataFrame | None:
    """Typed rows of one converted export table; ``_seq`` ranks them after archive rows.

    Ties between equal reports then go to exported rows, in path order and then line
    order.
    """
    path = f"{tables_root.rstrip('/')}/{export_name}"
    if not path_exists(spark, path):
        return None
    text = spark.read.parquet(path)
    seq = F.struct(F.lit(1).alias("origin"), F.col("path").alias("path"),
                   F.col("record_no").alias("pos"))
    return text.select(*ex.typed_columns(text, schema),
                       F.col("data_year").cast("int").alias("data_year"), seq.alias("_seq"))


def extend(spark: SparkSession, table: DataFrame, tables_root: str, name: str) -> DataFrame:
    """An archive table plus the converted export rows of the same layout table."""
    export_name, schema = LAYOUT_C_EXPORTS[name]
    base = with_sequence(table)
    extra = exported_rows(spark, tables_root, export_name, schema)
    if extra is None:
        return base
    return base.unionByName(extra, allowMissingColumns=True)


def harmonize_era_c_with_exports(spark: SparkSession, tables: dict[str, DataFrame],
                                 tables_root: str, fips: DataFrame,
                                 as_of: dt.date = era_c.DEFAULT_AS_OF) -> DataFrame:
    """The 2013+ harmonization over archive tables extended by converted exports."""
    ext = {n: extend(spark, tables[n], tables_root, n) for n in LAYOUT_C_EXPORTS}
    return era_c.harmonize(ext["sit_reports"], ext["sit_structures"], ext["sit_casualties"],
                           ext["sit_codes"], ext["sit_incidents"], fips, as_of)
