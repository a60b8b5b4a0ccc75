"""The historical table straight from yearly folders, of CSV files or converted to Parquet.

Files of one table lack, add and reorder columns from year to year. Their records are
matched to the table's columns by name, so every year fits the same schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline import schemas
from blazeline.plans import era_a, era_b, era_c, historical
from blazeline.sources import exports as ex
from blazeline.sources.tables import scan_yearly_folders, yearly_folders

# Table, its files' name and its columns.
EXTRACTS = {
    "imsr_informations": ("IMSR_INCIDENT_INFORMATIONS", schemas.INFORMATION_SCHEMA),
    "imsr_structures": ("IMSR_INCIDENT_STRUCTURES", schemas.ERA_A_STRUCTURE_SCHEMA),
    "imsr_incidents": ("IMSR_IMSR_209_INCIDENTS", schemas.INCIDENT_REPORT_SCHEMA),
    "imsr_incident_structures": ("IMSR_IMSR_209_INCIDENT_STRUCTURES", schemas.ERA_B_STRUCTURE_SCHEMA),
    "sit_reports": ("SIT209_HISTORY_INCIDENT_209_REPORTS", schemas.SIT_REPORT_SCHEMA),
    "sit_structures": ("SIT209_HISTORY_INCIDENT_209_AFFECTED_STRUCTS", schemas.SIT_STRUCTURE_SCHEMA),
    "sit_casualties": ("SIT209_HISTORY_INCIDENT_209_CSLTY_ILLNESSES", schemas.SIT_CASUALTY_SCHEMA),
    "sit_codes": ("SIT209_HISTORY_SIT209_LOOKUP_CODES", schemas.SIT_CODE_SCHEMA),
    "sit_incidents": ("SIT209_HISTORY_INCIDENTS", schemas.SIT_INCIDENT_SCHEMA),
}

# In this year the incidents table has another name; elsewhere that name is a working copy.
RENAMED_YEAR, RENAMED = 2013, "IMSR_IMSR_209_INCIDENTS_T"


def extract_files(parsed: DataFrame) -> DataFrame:
    """Files that parsed, with year, file name, header and ``first_row``, which ranks them by path."""
    files = parsed.where((F.col("record_no") == 0) & (F.col("status") == ex.STATUS_OK))
    # One row per file, so a single window partition holds them.
    rank = F.row_number().over(Window.orderBy("path"))
    return files.select("path", F.col("names").alias("_names"),
                        F.regexp_extract("path", "[0-9]{4}", 0).try_cast("int").alias("data_year"),
                        F.regexp_replace(ex.file_name(), r"\.csv$", "").alias("_file"),
                        F.shiftleft(rank.cast("bigint"), 40).alias("first_row"))


def extract_table(parsed: DataFrame, files: DataFrame, file: str, schema: T.StructType) -> DataFrame:
    """The records of one table in its columns, with ``data_year`` and ``src_row``."""
    own = F.col("_file") == file
    if file == EXTRACTS["imsr_incidents"][0]:
        own = own | ((F.col("_file") == RENAMED) & (F.col("data_year") == RENAMED_YEAR))
    records = parsed.where("record_no > 0").select("path", "record_no", "fields").join(files.where(own), "path")
    cells = records.select("data_year", (F.col("first_row") + F.col("record_no")).alias("src_row"),
                           F.map_from_arrays("_names", "fields").alias("_cells"))
    text = cells.select("data_year", "src_row", *[
        F.element_at("_cells", F.lit(f.name.lower())).alias(f.name) for f in schema.fields])
    return text.select(*ex.typed_columns(text, schema), "data_year", "src_row")


def build_historical(spark: SparkSession, extracts: DataFrame, fips: DataFrame, work_dir: str,
                     as_of: dt.date = era_c.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The historical table from ``extracts(path, content)``, and the status of every file."""
    parsed = ex.stage_exports(extracts, f"{work_dir}/_parsed")
    files = extract_files(parsed)
    t = {name: extract_table(parsed, files, file, schema) for name, (file, schema) in EXTRACTS.items()}
    return harmonize_tables(t, fips, as_of), ex.file_status(parsed)


def harmonize_tables(t: dict[str, DataFrame], fips: DataFrame, as_of: dt.date) -> DataFrame:
    """The historical table from the tables of all three layouts."""
    return historical.build(
        era_a.harmonize(t["imsr_informations"], t["imsr_structures"], t["imsr_incidents"]),
        era_b.harmonize(t["imsr_incidents"], t["imsr_incident_structures"]),
        era_c.harmonize(t["sit_reports"], t["sit_structures"], t["sit_casualties"], t["sit_codes"],
                        t["sit_incidents"], fips, as_of))


def build_historical_from_folders(spark: SparkSession, root: str, fips: DataFrame,
                                  as_of: dt.date = era_c.DEFAULT_AS_OF) -> DataFrame:
    """The historical table from yearly Parquet folders, named after the tables or their extracts."""
    folders = yearly_folders(spark, root)
    tables = {}
    for name, (file, schema) in EXTRACTS.items():
        own = [f for f in folders if f.table in (name, file.lower())
               or (name == "imsr_incidents" and f.table == RENAMED.lower() and f.year == RENAMED_YEAR)]
        tables[name] = scan_yearly_folders(spark, own, schema)
    return harmonize_tables(tables, fips, as_of)


def schema_drift(columns: DataFrame) -> DataFrame:
    """What each year's folder of a table declares, and how that differs from the year before.

    ``columns`` comes from :func:`blazeline.sources.tables.declared_columns`. The year before is the
    closest earlier one that has a folder. A column that only it has is listed as dropped.
    """
    by_table = Window.partitionBy("table_name").orderBy("data_year")
    years = columns.select("table_name", "data_year").distinct().select(
        "table_name", "data_year", F.lag("data_year").over(by_table).alias("_before"),
        F.lead("data_year").over(by_table).alias("_after"))
    known = columns.join(years, ["table_name", "data_year"])
    # Each declaration also speaks for the year after it.
    earlier = known.where("_after is not null").select(
        "table_name", F.col("_after").alias("data_year"), "column_name", F.col("data_type").alias("_was"))
    change = (F.when(F.col("data_type").isNull(), "dropped")
              .when(F.col("_before").isNull(), F.lit(None).cast("string"))
              .when(F.col("_was").isNull(), "added")
              .when(F.col("_was") != F.col("data_type"), "retyped").otherwise("same"))
    return (known.join(earlier, ["table_name", "data_year", "column_name"], "full")
            .select("table_name", "data_year", "column_name", "data_type", change.alias("change")))
