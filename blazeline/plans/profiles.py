"""Data-quality profiles of the raw archive tables.

Each profile is one or two grouped passes over whole tables; wide per-column
counts are computed in a single aggregation and unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.functions import (
    area_to_km2,
    clean_coordinate_pair,
    decode_flag,
    degrees_minutes,
    force_west,
    incident_id,
    is_convertible_unit,
    parse_month_first_timestamp,
)
from blazeline.operators.casualties import yearly_casualty_codes
from blazeline.operators.relational import null_safe_join
from blazeline.plans import era_a, era_b, era_c

# (table name, date columns) of the three historical report tables.
REPORT_DATE_COLUMNS = {
    "imsr_informations": ["startdate", "repdate"],
    "imsr_incidents": ["start_date", "report_date"],
    "sit_reports": ["discovery_date", "last_modified_date"],
}


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def report_timestamps(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, date column): the raw text and its parsed time."""
    parts = []
    for name, cols in REPORT_DATE_COLUMNS.items():
        # Parse in wide form, then explode (column, raw, parsed) structs; this keeps
        # the parser out of an Expand node.
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                                   parse_month_first_timestamp(c).alias("parsed"))
                          for c in cols])
        long = tables[name].select("src_row", "data_year", F.inline(cells))
        parts.append(long.select(F.lit(name).alias("table_name"), "src_row", "column_name",
                                 "raw", "parsed", "data_year"))
    return _union(parts)


def incident_ids(informations: DataFrame, incidents: DataFrame,
                 sit_reports: DataFrame) -> DataFrame:
    """The cross-layout incident id of every historical report row."""
    a = informations.select(F.lit("imsr_informations").alias("table_name"), "src_row",
                            incident_id(parse_month_first_timestamp("startdate"),
                                        "event_id", "ename").alias("ics_id"))
    b = (incidents.where(F.col("data_year").between(*era_b.YEARS))
         .select(F.lit("imsr_incidents").alias("table_name"), "src_row",
                 incident_id(parse_month_first_timestamp("start_date"),
                             "incident_number", "incident_name").alias("ics_id")))
    c = sit_reports.select(F.lit("sit_reports").alias("table_name"), "src_row",
                           incident_id(parse_month_first_timestamp("discovery_date"),
                                       "incident_number", "incident_name").alias("ics_id"))
    return _union([a, b, c])


def unparseable_dates(timestamps: DataFrame) -> DataFrame:
    """Per (table, date column, archive year): rows, null texts and unreadable texts."""
    return (timestamps.groupBy("table_name", "column_name", "data_year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("raw").isNull()).alias("nulls"),
                 F.count_if(F.col("raw").isNotNull() & F.col("parsed").isNull())
                 .alias("unparseable")))


def era_b_area_km2(incidents: DataFrame) -> DataFrame:
    rows = incidents.where(F.col("data_year").between(*era_b.YEARS))
    return rows.select("src_row", "area", "area_measurement",
                       area_to_km2("area", "area_measurement").alias("area_km2"))


def area_units(incidents: DataFrame) -> DataFrame:
    """Per (year, raw unit) of 2002-2013 reports: rows and whether the unit converts."""
    rows = incidents.where(F.col("data_year").between(*era_b.YEARS))
    return (rows.groupBy("data_year", "area_measurement")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("convertible", F.coalesce(is_convertible_unit("area_measurement"),
                                                  F.lit(False))))


def era_a_coordinates(informations: DataFrame) -> DataFrame:
    return informations.select("src_row",
                               degrees_minutes("latdeg", "latmin").alias("lat"),
                               degrees_minutes("longdeg", "longmin", west=True).alias("lon"))


def clean_pairs(sit_reports: DataFrame) -> DataFrame:
    lat, lon = clean_coordinate_pair("poo_latitude", force_west("poo_longitude"))
    return sit_reports.select("src_row", lat.alias("lat"), lon.alias("lon"))


def complex_flags(incidents: DataFrame, sit_reports: DataFrame) -> DataFrame:
    b = (incidents.where(F.col("data_year").between(*era_b.YEARS))
         .select(F.lit("imsr_incidents").alias("table_name"), "src_row",
                 F.col("complex").alias("raw"),
                 decode_flag("complex", "Y", "N").alias("ics_complex")))
    c = sit_reports.select(F.lit("sit_reports").alias("table_name"), "src_row",
                           F.col("single_complex_flag").alias("raw"),
                           decode_flag("single_complex_flag", "C", "S").alias("ics_complex"))
    return _union([b, c])


def report_locations(sit_reports: DataFrame, fips: DataFrame) -> DataFrame:
    decoded = era_c.decode_locations(sit_reports.select("src_row", "poo_state_code",
                                                        "poo_county_code"), fips)
    return decoded.select("src_row", "state_code", "county_code", "state", "county")


def coordinate_quality(informations: DataFrame, incidents: DataFrame,
                       sit_reports: DataFrame) -> DataFrame:
    """Per (layout, year): missing, zero, bad-minute and east-signed coordinates."""
    a = informations.select(F.lit("A").alias("layout"), "data_year",
                            F.col("latdeg").alias("lat"), F.col("longdeg").alias("lon"),
                            ((F.col("latmin") >= 60) | (F.col("longmin") >= 60)).alias("bad_min"))
    b = (incidents.where(F.col("data_year").between(*era_b.YEARS))
         .select(F.lit("B").alias("layout"), "data_year", F.col("latitude").alias("lat"),
                 F.col("longitude").alias("lon"), F.lit(False).alias("bad_min")))
    c = sit_reports.select(F.lit("C").alias("layout"), "data_year",
                           F.col("poo_latitude").alias("lat"), F.col("poo_longitude").alias("lon"),
                           F.lit(False).alias("bad_min"))
    lat, lon = F.col("lat"), F.col("lon")
    both = lat.isNotNull() & lon.isNotNull()
    return (_union([a, b, c]).groupBy("layout", "data_year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lat.isNull() | lon.isNull()).alias("missing"),
                 F.count_if(both & ((lat == 0) | (lon == 0))).alias("zero"),
                 F.count_if(F.coalesce("bad_min", F.lit(False))).alias("bad_minutes"),
                 F.count_if(lon > 0).alias("positive_lon")))


def code_drift(codes: DataFrame) -> DataFrame:
    """Per (category, year): the category's id, the previous year's id and whether it changed."""
    from pyspark.sql import Window

    per_year = (yearly_casualty_codes(codes).groupBy("category", "data_year")
                .agg(F.min("lucodes_identifier").alias("lucodes_identifier")))
    # Three categories, one row per archive year each: small window partitions.
    w = Window.partitionBy("category").orderBy("data_year")
    out = (per_year.withColumn("prev_year", F.lag("data_year").over(w))
           .withColumn("prev_identifier", F.lag("lucodes_identifier").over(w)))
    changed = F.when(F.col("prev_year").isNotNull(),
                     F.col("lucodes_identifier") != F.col("prev_identifier"))
    return out.select("category", "data_year", "lucodes_identifier", "prev_year",
                      "prev_identifier", changed.alias("changed"))


def unused_child_rows(sit_reports: DataFrame, structures: DataFrame,
                      casualties: DataFrame) -> DataFrame:
    """Per child table and year: rows, and rows not belonging to a kept report."""
    kept = (era_c.latest_reports(sit_reports).select(
        F.col("inc209r_identifier").alias("_kept")).distinct())
    parts = []
    for name, df in (("sit_structures", structures), ("sit_casualties", casualties)):
        flagged = df.join(kept, df["inc209r_identifier"] == kept["_kept"], "left")
        parts.append(flagged.groupBy(F.lit(name).alias("table_name"), "data_year")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col("_kept").isNull()).alias("unused")))
    return _union(parts)


def number_collisions(sit_reports: DataFrame) -> DataFrame:
    """Stripped incident numbers whose reports carry more than one incident id."""
    return (era_c.reports(sit_reports).groupBy("incident_key")
            .agg(F.count_distinct("ics_id").alias("n_ics_ids"),
                 F.count_distinct("inc_identifier").alias("n_inc_identifiers"),
                 F.count(F.lit(1)).alias("n_reports"))
            .where(F.col("n_ics_ids") > 1))


def report_history(informations: DataFrame, incidents: DataFrame,
                   sit_reports: DataFrame) -> DataFrame:
    """Per (layout, group): report count, first and last report time, bad times."""
    a = era_a.with_incident_id(informations).select(
        F.lit("A").alias("layout"), F.col("ics_id").alias("group_key"),
        parse_month_first_timestamp("repdate").alias("t"))
    b = era_b.reports(incidents).select(
        F.lit("B").alias("layout"), F.col("ics_id").alias("group_key"),
        parse_month_first_timestamp("report_date").alias("t"))
    c = era_c.reports(sit_reports).select(
        F.lit("C").alias("layout"), F.col("incident_key").alias("group_key"),
        F.col("report_time").alias("t"))
    return (_union([a, b, c]).groupBy("layout", "group_key")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.min("t").alias("first_report"), F.max("t").alias("last_report"),
                 F.count_if(F.col("t").isNull()).alias("bad_times")))


def unmatched_structure_keys(informations: DataFrame, structures: DataFrame,
                             incidents: DataFrame, incident_structures: DataFrame) -> DataFrame:
    """Structure keys of the 1999-2013 layouts that match no report (null equals null)."""
    a_keys = (structures.groupBy(F.col("ii_event_id").alias("incident_number"),
                                 F.col("ii_repdate").alias("report_date"))
              .agg(F.count(F.lit(1)).alias("rows")))
    a_reports = informations.select(F.col("event_id").alias("n"), F.col("repdate").alias("d"))
    a = null_safe_join(a_keys, a_reports, [("incident_number", "n"), ("report_date", "d")],
                       "left_anti").withColumn("layout", F.lit("A"))
    b_struct = incident_structures.where(F.col("data_year").between(*era_b.YEARS))
    b_keys = (b_struct.groupBy(F.col("im_incident_number").alias("incident_number"),
                               F.col("im_report_date").alias("report_date"))
              .agg(F.count(F.lit(1)).alias("rows")))
    b_reports = (incidents.where(F.col("data_year").between(*era_b.YEARS))
                 .select(F.col("incident_number").alias("n"), F.col("report_date").alias("d")))
    b = null_safe_join(b_keys, b_reports, [("incident_number", "n"), ("report_date", "d")],
                       "left_anti").withColumn("layout", F.lit("B"))
    return _union([a, b]).select("layout", "incident_number", "report_date", "rows")


def column_presence(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, year, column): rows and present values; empty text counts as present."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in ("data_year", "src_row")]
        wide = df.groupBy("data_year").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in cols])
        long = wide.unpivot(["data_year", "rows"], cols, "column_name", "non_null")
        parts.append(long.select(F.lit(name).alias("table_name"), "data_year", "column_name",
                                 "rows", F.col("non_null").cast("bigint").alias("non_null"),
                                 (F.col("non_null") > 0).alias("present")))
    return _union(parts)
