"""1999-2002 report layout -> one row per incident.

Plan: build the incident id, keep each id's last report (one window with a group
limit), reduce the two child tables to one row per raw report key *before*
joining, then two null-safe left joins and a projection. The child reductions are
hash aggregates with map-side combine, so a report key with many rows costs no
more shuffle than one with a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.functions import (
    acres_to_km2,
    degrees_minutes,
    incident_id,
    parse_month_first_timestamp,
)
from blazeline.operators.relational import (
    first_non_null,
    latest_per_key,
    max_per_key,
    null_safe_join,
    project,
)
from blazeline.schemas import BASE_INCIDENT_SCHEMA

YEARS = (1999, 2002)
IGNITION_CUTOFF = dt.date(2003, 1, 1)


def with_incident_id(informations: DataFrame) -> DataFrame:
    """Add the parsed start time and the cross-layout incident id."""
    return (informations
            .withColumn("_start", parse_month_first_timestamp("startdate"))
            .withColumn("ics_id", incident_id("_start", "event_id", "ename")))


def latest_reports(informations: DataFrame, order_as_text: bool = False) -> DataFrame:
    """Each incident id's last report, whole (time text ``repdate``)."""
    return latest_per_key(with_incident_id(informations), ["ics_id"], "repdate",
                          ["src_row"], order_as_text)


def structure_maxima(structures: DataFrame) -> DataFrame:
    """Per raw (event id, report date): largest destroyed and threatened counts."""
    keyed = structures.select(F.col("ii_event_id").alias("incident_number"),
                              F.col("ii_repdate").alias("report_date"), "dcount", "tcount")
    return max_per_key(keyed, ["incident_number", "report_date"], ["dcount", "tcount"])


def report_details(incidents: DataFrame) -> DataFrame:
    """Per raw report key of the 1999-2002 incidents table: maxima and the first county."""
    rows = incidents.where(F.col("data_year").between(*YEARS))
    return rows.groupBy("incident_number", "report_date").agg(
        F.max("fatalities").alias("fatalities"),
        F.max("injuries").alias("injuries"),
        first_non_null("county", "src_row").alias("county"),
        F.max("est_final_costs").alias("est_final_costs"),
    )


def coordinates(df: DataFrame) -> tuple:
    """Decimal latitude and west longitude from degree and minute fields."""
    return (degrees_minutes("latdeg", "latmin"),
            degrees_minutes("longdeg", "longmin", west=True))


def harmonize(informations: DataFrame, structures: DataFrame, incidents: DataFrame,
              order_as_text: bool = False) -> DataFrame:
    """The 1999-2002 layout in the common incident columns."""
    latest = latest_reports(informations, order_as_text)
    keys = [("event_id", "incident_number"), ("repdate", "report_date")]
    joined = null_safe_join(latest, structure_maxima(structures), keys)
    joined = null_safe_join(joined, report_details(incidents), keys)
    lat, lon = coordinates(joined)
    out = project(joined, {
        "ics_id": F.col("ics_id"),
        "ics_wildfire_ignition_date": F.to_date("_start"),
        "ics_wildfire_fatalities_tot": F.col("fatalities"),
        "ics_wildfire_injuries_tot": F.col("injuries"),
        "ics_name": F.col("ename"),
        "ics_wildfire_area": acres_to_km2("acres"),
        "ics_wildfire_struct_destroyed": F.col("dcount"),
        "ics_wildfire_struct_threatened": F.col("tcount"),
        "ics_wildfire_poo_lat": lat,
        "ics_wildfire_poo_lon": lon,
        "ics_state": F.col("un_ustate"),
        "ics_county": F.col("county"),
        "ics_wildfire_cost": F.col("est_final_costs"),
    }, BASE_INCIDENT_SCHEMA)
    # Rows are already distinct: ics_id is the window key and both joined sides
    # hold one row per join key, so no distinct() shuffle is needed here.
    return out.where(F.col("ics_wildfire_ignition_date") < F.lit(IGNITION_CUTOFF))
