"""2002-2013 report layout -> one row per incident.

Columns drift by year, so the reports are first conformed to one typed schema.
The structure rows are reduced to one row per raw report key before the
null-safe left join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.functions import (
    area_to_km2,
    decode_flag,
    force_west,
    incident_id,
    parse_month_first_timestamp,
)
from blazeline.operators.relational import (
    latest_per_key,
    max_per_key,
    null_safe_join,
    project,
    select_available,
)
from blazeline.schemas import BASE_INCIDENT_SCHEMA, ERA_B_REPORT_SCHEMA

YEARS = (2002, 2013)
IGNITION_CUTOFF = dt.date(2014, 1, 1)


def reports(incidents: DataFrame) -> DataFrame:
    """2002-2013 reports with the incident id and the state fallback."""
    rows = select_available(incidents.where(F.col("data_year").between(*YEARS)),
                            ERA_B_REPORT_SCHEMA)
    return (rows
            .withColumn("_start", parse_month_first_timestamp("start_date"))
            .withColumn("ics_id", incident_id("_start", "incident_number", "incident_name"))
            .withColumn("_state", F.coalesce("un_ustate", "ownership_state")))


def latest_reports(incidents: DataFrame, order_as_text: bool = False) -> DataFrame:
    """Each incident id's last report (time text ``report_date``)."""
    return latest_per_key(reports(incidents), ["ics_id"], "report_date", ["src_row"],
                          order_as_text)


def structure_maxima(structures: DataFrame) -> DataFrame:
    """Per raw (incident number, report date): largest destroyed and threatened counts."""
    keyed = (structures.where(F.col("data_year").between(*YEARS))
             .select(F.col("im_incident_number").alias("incident_number"),
                     F.col("im_report_date").alias("report_date"), "destroyed", "threatened"))
    return max_per_key(keyed, ["incident_number", "report_date"], ["destroyed", "threatened"])


def harmonize(incidents: DataFrame, structures: DataFrame,
              order_as_text: bool = False) -> DataFrame:
    """The 2002-2013 layout in the common incident columns."""
    latest = latest_reports(incidents, order_as_text).drop("data_year", "src_row")
    keys = [("incident_number", "incident_number"), ("report_date", "report_date")]
    joined = null_safe_join(latest, structure_maxima(structures), keys)
    out = project(joined, {
        "ics_id": F.col("ics_id"),
        "ics_wildfire_ignition_date": F.to_date("_start"),
        "ics_wildfire_fatalities_tot": F.col("fatalities"),
        "ics_wildfire_injuries_tot": F.col("injuries_to_date"),
        "ics_name": F.col("incident_name"),
        "ics_wildfire_area": area_to_km2("area", "area_measurement"),
        "ics_wildfire_struct_destroyed": F.col("destroyed"),
        "ics_wildfire_struct_threatened": F.col("threatened"),
        "ics_wildfire_poo_lat": F.col("latitude"),
        "ics_wildfire_poo_lon": force_west("longitude"),
        "ics_state": F.col("_state"),
        "ics_county": F.col("county"),
        "ics_wildfire_cost": F.col("est_final_costs"),
        "ics_complex": decode_flag("complex", "Y", "N"),
    }, BASE_INCIDENT_SCHEMA)
    # One row per ics_id already (window key, one structure row per join key).
    return out.where(F.col("ics_wildfire_ignition_date") < F.lit(IGNITION_CUTOFF))
