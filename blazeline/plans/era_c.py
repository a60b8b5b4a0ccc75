"""2013+ report layout -> one row per incident number.

Plan outline (one lazy plan):

* reports: incident key = number without leading zeros; the id is built from the
  raw number first; one window with a group limit keeps each key's last report.
  The placeholder number that carries a tenth of all rows is trimmed to its local
  top row in every map task before the shuffle.
* structures: top row per report by destroyed count (window with group limit).
* casualties: one broadcast join against the yearly code table, then one grouped
  pass for all six casualty columns.
* FIPS dimensions: fixed-size lookups, which Spark broadcasts by their size.
* crosswalk: one aggregation (min = max of the interagency id per link).
* left joins on the report id, a projection, distinct, and the year cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.functions import (
    acres_to_km2,
    decode_flag,
    force_west,
    incident_id,
    lenient_number,
    parse_month_first_timestamp,
    start_of_year,
    strip_leading_zeros,
)
from blazeline.operators.casualties import (
    casualty_summary,
    resolve_casualty_rows,
    yearly_casualty_codes,
)
from blazeline.operators.relational import (
    drop_matching,
    keep_single_valued,
    latest_per_key,
    project,
    top_per_key,
)
from blazeline.schemas import INCIDENT_SCHEMA
from blazeline.sources.tables import with_sequence

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def reports(sit_reports: DataFrame) -> DataFrame:
    """Reports with the grouping key, the incident id and the parsed report time."""
    df = with_sequence(sit_reports)
    return (df
            .withColumn("incident_key", strip_leading_zeros("incident_number"))
            .withColumn("_discovery", parse_month_first_timestamp("discovery_date"))
            .withColumn("ics_id", incident_id("_discovery", "incident_number", "incident_name"))
            .withColumn("report_time", parse_month_first_timestamp("last_modified_date")))


def latest_reports(sit_reports: DataFrame, key: str = "incident_key",
                   order_as_text: bool = False) -> DataFrame:
    """One last report per incident key (or per ``ics_id``), by ``last_modified_date``."""
    return latest_per_key(reports(sit_reports), [key], "last_modified_date", ["_seq"],
                          order_as_text, parsed=F.col("report_time"))


def top_structure_rows(structures: DataFrame) -> DataFrame:
    """Per report id, the structure row with the most destroyed structures.

    Rows without a destroyed count are dropped first, so their threatened counts
    are lost; ties go to the later row.
    """
    df = with_sequence(structures).where(F.col("qty_destroyed").isNotNull())
    return top_per_key(df, ["inc209r_identifier"],
                       [F.col("qty_destroyed").desc(), F.col("_seq").desc()])


def state_dimension(fips: DataFrame) -> DataFrame:
    """State lookup: the FIPS table without its county columns, distinct."""
    return drop_matching(fips, "county").distinct()


def county_dimension(fips: DataFrame) -> DataFrame:
    """County lookup: state code, county code and county name, distinct."""
    return fips.drop("state", "state_name").distinct()


def decode_locations(df: DataFrame, fips: DataFrame) -> DataFrame:
    """Add ``state_code``, ``county_code`` (numbers read from code text), ``state`` and ``county``."""
    states = state_dimension(fips).select(
        F.col("state_code").alias("_s_code"), F.col("state").alias("state"))
    counties = county_dimension(fips).select(
        F.col("state_code").alias("_c_state"), F.col("county_code").alias("_c_county"),
        F.col("county").alias("county"))
    coded = (df.withColumn("state_code", lenient_number("poo_state_code"))
               .withColumn("county_code", lenient_number("poo_county_code")))
    out = coded.join(states, coded["state_code"] == states["_s_code"], "left")
    out = out.join(counties, (out["state_code"] == counties["_c_state"])
                   & (out["county_code"] == counties["_c_county"]), "left")
    return out.drop("_s_code", "_c_state", "_c_county")


def crosswalk_candidates(sit_incidents: DataFrame) -> DataFrame:
    """Incident links with the stripped number and a non-null interagency id."""
    return (sit_incidents
            .select(strip_leading_zeros("incident_number").alias("incident_number"),
                    F.col("incident_identifier").cast("bigint").alias("incident_identifier"),
                    "irwin_identifier")
            .where(F.col("irwin_identifier").isNotNull()))


def build_crosswalk(sit_incidents: DataFrame) -> DataFrame:
    """One interagency id per (stripped number, incident id) where the link is unambiguous."""
    return keep_single_valued(crosswalk_candidates(sit_incidents),
                              ["incident_number", "incident_identifier"], "irwin_identifier")


def ambiguous_links(sit_incidents: DataFrame) -> DataFrame:
    """Links that point to two or more interagency ids, with the ids sorted."""
    return (crosswalk_candidates(sit_incidents)
            .groupBy("incident_number", "incident_identifier")
            .agg(F.sort_array(F.collect_set("irwin_identifier")).alias("irwin_ids"))
            .withColumn("n_ids", F.size("irwin_ids"))
            .where(F.col("n_ids") >= 2))


def attach_crosswalk(latest: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Left-join the interagency id on (incident key, incident id)."""
    xw = crosswalk.select(F.col("incident_number").alias("_x_number"),
                          F.col("incident_identifier").alias("_x_id"),
                          F.col("irwin_identifier"))
    cond = ((latest["incident_key"] == xw["_x_number"])
            & (latest["inc_identifier"] == xw["_x_id"]))
    return latest.join(xw, cond, "left").drop("_x_number", "_x_id")


def harmonize(sit_reports: DataFrame, structures: DataFrame, casualties: DataFrame,
              codes: DataFrame, sit_incidents: DataFrame, fips: DataFrame,
              as_of: dt.date = DEFAULT_AS_OF, key: str = "incident_key",
              order_as_text: bool = False) -> DataFrame:
    """The 2013+ layout in all 19 incident columns.

    ``key='incident_key'`` groups reports by the stripped number, so different fires
    sharing a number collapse into one row; ``key='ics_id'`` keeps them apart.
    """
    latest = latest_reports(sit_reports, key, order_as_text)
    latest = latest.select("inc209r_identifier", "incident_key", "inc_identifier", "ics_id",
                           "_discovery", "incident_name", "curr_incident_area",
                           "poo_latitude", "poo_longitude", "poo_state_code",
                           "poo_county_code", "single_complex_flag", "projected_final_im_cost")
    top = top_structure_rows(structures).select("inc209r_identifier", "qty_destroyed",
                                                "qty_threatened_72")
    summary = casualty_summary(resolve_casualty_rows(casualties, yearly_casualty_codes(codes)))
    joined = (latest
              .join(top, "inc209r_identifier", "left")
              .join(summary, "inc209r_identifier", "left"))
    joined = decode_locations(joined, fips)
    joined = attach_crosswalk(joined, build_crosswalk(sit_incidents))
    out = project(joined, {
        "ics_id": F.col("ics_id"),
        "ics_wildfire_ignition_date": F.to_date("_discovery"),
        "ics_wildfire_fatalities_tot": F.col("fatalities_total"),
        "ics_wildfire_injuries_tot": F.col("injuries_total"),
        "ics_name": F.col("incident_name"),
        "ics_wildfire_area": acres_to_km2("curr_incident_area"),
        "ics_wildfire_struct_destroyed": F.col("qty_destroyed"),
        "ics_wildfire_struct_threatened": F.col("qty_threatened_72"),
        "ics_wildfire_poo_lat": F.col("poo_latitude"),
        "ics_wildfire_poo_lon": force_west("poo_longitude"),
        "ics_state": F.col("state"),
        "ics_county": F.col("county"),
        "ics_wildfire_cost": F.col("projected_final_im_cost"),
        "ics_complex": decode_flag("single_complex_flag", "C", "S"),
        "ics_irwin_id": F.col("irwin_identifier"),
        "ics_wildfire_fatalities_civ": F.col("fatalities_public"),
        "ics_wildfire_injuries_civ": F.col("injuries_public"),
        "ics_wildfire_evacuation_tot": F.col("evacuated_total"),
        "ics_wildfire_evacuation_civ": F.col("evacuated_public"),
    }, INCIDENT_SCHEMA)
    cutoff = start_of_year(F.lit(as_of))
    return out.distinct().where(F.col("ics_wildfire_ignition_date") < cutoff)
