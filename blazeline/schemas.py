"""Output and input schemas of the harmonized incident tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, B = T.StringType(), T.DoubleType(), T.DateType(), T.BooleanType()

# The harmonized incident table: one row per incident, in this column order.
INCIDENT_SCHEMA = T.StructType([
    T.StructField("ics_id", S),
    T.StructField("ics_wildfire_ignition_date", DT),
    T.StructField("ics_wildfire_fatalities_tot", D),
    T.StructField("ics_wildfire_injuries_tot", D),
    T.StructField("ics_name", S),
    T.StructField("ics_wildfire_area", D),
    T.StructField("ics_wildfire_struct_destroyed", D),
    T.StructField("ics_wildfire_struct_threatened", D),
    T.StructField("ics_wildfire_poo_lat", D),
    T.StructField("ics_wildfire_poo_lon", D),
    T.StructField("ics_state", S),
    T.StructField("ics_county", S),
    T.StructField("ics_wildfire_cost", D),
    T.StructField("ics_complex", B),
    T.StructField("ics_irwin_id", S),
    T.StructField("ics_wildfire_fatalities_civ", D),
    T.StructField("ics_wildfire_injuries_civ", D),
    T.StructField("ics_wildfire_evacuation_tot", D),
    T.StructField("ics_wildfire_evacuation_civ", D),
])

# The 1999-2013 layouts and the current feed fill only the first 14 columns.
BASE_INCIDENT_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields[:14])

INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]
BASE_INCIDENT_COLUMNS = [f.name for f in BASE_INCIDENT_SCHEMA.fields]

# Fields of a current feed record, as published (upper case).
FEED_FIELDS = [
    "INCIDENT_NUMBER", "INCIDENT_NAME", "DISCOVERY_DATE", "SUBMITTED_DATE",
    "DISP_INC_AREA", "DISP_INC_AREA_UNIT", "FATALITIES", "INJURIES_TO_DATE",
    "INJURIES_THIS_REP_PERIOD", "STRUCTURES_DESTROYED_COUNT",
    "STRUCTURES_THREATENED_COUNT", "PROJECTED_FINAL_IM_COST", "POO_LATITUDE",
    "POO_LONGITUDE", "STATE", "POO_COUNTY", "COMPLEX_FLAG",
]

# A landed feed snapshot, one row per record.
FEED_RECORD_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("record_pos", T.LongType()),
    T.StructField("record", S),
])

# A raw export file, as the binaryFile source or an export table describes it.
EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField("path", S),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", S),
])

# Layout C report columns with their types, as exported files are typed.
SIT_REPORT_SCHEMA = T.StructType([
    T.StructField("inc209r_identifier", T.LongType()),
    T.StructField("incident_number", S),
    T.StructField("inc_identifier", T.LongType()),
    T.StructField("incident_name", S),
    T.StructField("curr_incident_area", D),
    T.StructField("discovery_date", S),
    T.StructField("poo_latitude", D),
    T.StructField("poo_longitude", D),
    T.StructField("poo_state_code", S),
    T.StructField("poo_county_code", S),
    T.StructField("single_complex_flag", S),
    T.StructField("last_modified_date", S),
    T.StructField("projected_final_im_cost", D),
])

SIT_STRUCTURE_SCHEMA = T.StructType([
    T.StructField("inc209r_identifier", T.LongType()),
    T.StructField("qty_destroyed", D),
    T.StructField("qty_threatened_72", D),
])

SIT_CASUALTY_SCHEMA = T.StructType([
    T.StructField("inc209r_identifier", T.LongType()),
    T.StructField("cit_identifier", T.LongType()),
    T.StructField("responder_public_flag", S),
    T.StructField("qty_to_date", D),
])

SIT_CODE_SCHEMA = T.StructType([
    T.StructField("lucodes_identifier", T.LongType()),
    T.StructField("code_type", S),
    T.StructField("code_name", S),
])

SIT_INCIDENT_SCHEMA = T.StructType([
    T.StructField("incident_number", S),
    T.StructField("incident_identifier", T.LongType()),
    T.StructField("irwin_identifier", S),
])

# 2002-2013 report columns; any of them may be absent in a given year.
ERA_B_REPORT_SCHEMA = T.StructType([
    T.StructField("incident_number", S),
    T.StructField("fatalities", D),
    T.StructField("injuries_to_date", D),
    T.StructField("start_date", S),
    T.StructField("incident_name", S),
    T.StructField("area", D),
    T.StructField("area_measurement", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("report_date", S),
    T.StructField("un_ustate", S),
    T.StructField("ownership_state", S),
    T.StructField("est_final_costs", D),
    T.StructField("county", S),
    T.StructField("complex", S),
    T.StructField("data_year", T.IntegerType()),
    T.StructField("src_row", T.LongType()),
])

# The other extracts of the 1999-2013 layouts, as exported files are typed.
INFORMATION_SCHEMA = T.StructType([
    *[T.StructField(c, S) for c in ("event_id", "startdate", "ename")],
    *[T.StructField(c, D) for c in ("acres", "latdeg", "latmin", "longdeg", "longmin")],
    *[T.StructField(c, S) for c in ("repdate", "un_ustate")],
])

ERA_A_STRUCTURE_SCHEMA = T.StructType([
    T.StructField("ii_event_id", S),
    T.StructField("ii_repdate", S),
    T.StructField("dcount", D),
    T.StructField("tcount", D),
])

INCIDENT_REPORT_SCHEMA = T.StructType([
    *[f for f in ERA_B_REPORT_SCHEMA.fields if f.name not in ("data_year", "src_row")],
    T.StructField("injuries", D),
])

ERA_B_STRUCTURE_SCHEMA = T.StructType([
    T.StructField("im_incident_number", S),
    T.StructField("im_report_date", S),
    T.StructField("destroyed", D),
    T.StructField("threatened", D),
])
