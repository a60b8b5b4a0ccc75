"""Reference SQL (DuckDB dialect) stating what the archive and layout queries return.

Each constant is a self-contained query over views named after the archive tables
(``imsr_informations``, ``sit_reports``, ...). The test suite runs them in DuckDB
and compares the results with the Spark jobs of the same name. The fragments below
spell out the shared rules once: month-first date-time parsing with the 69/68
two-digit year pivot, Unicode white-space trimming and the incident id.
"""

from __future__ import annotations

# Leading or trailing runs of Unicode white space (RE2 syntax).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_u(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_TS_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4}) (\d{1,2}):(\d{2}):(\d{2})( ([AaPp][Mm]))?$"
_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"


def _year(g: str) -> str:
    return (f"(CASE WHEN length({g}) = 2 THEN CASE WHEN CAST({g} AS INT) >= 69 "
            f"THEN 1900 + CAST({g} AS INT) ELSE 2000 + CAST({g} AS INT) END "
            f"ELSE CAST({g} AS INT) END)")


def ts(x: str) -> str:
    """Month-first date-time text -> TIMESTAMP, null when it does not parse."""
    t = trim_u(x)

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{_TS_RE}', {i})"

    hour = f"CAST({g(4)} AS INT)"
    mark = f"upper({g(8)})"
    h24 = (f"(CASE WHEN {mark} = '' THEN {hour} WHEN {hour} <= 12 THEN {hour} % 12 + "
           f"CASE WHEN {mark} = 'PM' THEN 12 ELSE 0 END END)")
    day = (f"try_cast(printf('%04d-%02d-%02d', {_year(g(3))}, CAST({g(1)} AS INT), "
           f"CAST({g(2)} AS INT)) AS DATE)")
    return (f"(CASE WHEN regexp_matches({t}, '{_TS_RE}') AND {h24} <= 23 "
            f"AND CAST({g(5)} AS INT) <= 59 AND CAST({g(6)} AS INT) <= 59 AND {day} IS NOT NULL "
            f"THEN CAST({day} AS TIMESTAMP) + to_hours({h24}) + to_minutes(CAST({g(5)} AS INT)) "
            f"+ to_seconds(CAST({g(6)} AS INT)) END)")


def date_only(x: str) -> str:
    """Month-first date text without a time -> DATE."""
    t = trim_u(x)

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{_DATE_RE}', {i})"

    return (f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') THEN "
            f"try_cast(printf('%04d-%02d-%02d', {_year(g(3))}, CAST({g(1)} AS INT), "
            f"CAST({g(2)} AS INT)) AS DATE) END)")


def ics_id(when: str, number: str, name: str) -> str:
    return (f"concat_ws('_', coalesce(CAST(year({when}) AS VARCHAR), 'NA'), "
            f"coalesce({trim_u(number)}, 'NA'), coalesce({trim_u(f'upper({name})')}, 'NA'))")


def latest_order(raw: str, parsed: str, tiebreak: str) -> str:
    """Window order putting a group's last report first (null text wins)."""
    return (f"({raw} IS NULL) DESC, {parsed} DESC NULLS LAST, "
            f"CASE WHEN {parsed} IS NULL THEN {raw} END DESC NULLS LAST, {tiebreak}")


def text_order(raw: str, tiebreak: str) -> str:
    return f"({raw} IS NULL) DESC, {raw} DESC, {tiebreak}"


def lenient(x: str) -> str:
    t = trim_u(x)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
            f"THEN CAST({t} AS DOUBLE) END)")


def dms(x: str) -> str:
    rx = r"^([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)"
    return (f"(CASE WHEN regexp_matches({x}, '{rx}') THEN "
            f"CAST(regexp_extract({x}, '{rx}', 1) AS DOUBLE) + "
            f"CAST(regexp_extract({x}, '{rx}', 2) AS DOUBLE) / 60 + "
            f"CAST(regexp_extract({x}, '{rx}', 3) AS DOUBLE) / 60 / 60 END)")


ACRE = "CAST(0.00404686 AS DOUBLE)"

INCIDENT_IDS = f"""
SELECT 'imsr_informations' AS table_name, src_row,
       {ics_id(ts('startdate'), 'event_id', 'ename')} AS ics_id
FROM imsr_informations
UNION ALL
SELECT 'imsr_incidents', src_row, {ics_id(ts('start_date'), 'incident_number', 'incident_name')}
FROM imsr_incidents WHERE data_year BETWEEN 2002 AND 2013
UNION ALL
SELECT 'sit_reports', src_row, {ics_id(ts('discovery_date'), 'incident_number', 'incident_name')}
FROM sit_reports
"""

PARSE_REPORT_TIMESTAMPS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, src_row, '{c}' AS column_name, {c} AS raw, "
    f"{ts(c)} AS parsed FROM {t}"
    for t, cols in (("imsr_informations", ("startdate", "repdate")),
                    ("imsr_incidents", ("start_date", "report_date")),
                    ("sit_reports", ("discovery_date", "last_modified_date")))
    for c in cols)

UNPARSEABLE_DATES_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, data_year, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {ts(c)} IS NULL) AS unparseable "
    f"FROM {t} GROUP BY data_year"
    for t, cols in (("imsr_informations", ("startdate", "repdate")),
                    ("imsr_incidents", ("start_date", "report_date")),
                    ("sit_reports", ("discovery_date", "last_modified_date")))
    for c in cols)

_ERA_A_REPORTS = f"""
SELECT *, {ts('startdate')} AS _start, {ics_id(ts('startdate'), 'event_id', 'ename')} AS ics_id,
       {ts('repdate')} AS _rt
FROM imsr_informations
"""

_ERA_B_REPORTS = f"""
SELECT *, {ts('start_date')} AS _start,
       {ics_id(ts('start_date'), 'incident_number', 'incident_name')} AS ics_id,
       {ts('report_date')} AS _rt, coalesce(un_ustate, ownership_state) AS _state
FROM imsr_incidents WHERE data_year BETWEEN 2002 AND 2013
"""

_ERA_C_REPORTS = f"""
SELECT *, regexp_replace(incident_number, '^0+', '') AS incident_key,
       {ts('discovery_date')} AS _discovery,
       {ics_id(ts('discovery_date'), 'incident_number', 'incident_name')} AS ics_id,
       {ts('last_modified_date')} AS report_time
FROM sit_reports
"""


def _latest(src: str, key: str, raw: str, parsed: str, tiebreak: str, as_text: bool) -> str:
    order = text_order(raw, tiebreak) if as_text else latest_order(raw, parsed, tiebreak)
    return (f"SELECT * FROM ({src}) QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) = 1")


LATEST_ERA_A_REPORTS = (
    f"SELECT ics_id, src_row, data_year, _rt AS report_time FROM "
    f"({_latest(_ERA_A_REPORTS, 'ics_id', 'repdate', '_rt', 'src_row DESC', False)})")

LATEST_ERA_B_REPORTS = (
    f"SELECT ics_id, src_row, data_year, _rt AS report_time FROM "
    f"({_latest(_ERA_B_REPORTS, 'ics_id', 'report_date', '_rt', 'src_row DESC', False)})")

LATEST_ERA_C_REPORTS = (
    f"SELECT incident_key, inc209r_identifier, src_row, ics_id, report_time FROM "
    f"({_latest(_ERA_C_REPORTS, 'incident_key', 'last_modified_date', 'report_time', 'src_row DESC', False)})")

ERA_A_STRUCTURE_MAXIMA = """
SELECT ii_event_id AS incident_number, ii_repdate AS report_date,
       max(dcount) AS dcount, max(tcount) AS tcount
FROM imsr_structures GROUP BY ALL
"""

ERA_A_REPORT_DETAILS = """
SELECT incident_number, report_date, max(fatalities) AS fatalities, max(injuries) AS injuries,
       arg_min(county, src_row) FILTER (WHERE county IS NOT NULL) AS county,
       max(est_final_costs) AS est_final_costs
FROM imsr_incidents WHERE data_year BETWEEN 1999 AND 2002 GROUP BY incident_number, report_date
"""

ERA_B_STRUCTURE_MAXIMA = """
SELECT im_incident_number AS incident_number, im_report_date AS report_date,
       max(destroyed) AS destroyed, max(threatened) AS threatened
FROM imsr_incident_structures WHERE data_year BETWEEN 2002 AND 2013 GROUP BY ALL
"""

ERA_C_TOP_STRUCTURE_ROWS = """
SELECT inc209r_identifier, qty_destroyed, qty_threatened_72, src_row
FROM sit_structures WHERE qty_destroyed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inc209r_identifier
                           ORDER BY qty_destroyed DESC, src_row DESC) = 1
"""

YEARLY_CASUALTY_CODES = """
SELECT DISTINCT data_year,
       CASE code_name WHEN 'Fatalities' THEN 'fatalities'
                      WHEN 'With Injuries/Illness' THEN 'injuries'
                      WHEN 'Evacuated' THEN 'evacuated' END AS category,
       CAST(lucodes_identifier AS BIGINT) AS lucodes_identifier
FROM sit_codes
WHERE code_type = 'CASUALTY_ILLNESS_TYPE'
  AND code_name IN ('Fatalities', 'With Injuries/Illness', 'Evacuated')
"""

RESOLVED_CASUALTY_ROWS = f"""
SELECT c.src_row, c.inc209r_identifier, k.category, c.responder_public_flag, c.qty_to_date,
       c.data_year
FROM sit_casualties c JOIN ({YEARLY_CASUALTY_CODES}) k
  ON c.data_year = k.data_year AND c.cit_identifier = k.lucodes_identifier
"""


def _cat_cols(cat: str) -> str:
    in_c = f"category = '{cat}'"
    ok = (f"count(*) FILTER (WHERE {in_c}) > 0 AND count(*) FILTER (WHERE {in_c} AND "
          f"(qty_to_date IS NULL OR responder_public_flag IS NULL)) = 0")
    pub = (f"max(qty_to_date * CASE WHEN responder_public_flag = 'P' THEN 1.0 ELSE 0.0 END) "
           f"FILTER (WHERE {in_c})")
    resp = (f"max(qty_to_date * CASE WHEN responder_public_flag = 'R' THEN 1.0 ELSE 0.0 END) "
            f"FILTER (WHERE {in_c})")
    return (f"CASE WHEN {ok} THEN {pub} END AS {cat}_public, "
            f"CASE WHEN {ok} THEN {pub} END + {resp} AS {cat}_total")


CASUALTY_SUMMARY = f"""
SELECT inc209r_identifier, {_cat_cols('fatalities')}, {_cat_cols('injuries')},
       {_cat_cols('evacuated')}
FROM ({RESOLVED_CASUALTY_ROWS}) GROUP BY inc209r_identifier
"""

_XW_CANDIDATES = """
SELECT regexp_replace(incident_number, '^0+', '') AS incident_number,
       CAST(incident_identifier AS BIGINT) AS incident_identifier, irwin_identifier
FROM sit_incidents WHERE irwin_identifier IS NOT NULL
"""

BUILD_IRWIN_CROSSWALK = f"""
SELECT incident_number, incident_identifier, min(irwin_identifier) AS irwin_identifier
FROM (SELECT DISTINCT * FROM ({_XW_CANDIDATES}))
GROUP BY incident_number, incident_identifier HAVING count(*) = 1
"""

AMBIGUOUS_IRWIN_LINKS = f"""
SELECT incident_number, incident_identifier, list_sort(list(DISTINCT irwin_identifier)) AS irwin_ids,
       CAST(count(DISTINCT irwin_identifier) AS INT) AS n_ids
FROM ({_XW_CANDIDATES}) GROUP BY ALL HAVING count(DISTINCT irwin_identifier) >= 2
"""

ATTACH_IRWIN_IDS = f"""
SELECT l.incident_key, l.inc209r_identifier, x.irwin_identifier
FROM ({_latest(_ERA_C_REPORTS, 'incident_key', 'last_modified_date', 'report_time', 'src_row DESC', False)}) l
LEFT JOIN ({BUILD_IRWIN_CROSSWALK}) x
  ON l.incident_key = x.incident_number AND l.inc_identifier = x.incident_identifier
"""

FIPS_STATE_DIMENSION = "SELECT DISTINCT state, state_code, state_name FROM fips_codes"
FIPS_COUNTY_DIMENSION = "SELECT DISTINCT state_code, county_code, county FROM fips_codes"

DECODE_REPORT_LOCATIONS = f"""
SELECT r.src_row, r.state_code, r.county_code, s.state, c.county
FROM (SELECT src_row, {lenient('poo_state_code')} AS state_code,
             {lenient('poo_county_code')} AS county_code FROM sit_reports) r
LEFT JOIN ({FIPS_STATE_DIMENSION}) s ON r.state_code = s.state_code
LEFT JOIN ({FIPS_COUNTY_DIMENSION}) c
  ON r.state_code = c.state_code AND r.county_code = c.county_code
"""

CLEAN_COORDINATE_PAIRS = """
SELECT src_row,
  CASE WHEN poo_latitude IS NOT NULL AND poo_longitude IS NOT NULL AND poo_latitude <> 0
        AND poo_longitude <> 0 THEN poo_latitude END AS lat,
  CASE WHEN poo_latitude IS NOT NULL AND poo_longitude IS NOT NULL AND poo_latitude <> 0
        AND poo_longitude <> 0 THEN -abs(poo_longitude) END AS lon
FROM sit_reports
"""

ERA_A_COORDINATES = """
SELECT src_row, latdeg + CASE WHEN latmin < 60 THEN latmin END / 60 AS lat,
       -abs(longdeg) - CASE WHEN longmin < 60 THEN longmin END / 60 AS lon
FROM imsr_informations
"""

_AREA_KM2 = """CASE area_measurement WHEN 'ACRES' THEN area * CAST(0.00404686 AS DOUBLE)
  WHEN 'HECTARES' THEN area * CAST(0.01 AS DOUBLE) WHEN 'SQ MILES' THEN area * CAST(2.58999 AS DOUBLE)
  WHEN 'SQ KM' THEN area * CAST(1.0 AS DOUBLE) END"""

ERA_B_AREA_KM2 = f"""
SELECT src_row, area, area_measurement, {_AREA_KM2} AS area_km2
FROM imsr_incidents WHERE data_year BETWEEN 2002 AND 2013
"""

AREA_UNIT_PROFILE = """
SELECT data_year, area_measurement, count(*) AS rows,
       coalesce(area_measurement IN ('ACRES', 'HECTARES', 'SQ MILES', 'SQ KM'), false) AS convertible
FROM imsr_incidents WHERE data_year BETWEEN 2002 AND 2013 GROUP BY ALL
"""

DECODE_COMPLEX_FLAGS = """
SELECT 'imsr_incidents' AS table_name, src_row, complex AS raw,
       CASE complex WHEN 'Y' THEN true WHEN 'N' THEN false END AS ics_complex
FROM imsr_incidents WHERE data_year BETWEEN 2002 AND 2013
UNION ALL
SELECT 'sit_reports', src_row, single_complex_flag,
       CASE single_complex_flag WHEN 'C' THEN true WHEN 'S' THEN false END
FROM sit_reports
"""

COORDINATE_QUALITY_PROFILE = """
SELECT layout, data_year, count(*) AS rows,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS missing,
  count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND (lat = 0 OR lon = 0)) AS zero,
  count(*) FILTER (WHERE coalesce(bad_min, false)) AS bad_minutes,
  count(*) FILTER (WHERE lon > 0) AS positive_lon
FROM (
  SELECT 'A' AS layout, data_year, latdeg AS lat, longdeg AS lon,
         (latmin >= 60 OR longmin >= 60) AS bad_min FROM imsr_informations
  UNION ALL
  SELECT 'B', data_year, latitude, longitude, false FROM imsr_incidents
  WHERE data_year BETWEEN 2002 AND 2013
  UNION ALL
  SELECT 'C', data_year, poo_latitude, poo_longitude, false FROM sit_reports)
GROUP BY ALL
"""

CODE_DRIFT_BY_YEAR = f"""
SELECT category, data_year, lucodes_identifier,
       lag(data_year) OVER w AS prev_year, lag(lucodes_identifier) OVER w AS prev_identifier,
       CASE WHEN lag(data_year) OVER w IS NOT NULL
            THEN lucodes_identifier <> lag(lucodes_identifier) OVER w END AS changed
FROM (SELECT category, data_year, min(lucodes_identifier) AS lucodes_identifier
      FROM ({YEARLY_CASUALTY_CODES}) GROUP BY ALL)
WINDOW w AS (PARTITION BY category ORDER BY data_year)
"""

INCIDENT_NUMBER_COLLISIONS = f"""
SELECT incident_key, count(DISTINCT ics_id) AS n_ics_ids,
       count(DISTINCT inc_identifier) AS n_inc_identifiers, count(*) AS n_reports
FROM ({_ERA_C_REPORTS}) GROUP BY incident_key HAVING count(DISTINCT ics_id) > 1
"""


def _era_a(as_text: bool = False) -> str:
    latest = _latest(_ERA_A_REPORTS, "ics_id", "repdate", "_rt", "src_row DESC", as_text)
    return f"""
SELECT l.ics_id, CAST(l._start AS DATE) AS ics_wildfire_ignition_date,
  d.fatalities AS ics_wildfire_fatalities_tot, d.injuries AS ics_wildfire_injuries_tot,
  l.ename AS ics_name, l.acres * {ACRE} AS ics_wildfire_area,
  s.dcount AS ics_wildfire_struct_destroyed, s.tcount AS ics_wildfire_struct_threatened,
  l.latdeg + CASE WHEN l.latmin < 60 THEN l.latmin END / 60 AS ics_wildfire_poo_lat,
  -abs(l.longdeg) - CASE WHEN l.longmin < 60 THEN l.longmin END / 60 AS ics_wildfire_poo_lon,
  l.un_ustate AS ics_state, d.county AS ics_county, d.est_final_costs AS ics_wildfire_cost,
  CAST(NULL AS BOOLEAN) AS ics_complex
FROM ({latest}) l
LEFT JOIN ({ERA_A_STRUCTURE_MAXIMA}) s
  ON l.event_id IS NOT DISTINCT FROM s.incident_number
 AND l.repdate IS NOT DISTINCT FROM s.report_date
LEFT JOIN ({ERA_A_REPORT_DETAILS}) d
  ON l.event_id IS NOT DISTINCT FROM d.incident_number
 AND l.repdate IS NOT DISTINCT FROM d.report_date
WHERE CAST(l._start AS DATE) < DATE '2003-01-01'
"""


def _era_b(as_text: bool = False) -> str:
    latest = _latest(_ERA_B_REPORTS, "ics_id", "report_date", "_rt", "src_row DESC", as_text)
    return f"""
SELECT l.ics_id, CAST(l._start AS DATE) AS ics_wildfire_ignition_date,
  l.fatalities AS ics_wildfire_fatalities_tot, l.injuries_to_date AS ics_wildfire_injuries_tot,
  l.incident_name AS ics_name, {_AREA_KM2.replace('area', 'l.area').replace('l.area_measurement', 'l.area_measurement')} AS ics_wildfire_area,
  s.destroyed AS ics_wildfire_struct_destroyed, s.threatened AS ics_wildfire_struct_threatened,
  l.latitude AS ics_wildfire_poo_lat, -abs(l.longitude) AS ics_wildfire_poo_lon,
  l._state AS ics_state, l.county AS ics_county, l.est_final_costs AS ics_wildfire_cost,
  CASE l.complex WHEN 'Y' THEN true WHEN 'N' THEN false END AS ics_complex
FROM ({latest}) l
LEFT JOIN ({ERA_B_STRUCTURE_MAXIMA}) s
  ON l.incident_number IS NOT DISTINCT FROM s.incident_number
 AND l.report_date IS NOT DISTINCT FROM s.report_date
WHERE CAST(l._start AS DATE) < DATE '2014-01-01'
"""


def _era_c(key: str = "incident_key", as_text: bool = False, as_of: str = "2027-01-01") -> str:
    latest = _latest(_ERA_C_REPORTS, key, "last_modified_date", "report_time", "src_row DESC",
                     as_text)
    return f"""
SELECT DISTINCT l.ics_id, CAST(l._discovery AS DATE) AS ics_wildfire_ignition_date,
  k.fatalities_total AS ics_wildfire_fatalities_tot, k.injuries_total AS ics_wildfire_injuries_tot,
  l.incident_name AS ics_name, l.curr_incident_area * {ACRE} AS ics_wildfire_area,
  t.qty_destroyed AS ics_wildfire_struct_destroyed,
  t.qty_threatened_72 AS ics_wildfire_struct_threatened,
  l.poo_latitude AS ics_wildfire_poo_lat, -abs(l.poo_longitude) AS ics_wildfire_poo_lon,
  loc.state AS ics_state, loc.county AS ics_county,
  l.projected_final_im_cost AS ics_wildfire_cost,
  CASE l.single_complex_flag WHEN 'C' THEN true WHEN 'S' THEN false END AS ics_complex,
  x.irwin_identifier AS ics_irwin_id,
  k.fatalities_public AS ics_wildfire_fatalities_civ,
  k.injuries_public AS ics_wildfire_injuries_civ,
  k.evacuated_total AS ics_wildfire_evacuation_tot,
  k.evacuated_public AS ics_wildfire_evacuation_civ
FROM ({latest}) l
LEFT JOIN ({ERA_C_TOP_STRUCTURE_ROWS}) t ON l.inc209r_identifier = t.inc209r_identifier
LEFT JOIN ({CASUALTY_SUMMARY}) k ON l.inc209r_identifier = k.inc209r_identifier
LEFT JOIN ({DECODE_REPORT_LOCATIONS}) loc ON l.src_row = loc.src_row
LEFT JOIN ({BUILD_IRWIN_CROSSWALK}) x
  ON l.incident_key = x.incident_number AND l.inc_identifier = x.incident_identifier
WHERE CAST(l._discovery AS DATE) < date_trunc('year', DATE '{as_of}')
"""


HARMONIZE_ERA_A = _era_a()
HARMONIZE_ERA_B = _era_b()
HARMONIZE_ERA_C = _era_c()
ERA_C_BY_INCIDENT_ID = _era_c(key="ics_id")

_NULL_C = ("CAST(NULL AS VARCHAR) AS ics_irwin_id, CAST(NULL AS DOUBLE) AS ics_wildfire_fatalities_civ, "
           "CAST(NULL AS DOUBLE) AS ics_wildfire_injuries_civ, "
           "CAST(NULL AS DOUBLE) AS ics_wildfire_evacuation_tot, "
           "CAST(NULL AS DOUBLE) AS ics_wildfire_evacuation_civ")


def _historical(as_text: bool = False) -> str:
    return f"""
SELECT ics_id, ics_wildfire_ignition_date, ics_wildfire_fatalities_tot, ics_wildfire_injuries_tot,
  ics_name, CASE WHEN ics_wildfire_area <> 0 THEN ics_wildfire_area END AS ics_wildfire_area,
  ics_wildfire_struct_destroyed, ics_wildfire_struct_threatened,
  CASE WHEN ok THEN ics_wildfire_poo_lat END AS ics_wildfire_poo_lat,
  CASE WHEN ok THEN ics_wildfire_poo_lon END AS ics_wildfire_poo_lon,
  ics_state, ics_county, ics_wildfire_cost, ics_complex, ics_irwin_id,
  ics_wildfire_fatalities_civ, ics_wildfire_injuries_civ, ics_wildfire_evacuation_tot,
  ics_wildfire_evacuation_civ
FROM (SELECT *, coalesce(ics_wildfire_poo_lat <> 0 AND ics_wildfire_poo_lon <> 0, false) AS ok
      FROM (SELECT *, {_NULL_C} FROM ({_era_a(as_text)})
            UNION ALL BY NAME SELECT *, {_NULL_C} FROM ({_era_b(as_text)})
            UNION ALL BY NAME SELECT * FROM ({_era_c(as_text=as_text)})))
WHERE ics_id IS NOT NULL AND ics_id <> ''
"""


BUILD_HISTORICAL = _historical()
BUILD_HISTORICAL_TEXT_ORDER = _historical(as_text=True)

# ---------------------------------------------------------------- current feed

_FEED_FIELDS = [
    "INCIDENT_NUMBER", "INCIDENT_NAME", "DISCOVERY_DATE", "SUBMITTED_DATE",
    "DISP_INC_AREA", "DISP_INC_AREA_UNIT", "FATALITIES", "INJURIES_TO_DATE",
    "INJURIES_THIS_REP_PERIOD", "STRUCTURES_DESTROYED_COUNT",
    "STRUCTURES_THREATENED_COUNT", "PROJECTED_FINAL_IM_COST", "POO_LATITUDE",
    "POO_LONGITUDE", "STATE", "POO_COUNTY", "COMPLEX_FLAG",
]
_IS_OBJECT = ("(CASE WHEN json_valid(record) THEN json_type(CAST(record AS JSON)) = 'OBJECT' "
              "ELSE false END)")

FLATTEN_FEED_RECORDS = (
    "SELECT snapshot_id, landed_at, record_pos, "
    + ", ".join(f"json_extract_string(record, '$.{f}') AS {f.lower()}" for f in _FEED_FIELDS)
    + f" FROM feed_records WHERE {_IS_OBJECT}")

QUARANTINE_FEED_RECORDS = f"""
SELECT DISTINCT ON (snapshot_id, record_pos) snapshot_id, landed_at, record_pos, record
FROM feed_records WHERE NOT {_IS_OBJECT}
"""

_FEED_KEYED = f"""
SELECT *, {date_only('discovery_date')} AS _discovery,
       {ics_id(date_only('discovery_date'), 'incident_number', 'incident_name')} AS ics_id,
       {ts('submitted_date')} AS submitted_at
FROM ({FLATTEN_FEED_RECORDS})
"""

_FEED_LATEST = _latest(_FEED_KEYED, "snapshot_id, ics_id", "submitted_date", "submitted_at",
                       "record_pos DESC", False)

LATEST_FEED_REPORTS = f"SELECT snapshot_id, ics_id, record_pos FROM ({_FEED_LATEST})"

CHECK_FEED_AREA_UNITS = f"""
SELECT s.snapshot_id, coalesce(c.n, 0) AS latest_reports, coalesce(c.bad, 0) AS bad_units,
       coalesce(c.bad, 0) = 0 AS passed
FROM (SELECT DISTINCT snapshot_id FROM feed_records) s
LEFT JOIN (SELECT snapshot_id, count(*) AS n,
                  count(*) FILTER (WHERE disp_inc_area_unit IS DISTINCT FROM 'Acres') AS bad
           FROM ({_FEED_LATEST}) GROUP BY snapshot_id) c ON s.snapshot_id = c.snapshot_id
"""


def _greatest_present(a: str, b: str) -> str:
    return f"(CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE greatest({a}, {b}) END)"


_FEED_ROWS = f"""
SELECT snapshot_id, ics_id, CAST(_discovery AS DATE) AS ics_wildfire_ignition_date,
  trunc({lenient('fatalities')}) AS ics_wildfire_fatalities_tot,
  {_greatest_present(lenient('injuries_to_date'), lenient('injuries_this_rep_period'))}
    AS ics_wildfire_injuries_tot,
  incident_name AS ics_name, {lenient('disp_inc_area')} * {ACRE} AS ics_wildfire_area,
  {lenient('structures_destroyed_count')} AS ics_wildfire_struct_destroyed,
  {lenient('structures_threatened_count')} AS ics_wildfire_struct_threatened,
  {dms('poo_latitude')} AS ics_wildfire_poo_lat, {dms('poo_longitude')} AS ics_wildfire_poo_lon,
  state AS ics_state, poo_county AS ics_county,
  {lenient('projected_final_im_cost')} AS ics_wildfire_cost,
  complex_flag = 'X' AS ics_complex
FROM ({_FEED_LATEST})
"""

_BASE_COLS = ("ics_id, ics_wildfire_ignition_date, ics_wildfire_fatalities_tot, "
              "ics_wildfire_injuries_tot, ics_name, ics_wildfire_area, "
              "ics_wildfire_struct_destroyed, ics_wildfire_struct_threatened, "
              "ics_wildfire_poo_lat, ics_wildfire_poo_lon, ics_state, ics_county, "
              "ics_wildfire_cost, ics_complex")

_APPLIED = f"(SELECT snapshot_id FROM ({CHECK_FEED_AREA_UNITS}) WHERE passed)"

HARMONIZE_CURRENT_SNAPSHOT = f"""
SELECT {_BASE_COLS} FROM ({_FEED_ROWS})
WHERE snapshot_id = (SELECT max(snapshot_id) FROM feed_records)
"""

UPSERT_SNAPSHOT = f"""
WITH r AS ({_FEED_ROWS}),
     s AS (SELECT max(snapshot_id) AS s FROM feed_records),
     p AS (SELECT max(snapshot_id) AS p FROM feed_records, s WHERE snapshot_id < s.s)
SELECT {_BASE_COLS} FROM r, s WHERE r.snapshot_id = s.s
UNION ALL
SELECT {_BASE_COLS} FROM r, p WHERE r.snapshot_id = p.p
  AND ics_id NOT IN (SELECT ics_id FROM r, s WHERE r.snapshot_id = s.s)
"""

_CURRENT_STATE = f"""
SELECT * FROM ({_FEED_ROWS}) WHERE snapshot_id IN {_APPLIED}
QUALIFY row_number() OVER (PARTITION BY ics_id ORDER BY snapshot_id DESC) = 1
"""

CURRENT_TABLE = f"SELECT {_BASE_COLS} FROM ({_CURRENT_STATE})"

CURRENT_SNAPSHOT_CHANGES = f"""
WITH ids AS (SELECT DISTINCT snapshot_id, ics_id FROM ({_FEED_ROWS})
             WHERE snapshot_id IN {_APPLIED}),
     c AS ({CHECK_FEED_AREA_UNITS})
SELECT c.snapshot_id,
  CASE WHEN c.passed THEN 'applied' ELSE 'rejected' END AS status,
  CASE WHEN c.passed THEN (SELECT count(*) FROM ids i WHERE i.snapshot_id = c.snapshot_id
       AND NOT EXISTS (SELECT 1 FROM ids j WHERE j.ics_id = i.ics_id AND j.snapshot_id < c.snapshot_id))
       ELSE 0 END AS new_ids,
  CASE WHEN c.passed THEN (SELECT count(*) FROM ids i WHERE i.snapshot_id = c.snapshot_id
       AND EXISTS (SELECT 1 FROM ids j WHERE j.ics_id = i.ics_id AND j.snapshot_id < c.snapshot_id))
       ELSE 0 END AS replaced_ids,
  (SELECT count(DISTINCT ics_id) FROM ids j WHERE j.snapshot_id < c.snapshot_id)
  - CASE WHEN c.passed THEN (SELECT count(*) FROM ids i WHERE i.snapshot_id = c.snapshot_id
       AND EXISTS (SELECT 1 FROM ids j WHERE j.ics_id = i.ics_id AND j.snapshot_id < c.snapshot_id))
       ELSE 0 END AS retained_ids,
  (SELECT count(DISTINCT ics_id) FROM ids j WHERE j.snapshot_id <= c.snapshot_id) AS total_ids
FROM c
"""

RETAINED_INCIDENTS = f"""
SELECT ics_id, snapshot_id AS last_snapshot_id FROM ({_CURRENT_STATE})
WHERE snapshot_id < (SELECT max(snapshot_id) FROM ({CHECK_FEED_AREA_UNITS}) WHERE passed)
"""

LATEST_REPORT_ACROSS_SNAPSHOTS = (
    "SELECT ics_id, snapshot_id, record_pos, submitted_at FROM ("
    + _latest(_FEED_KEYED, "ics_id", "submitted_date", "submitted_at",
              "snapshot_id DESC, record_pos DESC", False) + ")")

_FEED_DISTINCT = f"SELECT DISTINCT ON (snapshot_id, record_pos) * FROM ({FLATTEN_FEED_RECORDS})"

FEED_NUMERIC_FIELDS = f"""
SELECT snapshot_id, record_pos, trunc({lenient('fatalities')}) AS fatalities,
  {lenient('injuries_to_date')} AS injuries_to_date,
  {lenient('injuries_this_rep_period')} AS injuries_this_rep_period,
  {_greatest_present(lenient('injuries_to_date'), lenient('injuries_this_rep_period'))} AS injuries_tot,
  {lenient('disp_inc_area')} AS disp_inc_area,
  {lenient('structures_destroyed_count')} AS structures_destroyed_count,
  {lenient('structures_threatened_count')} AS structures_threatened_count,
  {lenient('projected_final_im_cost')} AS projected_final_im_cost
FROM ({_FEED_DISTINCT})
"""

FEED_DMS_COORDINATES = f"""
SELECT snapshot_id, record_pos, {dms('poo_latitude')} AS lat, {dms('poo_longitude')} AS lon
FROM ({_FEED_DISTINCT})
"""

# ---------------------------------------------------------------- full series

_NULL_C_CUR = _NULL_C

ALL_INCIDENTS = f"""
SELECT * FROM ({BUILD_HISTORICAL})
UNION ALL BY NAME
SELECT {_BASE_COLS}, {_NULL_C_CUR} FROM ({_CURRENT_STATE})
"""

STATE_YEAR_LOSSES = f"""
SELECT ics_state, CAST(year(ics_wildfire_ignition_date) AS INT) AS year, count(*) AS incidents,
  sum(ics_wildfire_area) AS area_km2, sum(ics_wildfire_struct_destroyed) AS struct_destroyed,
  sum(ics_wildfire_fatalities_tot) AS fatalities
FROM ({ALL_INCIDENTS}) GROUP BY ALL
"""

LARGEST_FIRES_PER_YEAR = f"""
SELECT year, CAST(rank AS INT) AS rank, ics_id, ics_name, ics_state, area_km2 FROM (
  SELECT CAST(year(ics_wildfire_ignition_date) AS INT) AS year,
    row_number() OVER (PARTITION BY year(ics_wildfire_ignition_date)
                       ORDER BY ics_wildfire_area DESC, ics_id ASC) AS rank,
    ics_id, ics_name, ics_state, ics_wildfire_area AS area_km2
  FROM ({ALL_INCIDENTS})
  WHERE ics_wildfire_ignition_date IS NOT NULL AND ics_wildfire_area IS NOT NULL)
WHERE rank <= 10
"""

CURRENT_HISTORICAL_OVERLAP = f"""
SELECT h.ics_id, h.historical_rows, h.historical_area, c.ics_wildfire_area AS current_area
FROM (SELECT ics_id, count(*) AS historical_rows, max(ics_wildfire_area) AS historical_area
      FROM ({BUILD_HISTORICAL}) GROUP BY ics_id) h
JOIN ({_CURRENT_STATE}) c ON h.ics_id = c.ics_id
"""

_SOURCES = f"""
SELECT 'A' AS source, ics_id, ics_wildfire_ignition_date, ics_wildfire_area FROM ({HARMONIZE_ERA_A})
UNION ALL SELECT 'B', ics_id, ics_wildfire_ignition_date, ics_wildfire_area FROM ({HARMONIZE_ERA_B})
UNION ALL SELECT 'C', ics_id, ics_wildfire_ignition_date, ics_wildfire_area FROM ({HARMONIZE_ERA_C})
UNION ALL SELECT 'current', ics_id, ics_wildfire_ignition_date, ics_wildfire_area
  FROM ({_CURRENT_STATE})
"""

YEARLY_INCIDENT_COUNTS = f"""
SELECT source, CAST(year(ics_wildfire_ignition_date) AS INT) AS year, count(*) AS rows,
  count(DISTINCT ics_id) AS distinct_ids,
  count(*) FILTER (WHERE ics_wildfire_area IS NOT NULL AND ics_wildfire_area <> 0) AS with_area
FROM ({_SOURCES}) GROUP BY ALL
"""

CROSS_ERA_OVERLAP = f"""
SELECT ics_id, list_sort(list(DISTINCT source)) AS sources, count(*) AS n_rows
FROM ({_SOURCES}) GROUP BY ics_id HAVING count(DISTINCT source) >= 2
"""

_INCIDENT_COLS = [c.strip() for c in (
    _BASE_COLS + ", ics_irwin_id, ics_wildfire_fatalities_civ, ics_wildfire_injuries_civ, "
    "ics_wildfire_evacuation_tot, ics_wildfire_evacuation_civ").split(",")]

YEARLY_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT CAST(year(ics_wildfire_ignition_date) AS INT) AS year, '{c}' AS column_name, "
    f"count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM ({ALL_INCIDENTS}) GROUP BY ALL"
    for c in _INCIDENT_COLS if c != "ics_id")

_MEASURES = [
    "ics_wildfire_fatalities_civ", "ics_wildfire_fatalities_tot", "ics_wildfire_area",
    "ics_wildfire_struct_destroyed", "ics_wildfire_struct_threatened", "ics_wildfire_cost",
    "ics_wildfire_evacuation_tot", "ics_wildfire_evacuation_civ", "ics_wildfire_injuries_tot",
    "ics_wildfire_injuries_civ",
]

_LONG_WITH_ID = " UNION ALL ".join(
    f"SELECT CAST(year(ics_wildfire_ignition_date) AS INT) AS year, '{m}' AS name, ics_id, "
    f"CAST({m} AS DOUBLE) AS value FROM ({ALL_INCIDENTS})" for m in _MEASURES)

UNPIVOT_MEASURES = f"SELECT year, name, value FROM ({_LONG_WITH_ID})"

_QC_STATS = f"""
SELECT year, name, count(*) FILTER (WHERE value > 0) AS n,
  count(*) FILTER (WHERE value IS NULL OR value <= 0) AS n_dropped,
  quantile_cont(ln(value), 0.25) FILTER (WHERE value > 0) AS lq1,
  quantile_cont(ln(value), 0.5) FILTER (WHERE value > 0) AS lmed,
  quantile_cont(ln(value), 0.75) FILTER (WHERE value > 0) AS lq3
FROM ({UNPIVOT_MEASURES}) WHERE year IS NOT NULL GROUP BY year, name
"""

_QC_FENCES = f"""
SELECT *, lq1 - 1.5 * (lq3 - lq1) AS lo_f, lq3 + 1.5 * (lq3 - lq1) AS hi_f FROM ({_QC_STATS})
"""

YEARLY_QC_PROFILE = f"""
SELECT s.year, s.name, s.n, s.n_dropped,
  (SELECT min(u.value) FROM ({UNPIVOT_MEASURES}) u WHERE u.year = s.year AND u.name = s.name
     AND u.value > 0 AND ln(u.value) >= s.lo_f) AS whisker_low,
  exp(s.lq1) AS q1, exp(s.lmed) AS median, exp(s.lq3) AS q3,
  (SELECT max(u.value) FROM ({UNPIVOT_MEASURES}) u WHERE u.year = s.year AND u.name = s.name
     AND u.value > 0 AND ln(u.value) <= s.hi_f) AS whisker_high,
  (SELECT count(*) FROM ({UNPIVOT_MEASURES}) u WHERE u.year = s.year AND u.name = s.name
     AND u.value > 0 AND (ln(u.value) < s.lo_f OR ln(u.value) > s.hi_f)) AS n_outliers
FROM ({_QC_FENCES}) s
"""

QC_OUTLIER_INCIDENTS = f"""
SELECT u.year, u.name, u.ics_id, u.value FROM ({_LONG_WITH_ID}) u
JOIN ({_QC_FENCES}) s ON u.year = s.year AND u.name = s.name
WHERE u.value > 0 AND (ln(u.value) < s.lo_f OR ln(u.value) > s.hi_f)
"""

# ---------------------------------------------------------------- archive profiles

REPORT_HISTORY_SUMMARY = f"""
SELECT layout, group_key, count(*) AS n_reports, min(t) AS first_report, max(t) AS last_report,
  count(*) FILTER (WHERE t IS NULL) AS bad_times
FROM (SELECT 'A' AS layout, ics_id AS group_key, _rt AS t FROM ({_ERA_A_REPORTS})
      UNION ALL SELECT 'B', ics_id, _rt FROM ({_ERA_B_REPORTS})
      UNION ALL SELECT 'C', incident_key, report_time FROM ({_ERA_C_REPORTS}))
GROUP BY ALL
"""

UNMATCHED_STRUCTURE_KEYS = """
SELECT 'A' AS layout, ii_event_id AS incident_number, ii_repdate AS report_date, count(*) AS rows
FROM imsr_structures s
WHERE NOT EXISTS (SELECT 1 FROM imsr_informations i WHERE i.event_id IS NOT DISTINCT FROM s.ii_event_id
                  AND i.repdate IS NOT DISTINCT FROM s.ii_repdate)
GROUP BY ALL
UNION ALL
SELECT 'B', im_incident_number, im_report_date, count(*)
FROM imsr_incident_structures s
WHERE data_year BETWEEN 2002 AND 2013
  AND NOT EXISTS (SELECT 1 FROM imsr_incidents i WHERE i.data_year BETWEEN 2002 AND 2013
                  AND i.incident_number IS NOT DISTINCT FROM s.im_incident_number
                  AND i.report_date IS NOT DISTINCT FROM s.im_report_date)
GROUP BY ALL
"""

ERA_C_UNUSED_CHILD_ROWS = f"""
WITH kept AS (SELECT DISTINCT inc209r_identifier FROM ({LATEST_ERA_C_REPORTS}))
SELECT 'sit_structures' AS table_name, data_year, count(*) AS rows,
  count(*) FILTER (WHERE inc209r_identifier NOT IN (SELECT inc209r_identifier FROM kept)) AS unused
FROM sit_structures GROUP BY ALL
UNION ALL
SELECT 'sit_casualties', data_year, count(*),
  count(*) FILTER (WHERE inc209r_identifier NOT IN (SELECT inc209r_identifier FROM kept))
FROM sit_casualties GROUP BY ALL
"""

ARCHIVE_MANIFEST = r"""
SELECT path, CAST(regexp_extract(path, '[0-9]{4}') AS INT) AS data_year,
  regexp_replace(regexp_replace(regexp_extract(path, '[^/]+$'), '^[0-9]+_', ''),
                 '(\.p[0-9]{3}c[0-9]{2})?\.csv$', '') AS table_name,
  length, length = 0 AS is_empty
FROM archive_exports WHERE suffix(path, '.csv')
"""

EXPORT_SCHEMA_CATALOG = f"""
SELECT m.path, m.data_year, m.table_name, CAST(h.position AS INT) AS position,
  trim(regexp_replace(h.name, '\\r$', '')) AS column_name
FROM ({ARCHIVE_MANIFEST}) m
JOIN (SELECT path, unnest(range(1, len(string_split(split_part(content, chr(10), 1), ',')) + 1))
               AS position,
             unnest(string_split(split_part(content, chr(10), 1), ',')) AS name
      FROM archive_exports WHERE length(content) > 0) h ON m.path = h.path
"""

# The streamed current table equals the batch fold: newest applied snapshot wins.
REFRESH_CURRENT = CURRENT_TABLE

_PRESENCE_TABLES = ["imsr_informations", "imsr_structures", "imsr_incidents",
                    "imsr_incident_structures", "sit_reports", "sit_structures",
                    "sit_casualties", "sit_incidents"]

YEARLY_COLUMN_PRESENCE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, data_year, column_name, _rows AS rows, non_null, "
    f"non_null > 0 AS present FROM (UNPIVOT (SELECT data_year, count(*) AS _rows, "
    f"count(COLUMNS(* EXCLUDE (data_year, src_row))) FROM {t} GROUP BY data_year) "
    f"ON COLUMNS(* EXCLUDE (data_year, _rows)) INTO NAME column_name VALUE non_null)"
    for t in _PRESENCE_TABLES)


def _tagged_historical() -> str:
    parts = [f"SELECT *, {_NULL_C}, 'A' AS layout FROM ({HARMONIZE_ERA_A})",
             f"SELECT *, {_NULL_C}, 'B' AS layout FROM ({HARMONIZE_ERA_B})",
             f"SELECT *, 'C' AS layout FROM ({HARMONIZE_ERA_C})"]
    union = " UNION ALL BY NAME ".join(parts)
    return f"""
SELECT *, CASE WHEN ok THEN lat0 END AS ics_wildfire_poo_lat,
       CASE WHEN ok THEN lon0 END AS ics_wildfire_poo_lon
FROM (SELECT * EXCLUDE (ics_wildfire_poo_lat, ics_wildfire_poo_lon, ics_wildfire_area),
        CASE WHEN ics_wildfire_area <> 0 THEN ics_wildfire_area END AS ics_wildfire_area,
        ics_wildfire_poo_lat AS lat0, ics_wildfire_poo_lon AS lon0,
        coalesce(ics_wildfire_poo_lat <> 0 AND ics_wildfire_poo_lon <> 0, false) AS ok
      FROM ({union}))
WHERE ics_id IS NOT NULL AND ics_id <> ''
"""


DEDUPE_INCIDENTS_ACROSS_ERAS = (
    "SELECT " + ", ".join(_INCIDENT_COLS) + f" FROM ({_tagged_historical()}) t "
    "WHERE layout = (SELECT max(layout) FROM (" + _tagged_historical()
    + ") u WHERE u.ics_id = t.ics_id)")

REJECTED_SNAPSHOT_REPORTS = f"""
SELECT snapshot_id, ics_id, record_pos, disp_inc_area_unit AS area_unit FROM ({_FEED_LATEST})
WHERE disp_inc_area_unit IS DISTINCT FROM 'Acres'
"""

IRWIN_COVERAGE_BY_YEAR = f"""
SELECT CAST(year(ics_wildfire_ignition_date) AS INT) AS year, count(*) AS incidents,
  count(ics_irwin_id) AS with_irwin_id, count(*) - count(ics_irwin_id) AS without_irwin_id
FROM ({HARMONIZE_ERA_C}) GROUP BY ALL
"""
