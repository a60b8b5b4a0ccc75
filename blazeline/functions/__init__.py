"""Column -> Column expressions used by the harmonization plans.

Every function here builds a native Spark expression, so it runs inside whole-stage
codegen with no Python evaluation.
"""

from blazeline.functions.dates import (
    parse_month_first_date,
    parse_month_first_timestamp,
    start_of_year,
)
from blazeline.functions.flags import decode_flag, decode_marker
from blazeline.functions.geo import (
    clean_coordinate_pair,
    degrees_minutes,
    dms_text_to_degrees,
    force_west,
    pair_is_usable,
)
from blazeline.functions.numbers import (
    KM2_PER_ACRE,
    KM2_PER_UNIT,
    acres_to_km2,
    area_to_km2,
    greatest_present,
    is_convertible_unit,
    lenient_number,
    lenient_whole_number,
    truncate_toward_zero,
    zero_to_null,
)
from blazeline.functions.text import (
    incident_id,
    normalize_name,
    normalize_space,
    strip_leading_zeros,
)

__all__ = [
    "KM2_PER_ACRE",
    "KM2_PER_UNIT",
    "acres_to_km2",
    "area_to_km2",
    "clean_coordinate_pair",
    "decode_flag",
    "decode_marker",
    "degrees_minutes",
    "dms_text_to_degrees",
    "force_west",
    "greatest_present",
    "incident_id",
    "is_convertible_unit",
    "lenient_number",
    "lenient_whole_number",
    "normalize_name",
    "normalize_space",
    "pair_is_usable",
    "parse_month_first_date",
    "parse_month_first_timestamp",
    "start_of_year",
    "strip_leading_zeros",
    "truncate_toward_zero",
    "zero_to_null",
]
