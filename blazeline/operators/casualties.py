"""Casualty code resolution and per-report casualty summaries (2013+ layout).

Casualty rows carry a lookup id whose meaning changes every archive year, so each
row is resolved against the code table of its own year with one broadcast join on
``(data_year, code)``; one grouped pass then builds all six summary columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CASUALTY_CODE_TYPE = "CASUALTY_ILLNESS_TYPE"

# Category -> exact code name in the lookup table.
CASUALTY_LABELS = {
    "fatalities": "Fatalities",
    "injuries": "With Injuries/Illness",
    "evacuated": "Evacuated",
}


def yearly_casualty_codes(codes: DataFrame) -> DataFrame:
    """The lookup ids that mean each casualty category, per archive year."""
    category = None
    for cat, label in CASUALTY_LABELS.items():
        cond = F.col("code_name") == label
        category = F.when(cond, cat) if category is None else category.when(cond, cat)
    return (codes
            .where((F.col("code_type") == CASUALTY_CODE_TYPE)
                   & F.col("code_name").isin(*CASUALTY_LABELS.values()))
            .select("data_year", category.alias("category"),
                    F.col("lucodes_identifier").cast("bigint").alias("lucodes_identifier"))
            .distinct())


def resolve_casualty_rows(casualties: DataFrame, yearly_codes: DataFrame) -> DataFrame:
    """Label each casualty row with its category using its own year's codes.

    Plain equality: null codes and codes of another year match nothing. Spark
    broadcasts the codes by their size.
    """
    codes = yearly_codes.withColumnRenamed("data_year", "_code_year")
    cond = ((casualties["data_year"] == codes["_code_year"])
            & (casualties["cit_identifier"] == codes["lucodes_identifier"]))
    return casualties.join(codes, cond, "inner").drop("_code_year", "lucodes_identifier")


def _guarded_max(in_cat, qty, flag, value: str):
    return F.max(F.when(in_cat, qty * F.when(flag == value, 1.0).otherwise(0.0)))


def casualty_summary(resolved: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Per report: public and total counts of fatalities, injuries and evacuations.

    public = max(qty * [flag == 'P']), total = public + max(qty * [flag == 'R']).
    One null quantity or flag among a category's rows nulls both of its values,
    unless ``skip_nulls``. A category without rows gives nulls.
    """
    qty, flag = F.col("qty_to_date"), F.col("responder_public_flag")
    aggs = []
    for cat in CASUALTY_LABELS:
        in_cat = F.col("category") == cat
        has = F.count_if(in_cat)
        bad = F.count_if(in_cat & (qty.isNull() | flag.isNull()))
        ok = has > 0 if skip_nulls else (has > 0) & (bad == 0)
        public = F.when(ok, _guarded_max(in_cat, qty, flag, "P"))
        responder = _guarded_max(in_cat, qty, flag, "R")
        aggs += [public.alias(f"{cat}_public"), (public + responder).alias(f"{cat}_total")]
    return resolved.groupBy("inc209r_identifier").agg(*aggs)
