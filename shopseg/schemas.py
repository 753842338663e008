"""Declared schemas of the input tables and of the stage tables the job writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECEIPT_LINES = _struct(
    ("ticket_id", L), ("store_code", S), ("territory_code", S), ("city_code", S),
    ("trxn_time", T.TimestampNTZType()), ("trxn_date", T.DateType()), ("date_key", S),
    ("month_key", S), ("year_key", S), ("item_id", L), ("sub_id", L), ("dept_code", S),
    ("family_code", S), ("member_card", S), ("member_account", S), ("bp_flag", S),
    ("pos_group", I), ("selling_price", D), ("sales_qty", D), ("coupon_disc", D),
    ("promo_disc", D), ("mpsp_disc", D), ("ext_amt", D), ("sales_amt", D),
)

CARD_ACTIVITY = _struct(
    ("card_account", S), ("brandname", S), ("store_code", S), ("territoryname", S),
    ("categoryname", S), ("ticket_date", T.DateType()),
)

ITEM_MASTER = _struct(
    ("item_id", L), ("item_brand", S), ("item_brand_en", S), ("item_desc", S),
    ("item_dept_code", S), ("item_code", S),
)

FAMILY_MASTER = _struct(("dept_code", S), ("class_code", S), ("family_name", S), ("family_chn_name", S))

DEPT_HISTORY = _struct(
    ("dept_id", L), ("div_id", L), ("dept_cd", S), ("dept_nm_lcl", S), ("dept_nm_en", S), ("date_key", S),
)

STORE_MASTER = _struct(("store_code", S), ("store_format", S), ("store_name", S))

SAVED_VECTORS = _struct(("model", S), ("token", S), ("vec", T.ArrayType(D)))

ANCHOR_PAIRS = _struct(("axis", S), ("low", S), ("high", S))

REPORT_PERIODS = _struct(
    ("period_type", S), ("as_of", T.DateType()), ("date_start", T.DateType()), ("date_end", T.DateType()),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "card_activity": CARD_ACTIVITY,
    "item_master": ITEM_MASTER,
    "family_master": FAMILY_MASTER,
    "dept_history": DEPT_HISTORY,
    "store_master": STORE_MASTER,
    "saved_vectors": SAVED_VECTORS,
    "anchor_pairs": ANCHOR_PAIRS,
    "report_periods": REPORT_PERIODS,
}

# Stage outputs.
ELIGIBLE_LINE_COLUMNS = (
    "ticket_id", "store_code", "territory_code", "city_code", "trxn_time", "month_key",
    "day_of_week", "time_of_day", "item_id", "sub_id", "dept_code", "family_code", "member_card",
    "selling_price", "sales_qty", "coupon_disc", "promo_disc", "mpsp_disc", "ext_amt", "sales_amt",
    "item_brand", "item_brand_en", "item_desc", "price", "date_key",
)

CUSTOMER_LABELS = _struct(
    ("member_card", S), ("city_code", S), ("store_code", S), ("ticket_num", I),
    ("d_score", D), ("f_score", D), ("p_score", D), ("s_score", D), ("q_score", D),
    ("smart_shopper", B), ("bargain", B), ("finest", B), ("pleasure", B), ("quick", B),
    ("label", S),
)

DASHBOARD_COLUMNS = (
    "brandname", "territoryname", "categoryname", "store_format", "period_type", "label", "number", "perct",
)

# A table without rows has no files that could tell its columns.
DASHBOARD = _struct(
    ("brandname", S), ("territoryname", S), ("categoryname", S), ("store_format", S), ("period_type", S), ("label", S),
    ("number", L), ("perct", D),
)
