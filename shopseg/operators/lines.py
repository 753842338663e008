"""Dimensions and eligible receipt lines: the first two stages of the job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.config import BACK_OFFICE_POS_GROUP, SERVICES_DEPT
from shopseg.schemas import ELIGIBLE_LINE_COLUMNS


def current_departments(dept_history: DataFrame) -> DataFrame:
    """The newest version of every department.

    The latest ``date_key`` wins (YYYYMMDD text sorts as dates); on a tie the higher
    ``dept_id``. The history is a small fixed table, so one window is enough.
    """
    newest_first = Window.partitionBy("dept_cd").orderBy(F.col("date_key").desc(), F.col("dept_id").desc())
    return (
        dept_history.withColumn("_rn", F.row_number().over(newest_first))
        .filter(F.col("_rn") == 1)
        .select("dept_id", "dept_cd", "dept_nm_lcl", "dept_nm_en", "div_id")
    )


def family_dictionary(family_master: DataFrame, code_length: int | None = None) -> DataFrame:
    """Family code = department code + class code, with English and Chinese names.

    Repeated master rows stay repeated. ``code_length`` keeps only codes of exactly
    that many characters.
    """
    out = family_master.select(
        F.concat("dept_code", "class_code").alias("family_code"),
        F.col("family_name"),
        F.col("family_chn_name"),
    )
    if code_length is not None:
        out = out.filter(F.length("family_code") == code_length)
    return out


def in_window(day: Column, start: date, end: date) -> Column:
    return (day >= F.lit(start)) & (day < F.lit(end))


def eligibility_checks(start: date, end: date, year: str | None = None) -> list[tuple[str, Column]]:
    """Ordered (reason, failing condition) pairs; a line is eligible when none fails."""
    date_test = (
        (F.col("year_key") == F.lit(year)) if year is not None else in_window(F.col("trxn_date"), start, end)
    )
    return [
        ("missing_card", F.col("member_card").isNull() | F.col("member_account").isNull()),
        ("excluded_dept", F.col("dept_code").isNull() | (F.col("dept_code") == SERVICES_DEPT)),
        ("bonus_points", F.col("bp_flag").isNotNull()),
        ("bad_quantity", F.col("sales_qty").isNull() | (F.col("sales_qty") <= 0)),
        ("back_office", F.col("pos_group").isNull() | (F.col("pos_group") == BACK_OFFICE_POS_GROUP)),
        ("outside_window", F.coalesce(~date_test, F.lit(True))),
    ]


def eligible_filter(start: date, end: date, year: str | None = None) -> Column:
    """All eligibility rules as one conjunction of simple comparisons.

    Every conjunct is a plain comparison or NULL test, so Spark pushes them all into
    the Parquet scan and can skip row groups by their statistics.
    """
    date_test = (
        (F.col("year_key") == F.lit(year))
        if year is not None
        else (F.col("trxn_date") >= F.lit(start)) & (F.col("trxn_date") < F.lit(end))
    )
    return (
        F.col("member_card").isNotNull()
        & F.col("member_account").isNotNull()
        & F.col("dept_code").isNotNull()
        & (F.col("dept_code") != SERVICES_DEPT)
        & F.col("bp_flag").isNull()
        & (F.col("sales_qty") > 0)
        & F.col("pos_group").isNotNull()
        & (F.col("pos_group") != BACK_OFFICE_POS_GROUP)
        & date_test
    )


def eligible_lines(receipt_lines: DataFrame, start: date, end: date, year: str | None = None) -> DataFrame:
    """Loyalty lines that segmentation uses; repeated lines stay repeated."""
    return receipt_lines.filter(eligible_filter(start, end, year))


def clock_time(ts: Column) -> Column:
    """HH:mm:ss (24-hour) of a timestamp, from its fields rather than a date formatter,
    which is several times cheaper per row."""

    def two(part: Column) -> Column:
        return F.lpad(part.cast("string"), 2, "0")

    return F.when(ts.isNotNull(), F.concat_ws(":", two(F.hour(ts)), two(F.minute(ts)), two(F.second(ts))))


def derive_line_fields(lines: DataFrame) -> DataFrame:
    """Adds day of week (Sunday = 1), time of day as HH:mm:ss and unit price."""
    return lines.withColumns(
        {
            "day_of_week": F.dayofweek(F.to_date("trxn_time")),
            "time_of_day": clock_time(F.col("trxn_time")),
            "price": F.try_divide(F.col("sales_amt"), F.col("sales_qty")),
        }
    )


def enrich_with_items(lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Attaches local brand, English brand and description; NULL for unknown items."""
    items = item_master.select("item_id", "item_brand", "item_brand_en", "item_desc")
    return lines.join(items, "item_id", "left")


def eligible_receipt_lines(
    receipt_lines: DataFrame,
    item_master: DataFrame,
    start: date,
    end: date,
    year: str | None = None,
) -> DataFrame:
    """Eligible, enriched receipt lines in the stage table's column order."""
    lines = eligible_lines(receipt_lines, start, end, year)
    return enrich_with_items(derive_line_fields(lines), item_master).select(*ELIGIBLE_LINE_COLUMNS)


def family_from_item(lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Compares each line's family code with the one its item master row implies.

    The item's family code is the first four characters of department + item code.
    """
    items = item_master.select(
        "item_id", F.substring(F.concat("item_dept_code", "item_code"), 1, 4).alias("item_family_code")
    )
    return (
        lines.select("ticket_id", "sub_id", "item_id", "family_code")
        .join(items, "item_id", "left")
        .select(
            "ticket_id",
            "sub_id",
            "item_id",
            "family_code",
            "item_family_code",
            F.coalesce(F.col("family_code") == F.col("item_family_code"), F.lit(False)).alias("same_family"),
        )
    )


def classify_lines(receipt_lines: DataFrame, start: date, end: date, year: str | None = None) -> DataFrame:
    """Adds ``reason``: the first failing eligibility rule, or ``ok``."""
    reason = None
    for name, failing in eligibility_checks(start, end, year):
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return receipt_lines.withColumn("reason", reason.otherwise(F.lit("ok")))


def reason_summary(classified: DataFrame) -> DataFrame:
    """Lines and distinct tickets per reason."""
    return classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("ticket_id").alias("tickets")
    )


def items_missing_from_master(receipt_lines: DataFrame, item_master: DataFrame) -> DataFrame:
    """Sold items unknown to the item master, with the lines and sales they carry."""
    unknown = receipt_lines.join(item_master.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("ticket_id").alias("tickets"),
        F.countDistinct("store_code").alias("stores"),
        F.sum("sales_amt").alias("sales_amount"),
    )
