"""Dashboard rollup: shoppers per period and cell, and the share of each label.

A cell is (brandname, territoryname, categoryname, store_format). Periods are a
handful of rows, so card activity is matched to all of them in one scan, which is
bounded by the earliest start and latest end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.operators.joins import dealt, fixed_broadcast, parts_of
from shopseg.schemas import DASHBOARD_COLUMNS

CELL = ("brandname", "territoryname", "categoryname", "store_format")
SHOPPER = ("member_card", "brandname", "store_code", "territoryname", "categoryname")
OTHERS = "others"


def _period_bounds(week: Column, month: Column, year: Column, as_of: Column) -> dict[str, tuple[Column, Column]]:
    return {
        "WTD": (week, as_of),
        "MTD": (month, as_of),
        "YTD": (year, as_of),
        "L1W": (F.date_sub(week, 7), week),
        "L4W": (F.date_sub(week, 28), week),
        "L1M": (F.add_months(month, -1), month),
        "L3M": (F.add_months(month, -3), month),
        "L6M": (F.add_months(month, -6), month),
        "L12M": (F.add_months(month, -12), month),
        "L1Y": (F.add_months(year, -12), year),
    }


def reporting_periods(requests: DataFrame) -> DataFrame:
    """Half-open [date_start, date_end) per requested period type.

    Standard types are derived from the as-of date with Monday weeks; a row with both
    dates keeps them; a row with a missing date and an unknown type is dropped.
    Repeated requests give one row.
    """
    as_of = F.col("as_of")
    week = F.to_date(F.date_trunc("week", as_of))
    month = F.trunc(as_of, "month")
    year = F.trunc(as_of, "year")
    bounds = _period_bounds(week, month, year, as_of)
    start, end = None, None
    for name, (s, e) in bounds.items():
        cond = F.col("period_type") == name
        start = F.when(cond, s) if start is None else start.when(cond, s)
        end = F.when(cond, e) if end is None else end.when(cond, e)
    explicit = F.col("date_start").isNotNull() & F.col("date_end").isNotNull()
    resolved = requests.select(
        "period_type",
        F.when(explicit, F.col("date_start")).otherwise(start).alias("date_start"),
        F.when(explicit, F.col("date_end")).otherwise(end).alias("date_end"),
    )
    return resolved.filter(F.col("date_start").isNotNull() & F.col("date_end").isNotNull()).dropDuplicates(
        ["period_type"]
    )


def explicit_period(spark: SparkSession, period_type: str, start: date, end: date) -> DataFrame:
    return spark.createDataFrame([(period_type, start, end)], "period_type string, date_start date, date_end date")


def shopper_periods(activity: DataFrame, periods: DataFrame, closed_end: bool = False) -> DataFrame:
    """Distinct (card, banner, store, territory, category) with a category, each with the list
    ``periods`` of those it shopped in.

    The period list is collected once (a few rows). It bounds the scan by date, which lets
    Spark skip files and row groups outside every period, and marks each row in place. So a
    visit is moved once, not once for every period that it falls in.
    """
    spans = periods.select("period_type", "date_start", "date_end").collect()
    scan = activity.filter(F.col("categoryname").isNotNull())
    if spans:
        lo = min(r["date_start"] for r in spans)
        hi = max(r["date_end"] for r in spans)
        scan = scan.filter((F.col("ticket_date") >= F.lit(lo)) & (F.col("ticket_date") <= F.lit(hi)))

    def shopped_in(period_type: str | None) -> Column:
        found = F.lit(False)
        for r in spans:
            if r["period_type"] == period_type:
                upper = (F.col("ticket_date") <= F.lit(r["date_end"])) if closed_end else (F.col("ticket_date") < F.lit(r["date_end"]))
                found = found | ((F.col("ticket_date") >= F.lit(r["date_start"])) & upper)
        return F.when(F.bool_or(found), F.struct(F.lit(period_type).cast("string").alias("period_type")))

    marks = F.array(*map(shopped_in, dict.fromkeys(r["period_type"] for r in spans)))
    visits = scan.withColumnRenamed("card_account", "member_card").select(*SHOPPER, "ticket_date")
    # Dealt by the key that labels are joined by, so that shoppers are not moved again for it.
    shoppers = dealt(visits, parts_of(activity), "member_card", "store_code").groupBy(*SHOPPER)
    return shoppers.agg(F.array_compact(marks).cast("array<struct<period_type: string>>").alias("periods"))


def by_period(shoppers: DataFrame) -> DataFrame:
    """One row for each period of a shopper, which ``period_type`` names."""
    return shoppers.select("*", F.inline("periods")).drop("periods")


def period_shoppers(activity: DataFrame, periods: DataFrame, closed_end: bool = False) -> DataFrame:
    """Distinct (period, card, banner, store, territory, category) with a category."""
    return by_period(shopper_periods(activity, periods, closed_end)).select("period_type", *SHOPPER)


def labelled_shoppers(
    activity: DataFrame, labels: DataFrame, stores: DataFrame, periods: DataFrame, closed_end: bool = False
) -> DataFrame:
    """Period shoppers with their label and store format; labels are joined before shoppers are
    repeated for their periods."""
    return by_period(label_shoppers(shopper_periods(activity, periods, closed_end), labels, stores))


def label_shoppers(shoppers: DataFrame, labels: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds each shopper's label by (card, store) and the store format.

    Shoppers are already distinct, so shoppers without a card are at most one row per
    (banner, store, territory, category), or one for each period too, and their NULL key
    cannot overload one task of the join.
    """
    lab = labels.select("member_card", "store_code", "label")
    formats = fixed_broadcast(stores.select("store_code", "store_format"))
    return shoppers.join(lab, ["member_card", "store_code"], "left").join(formats, "store_code", "left")


def with_format(shoppers: DataFrame, stores: DataFrame) -> DataFrame:
    return shoppers.join(fixed_broadcast(stores.select("store_code", "store_format")), "store_code", "left")


def cell_totals(shoppers_with_format: DataFrame) -> DataFrame:
    """Shopper rows per period and cell; NULL cell values group together."""
    return shoppers_with_format.groupBy("period_type", *CELL).agg(F.count(F.lit(1)).alias("total"))


def label_counts(labelled: DataFrame) -> DataFrame:
    """Shopper rows per period, cell and label, the NULL label included."""
    return labelled.groupBy("period_type", *CELL, "label").agg(F.count(F.lit(1)).alias("number"))


def label_shares(counts: DataFrame) -> DataFrame:
    """``perct = number / cell total``; NULL when any cell column is NULL; NULL label
    written ``others``. The cell total is a window over the already aggregated counts."""
    cell = Window.partitionBy("period_type", *CELL)
    any_null = F.lit(False)
    for c in CELL:
        any_null = any_null | F.col(c).isNull()
    return counts.select(
        *CELL,
        "period_type",
        F.coalesce(F.col("label"), F.lit(OTHERS)).alias("label"),
        "number",
        F.when(~any_null, F.col("number") / F.sum("number").over(cell)).alias("perct"),
    ).select(*DASHBOARD_COLUMNS)


def dashboard(activity: DataFrame, labels: DataFrame, stores: DataFrame, periods: DataFrame, closed_end: bool = False) -> DataFrame:
    """All periods' label shares in one plan, keyed by ``period_type``."""
    return label_shares(label_counts(labelled_shoppers(activity, labels, stores, periods, closed_end)))


def label_mix_by_format(counts: DataFrame) -> DataFrame:
    """Label shares per period and store format alone."""
    rolled = counts.groupBy("period_type", "store_format", F.coalesce("label", F.lit(OTHERS)).alias("label")).agg(
        F.sum("number").alias("number")
    )
    per_format = Window.partitionBy("period_type", "store_format")
    return rolled.withColumn("perct", F.col("number") / F.sum("number").over(per_format))


def shoppers_at_unknown_stores(shoppers: DataFrame, stores: DataFrame) -> DataFrame:
    """Shopper rows per period at stores missing from the store master."""
    return (
        shoppers.join(fixed_broadcast(stores.select("store_code")), "store_code", "left_anti")
        .groupBy("period_type", "store_code")
        .agg(F.count(F.lit(1)).alias("shoppers"))
    )


def approx_cell_cards(shoppers_with_format: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cell totals with an approximate count of distinct cards (a HyperLogLog++ sketch)."""
    counted = shoppers_with_format.groupBy("period_type", *CELL).agg(
        F.approx_count_distinct("member_card", rsd).alias("_cards"), F.count(F.lit(1)).alias("total")
    )
    # The exact number of distinct cards never exceeds the shopper rows.
    return counted.select("period_type", *CELL, F.least("_cards", "total").alias("cards"), "total")
