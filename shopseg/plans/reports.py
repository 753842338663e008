"""Reports on top of a segmentation run: what segments are worth, why shoppers have no label,
what would change under other settings, and what changed since the last run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.config import LABELS
from shopseg.functions.scoring import VALUE_DECIMALS
from shopseg.functions.text import brand_family_token
from shopseg.operators import dashboard as dash
from shopseg.operators import lines as ln
from shopseg.operators import segments as seg
from shopseg.operators.ranking import smaller_counts
from shopseg.plans.jobs import stage_plan
from shopseg.plans.published import stored_labels
from shopseg.sources.storage import run_dir, write_stage

PERCENTILES = tuple(range(50, 100, 5))
PAIR = ("member_card", "store_code")


def without_copies(lines: DataFrame) -> DataFrame:
    """Each receipt line once: replayed copies share ticket and line number.

    Rows are spread by ticket alone, which also serves any later grouping that has the ticket
    in its key, so such a grouping moves no rows again.
    """
    return lines.repartition("ticket_id").dropDuplicates(["ticket_id", "sub_id"])


def pair_labels(labels: DataFrame) -> DataFrame:
    """One label per (member, store): the first in claim priority where a pair has several."""
    order = F.array(*map(F.lit, LABELS))
    first = labels.filter(F.col("label").isNotNull()).groupBy(*PAIR).agg(F.min(F.array_position(order, F.col("label"))).alias("_first"))
    return first.select(*PAIR, F.element_at(order, F.col("_first").cast("int")).alias("label"))


def with_pair_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the label of each row's (member, store), ``others`` where it has none."""
    return rows.join(pair_labels(labels), list(PAIR), "left").withColumn("label", F.coalesce("label", F.lit(dash.OTHERS)))


def sales_by_month(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, tickets, sales and discounts per month and label.

    Lines are summed to tickets before labels join them, so the join moves tickets, not lines.
    """
    amount = F.coalesce("sales_amt", F.lit(0.0))
    discount = sum((F.coalesce(c, F.lit(0.0)) for c in ("coupon_disc", "promo_disc", "mpsp_disc")), F.lit(0.0))
    tickets = (
        without_copies(lines)
        .groupBy(F.trunc("trxn_date", "month").alias("month"), *PAIR, "ticket_id")
        .agg(F.sum(amount).alias("_sales"), F.sum(discount).alias("_discount"))
    )
    months = with_pair_label(tickets, labels).groupBy("month", "label").agg(
        F.count_distinct("member_card").alias("members"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("_sales").alias("sales_amount"),
        F.sum("_discount").alias("discount_amount"),
    )
    total = F.sum("sales_amount").over(Window.partitionBy("month"))
    return months.withColumn("sales_share", F.try_divide("sales_amount", total))


def segment_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What each segment is worth: monthly sales, discounts given, tickets and members."""
    p = stage_plan(spark, folder)
    c = p.config
    return sales_by_month(ln.eligible_lines(p.t.receipt_lines, c.window_start, c.window_end, c.year_key), p.customer_labels)


def basket_pairs(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Families that one basket holds together, per label, with their lift over chance.

    A basket holds at most the fixed list of families, and pair counts are combined before
    they are moved, so the shuffle carries one row per task, label and pair.
    """
    baskets = with_pair_label(
        lines.repartition("ticket_id").groupBy(*PAIR, "ticket_id").agg(F.array_sort(F.collect_set("family_code")).alias("_families")), labels
    ).select("label", "_families")
    total = baskets.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    single = baskets.select("label", F.explode("_families").alias("family")).groupBy("label", "family").agg(F.count(F.lit(1)).alias("_held"))
    pairs = (
        baskets.select("label", "_families", F.posexplode("_families").alias("_at", "family_a"))
        .select("label", "family_a", F.explode(F.slice("_families", F.col("_at") + 2, F.size("_families"))).alias("family_b"))
        .groupBy("label", "family_a", "family_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    a = single.select("label", F.col("family").alias("family_a"), F.col("_held").alias("_a"))
    b = single.select("label", F.col("family").alias("family_b"), F.col("_held").alias("_b"))
    lift = F.col("baskets").cast("double") * F.col("_n") / (F.col("_a").cast("double") * F.col("_b"))
    return (
        pairs.join(a, ["label", "family_a"]).join(b, ["label", "family_b"]).join(total, "label")
        .select("label", "family_a", "family_b", "baskets", lift.alias("lift"))
    )


def segment_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product families that each segment buys together more often than chance."""
    p = stage_plan(spark, folder)
    return basket_pairs(p.lines, p.customer_labels)


def unlabelled_reasons(shoppers: DataFrame, labels: DataFrame, excluded: Column) -> DataFrame:
    """Shoppers without a label per period, by the first step that lost them.

    ``labels`` has a row for every scored member and store, also those without a label;
    ``excluded`` says which shoppers' stores are never labelled.
    """
    scored = labels.select(*PAIR, "label", F.lit(True).alias("_scored"))
    reason = (
        F.when(F.col("member_card").isNull(), "no_card")
        .when(excluded, "excluded_store")
        .when(F.col("_scored").isNull(), "not_scored")
        .otherwise("no_segment")
    )
    return (
        shoppers.join(scored, list(PAIR), "left")
        .filter(F.col("label").isNull())
        .groupBy("period_type", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("shoppers"))
    )


def unlabelled_shopper_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why the dashboard's ``others`` carry no label, per reporting period."""
    p = stage_plan(spark, folder)
    c = p.config
    shoppers = dash.period_shoppers(p.t.card_activity, p.periods)
    excluded = ~seg.is_scored_store(c.excluded_store_prefixes, c.excluded_stores)
    return unlabelled_reasons(shoppers, p.customer_labels, excluded)


def brand_price_levels(lines: DataFrame, catalog: DataFrame, amplitudes: DataFrame) -> DataFrame:
    """Each brand's unit price, its index within the product family, and its premium amplitude.

    Lines are summed per item first; the catalogue then joins a table that grows with the
    number of items only.
    """
    items = (
        without_copies(lines.filter(F.col("sales_amt").isNotNull()))
        .groupBy("item_id", "family_code")
        .agg(F.sum("sales_amt").alias("_amount"), F.sum("sales_qty").alias("_quantity"))
    )
    brands = (
        items.join(catalog.select("item_id", "family_code", "family_chn_name", "brand_family_"), ["item_id", "family_code"])
        .filter(F.col("brand_family_").isNotNull())
        .groupBy("family_chn_name", "brand_family_")
        .agg(F.sum("_amount").alias("_amount"), F.sum("_quantity").alias("_quantity"))
    )
    family = Window.partitionBy("family_chn_name")
    unit_price = F.col("_amount") / F.col("_quantity")
    family_price = F.sum("_amount").over(family) / F.sum("_quantity").over(family)
    known = amplitudes.select(F.col("brand_family_").alias("_token"), "amplitude")
    return (
        brands.select("family_chn_name", "brand_family_", unit_price.alias("unit_price"), F.try_divide(unit_price, family_price).alias("price_index"))
        .join(known, brand_family_token(F.col("brand_family_")) == F.col("_token"), "left")
        .drop("_token")
    )


def premium_axis_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Premium amplitude beside price level, so that experts can judge the anchor pairs."""
    p = stage_plan(spark, folder)
    return brand_price_levels(p.lines, p.catalog, p.premium_amplitude)


def relabelled_by_percentile(scored: DataFrame, rules, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Labels per percentile when the bargain and finest cuts are percentiles of all values.

    ``scored`` holds values with their decile scores. A value lies above percentile ``p`` when
    more than ``p (m - 1) / 100`` of the ``m`` values are smaller.
    """
    flags = seg.segment_flags(scored, rules)
    base = seg.assign_labels(flags).withColumnRenamed("label", "_base")
    for value in ("value_d", "value_f"):
        at = f"_at_{value}"
        base = base.withColumn(at, F.round(value, VALUE_DECIMALS))
        ranks = smaller_counts(base.select(F.lit(0).alias("_all"), at), ["_all"], at)
        base = base.join(ranks.select(at, F.col("_smaller").alias(f"_smaller_{value}"), F.col("_count").alias(f"_count_{value}")), at, "left")

    def above(value: str) -> Column:
        return F.coalesce(F.col(f"_smaller_{value}") * 100 > F.col("percentile") * (F.col(f"_count_{value}") - 1), F.lit(False))

    trial = base.withColumn("percentile", F.explode(F.array(*map(F.lit, percentiles))))
    labelled = seg.assign_labels(trial.withColumns({"bargain": above("value_d"), "finest": above("value_f")}))
    return labelled.groupBy("percentile", F.coalesce("label", F.lit("none")).alias("label")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(~F.col("label").eqNullSafe(F.col("_base"))).alias("moved")
    )


def percentile_cut_trial(spark: SparkSession, folder: str) -> DataFrame:
    """How many members each percentile cut for bargain and finest shoppers would relabel."""
    p = stage_plan(spark, folder)
    return relabelled_by_percentile(p.decile_scores, p.config.rules)


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Labels that members gained, lost or exchanged between two label tables.

    A missing row and a NULL label both mean no label. Both tables are stacked and grouped
    by their key, so a key with NULLs meets its counterpart too.
    """
    key = ("member_card", "city_code", "store_code")
    none = F.lit(None).cast("string")
    both = old.select(*key, F.col("label").alias("old_label"), none.alias("new_label")).unionByName(
        new.select(*key, none.alias("old_label"), F.col("label").alias("new_label"))
    )
    change = F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed").otherwise("changed")
    return (
        both.filter(F.coalesce("old_label", "new_label").isNotNull())
        .groupBy(*key)
        .agg(F.max("old_label").alias("old_label"), F.max("new_label").alias("new_label"))
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
        .select(*key, change.alias("change"), "old_label", "new_label")
    )


def label_change_feed(spark: SparkSession, folder: str, old_labels_path: str | None = None) -> DataFrame:
    """Writes and returns what changed since the labels at ``old_labels_path`` were stored.

    The new labels are written too, in ``labels`` beside the feed, for the next comparison.
    Without a path, the labels stored for this input are the old ones.
    """
    base = run_dir(spark, "label-change-feed", folder)
    # Read before the new labels replace the table, as the old labels may be those of the last feed.
    changes = write_stage(
        label_changes(stored_labels(spark, folder, old_labels_path), stage_plan(spark, folder).customer_labels), f"{base}/changes"
    )
    write_stage(stage_plan(spark, folder).customer_labels, f"{base}/labels")
    return changes
