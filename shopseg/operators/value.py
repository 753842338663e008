"""Customer value: discount seeking, premium taste and pleasure buying per member and store.

Every figure is computed within a pool of cities. Item statistics and rarity weights
depend on the pool, so a pool id travels with each line. Pools are a small fixed
list (one row per city), broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.functions.text import brand_family_token
from shopseg.operators.joins import dealt, fixed_broadcast, parts_of

MEMBER_STORE = ("member_card", "store_code")


def scored_lines(lines: DataFrame) -> DataFrame:
    """Eligible lines that can be scored: those with a city."""
    return lines.filter(F.col("city_code").isNotNull())


def city_pools(lines: DataFrame, pool_size: int = 1) -> DataFrame:
    """Cities sorted as text and numbered from 0, grouped ``pool_size`` at a time.

    The window runs over the distinct city list only, which is bounded by the store
    network, not by sales volume.
    """
    cities = scored_lines(lines).select("city_code").distinct()
    number = F.row_number().over(Window.orderBy("city_code")) - 1
    return cities.select("city_code", F.floor(number / F.lit(pool_size)).cast("int").alias("pool_id"))


def with_pool(lines: DataFrame, pools: DataFrame) -> DataFrame:
    return scored_lines(lines).join(fixed_broadcast(pools), "city_code")


def member_tickets(lines: DataFrame) -> DataFrame:
    """Distinct tickets per (member, city, store); replayed lines add nothing."""
    bought = scored_lines(lines).select("member_card", "city_code", "store_code", "ticket_id")
    return (
        dealt(bought, parts_of(lines), "member_card", "store_code")
        .groupBy("member_card", "city_code", "store_code")
        .agg(F.countDistinct("ticket_id").cast("int").alias("ticket_num"))
    )


def item_city_stats(lines: DataFrame) -> DataFrame:
    """Per (city, item): top price, reach, quantity per ticket and the discount weight.

    Tickets and cards are counted in two groupings, so that no line is shuffled once for each count.
    """
    item, parts = ["city_code", "item_id"], parts_of(lines)
    tickets = (
        dealt(scored_lines(lines).select(*item, "ticket_id", "price", "sales_qty"), parts, *item)
        .groupBy(*item, "ticket_id")
        .agg(F.max("price").alias("price"), F.sum("sales_qty").alias("sales_qty"))
        .groupBy(*item)
        .agg(F.max("price").alias("max_price"), F.count("ticket_id").alias("tickets_num"), F.sum("sales_qty").alias("total_num"))
    )
    cards = (
        dealt(scored_lines(lines).select(*item, "member_card"), parts, *item)
        .distinct()
        .groupBy(F.col("city_code").alias("_city"), F.col("item_id").alias("_item"))
        .agg(F.count("member_card").alias("member_card_num"))
    )
    same_item = (F.col("city_code") == F.col("_city")) & F.col("item_id").eqNullSafe(F.col("_item"))
    stats = tickets.join(cards, same_item).select(*item, "max_price", "tickets_num", "member_card_num", "total_num")
    return stats.withColumns(
        {
            "unit_quantity": F.try_divide(F.col("total_num"), F.col("tickets_num")),
            "disc_weight": F.log10(F.col("member_card_num") + F.lit(1)),
        }
    )


def line_discounts(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """How far below the city's top price each purchase was made, on distinct lines."""
    top = stats.select("city_code", "item_id", "max_price")
    depth = F.when(
        F.col("price").isNotNull() & F.col("max_price").isNotNull() & (F.col("max_price") != 0),
        F.lit(1.0) - F.col("price") / F.col("max_price"),
    )
    return (
        scored_lines(lines)
        .join(top, ["city_code", "item_id"], "left")
        .select(
            "member_card",
            "city_code",
            "store_code",
            "ticket_id",
            "item_id",
            "dept_code",
            depth.alias("disc_amplitude"),
            F.col("sales_qty").alias("quantity"),
        )
        .distinct()
    )


def weighted_mean(value: str, weight: str, out: str):
    """``sum(w * x) / sum(w)``; each sum skips NULLs on its own, NULL when no weight."""
    return F.try_divide(F.sum(F.col(weight) * F.col(value)), F.sum(weight)).alias(out)


def discount_value(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """``value_d``: discount depth weighted by reach and squared relative quantity.

    One join brings the top price and both weight inputs of the line's (city, item);
    they depend on (city, item) alone, so adding them to the distinct key of
    ``line_discounts`` keeps its rows.
    """
    s = stats.select("city_code", "item_id", "max_price", "disc_weight", "unit_quantity")
    depth = F.when(
        F.col("price").isNotNull() & F.col("max_price").isNotNull() & (F.col("max_price") != 0),
        F.lit(1.0) - F.col("price") / F.col("max_price"),
    )
    bought = scored_lines(lines).select(
        "member_card", "city_code", "store_code", "ticket_id", "item_id", "dept_code", "price", "sales_qty"
    )
    distinct_lines = (
        dealt(bought, parts_of(lines), "city_code", "item_id")
        .join(s, ["city_code", "item_id"], "left")
        .select(
            "member_card", "city_code", "store_code", "ticket_id", "item_id", "dept_code",
            depth.alias("disc_amplitude"), F.col("sales_qty").alias("quantity"), "disc_weight", "unit_quantity",
        )
        .distinct()
    )
    w = F.col("disc_weight") * F.pow(F.try_divide(F.col("quantity"), F.col("unit_quantity")), F.lit(2))
    return (
        distinct_lines.withColumn("_w", w)
        .groupBy(*MEMBER_STORE)
        .agg(weighted_mean("disc_amplitude", "_w", "value_d"))
    )


def brand_family_weights(lines: DataFrame, pools: DataFrame, merged_catalog: DataFrame) -> DataFrame:
    """Rarity weight ``1 / log10(tickets + 1)`` per (pool, brand family)."""
    keys = merged_catalog.select("item_id", F.col("brand_family_").alias("brand_family")).distinct()
    carried = with_pool(lines, pools).select("pool_id", "item_id", "ticket_id").join(keys, "item_id", "left")
    return (
        dealt(carried.select("pool_id", "brand_family", "ticket_id"), parts_of(lines), "pool_id", "brand_family", "ticket_id")
        .groupBy("pool_id", "brand_family")
        .agg(F.countDistinct("ticket_id").alias("tickets"))
        .withColumn("weight", F.lit(1.0) / F.log10(F.col("tickets") + F.lit(1)))
    )


def item_finest(catalog: DataFrame, amplitudes: DataFrame) -> DataFrame:
    """Catalogue rows with the premium amplitude of their token (0 when unscored)."""
    amp = amplitudes.select(F.col("brand_family_").alias("_token"), F.col("amplitude").alias("_amp")).dropDuplicates(
        ["_token"]
    )
    return (
        catalog.select("item_id", "brand_family_")
        .join(amp, brand_family_token(F.col("brand_family_")) == F.col("_token"), "left")
        .select("item_id", "brand_family_", F.coalesce("_amp", F.lit(0.0)).alias("amplitude"))
    )


def finest_value(lines: DataFrame, pools: DataFrame, catalog: DataFrame, amplitudes: DataFrame, weights: DataFrame) -> DataFrame:
    """``value_f``: rarity-weighted mean premium amplitude; quantity plays no part.

    Amplitudes meet their weights in a table of items by pool, whose size the assortment bounds.
    It has one row for each item, so lines are made distinct first and then joined once. Both
    tables are dealt into the same parts, so that no line is moved again for the join.
    """
    parts = parts_of(lines)
    w = weights.select("pool_id", F.col("brand_family").alias("brand_family_"), "weight")
    weighted = (
        item_finest(catalog, amplitudes)
        .join(fixed_broadcast(pools.select("pool_id").distinct()))
        .join(w, ["pool_id", "brand_family_"], "left")
        .select("pool_id", "item_id", (F.col("weight") * F.col("amplitude")).alias("_wx"), F.col("weight").alias("_w"))
    )
    items = (
        dealt(weighted, parts, "pool_id", "item_id")
        .distinct()
        .groupBy("pool_id", "item_id")
        .agg(F.sum("_wx").alias("_wx"), F.sum("_w").alias("_w"))
    )
    bought = with_pool(lines, pools).select("pool_id", "store_code", "ticket_id", "item_id", "member_card")
    per_line = dealt(bought, parts, "pool_id", "item_id").distinct().join(items, ["pool_id", "item_id"])
    return per_line.groupBy(*MEMBER_STORE).agg(
        F.try_divide(F.sum("_wx"), F.sum("_w")).alias("value_f")
    )


def pleasure_value(lines: DataFrame, pools: DataFrame, family_scores: DataFrame, stats: DataFrame) -> DataFrame:
    """``value_p``: family pleasure score weighted by quantity relative to the pool's
    typical quantity of the item.

    The per-item weight ``sum over the pool's cities of 1 / unit_quantity`` is
    aggregated first, so each line joins one row instead of fanning out over cities.
    """
    scores = family_scores.select("family_code", "n_score").filter(F.col("n_score").isNotNull()).distinct()
    inverse_quantity = (
        stats.join(fixed_broadcast(pools), "city_code")
        .groupBy("pool_id", "item_id")
        .agg(F.sum(F.try_divide(F.lit(1.0), F.col("unit_quantity"))).alias("_inv_qty"))
    )
    bought = with_pool(lines, pools).select(
        "pool_id", "member_card", "store_code", "dept_code", "family_code", "item_brand", "item_id", "ticket_id", "sales_qty"
    )
    per_line = (
        dealt(bought, parts_of(lines), "pool_id", "item_id")
        .distinct()
        .join(fixed_broadcast(scores), "family_code")
        .join(inverse_quantity, ["pool_id", "item_id"], "left")
        .withColumn("_w", F.col("sales_qty") * F.col("_inv_qty"))
    )
    return per_line.groupBy(*MEMBER_STORE).agg(weighted_mean("n_score", "_w", "value_p"))


def customer_value(tickets: DataFrame, value_d: DataFrame, value_f: DataFrame, value_p: DataFrame) -> DataFrame:
    """Member grain with the three values joined by (member, store); NULL where absent."""
    return (
        tickets.join(value_d, list(MEMBER_STORE), "left")
        .join(value_f, list(MEMBER_STORE), "left")
        .join(value_p, list(MEMBER_STORE), "left")
        .select("member_card", "city_code", "store_code", "value_f", "value_d", "value_p", "ticket_num")
    )
