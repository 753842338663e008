"""Approximate variants for very large histories: sketches instead of exact distinct
counts and sorts. Quantiles and cards aggregate map-side, so a hot city or cell never has
to be gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.functions.scoring import VALUE_DECIMALS
from shopseg.operators.joins import dealt, parts_of
from shopseg.operators.value import scored_lines

VALUE_NAMES = ("value_d", "value_f", "value_p")
LEVELS = tuple(round(k / 10, 1) for k in range(1, 10))
# Quantile sketch accuracy (relative rank error 1 / accuracy) and the grid of
# percentages each city's decile edges are picked from.
SKETCH_ACCURACY = 20000
EDGE_GRID = 4000


def approx_item_city_stats(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Item reach per city from HyperLogLog++ distinct counts (never below 1).

    A sketch is far larger than a line, so lines are shuffled and each item has one sketch only.
    """
    sold = scored_lines(lines).select("city_code", "item_id", "ticket_id", "member_card", "sales_qty")
    stats = (
        dealt(sold, parts_of(lines), "city_code", "item_id")
        .groupBy("city_code", "item_id")
        .agg(
            F.approx_count_distinct("ticket_id", rsd).alias("_tickets"),
            F.approx_count_distinct("member_card", rsd).alias("_cards"),
            F.sum("sales_qty").alias("total_num"),
        )
    )
    tickets = F.greatest(F.col("_tickets"), F.lit(1)).cast("long")
    cards = F.greatest(F.col("_cards"), F.lit(1)).cast("long")
    return stats.select(
        "city_code",
        "item_id",
        tickets.alias("tickets_num"),
        cards.alias("member_card_num"),
        "total_num",
        (F.col("total_num") / tickets).alias("unit_quantity"),
        F.log10(cards + F.lit(1)).alias("disc_weight"),
    )


def approx_value_quantiles(values: DataFrame, by: str = "city_code") -> DataFrame:
    """Approximate 0.1 ... 0.9 quantiles of each value per city, one row per level."""
    parts = []
    for name in VALUE_NAMES:
        q = values.filter(F.col(name).isNotNull()).groupBy(by).agg(
            F.percentile_approx(name, list(LEVELS), SKETCH_ACCURACY).alias("_cuts")
        )
        parts.append(
            q.select(by, F.lit(name).alias("value_name"), F.posexplode("_cuts").alias("_i", "cut")).select(
                by,
                "value_name",
                ((F.col("_i") + 1) / F.lit(10.0)).alias("level"),
                "cut",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_decile_scores(values: DataFrame, by: str = "city_code") -> DataFrame:
    """Decile scores from a per-city quantile sketch instead of exact ranks.

    The exact score is at most k/10 exactly when the value is at most the sorted value
    of index ``floor(k (m - 1) / 10)``. Those nine edges are read off a fine grid of
    approximate quantiles, with ``m`` and the minimum exact (they are plain aggregates).
    """
    grid = [(i + 1) / EDGE_GRID for i in range(EDGE_GRID - 1)]
    out = values
    for name, score in (("value_d", "d_score"), ("value_f", "f_score"), ("value_p", "p_score")):
        r = f"_{name}_r"
        out = out.withColumn(r, F.round(F.col(name), VALUE_DECIMALS))
        edges = out.filter(F.col(r).isNotNull()).groupBy(by).agg(
            F.min(r).alias("_min"),
            F.count(r).alias("_m"),
            F.percentile_approx(r, grid, SKETCH_ACCURACY).alias("_q"),
        )
        m = F.col("_m")
        picks = []
        for k in range(1, 10):
            j = F.floor(F.lit(k) * (m - 1) / F.lit(10))
            idx = F.round((j + F.lit(0.5)) * F.lit(EDGE_GRID) / m).cast("int")
            idx = F.least(F.greatest(idx, F.lit(1)), F.lit(EDGE_GRID - 1))
            picks.append(F.element_at(F.col("_q"), idx).alias(f"_e{k}"))
        edges = edges.select(by, "_min", *picks)
        v = F.col(r)
        s = F.when(v.isNull() | (v == F.col("_min")), F.lit(None).cast("double"))
        for k in range(1, 10):
            s = s.when(v <= F.col(f"_e{k}"), F.lit(k / 10))
        s = s.otherwise(F.lit(1.0))
        out = out.join(F.broadcast(edges), by, "left").withColumn(score, s).drop(
            r, "_min", *[f"_e{k}" for k in range(1, 10)]
        )
    return out.select(
        "member_card", "city_code", "store_code", "ticket_num", "value_d", "value_f", "value_p",
        "d_score", "f_score", "p_score",
    )
