"""Decile scores, segment flags and one label per member and store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.config import SegmentRules
from shopseg.functions.scoring import (
    VALUE_DECIMALS,
    ellipse_residual,
    uniform_noise,
    zero_outside_unit,
)
from shopseg.operators.joins import fixed_broadcast
from shopseg.operators.ranking import smaller_counts

SCORE_OF = {"value_d": "d_score", "value_f": "f_score", "value_p": "p_score"}
LABEL_COLUMNS = (
    "member_card", "city_code", "store_code", "ticket_num", "d_score", "f_score", "p_score", "s_score", "q_score",
    "smart_shopper", "bargain", "finest", "pleasure", "quick", "label",
)
FLAG_COLUMNS = LABEL_COLUMNS[:-1]
DECILE_COLUMNS = (
    "member_card", "city_code", "store_code", "ticket_num", "value_d", "value_f", "value_p", "d_score", "f_score", "p_score",
)


def is_scored_store(prefixes: tuple[str, ...], codes: tuple[str, ...]) -> Column:
    """False for convenience stores (by code prefix) and individually excluded stores."""
    keep = ~F.col("store_code").isin(*codes)
    for prefix in prefixes:
        keep = keep & ~F.col("store_code").startswith(prefix)
    return keep


def exclude_stores(values: DataFrame, prefixes: tuple[str, ...], codes: tuple[str, ...]) -> DataFrame:
    """Keeps the rows of stores that are scored."""
    return values.filter(is_scored_store(prefixes, codes))


def decile_scores(
    values: DataFrame,
    value_cols=("value_d", "value_f", "value_p"),
    by: str = "city_code",
) -> DataFrame:
    """Adds a decile score per value within each city.

    Values are compared at 9 decimals. With ``m`` non-NULL values in the city and ``r``
    of them strictly smaller, the score is ``ceil(10 r / (m - 1)) / 10``; NULL values
    and the city minimum score NULL.

    So a score is at most ``k / 10`` up to the largest value with ``10 r <= k (m - 1)``. Those
    ten values are found from a distributed exact count (no city is sorted in one task) and are
    few enough to go to every task. Only counts are moved, the rows are scored where they are.
    """
    rounded = {c: F.round(F.col(c), VALUE_DECIMALS) for c in value_cols}
    named = F.array(*[F.struct(F.lit(c).alias("_name"), v.alias("_v")) for c, v in rounded.items()])
    ranks = smaller_counts(values.select(by, F.inline(named)), [by, "_name"], "_v")

    def largest(name: str, k: int) -> Column:
        reached = F.lit(10) * F.col("_smaller") <= F.lit(k) * (F.col("_count") - 1)
        return F.max(F.when((F.col("_name") == name) & reached, F.col("_v")))

    cuts = ranks.groupBy(F.col(by).alias("_by")).agg(
        *[F.array(*[largest(c, k) for k in range(10)]).alias(f"_cuts_{c}") for c in value_cols]
    )
    scored = values.withColumns({f"_{c}": v for c, v in rounded.items()}).join(fixed_broadcast(cuts), F.col(by) == F.col("_by"), "left")
    for c in value_cols:
        passed = sum(((F.col(f"_{c}") > F.col(f"_cuts_{c}")[k]).cast("int") for k in range(10)), F.lit(0))
        scored = scored.withColumn(SCORE_OF[c], F.nullif(passed, F.lit(0)) / F.lit(10.0))
    return scored.drop("_by", *[f"{p}{c}" for p in ("_", "_cuts_") for c in value_cols])


def _nonnull_and(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def segment_flags(scored: DataFrame, rules: SegmentRules) -> DataFrame:
    """Smart, bargain, finest, quick and pleasure flags with the smart and quick scores.

    A flag whose input is NULL is false. Smart and quick scores outside [0, 1] or NULL
    become 0. With ``rules.noise`` the two scores get reproducible uniform noise first.
    """
    d, f, p = F.col("d_score"), F.col("f_score"), F.col("p_score")
    res = ellipse_residual(f, d, rules.smart_center, rules.smart_x_radius, rules.smart_y_radius, rules.smart_rotation)
    cut = F.lit(rules.quick_intercept) - F.lit(rules.quick_slope) * p
    s_raw = F.lit(1.0) - res
    q_raw = F.lit(1.0) - F.try_divide(d, cut)
    if rules.noise:
        keys = (F.col("member_card"), F.col("city_code"), F.col("store_code"))
        s_raw = s_raw + uniform_noise(rules.seed, rules.smart_jitter, *keys, F.lit("smart"))
        q_raw = q_raw + uniform_noise(rules.seed, rules.quick_jitter, *keys, F.lit("quick"))
    return scored.withColumns(
        {
            "s_score": zero_outside_unit(s_raw),
            "q_score": zero_outside_unit(q_raw),
            "smart_shopper": _nonnull_and(res <= 1),
            "bargain": _nonnull_and(F.col("value_d") > rules.bargain_cut),
            "finest": _nonnull_and(F.col("value_f") > rules.finest_cut),
            "pleasure": _nonnull_and(p >= rules.pleasure_cut),
            "quick": _nonnull_and(d <= cut),
        }
    )


def _beats(own: Column, rival: Column, strict: bool) -> Column:
    """True when ``rival`` is NULL or ``own`` is above it (or level with it, if not strict)."""
    return rival.isNull() | ((own > rival) if strict else (own >= rival))


def assign_labels(flags: DataFrame) -> DataFrame:
    """One label per row by claim priority; a failed claim falls through to the next.

    smart: flagged, s > p and s >= q. finest: flagged and f strictly above q, p and d.
    bargain: flagged, d >= p and d >= f. quick: flagged and q >= p. pleasure: flagged.
    A claim needs its own score; a NULL rival never blocks.
    """
    d, f, p, s, q = (F.col(c) for c in ("d_score", "f_score", "p_score", "s_score", "q_score"))
    smart = F.col("smart_shopper") & s.isNotNull() & _beats(s, p, True) & _beats(s, q, False)
    finest = F.col("finest") & f.isNotNull() & _beats(f, q, True) & _beats(f, p, True) & _beats(f, d, True)
    bargain = F.col("bargain") & d.isNotNull() & _beats(d, p, False) & _beats(d, f, False)
    quick = F.col("quick") & q.isNotNull() & _beats(q, p, False)
    pleasure = F.col("pleasure") & p.isNotNull()
    label = (
        F.when(smart, F.lit("smart"))
        .when(finest, F.lit("finest"))
        .when(bargain, F.lit("bargain"))
        .when(quick, F.lit("quick"))
        .when(pleasure, F.lit("pleasure"))
    )
    return flags.withColumn("label", label)


def customer_labels(values: DataFrame, rules: SegmentRules, prefixes: tuple[str, ...], codes: tuple[str, ...]) -> DataFrame:
    """Customer values to labelled rows: exclusion, deciles, flags, claims."""
    scored = decile_scores(exclude_stores(values, prefixes, codes))
    return assign_labels(segment_flags(scored, rules)).select(*LABEL_COLUMNS)
