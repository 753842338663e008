"""Training corpus, product embeddings and the two semantic axes.

The corpus stays on the executors: training lines are filtered and joined there,
sentences are grouped there, and neighbouring tokens are counted there. Only the vocabulary
with its vectors and the anchor tokens come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopseg.config import AXIS_MODELS, EmbeddingParams
from shopseg.functions.text import brand_family_token, family_token, non_empty, strip_edges
from shopseg.functions.vectors import dot, minus, unit
from shopseg.operators.joins import fixed_broadcast
from shopseg.operators.skipgram import fit, neighbour_counts


class MissingAnchorError(ValueError):
    """Raised when anchor tokens have no vector; the message names every one."""

    def __init__(self, missing: list[tuple[str, str]]):
        self.missing = missing
        names = ", ".join(f"{token} ({model})" for model, token in missing)
        super().__init__(f"anchor tokens without a vector: {names}")


# --- store sample and training lines -------------------------------------------------


def store_sales(lines: DataFrame) -> DataFrame:
    """Sales per (territory, store); NULL amounts are skipped."""
    return lines.groupBy("territory_code", "store_code").agg(F.sum("sales_amt").alias("sales_amount"))


def representative_stores(
    sales: DataFrame, territories: tuple[str, ...], always: tuple[str, ...]
) -> DataFrame:
    """Per territory, the smallest store at or above the median sales and the largest
    store (ties to the lowest code), plus the stores that are always sampled."""
    known = sales.filter(F.col("territory_code").isin(*territories) & F.col("sales_amount").isNotNull())
    by_territory = Window.partitionBy("territory_code")
    with_median = known.withColumn("_median", F.median("sales_amount").over(by_territory))
    middle = (
        with_median.filter(F.col("sales_amount") >= F.col("_median"))
        .withColumn(
            "_rn",
            F.row_number().over(by_territory.orderBy(F.col("sales_amount").asc(), F.col("store_code").asc())),
        )
        .filter(F.col("_rn") == 1)
        .select("store_code")
    )
    largest = (
        known.withColumn(
            "_rn",
            F.row_number().over(by_territory.orderBy(F.col("sales_amount").desc(), F.col("store_code").asc())),
        )
        .filter(F.col("_rn") == 1)
        .select("store_code")
    )
    fixed = sales.sparkSession.createDataFrame([(s,) for s in always], "store_code string")
    return middle.unionByName(largest).unionByName(fixed).distinct()


def member_digit_filter(df: DataFrame, digits: str = "0123456789") -> DataFrame:
    """Keeps rows whose card ends with one of ``digits``; with all ten digits only cards
    ending otherwise (temporary cards ending in X, say) drop out."""
    return df.filter(F.substring("member_card", -1, 1).isin(*digits))


def training_lines(lines: DataFrame, stores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of the sampled stores by cards ending in a digit, with their tokens.

    Each line is left-joined to the catalogue by item, so an item with two catalogue
    rows yields two rows and an unknown item one row with NULL tokens.
    """
    picked = member_digit_filter(lines).join(fixed_broadcast(stores), "store_code", "left_semi")
    tokens = catalog.select(
        "item_id", F.col("brand_family_").alias("brand_family"), F.col("family_chn_name").alias("_family_chn_name")
    )
    return picked.join(tokens, "item_id", "left").select(
        "ticket_id",
        "trxn_time",
        "item_id",
        "store_code",
        "member_card",
        "brand_family",
        F.col("_family_chn_name").alias("family_chn_name"),
        F.concat("item_brand", F.lit("_"), "family_code").alias("brand_family_code"),
    )


# --- sentences and vocabulary --------------------------------------------------------

SENTENCE_KEYS = ("store_code", "member_card")
PIECE_KEY = (*SENTENCE_KEYS, "piece", "part")
TOKEN_ORDER = ("trxn_time", "ticket_id", "item_id", "token")


def token_lines(lines: DataFrame, token: Column) -> DataFrame:
    """(store, member, order keys, token) with NULL and empty tokens dropped."""
    return lines.select(*SENTENCE_KEYS, "trxn_time", "ticket_id", "item_id", token.alias("token")).filter(
        non_empty(F.col("token"))
    )


def brand_family_tokens(lines: DataFrame) -> DataFrame:
    return token_lines(lines, brand_family_token(F.col("brand_family")))


def family_tokens(lines: DataFrame) -> DataFrame:
    return token_lines(lines, family_token(F.col("family_chn_name")))


def _end_to_end(order: str) -> Column:
    """Token lists of a group joined end to end in the order of a column."""
    return F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(order, "tokens"))), lambda p: p["tokens"]))


def day_lists(tokens: DataFrame) -> DataFrame:
    """Each day's tokens per (store, member) in order of time, ticket, item and token.

    Sorting happens within a day of one card at one store, so the history of a card shared by
    a tenth of all shoppers is spread over many tasks.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*TOKEN_ORDER)))
    return tokens.groupBy(*SENTENCE_KEYS, F.to_date("trxn_time").alias("day")).agg(
        F.transform(ordered, lambda t: t["token"]).alias("tokens")
    )


def purchase_sentences(tokens: DataFrame) -> DataFrame:
    """One ordered token list per (store, member): time, ticket, item, then token."""
    return day_lists(tokens).groupBy(*SENTENCE_KEYS).agg(_end_to_end("day").alias("tokens"))


def training_corpus(tokens: DataFrame, chunk: int) -> DataFrame:
    """Training sentences in sentence order, in pieces of at most ``chunk`` tokens.

    No window of neighbours reaches from one piece into the next.
    Days are joined until the sentence passes another ``chunk`` tokens, so no task holds more of
    a long history than that and one day.
    """
    days = day_lists(tokens)
    earlier = Window.partitionBy(*SENTENCE_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.size("tokens")).over(earlier), F.lit(0))
    joined = (
        days.withColumn("piece", F.floor(before / F.lit(chunk)))
        .groupBy(*SENTENCE_KEYS, "piece")
        .agg(_end_to_end("day").alias("_tokens"))
    )
    starts = F.sequence(F.lit(1), F.size("_tokens"), F.lit(chunk))
    return (
        joined.select(*SENTENCE_KEYS, "piece", "_tokens", F.posexplode(starts).alias("part", "_start"))
        .select(*PIECE_KEY, F.slice("_tokens", F.col("_start"), chunk).alias("tokens"))
        .orderBy(*PIECE_KEY)
    )


def vocabulary(tokens: DataFrame, min_count: int) -> DataFrame:
    """Tokens seen at least ``min_count`` times, with their occurrences."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") >= min_count
    )


def training_tasks(corpus: DataFrame, params: EmbeddingParams) -> int:
    """Tasks that train side by side: more of them for a larger corpus."""
    tokens = corpus.agg(F.sum(F.size("tokens"))).first()[0] or 0
    return max(params.num_partitions, math.ceil(tokens / params.tokens_per_task))


def train_embeddings(corpus: DataFrame, params: EmbeddingParams) -> DataFrame:
    """Learns skip-gram vectors from token lists and returns (token, vec array<double>).

    The tokens of the vocabulary and their vectors pass through the driver; sentences and counts
    stay in the tasks. The same seed and corpus give the same vectors again.
    """
    spark = corpus.sparkSession
    frequent = vocabulary(corpus.select(F.explode("tokens").alias("token")), params.min_count)
    words = sorted(r["token"] for r in frequent.select("token").collect())
    if not words:
        raise ValueError(f"no token occurs {params.min_count} times")
    counts = neighbour_counts(corpus, words, params.window)
    # The order within a task is fixed, as it decides how numbers are rounded.
    counts = counts.repartition(training_tasks(corpus, params), "token").sortWithinPartitions("token").persist()
    vectors = fit(counts, len(words), params.vector_size, params.iterations, params.seed)
    counts.unpersist()
    return spark.createDataFrame(list(zip(words, vectors.tolist())), "token string, vec array<double>")


# --- axes and projections --------------------------------------------------------------


def normalized_vectors(vectors: DataFrame) -> DataFrame:
    """Unit-length vectors; an all-zero vector stays all zero."""
    return vectors.select("model", "token", unit(F.col("vec")).alias("unit"))


def anchor_coverage(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Whether each anchor token has a vector in the model its axis uses."""
    model = F.when(F.col("axis") == "premium", F.lit(AXIS_MODELS["premium"])).when(
        F.col("axis") == "pleasure", F.lit(AXIS_MODELS["pleasure"])
    )
    known = fixed_broadcast_tokens(vectors)
    pairs = anchors.select("axis", "low", "high").distinct().withColumn("_model", model)
    low = known.select(F.col("model").alias("_lm"), F.col("token").alias("_lt"), F.lit(True).alias("low_found"))
    high = known.select(F.col("model").alias("_hm"), F.col("token").alias("_ht"), F.lit(True).alias("high_found"))
    return (
        pairs.join(low, (F.col("_model") == F.col("_lm")) & (F.col("low") == F.col("_lt")), "left")
        .join(high, (F.col("_model") == F.col("_hm")) & (F.col("high") == F.col("_ht")), "left")
        .select(
            "axis",
            "low",
            "high",
            F.coalesce("low_found", F.lit(False)).alias("low_found"),
            F.coalesce("high_found", F.lit(False)).alias("high_found"),
        )
    )


def fixed_broadcast_tokens(vectors: DataFrame) -> DataFrame:
    return vectors.select("model", "token").distinct()


def require_anchors(vectors: DataFrame, anchors: DataFrame, axes: tuple[str, ...] = ("premium", "pleasure")) -> None:
    """Fails with every missing anchor token named, before any scoring starts."""
    cover = anchor_coverage(vectors, anchors.filter(F.col("axis").isin(*axes)))
    missing_rows = (
        cover.select("axis", F.col("low").alias("token"), "low_found")
        .filter(~F.col("low_found"))
        .select("axis", "token")
        .unionByName(cover.filter(~F.col("high_found")).select("axis", F.col("high").alias("token")))
        .distinct()
        .orderBy("axis", "token")
        .collect()
    )
    if missing_rows:
        raise MissingAnchorError([(AXIS_MODELS.get(r["axis"], r["axis"]), r["token"]) for r in missing_rows])


def semantic_axis(vectors: DataFrame, anchors: DataFrame, axis: str) -> DataFrame:
    """Mean over anchor pairs of ``u(u(high) - u(low))``; one row (axis, vec)."""
    model = AXIS_MODELS[axis]
    require_anchors(vectors, anchors, (axis,))
    units = vectors.filter(F.col("model") == model).select("token", unit(F.col("vec")).alias("_u")).dropDuplicates(
        ["token"]
    )
    pairs = anchors.filter(F.col("axis") == axis).select("low", "high")
    low = units.select(F.col("token").alias("low"), F.col("_u").alias("_ul"))
    high = units.select(F.col("token").alias("high"), F.col("_u").alias("_uh"))
    diffs = (
        pairs.join(low, "low")
        .join(high, "high")
        .select(unit(minus(F.col("_uh"), F.col("_ul"))).alias("_d"))
    )
    per_position = diffs.select(F.posexplode("_d").alias("position", "value")).groupBy("position").agg(
        F.avg("value").alias("value")
    )
    return per_position.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"]).alias("axis_vec")
    ).select(F.lit(axis).alias("axis"), "axis_vec")


def axis_positions(axis_row: DataFrame) -> DataFrame:
    """(axis, position, value) rows of an axis vector."""
    return axis_row.select("axis", F.posexplode("axis_vec").alias("position", "value")).select(
        "axis", F.col("position").cast("int"), "value"
    )


def project_on_axis(vectors: DataFrame, axis_row: DataFrame, model: str) -> DataFrame:
    """(token, score): the axis dotted with each unit vector of ``model``.

    The axis is one short vector (32 or 8 numbers); it is read once and written into
    the expression as a constant, so scoring is a plain projection with no join.
    """
    axis = axis_row.select("axis_vec").first()["axis_vec"]
    constant = F.array(*[F.lit(float(x)) for x in axis])
    return (
        vectors.filter(F.col("model") == model)
        .select("token", "vec")
        .dropDuplicates(["token"])
        .select("token", dot(constant, unit(F.col("vec"))).alias("score"))
    )


def premium_amplitude(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    axis = semantic_axis(vectors, anchors, "premium")
    return project_on_axis(vectors, axis, AXIS_MODELS["premium"]).select(
        F.col("token").alias("brand_family_"), F.col("score").alias("amplitude")
    )


def min_max_scale(scores: DataFrame, col: str = "score", out: str = "n_score") -> DataFrame:
    """``(x - min) / (max - min)`` over the whole table; NULL when all values tie.

    The two bounds come from one aggregate (combined map-side) and enter the
    expression as constants.
    """
    bounds = scores.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or not hi > lo:
        return scores.withColumn(out, F.lit(None).cast("double"))
    return scores.withColumn(out, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def pleasure_scores(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    axis = semantic_axis(vectors, anchors, "pleasure")
    scored = project_on_axis(vectors, axis, AXIS_MODELS["pleasure"]).withColumnRenamed("token", "family")
    return min_max_scale(scored).select("family", "score", "n_score")


def family_pleasure_scores(families: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores for every family dictionary row, matched by trimmed Chinese name; 0 when unknown."""
    s = scores.select(F.col("family").alias("_family"), F.col("score").alias("_score"), F.col("n_score").alias("_n"))
    joined = families.join(
        s, strip_edges(F.col("family_chn_name")) == F.col("_family"), "left"
    )
    return joined.select(
        "family_code",
        "family_name",
        F.col("family_chn_name").alias("family_name_cn"),
        F.when(F.col("_family").isNull(), F.lit(0.0)).otherwise(F.col("_n")).alias("n_score"),
        F.when(F.col("_family").isNull(), F.lit(0.0)).otherwise(F.col("_score")).alias("score"),
    )
