"""Drops documents whose text statistics are outliers in their language and source.

Simple counts of each text are turned into a vector of logarithms. For every language and
source, the mean and covariance of the most central three quarters of the documents are
found by repeated concentration steps (minimum covariance determinant), so that junk does
not shape the yardstick it is measured by. A document goes when its Mahalanobis distance
is far beyond what a normal spread allows. Everything is built from Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import let, scratch_table, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class OutlierRule:
    """Settings of the robust estimate and of the cut."""

    central: float = 0.75  # share of a group that shapes its estimate
    steps: int = 3  # concentration steps
    prior_rows: float = 50.0  # weight of the language's estimate in that of a source
    floor: float = 0.15  # least standard deviation of a statistic, in logarithms
    cut: float = 100.0  # largest squared distance that is kept: ten standard deviations


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the list."""

    def count(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            last = F.size(rows) - 1
            same = F.filter(
                F.sequence(F.lit(0), last),
                lambda k: ((k > 0) & (rows[F.greatest(k - 1, F.lit(0))]["g"] == rows[k]["g"]))
                | ((k < last) & (rows[F.least(k + 1, last)]["g"] == rows[k]["g"])),
            )
            starts = F.sort_array(F.transform(same, lambda k: rows[k]["i"]))
            zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(
                starts,
                zero,
                lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")),
                lambda s: s["n"],
            )

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(let(placed, twice))

    def grams(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    return let(words, lambda w: F.when(F.size(w) < 3, F.lit(0)).otherwise(let(grams(w), count)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds the counts of every whole text; NULL and empty texts count nothing."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = documents.withColumn("_words", words_of(F.col("text"))).withColumn("_lines", lines)
    return counted.select(
        *[documents[c] for c in documents.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(text, F.lit(r"[.,;:!?]")).cast("long").alias("n_marks"),
    )


def base_failed() -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def statistic_vector() -> list[Column]:
    """Logarithms of rates per word. A usual rate is added to each, so that one mark more or
    less in a clean text, short or long, changes little."""

    def rate(count: str, usual: float) -> Column:
        return F.log(F.col(count) / (F.col("n_words") + 20) + usual)

    return [
        rate("word_chars", 1.0),
        rate("n_symbols", 0.05),
        rate("n_dup_lines", 0.02),
        rate("n_repeat_words", 0.1),
        rate("n_upper", 0.1),
        rate("n_marks", 0.1),
    ]


def _moments(rows: DataFrame, keys: list[str], d: int) -> DataFrame:
    """Count, sums and sums of products by group; combined before the shuffle."""
    sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(d)]
    products = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"), *sums, *products)


def _estimate(moments: DataFrame, rule: OutlierRule, d: int) -> DataFrame:
    """Means and the Cholesky factor of the covariance for each language and source, steadied
    by those of the whole language so that small groups have an estimate too."""
    names = ["n", *[f"s{i}" for i in range(d)], *[f"p{i}_{j}" for i in range(d) for j in range(i + 1)]]
    whole = moments.groupBy("lang").agg(*[F.sum(c).alias(f"w_{c}") for c in names]).withColumnRenamed("lang", "w_lang")
    both = moments.join(whole, F.col("lang").eqNullSafe(F.col("w_lang")))
    weight = F.lit(rule.prior_rows) / F.col("w_n")
    mixed = both.select("lang", "source", *[(F.col(c) + weight * F.col(f"w_{c}")).alias(c) for c in names])
    mixed = mixed.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(d)})
    for i in range(d):
        for j in range(i + 1):
            value = F.col(f"p{i}_{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            for k in range(j):
                value = value - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + rule.floor**2)
            else:
                value = value / F.col(f"l{j}_{j}")
            mixed = mixed.withColumn(f"l{i}_{j}", value)
    keep = [f"m{i}" for i in range(d)] + [f"l{i}_{j}" for i in range(d) for j in range(i + 1)]
    return mixed.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), *keep)


def _measure(rows: DataFrame, model: DataFrame, d: int) -> DataFrame:
    """Adds the squared Mahalanobis distance of every row from its group."""
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    out = rows.join(model, same, "left")
    for i in range(d):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}_{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", value / F.col(f"l{i}_{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(1, d)), F.col("y0") * F.col("y0"))
    return out.select(*rows.columns, distance.alias("distance"))


def measure_outliers(statistics: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Adds ``distance`` to written statistics; rows that fail the base rule have none.

    NULL languages and sources form groups of their own.
    """
    d = len(statistic_vector())
    rows = statistics.withColumns({f"x{i}": c for i, c in enumerate(statistic_vector())})
    fit = rows.where(~base_failed()).select("lang", "source", *[f"x{i}" for i in range(d)])
    # The first estimate is taken from rows near the median of every statistic.
    middle = fit.groupBy("lang", "source").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 200).alias(f"q{i}") for i in range(d)])
    middle = middle.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    start = middle.select(
        "g_lang",
        "g_source",
        *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(d)],
        *[
            (F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(rule.floor)) if i == j else F.lit(0.0)).alias(f"l{i}_{j}")
            for i in range(d)
            for j in range(i + 1)
        ],
    )
    model = scratch_table(start, "outlier-model")
    for _ in range(rule.steps):
        measured = _measure(fit, model, d)
        limits = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", rule.central, 1000).alias("limit"))
        limits = limits.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
        same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
        central = measured.join(scratch_table(limits, "outlier-limits"), same).where(F.col("distance") <= F.col("limit"))
        model = scratch_table(_estimate(_moments(central, ["lang", "source"], d), rule, d), "outlier-model")
    return _measure(rows, model, d).drop(*[f"x{i}" for i in range(d)])


def judge_documents(documents: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Counts, base verdict and final verdict for every document; texts are not returned.

    A document is kept when it passes the base rule and lies within the cut of its group.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    columns = documents.select("doc_id", "lang", "source", "text")
    statistics = scratch_table(text_statistics(columns).drop("text"), "text-statistics")
    measured = measure_outliers(statistics, rule)
    failed = base_failed()
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.coalesce(F.col("distance"), F.lit(0.0)) <= rule.cut)).alias("kept"),
        "distance",
    )
