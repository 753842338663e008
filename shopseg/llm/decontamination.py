"""Finds benchmark passages in training documents with a positional inverted index.

The index stores where every benchmark term stands in every document. A window of ten
benchmark words is looked up by its two rarest terms: their position lists, shifted by
the terms' places in the window, must meet in one document. What remains is compared
word by word with the document, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import WORD, let, lower_ascii, scratch_table

WINDOW = 10


def tokens(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every run of ``width`` consecutive words of an item; a shorter item is one run.

    Items without words have no runs. Equal runs of one item are kept once.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, width))).alias("run"))
    return runs.distinct().withColumn("run_id", F.monotonically_increasing_id())


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term_id``, ``doc_id``, ``at``) of the given terms in all documents.

    ``terms`` has distinct ``term`` and ``term_id``. Each task writes the postings of its
    own documents, so building the index needs no shuffle while the terms are few enough
    for Spark to broadcast them.
    """
    placed = documents.select("doc_id", F.posexplode(tokens(F.col("text"))).alias("at", "term"))
    return placed.join(terms, "term").select("term_id", "doc_id", "at")


def rarest_terms(windows: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of every window with their places in it; windows with a term
    that no document has are left out, as they occur nowhere."""
    counts = terms.join(index.groupBy("term_id").agg(F.count(F.lit(1)).alias("n")), "term_id", "left")
    placed = windows.select("run_id", F.posexplode("run").alias("place", "term")).join(counts, "term")
    found = placed.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term_id"))).alias("t")
    ).where(F.col("t")[0]["n"] > 0)
    second = F.when(F.size("t") > 1, F.get("t", F.lit(1))).otherwise(F.col("t")[0])
    return found.select(
        "run_id",
        F.col("t")[0]["term_id"].alias("first"), F.col("t")[0]["place"].alias("first_place"),
        second["term_id"].alias("second"), second["place"].alias("second_place"),
    )


def candidate_places(index: DataFrame, rare: DataFrame, slack: int = 0) -> DataFrame:
    """Where the two rarest terms of a window meet: (``run_id``, ``doc_id``, ``start``).

    With ``slack`` 0 they stand exactly as far apart as in the window; a larger value also
    finds places where they are up to that many words nearer or farther (proximity search).
    """
    starts = index.join(rare, F.col("term_id") == F.col("first")).select(
        "run_id", "doc_id", (F.col("at") - F.col("first_place")).alias("start"), "second", "second_place"
    ).where(F.col("start") >= 0)
    due = F.col("start") + F.col("second_place")
    starts = starts.withColumn("due", F.explode(F.sequence(due - slack, due + slack)) if slack else due)
    others = index.join(rare.select(F.col("second").alias("term_id")).distinct(), "term_id", "left_semi")
    others = others.select(F.col("term_id").alias("o_term"), F.col("doc_id").alias("o_doc"), F.col("at").alias("o_at"))
    meet = (F.col("second") == F.col("o_term")) & F.col("doc_id").eqNullSafe(F.col("o_doc")) & (F.col("due") == F.col("o_at"))
    return starts.join(others, meet, "left_semi").select("run_id", "doc_id", "start").distinct()


def _covered(spans: Column) -> Column:
    """Number of positions inside sorted (start, length) spans, each counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], F.least(span["start"], end))).alias("n"))

    return F.aggregate(spans, zero, add, lambda s: s["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """All columns of ``documents`` and, for each row, how much of it is benchmark text.

    Adds the struct ``benchmark_overlap`` with ``n_words``, ``n_hit`` (words inside any window
    found) and ``items`` (ids of the items found, distinct); a column of that name is replaced. NULL and empty texts have no words. Rows that
    repeat a ``doc_id`` are each compared with their own text. An empty benchmark marks
    nothing.
    """
    windows = scratch_table(item_windows(benchmark, width), "windows")
    terms = windows.select(F.explode("run").alias("term")).distinct().withColumn("term_id", F.monotonically_increasing_id())
    terms = scratch_table(terms, "terms")
    index = scratch_table(build_index(documents, terms), "postings")
    rare = scratch_table(rarest_terms(windows, terms, index), "rarest-terms")
    places = candidate_places(index, rare).join(windows, "run_id")
    found = places.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "run", "item_id")).alias("_places")
    )
    found = scratch_table(found, "places")
    rows = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")

    def check(w: Column) -> Column:
        held = F.filter("_places", lambda p: F.slice(w, p["start"] + 1, F.size(p["run"])) == p["run"])
        spans = F.sort_array(F.transform(held, lambda p: F.struct(p["start"].alias("start"), F.size(p["run"]).alias("length"))))
        return F.struct(
            F.size(w).alias("n_words"),
            F.coalesce(_covered(spans), F.lit(0)).alias("n_hit"),
            F.coalesce(F.array_distinct(F.transform(held, lambda p: p["item_id"])), F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")).alias("items"),
        )

    checked = rows.withColumn("benchmark_overlap", let(tokens(F.col("text")), check))
    return checked.select(*[c for c in documents.columns if c != "benchmark_overlap"], "benchmark_overlap")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: counts, and a digest of the ids of the benchmark items found."""
    found = find_contamination(documents.select("doc_id", "text"), benchmark)
    found = found.select("doc_id", "benchmark_overlap.*")
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
