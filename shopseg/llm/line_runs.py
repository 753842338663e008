"""Removes lines that many documents share, such as menus, notices and licence headers.

What is known about lines is kept as runs: tables sorted by line hash that say in how many
documents a line stands and which of them comes last. Documents arrive in batches. Each batch
is merged against the runs, lines that these already settle are left out, and the rest
becomes a run of its own. Whenever a level holds enough runs, they are merged into one run of
the next level, so a batch meets few runs however many came before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import WHITE, Scratch, let, lower_ascii

RUNS_PER_LEVEL = 3


@dataclass(frozen=True)
class RepeatedLines:
    """From how many characters and documents on a line counts as repeated, and the number of
    batches in which a table is taken."""

    least_chars: int = 40
    least_documents: int = 5
    batches: int = 6


def line_hash(line: Column, least_chars: int) -> Column:
    """Hash of a line without the white space around it and without regard to the case of A to
    Z; NULL for shorter lines."""
    return let(F.btrim(line, F.lit(WHITE)), lambda x: F.when(F.char_length(x) >= least_chars, F.md5(lower_ascii(x))))


class LineRuns:
    """Sorted runs of (``line``, ``documents``, ``last``) by level."""

    def __init__(self, scratch: Scratch, rule: RepeatedLines) -> None:
        self.scratch, self.rule = scratch, rule
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def repeated(self) -> DataFrame | None:
        """(``line``, ``last``) for the lines found in enough documents so far."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.rule.least_documents).select("line", "last") if runs else None

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (``doc_id``, ``line``), each line once for every document.

        A repeated line whose last document comes no later than one that the runs know adds
        nothing, as it is bound to go from this document.
        """
        known = self.repeated()
        if known is not None:
            settled = known.withColumnRenamed("line", "_line")
            lines = lines.join(settled, (F.col("line") == F.col("_line")) & (F.col("last") >= F.col("doc_id")), "left_anti")
        own = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
        self._store(own, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.scratch.write(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)
            self.scratch.drop(*full)


def drop_repeated_lines(documents: DataFrame, rule: RepeatedLines = RepeatedLines()) -> DataFrame:
    """(``doc_id``, ``n_lines``, ``n_dropped``, ``text``) for every row of ``documents``.

    A repeated line stays only in the document with the largest ``doc_id`` that holds it. NULL
    and empty texts are one empty line. A missing ``doc_id`` comes before all others; rows of
    one ``doc_id`` count as documents of their own and keep or lose a line together.
    """
    scratch = Scratch(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    hashes = F.array_distinct(F.array_compact(F.transform(lines, lambda x: line_hash(x, rule.least_chars))))
    batch = F.pmod(F.monotonically_increasing_id(), F.lit(rule.batches)).cast("int")
    found = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), batch.alias("batch"), F.explode(hashes).alias("line"))
    found = scratch.write(found, "lines", partition_by="batch")
    runs = LineRuns(scratch, rule)
    for number in range(rule.batches):
        runs.add(found.where(F.col("batch") == number).select("doc_id", "line"))
    lost = found.join(runs.repeated(), "line").where(~F.col("doc_id").eqNullSafe(F.col("last")))
    # Texts are told apart too, so that rows without an id do not meet in one group.
    lost = lost.groupBy(F.col("doc_id").alias("_id"), "text_hash").agg(F.collect_set("line").alias("lost"))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_hash"))
    rows = rows.join(scratch.write(lost, "lost-lines"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("text_hash")), "left")
    lines = F.split("text", "\n")
    stay = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("lost", line_hash(x, rule.least_chars)), F.lit(False)))
    kept = rows.select("doc_id", "text", F.size(lines).cast("long").alias("n_lines"), F.when(F.col("lost").isNotNull(), stay).alias("stay"))
    return kept.select(
        "doc_id", "n_lines",
        F.coalesce(F.col("n_lines") - F.size("stay"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.array_join("stay", "\n"), "text").alias("text"),
    )
