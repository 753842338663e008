"""Finds phrases whose words stand together far more often than their parts do apart.

Phrases are counted by dynamic itemset counting. The documents are dealt into shards that are
scanned in a circle. Single words are counted from the first scan on. A longer phrase joins
in as soon as the phrases without its last and without its first word have been found often
enough, and leaves when every shard has been scanned once for it. So several lengths are
counted in the same scan, every count is exact, and rare phrases are mostly never counted.

What is known to be frequent reaches the scans as a filter of fixed size. Phrases that share
a slot of it may be counted needlessly, which costs time but changes no result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.common import Scratch
from shopseg.llm.hashing import STEP, hash_runs, mix

SHARDS = 3
SLOTS = 1 << 23
BLOCK_BYTES = 2 << 20
NEVER = -1
#: Marks of a slot: it holds a frequent phrase, one that became frequent within the last circle,
#: or one that is being counted.
FREQUENT, RECENT, RUNNING = np.array([1, 2, 4], np.uint8)
BREAKS = b".,;:!?\n\x0b\x0c\r"
_GAP_BYTE = re.compile(b"[" + re.escape(BREAKS) + rb" \t]")
_GAP = np.isin(np.arange(256), list(BREAKS + b" \t"))
_BREAK = np.isin(np.arange(256), list(BREAKS))
_KEY = ["lang", "size", "phrase"]


@dataclass(frozen=True)
class Collocations:
    """Longest phrase in words, least number of occurrences, the share in percent of its
    occurrences from which a longer phrase replaces a shorter one, and rows for each language."""

    words: int = 4
    least: int = 30
    absorbed: int = 80
    report: int = 2000


class ScanFilter:
    """What is known of the phrases in each slot: the last scan that made one of them frequent,
    and whether one is being counted at present."""

    def __init__(self) -> None:
        self.last = np.full(SLOTS, NEVER, np.int16)
        self.running = np.zeros(SLOTS, bool)

    def update(self, slots: pa.Table, scan: int) -> None:
        slot, frequent = (slots.column(c).to_numpy() for c in ("slot", "frequent"))
        self.last[slot[frequent]] = scan
        self.running[:] = False
        self.running[slot[~frequent]] = True

    def starts(self, scan: int) -> bool:
        """Whether a phrase may still have to be counted from this scan on."""
        return scan < SHARDS or scan <= int(self.last.max()) + SHARDS

    def more(self, scan: int) -> bool:
        """Whether there is anything left to count."""
        return self.starts(scan) or bool(self.running.any())

    def marks(self, scan: int) -> np.ndarray:
        """Marks for a scan. Few slots have any, so the array packs well."""
        recent = (self.last != NEVER) & (self.last + SHARDS >= scan)
        return (self.last != NEVER) * FREQUENT | recent * RECENT | self.running * RUNNING


def chosen(own: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Which phrases a scan counts, given their marks and those of the phrases a word shorter:
    both longest parts are frequent, and one became so within the last circle."""
    head, tail = parts[:-1], parts[1:]
    return (head & tail & FREQUENT & (head | tail) >> 1 | own & RUNNING) > 0


def _lengthen(shorter: np.ndarray, last_word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of the phrase without its last word."""
    return mix(shorter * STEP + last_word, 1)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _language_seed(lang: str) -> np.uint64:
    data = np.frombuffer(lang.encode(), dtype=np.uint8)
    return hash_runs(data, np.zeros(256, bool))[0][0] if len(data) else np.uint64(0)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of word hashes as one binary value."""
    n, width = rows.shape
    offsets = np.arange(n + 1, dtype=np.int32) * 8 * width
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def count_phrases(text: bytes, lang: str, words: int, singles: bool, marks: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(words, phrases, occurrences) for the phrases of ``text`` that a scan counts, given
    its marks; ``singles`` says whether it counts single words.

    A phrase is the hashes of its words, eight bytes each; a single word is followed by its
    letters. Size 0 is the number of all words. Long texts are taken in blocks, which share
    the last words of the block before.
    """
    text, seed = text.lower(), _language_seed(lang)
    hashes, pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at, piece = 0, 0
    while at < len(text):
        found = _GAP_BYTE.search(text, min(at + BLOCK_BYTES, len(text)))
        end = found.start() if found else len(text)
        block = np.frombuffer(text, np.uint8, end - at, at)
        new, first, last = hash_runs(block, _GAP)
        before = np.concatenate(([0], np.cumsum(_BREAK[block]))) + piece
        shared = len(hashes)
        hashes, pieces = np.concatenate((hashes, new)), np.concatenate((pieces, before[first]))
        piece = before[-1]
        if singles and len(new):
            yield 0, pa.array([b""], pa.binary()), np.array([len(new)])
            each, where, n = np.unique(new, return_index=True, return_counts=True)
            letters = zip(each, first[where] + at, last[where] + at)
            yield 1, pa.array([h.tobytes() + text[a:b] for h, a, b in letters], pa.binary()), n
        longer = mix(hashes ^ seed, 2)
        own = marks[_slots(longer)]
        for size in range(2, words + 1):
            if len(hashes) < size:
                break
            longer = _lengthen(longer[:-1], hashes[size - 1 :])
            parts, own = own, marks[_slots(longer)]
            taken = chosen(own, parts) & (pieces[: 1 - size] == pieces[size - 1 :])
            taken[: max(0, shared - size + 1)] = False
            here = np.flatnonzero(taken)
            if len(here):
                _, where, n = np.unique(longer[here], return_index=True, return_counts=True)
                yield size, _binary(np.lib.stride_tricks.sliding_window_view(hashes, size)[here[where]]), n
        hashes, pieces, at = hashes[-(words - 1) :], pieces[-(words - 1) :], end


def _scan_shard(shard: DataFrame, rule: Collocations, scan: int, shared: Broadcast) -> DataFrame:
    """Occurrences (``lang``, ``size``, ``phrase``, ``n``) in one shard, in parts; ``shared`` is
    the packed marks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                texts.setdefault(lang.as_py(), []).append(text.as_py())
            for lang, own in texts.items():
                for size, phrases, n in count_phrases(b"\n".join(own), lang, rule.words, scan < SHARDS, marks):
                    columns = [pa.array([lang] * len(n)), pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n, pa.int64())]
                    yield pa.record_batch(columns, names=[*_KEY, "n"])

    return shard.select("lang", "text").mapInArrow(count, "lang string, size int, phrase binary, n long")


def _merge(known: DataFrame | None, found: DataFrame, rule: Collocations, scan: int, starts: bool) -> DataFrame:
    """Counts after a scan. ``since`` is the scan from which on a phrase is counted, ``frequent``
    the one after which it was found often enough.

    A phrase with enough occurrences in a circle of shards has a shard from which on its count
    never falls behind an even share of them. So one that falls behind is dropped, and starts
    again in a later shard if there is need. Single words are kept for the first circle.
    """
    since = F.when(F.col("size") < 2, 0).otherwise(scan)
    rows = found.select(*_KEY, F.lit(0).cast("long").alias("n"), F.lit(None).cast("int").alias("since"), F.lit(None).cast("int").alias("frequent"), F.col("n").alias("new"))
    if known is not None:
        rows = known.withColumn("new", F.lit(0).cast("long")).union(rows)
    merged = rows.groupBy(*_KEY).agg(F.sum("n").alias("n"), F.max("since").alias("since"), F.max("frequent").alias("frequent"), F.sum("new").alias("new"))
    merged = merged.withColumn("since", F.coalesce("since", since) if starts else F.col("since")).where("since IS NOT NULL")
    scans = F.lit(scan + 1) - F.col("since")
    merged = merged.withColumn("n", F.col("n") + F.when(scans <= SHARDS, F.col("new")).otherwise(0))
    merged = merged.withColumn("frequent", F.coalesce("frequent", F.when(F.col("n") >= rule.least, scan)))
    enough = F.col("n") * SHARDS >= F.least(scans, F.lit(SHARDS)) * rule.least
    return merged.where(enough | (F.col("size") == 0) | (F.col("size") == 1) & (scans < SHARDS)).drop("new")


def _phrase_slots(known: DataFrame, rule: Collocations, scan: int) -> pa.Table:
    """Slots of the phrases that this scan made frequent and that may be part of longer ones
    (``frequent``), and of those that the next scan has to go on counting."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["phrases"], np.uint64).reshape(-1, row["size"])
                longer = mix(words[:, 0] ^ _language_seed(row["lang"]), 2)
                for k in range(1, row["size"]):
                    longer = _lengthen(longer, words[:, k])
                found = np.unique(_slots(longer))
                yield pa.record_batch([pa.array(found), pa.array(np.full(len(found), row["frequent"]))], names=["slot", "frequent"])

    frequent = (F.col("frequent") == scan) & (F.col("size") < rule.words)
    running = (F.col("size") > 1) & (F.col("since") + SHARDS > scan + 1)
    uses = F.array_compact(F.array(F.when(frequent, True), F.when(running, False)))
    listed = known.where("size > 0").select("lang", "size", F.expr("substring(phrase, 1, 8 * size)").alias("phrase"), F.explode(uses).alias("frequent"))
    groups = listed.groupBy("lang", "size", "frequent", F.pmod(F.xxhash64("phrase"), F.lit(1024)).alias("part"))
    packed = groups.agg(F.expr("unhex(array_join(collect_list(hex(phrase)), ''))").alias("phrases"))
    return packed.drop("part").mapInArrow(slots, "slot long, frequent boolean").distinct().toArrow()


def frequent_phrases(documents: DataFrame, rule: Collocations, scratch: Scratch) -> DataFrame:
    """(``lang``, ``size``, ``phrase``, ``n``) for every phrase found at least ``rule.least``
    times; size 0 holds the number of all words of a language."""
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int").alias("shard"),
    )
    shards = scratch.write(texts, "phrase-shards", partition_by="shard")
    known, scan, counted = None, 0, ScanFilter()
    while counted.more(scan):
        shared = documents.sparkSession.sparkContext.broadcast(zlib.compress(counted.marks(scan), 1))
        found = _scan_shard(shards.where(F.col("shard") == scan % SHARDS), rule, scan, shared)
        merged = scratch.write(_merge(known, found, rule, scan, counted.starts(scan)), "phrase-counts")
        shared.destroy()
        if known is not None:
            scratch.drop(known)
        known = merged
        counted.update(_phrase_slots(known, rule, scan), scan)
        scan += 1
    scratch.drop(shards)
    return known.where((F.col("size") == 0) | (F.col("n") >= rule.least)).select(*_KEY, "n")


def _part(phrase: str, first: str, words: str) -> F.Column:
    """``words`` words of a phrase from word ``first`` on, counted from 0."""
    return F.expr(f"substring({phrase}, 8 * ({first}) + 1, 8 * ({words}))")


def mine_phrases(documents: DataFrame, rule: Collocations = Collocations()) -> DataFrame:
    """The most telling phrases of each language of ``documents`` (``lang``, ``text``).

    Words are told apart by 64-bit hashes. A phrase is scored by how often it occurs (``a``)
    against its parts (``l``, ``r``), cut where that is lowest. A phrase that mostly occurs inside a longer one is left
    out. Rows without a language count as ``und``; NULL and blank texts hold no words, and an
    empty table gives no rows. Repeated rows count as often as they occur.
    """
    scratch = Scratch(documents.sparkSession)
    counts = scratch.write(frequent_phrases(documents, rule, scratch), "frequent-phrases")
    parts = counts.where("size > 0").select("lang", _part("phrase", "0", "size").alias("part"), F.col("n").alias("part_n"))
    phrases = counts.where("size > 1")
    cut = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    sides = cut.select("lang", "phrase", "size", "n", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _part("phrase", "0", "cut").alias("part")),
        F.struct(F.lit(False).alias("left"), _part("phrase", "cut", "size - cut").alias("part")),
    )).alias("side")).select("lang", "phrase", "size", "n", "cut", "side.*")
    known = sides.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "size", "n", "cut").agg(
        F.sum(F.expr("if(left, part_n, 0)")).alias("l"), F.sum(F.expr("if(left, 0, part_n)")).alias("r")
    )
    score = F.expr("(cast(n AS decimal(19, 0)) * 2000000) div (cast(l AS decimal(19, 0)) + r)")
    best = known.groupBy("lang", "phrase", "size", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(0, size - k), i -> substring(phrase, 8 * i + 1, 8 * k))))"
    )).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = best.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * cast(longer AS decimal(19, 0)) < {rule.absorbed} * cast(a AS decimal(19, 0))")
    left = left.select("lang", "phrase", "size", "a", "best.l", "best.r", "best.score")
    # Leaders of random groups first, so that no task ranks a whole language.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        place = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"))
        left = left.withColumn("rank", F.rank().over(place)).where(F.col("rank") <= rule.report).drop("rank")
    left = scratch.write(left, "leading-phrases")
    letters = counts.where("size = 1").select("lang", F.expr("substring(phrase, 1, 8)").alias("word"), F.expr("cast(substring(phrase, 9) AS string)").alias("letters"))
    words = left.select("lang", "phrase", F.posexplode(F.expr("transform(sequence(0, size - 1), i -> substring(phrase, 8 * i + 1, 8))")).alias("place", "word"))
    names = words.join(letters, ["lang", "word"]).groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("place", "letters"))).alias("words"))
    named = left.join(names, ["lang", "phrase"]).withColumn("phrase", F.array_join("words.letters", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("size = 0").select("lang", F.col("n"))
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= rule.report)
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
