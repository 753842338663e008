"""Exact Jaccard join of word shingles over all documents, by vertical partitioning.

Every shingle has a place in one global order (its hash), and the order is cut into
fragments. Two sets that differ in at most d shingles agree completely in at least one of
more than d fragments, so documents that share the content of a fragment are the only
candidates. Their partial overlaps are then counted fragment by fragment and summed.

Groups of near copies are never expanded into all pairs. Within a fragment every document
is first compared with one other only. Documents that are not connected by then are paired
over their rarest shingles. No link that could connect two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.common import Scratch, scratch_table
from shopseg.llm.components import connected_components
from shopseg.llm.hashing import STEP, hash_runs, mix

PARTS = 8
#: Size classes grow by a quarter each; 128 of them reach beyond any text.
CLASSES = 128
BLOCK_BYTES = 1 << 20
#: Marks of fragments are compared in so many turns.
TURNS = 2
#: So many sets are remembered by a task, which lists equal ones once.
SETS_REMEMBERED = 200_000
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words and the least similarity, in percent, that links two texts."""

    words: int = 5
    percent: int = 80


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in UTF-8 text, A to Z lower-cased."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):  # blocks end at white space, so no word is cut
            space = next((i for i in range(end, len(data)) if _WHITE[data[i]]), len(data))
            end = space
        words, first, _ = hash_runs(np.frombuffer(data[at:end].lower(), dtype=np.uint8), _WHITE)
        hashes.append(words)
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text. A text of fewer words is one
    shingle; one without words has none."""
    encoded = [(t or "").encode() for t in texts]
    hashes, starts = word_hashes(b" ".join(encoded))
    bounds = np.cumsum([0] + [len(e) + 1 for e in encoded])
    cuts = np.searchsorted(starts, bounds)
    joined = mix(hashes, 1)
    for k in range(1, words):
        joined = mix(joined[:-1] * STEP + hashes[k:], 1) if len(joined) > 1 else joined[:0]
    sets = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = mix(np.array([short * STEP + h]), 2)[0]
            sets.append(np.array([short], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _level(size: int) -> tuple[int, int]:
    """Number and upper end of the size class that holds ``size``."""
    number, low = 0, 1
    while True:
        high = max(low + 1, -(-low * 5 // 4))
        if size < high:
            return number, high - 1
        number, low = number + 1, high


def _class_plan(high: int, percent: int) -> tuple[int, int, int]:
    """(fragments, empty fragments allowed for, further agreements) for a size class.

    Similar sets of at most ``high`` shingles differ in ``differ`` of them at most, so they
    agree in all fragments but that many.
    """
    differ = 2 * high * (100 - percent) // (100 + percent)
    if not differ:
        return 1, 0, 0
    count = differ + 1
    empty = int(np.ceil(2.5 * count * np.exp(-high * 0.8 / count)))
    return count + empty + count // 4, empty, count // 4


@lru_cache(maxsize=4096)
def _fragments(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(class, fragments, empty ones allowed for) for each size class in which a set of this
    size can meet a similar one."""
    found, at = [], size
    while True:
        number, high = _level(at)
        found.append((number, *_class_plan(high, percent)[:2]))
        if high >= size * 100 // percent:
            return tuple(found)
        at = high + 1


def _further_agreements(percent: int) -> list[int]:
    """By size class: in how many fragments more than one similar sets agree."""
    found, low = [], 1
    for _ in range(CLASSES):
        high = _level(low)[1]
        found.append(_class_plan(high, percent)[2])
        low = high + 1
    return found


def signatures(items: np.ndarray, percent: int) -> np.ndarray:
    """One number for the content of each fragment, in every size class that matters; its
    lowest bits are the class. Empty fragments are left out unless a set has more of them
    than are allowed for."""
    out = []
    for number, count, allowed in _fragments(len(items), percent) if len(items) else ():
        place = ((mix(items, 3) >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        content = np.add.reduceat(mix(items, 4)[order], first)
        marks = mix(content ^ mix(place[first], 5), 6)
        if count - len(first) > allowed:
            marks = np.concatenate((marks, mix(np.setdiff1d(np.arange(count, dtype=np.uint64), place[first]), 7)))
        out.append((marks & ~np.uint64(CLASSES - 1)) | np.uint64(number))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of a batch in slices of about ``BLOCK_BYTES``."""
    texts, first, size = batch.column(column), 0, 0
    rows: list[str | None] = []
    for i in range(len(texts)):
        rows.append(texts[i].as_py())
        size += len(rows[-1] or "")
        if size >= BLOCK_BYTES:
            yield first, rows
            first, rows, size = i + 1, [], 0
    if rows:
        yield first, rows


def set_number(items: np.ndarray) -> int | None:
    """A number that equal sets share; None for an empty set."""
    if not len(items):
        return None
    total = mix(items, 8).sum(dtype=np.uint64) + np.uint64(len(items))
    return int(mix(np.array([total])).view(np.int64)[0])


def describe_sets(documents: DataFrame, similar: Similarity) -> DataFrame:
    """Per document: size of its shingle set and ``set_id`` (equal for equal sets, NULL for
    empty ones)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_blocks(batch, "text"):
                sets = shingle_sets(texts, similar.words)
                ids = pa.array([set_number(x) for x in sets], pa.int64())
                yield pa.record_batch([batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()), ids], names=["doc_id", "n_shingles", "set_id"])

    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long")


def _shared_marks(documents: DataFrame, similar: Similarity, turn: int) -> DataFrame:
    """(``mark``, ``set_id``, ``size``, ``sets``) for the fragments that several sets share.

    Only every ``TURNS``th mark is looked at in one turn, so that few are on disk at once.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in _text_blocks(batch, "text"):
                named = {i: s for s in shingle_sets(texts, similar.words) if (i := set_number(s)) is not None and i not in seen}
                seen = (seen if len(seen) < SETS_REMEMBERED else set()) | named.keys()
                signed = [signatures(s, similar.percent) for s in named.values()]
                signed = [m[(m >> np.uint64(40)) % np.uint64(TURNS) == turn].view(np.int64) for m in signed]
                if signed:
                    n = [len(m) for m in signed]
                    held = (np.concatenate(signed), np.repeat(list(named), n), np.repeat([len(s) for s in named.values()], n))
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in held], names=["mark", "set_id", "size"])

    marks = documents.select("text").mapInArrow(mark, "mark long, set_id long, size long").repartition("mark").distinct()
    return marks.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("mark"))).where("sets > 1")


def _set_parts(documents: DataFrame, similar: Similarity) -> DataFrame:
    """The shingles of every document, cut into ``PARTS`` ranges of the global order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // PARTS for i in range(1, PARTS)], dtype=np.uint64)
        for batch in batches:
            for first, texts in _text_blocks(batch, "text"):
                sets = shingle_sets(texts, similar.words)
                ids = [i for x in sets for i in [set_number(x)] * PARTS]
                cuts = np.concatenate([np.diff(np.concatenate(([0], np.searchsorted(s, edges), [len(s)]))) for s in sets])
                offsets = np.concatenate(([0], np.cumsum(cuts))).astype(np.int32)
                items = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
                parts = np.tile(np.arange(PARTS, dtype=np.int32), len(sets))
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(parts), items], names=["set_id", "part", "items"])

    return documents.select("text").mapInArrow(cut, "set_id long, part int, items array<long>")


def _linked(pairs: DataFrame, parts: DataFrame, similar: Similarity) -> DataFrame:
    """Those of the pairs (``a``, ``b``, with sizes) whose summed overlap is large enough."""
    left = parts.select(F.col("set_id").alias("a"), "part", F.col("items").alias("a_items"))
    right = parts.select(F.col("set_id").alias("b"), "part", F.col("items").alias("b_items"))
    each = pairs.join(left, "a").join(right, ["b", "part"])
    overlap = each.select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_items", "b_items")).alias("common"))
    total = overlap.groupBy("a", "b", "a_size", "b_size").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= similar.percent * (F.col("a_size") + F.col("b_size") - F.col("common"))).select("a", "b")


def _selective(shared: DataFrame, similar: Similarity) -> DataFrame:
    """Leaves out the most widely shared fragments that each set can spare.

    Similar sets agree in at least g + 1 fragments of a size class. Without the g most
    common of its shared fragments, each of the two still has the rarest one they agree in.
    Sets that share a common passage only have no fragments left.
    """
    spare = F.get(F.lit(_further_agreements(similar.percent)), F.col("mark").bitwiseAND(F.lit(CLASSES - 1)).cast("int"))
    own = Window.partitionBy("set_id", F.col("mark").bitwiseAND(F.lit(CLASSES - 1)))
    ranked = shared.withColumns({
        "rank": F.row_number().over(own.orderBy("sets", "mark")),
        "all": F.count(F.lit(1)).over(own),
    })
    return ranked.where(F.col("rank") <= F.col("all") - spare).select("mark", "set_id", "size")


def _rare_pairs(sets: DataFrame, parts: DataFrame, similar: Similarity) -> DataFrame:
    """Pairs of ``sets`` (``set_id``, ``size``, ``component``) in different components that
    share one of their rarest shingles.

    Two similar sets have an overlap of at least o shingles, so each has at most size - o that
    the other lacks. In an order that both follow, the first shingle they share is therefore
    among the first size - o + 1 of either. With rare shingles first, the text that a large
    group has in common brings few pairs. Most of these fall to a bitmap: each shingle flips
    one of 256 bits of its set, so two sets differ in at least as many shingles as bits.
    """
    p = similar.percent
    items = sets.join(parts, "set_id").select("set_id", "size", "component", F.explode("items").alias("item"))
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = items.groupBy("set_id").agg(*[
        F.coalesce(F.bit_xor(F.expr(f"if((shiftright(item, 6) & 3) = {k}, shiftleft(1L, cast(item & 63 AS int)), 0L)")), F.lit(0)).alias(f"bits{k}")
        for k in range(4)
    ])
    own = Window.partitionBy("set_id")
    ranked = items.join(shared, "item").withColumn(  # shingles of one set only come first
        "place", F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "item"))
    )
    first = ranked.where(f"place <= size - ceil({p} * size / 100) + 1").drop("n").join(bits, "set_id")
    first = scratch_table(first.select("item", *[c for c in first.columns if c != "item"]), "rare-shingles")
    # The largest component of a shingle meets the others, but not itself.
    each = first.groupBy("item", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = each.groupBy("item").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("several"))
    a = first.join(largest.where("several > 1"), "item").where("component <> largest").drop("largest", "several")
    a = a.toDF("item", *[f"a_{c}" for c in a.columns[1:]])
    b = first.toDF("item", *[f"b_{c}" for c in first.columns[1:]])
    overlap = f"ceil({p} * (a_size + b_size) / {100 + p})"
    differ = " + ".join(f"bit_count(a_bits{k} ^ b_bits{k})" for k in range(4))
    met = a.join(b, "item").where(
        f"a_component <> b_component AND a_place <= a_size - {overlap} + 1 AND b_place <= b_size - {overlap} + 1"
        f" AND {differ} <= a_size + b_size - 2 * {overlap}"
    )
    return _ordered(met, "a_set_id", "a_size", "b_set_id", "b_size")


def _ordered(pairs: DataFrame, x: str, x_size: str, y: str, y_size: str) -> DataFrame:
    """Pairs as (``a``, ``b``, ``a_size``, ``b_size``) with the smaller number first."""
    return pairs.select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"),
        F.expr(f"if({x} < {y}, {x_size}, {y_size})").alias("a_size"), F.expr(f"if({x} < {y}, {y_size}, {x_size})").alias("b_size"),
    )


def similar_groups(documents: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``documents``.

    The component is the smallest ``doc_id`` that can be reached over links. Documents
    without words (NULL and blank texts) link with nothing. Rows that repeat a text or a
    ``doc_id`` are fine; a NULL ``doc_id`` belongs to the component of its text.
    """
    scratch = Scratch(documents.sparkSession)
    described = scratch.write(describe_sets(documents, similar), "shingle-sets")
    classes = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least_id"))
    turns = [scratch.write(_shared_marks(documents, similar, turn), "marks") for turn in range(TURNS)]
    shared = scratch.write(_selective(reduce(DataFrame.union, turns), similar), "shared-fragments")
    scratch.drop(*turns)
    members = classes.join(shared.select("set_id").distinct(), "set_id").select(F.col("least_id").alias("_member")).distinct()
    texts = documents.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("_member")), "left_semi")
    parts = scratch.write(_set_parts(texts, similar).dropDuplicates(["set_id", "part"]), "set-parts")
    close = f"100 * least(a_size, b_size) >= {similar.percent} * greatest(a_size, b_size)"
    # One set of each fragment meets the others.
    hub = Window.partitionBy("mark").orderBy(F.xxhash64("set_id"))
    met = shared.select("set_id", "size", *[F.first(c).over(hub).alias(f"h_{c}") for c in ("set_id", "size")])
    pairs = _ordered(met.where("set_id <> h_set_id"), "set_id", "size", "h_set_id", "h_size")
    groups = connected_components(_linked(pairs.where(close).distinct(), parts, similar))
    # Sets that share a fragment and are not connected yet are paired over rare shingles.
    named = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    several = named.groupBy("mark").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("mark")
    waiting = scratch.write(named.join(several, "mark").select("set_id", "size", "component").distinct(), "unconnected-sets")
    groups = _join_groups(groups, _rare_pairs(waiting, parts, similar).where(close).distinct(), parts, similar, scratch)
    return _name_components(described, groups)


def _join_groups(groups: DataFrame, pairs: DataFrame, parts: DataFrame, similar: Similarity, scratch: Scratch) -> DataFrame:
    """The groups after all ``pairs`` that link have joined them.

    Pairs are compared in rounds, first one for each set and then more and more. Pairs whose
    sets are in one group by then are left out, as their link would change nothing.
    """
    each = 1
    waiting = scratch.write(pairs, "pairs")
    while not waiting.isEmpty():
        place = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("b"), "b"))
        placed = scratch.write(waiting.withColumn("place", place), "pairs")
        found = _linked(placed.where(F.col("place") <= each).drop("place"), parts, similar)
        old = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(old.union(found))
        rest = placed.where(F.col("place") > each).drop("place")
        for side in ("a", "b"):
            own = groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
            rest = rest.join(own, side, "left").withColumn(f"{side}_group", F.coalesce(f"{side}_group", side))
        scratch.drop(waiting)
        waiting = scratch.write(rest.where("a_group <> b_group").select("a", "b", "a_size", "b_size"), "pairs")
        each *= 8
    return groups


def _name_components(described: DataFrame, groups: DataFrame) -> DataFrame:
    """Replaces component numbers by the smallest document of each component."""
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    sets = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(names, "component").select("set_id", "component_id")
    full = described.where("set_id IS NOT NULL").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
    return full.union(described.where("set_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
