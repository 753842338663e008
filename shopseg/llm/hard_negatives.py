"""Mines hard negatives: rows of another label that are nearly as close to an anchor as its
own positives.

Rows and anchors are packed into tiles of whole numbers. Every tile of anchors meets every
tile of rows once to find the positives, and once more to find the negatives in the window
that each positive sets. Tiles are multiplied by Strassen's method, which is exact here. Each
task keeps only the leaders of each anchor, and such lists merge in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopseg.llm.common import Scratch

ROWS = 4096
ANCHORS = 512
LEAF = 32
LOWEST = np.iinfo(np.int64).min
_TILE = "rows int, ids binary, labels binary, vectors binary, positives binary"


@dataclass(frozen=True)
class Mining:
    """Positives for each anchor, negatives for each positive, and the window of negative
    scores in percent of the positive's score. Components are multiplied by ``scale`` and
    rounded down."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's method; odd sides are padded with zeros.

    Sums may wrap around on the way, yet every entry that fits in 64 bits comes out exact.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def _whole_numbers(column: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors, padded with zeros to one width, and which of them can be used."""
    lengths = np.array([-1 if n is None else n for n in pc.list_value_length(column).to_pylist()])
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(column), max(1, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values  # a missing component is NaN
    with np.errstate(over="ignore", invalid="ignore"):
        matrix = np.floor(matrix * scale)
        usable = (lengths >= 0) & (np.square(matrix).sum(axis=1) < 2.0**62)
    return np.where(usable[:, None], matrix, 0).astype(np.int64), usable


def _tiles(rows: DataFrame, size: int, mining: Mining) -> DataFrame:
    """Packs (``vec_id``, ``label``, ``embedding``, ``found``) into tiles of up to ``size`` rows.

    ``found`` holds score and id of an anchor's positives.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors, usable = _whole_numbers(part.column(2), mining.scale)
                ids, labels = (part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                found = np.full((len(ids), mining.positives, 2), LOWEST)
                for i, pairs in enumerate(part.column(3).to_pylist()):
                    for j, pair in enumerate(pairs or ()):
                        found[i, j] = pair["score"], pair["id"]
                order = np.flatnonzero(usable)[np.argsort(ids[usable], kind="stable")]
                held = [x[order].tobytes() for x in (ids, labels, vectors, found)]
                yield pa.RecordBatch.from_pylist([dict(zip(("rows", "ids", "labels", "vectors", "positives"), (len(order), *held)))], schema=schema)

    schema = pa.schema([("rows", pa.int32()), *((n, pa.binary()) for n in ("ids", "labels", "vectors", "positives"))])
    return rows.select("vec_id", "label", "embedding", "found").mapInArrow(pack, _TILE).where("rows > 0")


def _leaders(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``count`` of each line of scores, the smaller id first where they tie."""
    order = np.lexsort((ids, ~scores), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _positives(scores: np.ndarray, ids: np.ndarray, same: np.ndarray, own: np.ndarray, known: np.ndarray, mining: Mining) -> tuple[np.ndarray, np.ndarray]:
    """Leading rows of an anchor's label, other than itself; rows come in the order of ids."""
    scores = np.where(same & (own[:, None] != ids), scores, LOWEST)
    order = np.argsort(~scores, axis=1, kind="stable")[:, : mining.positives]
    return np.take_along_axis(scores, order, 1)[:, None], ids[order][:, None]


def _negatives(scores: np.ndarray, ids: np.ndarray, same: np.ndarray, own: np.ndarray, known: np.ndarray, mining: Mining) -> tuple[np.ndarray, np.ndarray]:
    """For each positive, the leading rows of other labels within its window of scores."""
    scores = np.where(same, LOWEST, scores)
    order = np.argsort(~scores, axis=1, kind="stable")
    scores, ids = np.take_along_axis(scores, order, 1), ids[order]
    found = np.full((*known.shape[:2], mining.negatives), LOWEST)
    found_ids = np.full_like(found, LOWEST)
    for i, j in zip(*np.nonzero(known[:, :, 0] != LOWEST)):
        positive = int(known[i, j, 0])
        start = np.searchsorted(~scores[i], ~np.int64(positive * mining.high // 100))
        leading = scores[i, start : start + mining.negatives]
        n = np.count_nonzero(leading >= -(-positive * mining.low // 100))
        found[i, j, :n], found_ids[i, j, :n] = leading[:n], ids[i, start : start + n]
    return found, found_ids


def _search(anchors: DataFrame, rows: DataFrame, mining: Mining, find) -> DataFrame:
    """Lets all tiles meet and keeps the leaders (``anchor_id``, ``positive_id``,
    ``positive_score``, ``id``, ``score``) of each task."""
    count = mining.positives if find is _positives else mining.negatives

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                unpacked = [np.frombuffer(pair[n], np.int64) for n in ("a_ids", "a_labels", "a_vectors", "a_positives", "ids", "labels", "vectors")]
                own, own_labels, a, known, ids, labels, b = unpacked
                a, b, known = a.reshape(len(own), -1), b.reshape(len(ids), -1), known.reshape(len(own), -1, 2)
                width = min(a.shape[1], b.shape[1])  # what one of them lacks counts as zero
                scores = multiply(a[:, :width], b[:, :width].T)
                new = find(scores, ids, own_labels[:, None] == labels, own, known, mining)
                if pair["a_ids"] in best:
                    old = best[pair["a_ids"]][:2]
                    new = _leaders(*(np.concatenate(x, axis=-1) for x in zip(old, new)), count)
                best[pair["a_ids"]] = (*new, own, known)
                if len(best) > 64:
                    yield from map(leaders, best.values())
                    best = {}
        yield from map(leaders, best.values())

    def leaders(held: tuple) -> pa.RecordBatch:
        scores, ids, own, known = held
        i, j, k = np.nonzero(scores != LOWEST)
        columns = [own[i], known[i, j, 1], known[i, j, 0], ids[i, j, k], scores[i, j, k]]
        return pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    tiles = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns))
    found = rows.drop("positives").crossJoin(tiles).mapInArrow(meet, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels within the window.

    ``anchors`` are rows of ``embeddings`` (``vec_id``, ``label``, ``embedding``); every row is
    searched for each of them. Rows without id, label or vector, with a missing or infinite
    component, or with vectors so long that scores would not fit in 64 bits take no part. Shorter
    vectors are filled up with zeros. Rows that repeat an id are rows of their own, but make one
    anchor only. Empty tables give no rows.
    """
    scratch = Scratch(embeddings.sparkSession)
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
    nothing = F.lit(None).cast("array<struct<score: long, id: long>>").alias("found")
    rows = scratch.write(_tiles(embeddings.where(usable).select("vec_id", "label", "embedding", nothing), ROWS, mining), "row-tiles")
    own = anchors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    own = scratch.write(own, "anchors")
    parts = max(1, -(-own.count() // ANCHORS))
    tiles = scratch.write(_tiles(own.withColumn("found", nothing).repartition(parts), ANCHORS, mining), "anchor-tiles")
    positives = _search(tiles, rows, mining, _positives).groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("found"))
    with_positives = own.join(positives, F.col("vec_id") == F.col("anchor_id")).repartition(parts)
    tiles = scratch.write(_tiles(with_positives, ANCHORS, mining), "anchor-tiles")
    return _search(tiles, rows, mining, _negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
