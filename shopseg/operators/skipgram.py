"""Skip-gram vectors with negative samples, learned from counted neighbours.

A pass over the sentences meets the same pair of neighbouring tokens again and again. So the pairs
are counted once, over all sentences, and each pass goes over the counts, where a pair weighs as much
as all its repeats. A pass then costs what the vocabulary asks for, however long the sentences are.

Counts are whole numbers and each token's step is taken from its own row of counts, so nothing
depends on which task ends first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEGATIVES = 5
#: Negatives are drawn in proportion to occurrences raised to this power.
FLATTENING = 0.75
STEP = 0.1
#: Numbers of a block of count rows that one task unfolds at a time.
BLOCK = 1 << 22


def neighbour_counts(sentences: DataFrame, vocabulary: list[str], window: int) -> DataFrame:
    """(token, neighbours, counts) with tokens as positions in ``vocabulary``; other tokens are skipped.

    Skip-gram draws the reach of each window evenly from 1 to ``window``. So neighbours at distance
    ``d`` are met in ``window - d + 1`` of ``window`` draws, and count that often here.
    """
    size = len(vocabulary)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            lists = batch.column(0)
            found = pc.index_in(pc.list_flatten(lists).cast(pa.string()), value_set=known)
            ids = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            sentence = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
            ids, sentence = ids[ids >= 0], sentence[ids >= 0]
            keys, weights = [], []
            for d in range(1, window + 1):
                key = (ids[:-d] * size + ids[d:])[sentence[:-d] == sentence[d:]]
                key, n = np.unique(key, return_counts=True)
                keys.append(key)
                weights.append(n * (window - d + 1))
            left, right = np.divmod(np.concatenate(keys), size)
            n = np.concatenate(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in ((left, right), (right, left), (n, n))], ["token", "neighbour", "n"]
            )

    counted = sentences.select("tokens").mapInArrow(pairs, "token long, neighbour long, n long")
    row = F.array_sort(F.collect_list(F.struct("neighbour", "n")))
    return (
        counted.groupBy("token", "neighbour").agg(F.sum("n").alias("n"))
        .groupBy("token").agg(row.alias("row"))
        .select("token", F.col("row.neighbour").alias("neighbours"), F.col("row.n").alias("counts"))
    )


def _slopes(counts: DataFrame, vectors: np.ndarray, contexts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the fit improves: for each token, as a centre and as a neighbour of others."""
    drawn = totals**FLATTENING
    drawn = NEGATIVES * drawn / drawn.sum()

    def chance(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = max(1, BLOCK // len(totals))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                token = part["token"].to_numpy()
                met = np.zeros((len(part), len(totals)))
                for line, neighbours, n in zip(met, part["neighbours"], part["counts"]):
                    line[neighbours] = n
                s = chance(vectors[token] @ contexts.T)
                centre = (met * (1 - s) - np.outer(totals[token], drawn) * s) @ contexts
                s = chance(contexts[token] @ vectors.T)
                context = (met * (1 - s) - np.outer(drawn[token], totals) * s) @ vectors
                both = np.hstack([centre, context]) / totals[token][:, None]
                yield pd.DataFrame({"token": token, "slope": list(both)})

    found = counts.mapInPandas(slopes, "token long, slope array<double>").toPandas()
    out = np.zeros((len(totals), 2 * vectors.shape[1]))
    if len(found):
        out[found["token"].to_numpy()] = np.stack(found["slope"].to_numpy())
    return np.hsplit(out, 2)


def fit(counts: DataFrame, size: int, vector_size: int, passes: int, seed: int) -> np.ndarray:
    """One vector for each of ``size`` tokens after ``passes`` over all counts (Adam steps).

    Only the vectors and one total for each token are held outside the tasks.
    """
    totals = np.ones(size)
    for r in counts.select("token", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("total")).collect():
        totals[r["token"]] = r["total"]
    state = np.random.default_rng(seed).normal(0, 1 / np.sqrt(vector_size), (2, size, vector_size))
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for k in range(1, passes + 1):
        slope = np.stack(_slopes(counts, *state, totals))
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        state = state + STEP * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return state[0]
