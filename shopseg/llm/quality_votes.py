"""Scores documents for quality by the votes of similar labelled documents.

Byte pairs of a text are counted in hashed cells and reduced to latent-semantic
coordinates found on a bounded sample of labelled texts. Every document is compared with
every sampled one by exact cosine products, in blocks, and the nearest ones vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 2048
BLOCK_ROWS = 500


@dataclass(frozen=True)
class VoteSettings:
    """Bounds of the sample and shape of the vote."""

    per_label: int = 2_000  # labelled documents of each label that are sampled at most
    dimensions: int = 48
    neighbours: int = 15


def pair_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and of lines and words that repeat."""
    data = (text or "").encode()
    profile = np.zeros(CELLS + 3, dtype=np.float32)
    if len(data) < 2:
        return profile
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    cells = ((codes[:-1] * 0x9E3779B1 + codes[1:] * 0x85EBCA77) & 0xFFFFFFFF) >> 21
    profile[:CELLS] = np.bincount(cells, minlength=CELLS) / len(cells)
    lines, words = [x for x in (text or "").split("\n") if x.strip()], (text or "").split()
    profile[CELLS] = 1 - len(set(lines)) / max(1, len(lines))
    pairs = len(words) // 2
    profile[CELLS + 1] = 1 - len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2) if pairs else 0
    profile[CELLS + 2] = 1 / (1 + len(words))
    return np.sqrt(np.clip(profile, 0, None))


def labelled_sample(documents: DataFrame, labels: DataFrame, settings: VoteSettings) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and labels of at most ``per_label`` documents of each label.

    The sample follows a hash of the id, so it is the same in every run.
    """

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pair_profile(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column("quality")], names=["profile", "quality"])

    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    picks = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.per_label) for q in (0, 1)]
    chosen = documents.select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id")
    rows = chosen.select("text", "quality").mapInArrow(profiles, "profile binary, quality int").collect()
    if not rows:
        return None
    # Rows arrive in any order; sorting makes the fit repeat exactly.
    rows = sorted((bytes(r["profile"]), r["quality"]) for r in rows)
    return np.stack([np.frombuffer(r[0], dtype=np.float32) for r in rows]), np.array([r[1] for r in rows], dtype=np.float32)


def score_quality(documents: DataFrame, labels: DataFrame, settings: VoteSettings = VoteSettings()) -> DataFrame:
    """(``doc_id``, ``score``) for every whole document; higher means label 1 is likelier.

    ``labels`` holds the rows to learn from; without any, every score is 0.5. Texts without any
    similar neighbour, such as empty ones, get the score of an even vote over the sample.
    """
    sample = labelled_sample(documents, labels, settings)
    if sample is None:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    profiles, marks = sample
    mean = profiles.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(profiles - mean, rowvar=False) if len(profiles) > 1 else np.eye(profiles.shape[1]))
    axes = vectors[:, np.argsort(values)[::-1][: settings.dimensions]].astype(np.float32)

    def place(rows: np.ndarray) -> np.ndarray:
        found = (rows - mean) @ axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    # At most 2 * per_label short vectors: under a megabyte.
    shared = documents.sparkSession.sparkContext.broadcast((mean, axes, place(profiles), marks))
    near = min(settings.neighbours, len(marks))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes, known, marks = shared.value
        prior = float(marks.mean())
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                found = (np.stack([pair_profile(t.as_py()) for t in part.column("text")]) - mean) @ axes
                found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                cosine = found @ known.T
                nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
                weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 0, None) ** 4
                score = ((weight * marks[nearest]).sum(axis=1) + 0.01 * prior) / (weight.sum(axis=1) + 0.01)
                yield pa.record_batch([part.column("doc_id"), pa.array(score.astype(np.float64))], names=["doc_id", "score"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double"
    return documents.select("doc_id", "text").mapInArrow(vote, schema)


def quality_with_holdout(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all documents after learning from two thirds of the labels.

    A document is held out when the CRC-32 of its id as text leaves remainder 1 by 3, so
    that scores of held-out documents can be compared with their labels.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(documents, labels.where(~held_out))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
