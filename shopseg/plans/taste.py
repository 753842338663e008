"""Trial of the vector training: are dear products told from cheap ones?"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.config import MODEL_BRAND_FAMILY, EmbeddingParams
from shopseg.operators import embeddings as emb
from shopseg.sources.storage import remove_folder, write_stage
from shopseg.sources.vectors import load_vectors, save_vectors


def score_new_vectors(tokens: DataFrame, anchors: DataFrame, params: EmbeddingParams, path: str) -> DataFrame:
    """Trains vectors on purchases, saves them at ``path`` and scores each product from there.

    ``tokens`` are purchases as ``token_lines`` gives them, ``anchors`` pairs of a cheap and a
    dear product. Returns occurrences and premium amplitude of every product that is frequent
    enough for a vector. An anchor without one is an error that names it.
    """
    # Written once, as training reads it several times.
    sentences = f"{path}-sentences-{uuid.uuid4().hex}"
    corpus = write_stage(emb.training_corpus(tokens, params.max_sentence_length), sentences)
    trained = emb.train_embeddings(corpus, params)
    remove_folder(tokens.sparkSession, sentences)
    save_vectors(trained.withColumn("model", F.lit(MODEL_BRAND_FAMILY)), path, mode="overwrite")
    amplitudes = emb.premium_amplitude(load_vectors(tokens.sparkSession, path), anchors)
    return emb.vocabulary(tokens, params.min_count).join(
        amplitudes.withColumnRenamed("brand_family_", "token"), "token"
    ).select("token", "occurrences", "amplitude")
