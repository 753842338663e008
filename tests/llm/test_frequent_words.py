"""The words that the lexicon of the encoder holds."""

from __future__ import annotations

import os

import pytest

from shopseg.llm import bpe


def test_words_up_to_the_limit_by_their_count(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary file")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = [(" ".join(f"word{'abcdefghij'[k]}" for k in range(10) if i % 2**k == 0),) for i in range(512)] + [(None,), ("",)]
    frame = spark.createDataFrame(texts, "text string").repartition(7)
    found = [sorted(w[-1] for w in bpe.frequent_words(frame, vocabulary, limit)) for limit in (0, 3, 8, 100)]
    assert found == [[], list("abc"), list("abcdefgh"), list("abcdefghij")]
    assert bpe.frequent_words(frame.where("false"), vocabulary, 5) == []
