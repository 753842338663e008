"""Line runs, phrase mining and hard negatives against plain versions, on rows made up for the
tests: NULL, empty and long texts, ties, repeated rows, missing ids and columns of clashing names."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from shopseg.llm import phrases
from shopseg.llm.hard_negatives import Mining, mine_hard_negatives, multiply
from shopseg.llm.line_runs import RepeatedLines, drop_repeated_lines
from shopseg.llm.phrases import Collocations, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "All rights reserved by the owner of this page"
DOCUMENTS = "doc_id long, text string, lang string, n_lines int, rank int"


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = [f"own line {i} that nobody else has in this table\n\t{NOTICE if i % 2 else NOTICE.upper()} \nshort\nshort\n" for i in range(9)]
    rows = [(i, t, "en", 1, 1) for i, t in enumerate(texts)] + [(20, None, None, 1, 1), (21, "", "en", 1, 1), (None, texts[0], "en", 1, 1), (8, texts[8], "en", 1, 1)]
    rule = RepeatedLines(least_documents=4, batches=3)
    got = [tuple(r) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCUMENTS), rule).collect()]
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i == 8 or x.strip().lower() != NOTICE.lower()]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def plain_phrases(rows, rule):
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            found[lang].update(tuple(w[i : i + k]) for k in range(1, rule.words + 1) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        scored = []
        for p, a in f.items():
            inside = [b for q, b in f.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and a >= rule.least and 100 * max(inside, default=0) < rule.absorbed * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[: rule.report], 1):
            yield lang, rank, p.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_phrases_equal_plain_counts(spark, monkeypatch, block):
    draw = random.Random(5)
    words = ["New", "York", "city", "été", "the", "of", "a", "x" * 90]
    texts = ["".join(draw.choice(words) + draw.choice("    \t\n.") for _ in range(draw.randrange(60))) for _ in range(60)]
    rows = [(i, t, draw.choice(["en", "fr", None]), 1, 1) for i, t in enumerate(texts + [None, "", " \n. ", texts[0], texts[0]])]
    rule = Collocations(least=6, report=25)
    for text in texts[:3]:  # blocks share words, so phrases across their borders are counted once
        monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
        marks = np.full(phrases.SLOTS, 7, np.uint8)
        counts = collections.Counter()
        for size, _, n in phrases.count_phrases(text.encode(), "en", 4, True, marks):
            counts[size] += int(n.sum())
        pieces = [len(re.findall(r"[^ \t]+", p)) for p in re.split(r"[.\n]", text)]
        assert [counts[k] for k in (1, 2, 3, 4)] == [sum(max(0, n - k + 1) for n in pieces) for k in (1, 2, 3, 4)]
    got = [tuple(r) for r in mine_phrases(spark.createDataFrame(rows, DOCUMENTS), rule).collect()]
    assert got and sorted(got) == sorted(plain_phrases([(r[2], r[1]) for r in rows], rule))


def test_strassen_is_exact():
    draw = np.random.default_rng(3)
    for n, k, m in ((1, 1, 1), (70, 131, 99), (64, 65, 33)):
        a, b = draw.integers(-(2**28), 2**28, (n, k)), draw.integers(-(2**28), 2**28, (k, m))
        assert (multiply(a, b) == a @ b).all()


def test_hard_negatives_equal_plain_search(spark):
    draw = random.Random(8)
    rows = [(i, draw.randrange(3), [draw.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)], "x") for i in range(80)]
    odd = [(100, None, [1.0] * 6, "x"), (101, 1, None, "x"), (102, 1, [1.0, None], "x"), (103, 1, [math.inf] * 6, "x"), (104, 2, [1.0, 0.5], "x"), (105, 2, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, score string")
    got = [tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 10 = 0"), Mining(positives=3, negatives=4)).collect()]
    used = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows + odd[4:]]
    want = []
    for i, label, v in (r for r in used if r[0] % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, l) for j, l, w in used)
        for p, j in [(-s, j) for s, j, l in scores if l == label and j != i][:3]:
            near = [(-s, q) for s, q, l in scores if l != label and 30 * p <= -100 * s <= 90 * p][:4]
            want += [(i, j, rank, q, p, s) for rank, (s, q) in enumerate(near, 1)]
    assert want and sorted(got) == sorted(want)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert drop_repeated_lines(documents).isEmpty() and mine_phrases(documents).isEmpty()
    assert mine_hard_negatives(vectors, vectors).isEmpty()
