"""Secrets in texts without white space; the credentials are made up for the test."""

from __future__ import annotations

import hashlib

from shopseg.llm import secret_scan


def test_every_long_token_of_a_word_is_judged(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [
        (1, f'{{"client_id":"{key(1)[:20]}","client_secret":"{key(2)}","page_mark":"{key(3)}"}}', "s"),
        (2, f"https://example.com/some/long/path?token={key(4)}", "s"),
        (3, f'{{"aws_secret_access_key":"{key(5)}"}}', "s"),
    ]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", ["some"])
    named = {r["token"]: (r["named"], r["assigned"]) for r in found.collect()}
    assert named[key(2)] == named[key(4)] == named[key(5)] == (1, 1)
    assert named[key(1)[:20]] == named[key(3)] == (0, 1) and "com/some/long/path" in named
