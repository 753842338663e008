"""Personal data and its surrogates; all people and numbers are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shopseg.llm import surrogates


def test_enough_surnames_for_a_large_corpus(spark):
    people = spark.range(70_000).select(F.lit("name-latin-m").alias("kind"), F.concat(F.lit("smith"), "id").alias("same"))
    drawn = surrogates.draw_surrogates(people, "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 70_000


def replaced(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.replace_personal_data(frame, "key").collect()
    return [(r["text"], r["n_replaced"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_whole_names_and_later_mentions(spark):
    texts = [
        "Mr John Michael Smith met Mr John Q. Smith. Later John Smith left; SMITH's hat stayed.", "Mr O'Brien, Frau Müller-Lüdenscheidt and Herr von Braun",
        "John Smith alone", "Mr J. R. Smith",
    ]
    (first, n), (second, m), (third, k), (fourth, _) = replaced(spark, texts)
    john, smith = re.fullmatch(r"Mr (\w+o) \w+o (\w+) met Mr \1 [A-PR-Z]\. \2\. Later \1 \2 left; [A-Z]+'s hat stayed\.", first).groups()
    assert smith.upper() in first and n == 4 and not {"john", "smith", "michael"} & set(re.findall(r"\w+", first.lower()))
    assert re.fullmatch(r"Mr [A-Z][a-z]+, Frau [A-Z][a-z]+ and Herr von [A-Z][a-z]+", second) and "Braun" not in second and m == 3
    assert (third, k) == (texts[2], 0) and re.fullmatch(rf"Mr [A-IK-Z]\. [A-QS-Z]\. {smith}", fourth)


def test_phone_numbers_of_other_countries(spark):
    numbers = ["+44 20 7946 0958", "+49 30 1234567", "+33 1 23 45 67 89", "+34 612 34 56 78", "+44 (0)20 7946 0958", "020 7946 0958", "01 23 45 67 89"]
    # German numbers have no fixed length, so digits right after one would belong to it.
    texts = [f"call {n} {'now' if n.startswith('+49') else '200 times'}" for n in numbers]
    out = [text for text, _ in replaced(spark, texts)]
    layout = lambda text: re.sub(r"\d", "0", text)
    for number, old, new in zip(numbers, texts, out):
        kept = 3 if number.startswith("+") else 1
        assert layout(new) == layout(old) and number not in new and new[: 5 + kept] == old[: 5 + kept] and new[-9:].split()[1:] == old[-9:].split()[1:]
    digits = [re.sub(r"\D", "", text.removesuffix("200 times")) for text in out]
    assert digits[0][2:] == digits[4][3:] == digits[5][1:] and digits[2][2:] == digits[6][1:]
