"""Every text operator against a plain Python version, on small rows made up for the tests.

The rows hold NULL and empty texts, repeated rows, ties, long words and columns whose names
the operators use themselves.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from shopseg.llm import bpe, jaccard, licenses, quality_rules, quality_votes, secret_scan, sharding, surrogates, warc
from shopseg.llm.components import connected_components
from shopseg.llm.decontamination import build_index, candidate_places, contamination_report, find_contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
BASE = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    None, "", "  \n\t", "One", PASSAGE, f"Été {PASSAGE.upper()}! more. {PASSAGE}", BASE, BASE.upper(), BASE.replace("w60", "x"),
    BASE.replace("w60", "x").replace("w20", "y"), "a b c a b c\na b c a b c\n\n", "Licensed under CC BY-NC 4.0. mit license, MIT License",
    "x" * 5000, "# $ % & " * 40,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "s", 1, 2.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, lang string, source string, n_words int, size double")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_shards_are_gapless_and_grow_only_into_the_new_one(documents, spark):
    rows = sharding.shard_documents(documents).collect()
    assert len(rows) == len(TEXTS) + 1
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
        assert r["size"] == 16 + len((TEXTS[r["doc_id"]] or "").encode()) and r["grown_shard"] in (r["shard"], 40)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    spread = spark.range(20_000).groupBy(sharding.jump_shard(F.col("id"), 10)).count().collect()
    assert len(spread) == 10 and all(1_800 < r["count"] < 2_200 for r in spread)


def test_quality_counts(documents):
    for r in quality_rules.judge_documents(documents).collect():
        text = TEXTS[r["doc_id"]] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r["base_failed"] and r["kept"])


def test_outlier_is_dropped_and_its_neighbours_stay(spark):
    clean = [(i, " ".join(f"word{(i * j) % 97}{j}" for j in range(80 + i)), "en", "s") for i in range(60)]
    junk = (99, " ".join(f"#|w{j}$$" for j in range(100)), "en", "s")
    rows = quality_rules.judge_documents(spark.createDataFrame([*clean, junk], "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in rows.where("NOT kept").collect()] == [99]


def test_benchmark_passages(documents, spark):
    items = {1: PASSAGE, 2: "nothing of this stands anywhere at all in any one of the texts", 3: "One", 4: None}
    windows = {tuple(words(t)[i : i + 10]): k for k, t in items.items() for i in range(max(1, len(words(t)) - 9)) if words(t)}
    report = contamination_report(documents, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    for r in report:
        w, hit, found = words(TEXTS[r["doc_id"]]), set(), set()
        for window, item in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (len(w), len(hit), len(found), digest, bool(hit))
    none = find_contamination(documents, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("benchmark_overlap.n_hit > 0").count() == 0 and "n_words" in none.columns


def test_proximity_allows_words_between(spark):
    terms = spark.createDataFrame([("red", 1), ("car", 2)], "term string, term_id long")
    index = build_index(spark.createDataFrame([(7, "a red and fast car"), (8, "red car")], "doc_id long, text string"), terms)
    rare = spark.createDataFrame([(0, 1, 0, 2, 1)], "run_id long, first long, first_place int, second long, second_place int")
    assert [r["doc_id"] for r in candidate_places(index, rare).collect()] == [8]
    assert {r["doc_id"] for r in candidate_places(index, rare, slack=2).collect()} == {7, 8}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(documents, width, percent):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    parent = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    for r in jaccard.similar_groups(documents, jaccard.Similarity(width, percent)).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), parent[r["doc_id"]])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 80: 80, 90: 80}


def test_surrogates_keep_format_and_identity(spark):
    # Names, addresses and numbers are made up for the test.
    rows = ["a.b1@x.example.com, (269) 555-3296 and 4524132264652876", "A.B1@X.example.com +1 (269) 555-3296", "Mr John Smith, Mrs Ann Smith", None, "", "at 10.1.2.3"]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("n_replaced", F.lit("old"))
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(frame, "key").collect()}
    mail, phone, card = re.fullmatch(r"(\S+@\S+\.example\.org), (\(\d{3}\) \d{3}-\d{4}) and (\d{16})", out[0]).groups()
    assert out[1] == f"{mail} +1 {phone}" and phone != "(269) 555-3296"
    digits = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(card)]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0
    john, ann = re.fullmatch(r"Mr (\w+o \w+), Mrs (\w+ia \w+)", out[2]).groups()
    assert john.split()[1] == ann.split()[1] and "Smith" not in out[2]
    assert out[3] is None and out[4] == "" and re.fullmatch(r"at 2[45]\d\.\d+\.\d+\.\d+", out[5])


def test_surrogates_are_distinct(spark):
    people = spark.range(3000).select(F.lit("address").alias("kind"), F.concat(F.lit("10.0.0."), "id").alias("same"))
    drawn = surrogates.draw_surrogates(people, "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 3000


def test_secrets_are_told_from_long_words(spark):
    # The credentials are made up for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'some words token = "{key(i)}" and internationalisation{"abcdefgh"[i % 8]} here', "s") for i in range(60)] + [(60, None, None)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.where("is_secret").count() == 60 and found.where("is_secret AND length <> 40").count() == 0


def test_licence_phrases_and_rules(documents):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents).collect()}
    r = found[11]
    assert (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) == (3, 2, 9, "cc-by,mit", "cc-by,cc-by-nc,mit")
    assert found[0]["n_base"] == 0 and found[0]["first_word"] is None and found[0]["labels"] == "" and found[4]["n_words"] == 12


def test_archive_round_trip_with_false_records(spark):
    # Deliberately misleading page contents.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: "a", 2: None, 3: "", 4: "é", 5: "a", 6: "WARC/1.1\r\n", 7: f"x{fake}y", 8: "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", 9: fake * 3}
    found = warc.archive_round_trip(spark.createDataFrame([(i, "u\r\nv", h) for i, h in pages.items()], "page_id long, url string, html string").coalesce(1))
    last = {h or "": i for i, h in pages.items()}
    for r in found.collect():
        data, first = (pages[r["page_id"]] or "").encode(), last[pages[r["page_id"]] or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == r["page_id"] else ("revisit", first))
    assert found.count() == len(pages)


def test_tokens_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = [*TEXTS, "It's we'll I'D", "ΟΔΥΣΣΕΥΣ Σ", "a\x1cb", "<|endoftext|>x <|ENDoftext|>", "日本語 12 ½", "é 👩‍👧"]
    rows = bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, with_ids=True).collect()
    for r in rows:
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert r["ids"] == ids and r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_lexicon_finds_its_words_only(tmp_path):
    entries = {w: [i, i + 1][: i % 3] for i, w in enumerate(["", "a", "ab", "abed", "bed", "été", "zed"])}
    (tmp_path / "lexicon").write_bytes(bpe.compile_lexicon(entries))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert all(lexicon.find(w) == ids for w, ids in entries.items()) and lexicon.find("abe") is None and lexicon.find("x") is None


def test_held_out_quality(spark, request):
    folder = os.path.join(request.getfixturevalue("sf001"))
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_votes.quality_with_holdout(documents, labels)
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
