"""Approximate variants within their error bounds, round trips, vector checks and plan shape."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopseg.operators import embeddings as emb
from shopseg.plans import jobs
from shopseg.schemas import CUSTOMER_LABELS
from shopseg.sources.files import read_csv, write_csv
from shopseg.sources.vectors import check_vectors
from tests.conftest import as_multiset


def test_approx_deciles_within_bounds(spark, sf001):
    exact = {(r["member_card"], r["city_code"], r["store_code"]): r for r in jobs.decile_scores(spark, sf001).collect()}
    approx = {(r["member_card"], r["city_code"], r["store_code"]): r for r in jobs.approx_decile_scores(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for score in ("d_score", "f_score", "p_score"):
        differ = defaultdict(int)
        rows = defaultdict(int)
        for k, e in exact.items():
            a = approx[k]
            rows[k[1]] += 1
            assert (a[score] is None) == (e[score] is None)
            if e[score] is not None:
                assert abs(a[score] - e[score]) <= 0.1 + 1e-9
                differ[k[1]] += a[score] != e[score]
        for city, n in rows.items():
            assert differ[city] <= math.ceil(0.02 * n)


def test_approx_distinct_counts_within_bounds(spark, sf001):
    exact = {(r[0], r[1]): r for r in jobs.item_city_stats(spark, sf001).collect()}
    approx = {(r[0], r[1]): r for r in jobs.approx_item_city_distinct_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for col in ("tickets_num", "member_card_num"):
        errors = [abs(approx[k][col] - e[col]) / e[col] for k, e in exact.items()]
        assert max(errors) <= 0.2
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_are_values_near_their_rank(spark, sf001):
    values = jobs.customer_value(spark, sf001).filter(~F.col("store_code").startswith("9") & (F.col("store_code") != "353"))
    by_city = defaultdict(lambda: defaultdict(list))
    for r in values.collect():
        for name in ("value_d", "value_f", "value_p"):
            if r[name] is not None:
                by_city[r["city_code"]][name].append(r[name])
    for r in jobs.approx_value_quantiles(spark, sf001).collect():
        vals = sorted(by_city[r["city_code"]][r["value_name"]])
        n = len(vals)
        assert r["cut"] in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["cut"]]
        assert min(abs(k - r["level"] * n) for k in ranks) <= max(1, 0.01 * n)


def test_labels_csv_round_trip_keeps_odd_values(spark):
    # Made-up label rows with leading zeros, a temporary card and NULL scores.
    rows = [
        ("0000000062", "030", "114", 3, 0.1, None, 1.0, 0.0, 0.25, False, True, False, False, False, None),
        ("12345X", "819", "102", 1, None, 0.30000000000000004, 0.7, 0.9765, 0.0, True, False, False, True, False, "smart"),
    ]
    labels = spark.createDataFrame(rows, CUSTOMER_LABELS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "labels")
    write_csv(labels, path)
    with pytest.raises(Exception):
        write_csv(labels, path)
    write_csv(labels, path, mode="overwrite")
    back = read_csv(spark, path, CUSTOMER_LABELS)
    assert sorted(back.collect()) == sorted(labels.collect())


def test_vector_checks(spark):
    # Made-up vectors: one valid, one of each defect.
    rows = [
        ("family", "ok", [1.0] * 8),
        ("family", "short", [1.0] * 7),
        ("brand_family", "nan", [float("nan")] + [0.0] * 31),
        ("brand_family", "inf", [float("inf")] + [0.0] * 31),
        ("other", "x", [1.0] * 8),
        ("family", "", [1.0] * 8),
        ("family", "zero", [0.0] * 8),
    ]
    df = spark.createDataFrame(rows, "model string, token string, vec array<double>")
    valid, bad = check_vectors(df)
    assert sorted(r["token"] for r in valid.collect()) == ["ok", "zero"]
    assert {r["token"]: r["reason"] for r in bad.collect()} == {
        "short": "bad_length", "nan": "bad_number", "inf": "bad_number", "x": "bad_model", "": "bad_token"
    }


def test_word2vec_is_reproducible_and_covers_vocabulary(spark, sf001):
    plan = jobs.stage_plan(spark, sf001, vectors="trained")
    tokens = emb.family_tokens(plan.training_lines)
    params = plan.config.family_embedding
    corpus = emb.training_corpus(tokens, params.max_sentence_length)
    a = emb.train_embeddings(corpus, params)
    b = emb.train_embeddings(corpus, params)
    assert as_multiset(a.collect(), 12) == as_multiset(b.collect(), 12)
    vocab = {r["token"] for r in emb.vocabulary(tokens, params.min_count).collect()}
    assert {r["token"] for r in a.collect()} == vocab
    assert all(len(r["vec"]) == 8 and all(math.isfinite(x) for x in r["vec"]) for r in a.collect())


@pytest.mark.parametrize("name", ["eligible_receipt_lines", "customer_value", "customer_labels_no_noise", "dashboard_refresh"])
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = jobs.stage_plan(spark, sf001)
    df = {
        "eligible_receipt_lines": lambda: __import__("shopseg.operators.lines", fromlist=["x"]).eligible_receipt_lines(
            plan.t.receipt_lines, plan.t.item_master, plan.config.window_start, plan.config.window_end),
        "customer_value": lambda: __import__("shopseg.operators.value", fromlist=["x"]).customer_value(
            plan.member_tickets, plan.discount_value, plan.finest_value, plan.pleasure_value),
        "customer_labels_no_noise": lambda: plan.segment_flags,
        "dashboard_refresh": lambda: jobs.dashboard_refresh(spark, sf001),
    }[name]()
    text = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    # No step gathers the facts into a single partition, and nothing pairs rows blindly.
    assert "SinglePartition" not in text and "CartesianProduct" not in text
    if name == "eligible_receipt_lines":
        assert "PushedFilters: [IsNotNull(sales_qty)" in df._jdf.queryExecution().executedPlan().toString() or "GreaterThan(sales_qty,0.0)" in text


def test_training_pieces_rebuild_whole_sentences(spark):
    from datetime import datetime, timedelta

    base = datetime(2025, 3, 1)
    rows = [("S1", "HOT", base + timedelta(minutes=i // 3), i // 3, i % 3, f"t{i % 17}") for i in range(2500)]
    rows += [("S1", f"m{j}", base + timedelta(hours=j), j, 1, f"t{j % 5}") for j in range(40)]
    rows += [("S2", "HOT", base, 1, 1, "t1"), ("S2", "HOT", base, 1, 1, "t1")]
    tokens = spark.createDataFrame(
        rows, "store_code string, member_card string, trxn_time timestamp_ntz, ticket_id long, item_id long, token string"
    )
    pieces = emb.training_corpus(tokens, 100).collect()
    assert all(len(p["tokens"]) <= 100 for p in pieces)
    rebuilt = defaultdict(list)
    for p in pieces:
        rebuilt[(p["store_code"], p["member_card"])].extend(p["tokens"])
    whole = {(r["store_code"], r["member_card"]): r["tokens"] for r in emb.purchase_sentences(tokens).collect()}
    assert dict(rebuilt) == whole
    assert len([p for p in pieces if p["member_card"] == "HOT" and p["store_code"] == "S1"]) >= 25


def test_table_modes_and_sources(spark, sf0001):
    from shopseg.sources.files import write_table
    from shopseg.sources.tables import read_source, read_table, table_path

    stores = read_source(spark, "parquet", path=table_path(sf0001, "store_master"), view="stores_view")
    assert spark.sql("SELECT count(*) FROM stores_view").first()[0] == stores.count()
    name = "shopseg_mode_check"
    write_table(stores, name)
    write_table(stores.limit(1), name, "ignore")
    assert read_table(spark, name).count() == stores.count()
    write_table(stores, name, "append")
    assert read_table(spark, name).count() == 2 * stores.count()
    with pytest.raises(Exception):
        write_table(stores, name, "errorifexists")
    with pytest.raises(ValueError):
        write_table(stores, name, "merge")
    write_table(stores, name, "overwrite")
    assert read_table(spark, name).count() == stores.count()


def test_approx_cell_cards_within_bounds(spark, sf001):
    from shopseg.operators import dashboard as dash
    from shopseg.sources.tables import InputTables

    t = InputTables(spark, sf001)
    shoppers = dash.with_format(dash.period_shoppers(t.card_activity, dash.reporting_periods(t.report_periods)), t.store_master)
    cell = ["period_type", *dash.CELL]
    exact = {
        tuple(r[c] for c in cell): (r["cards"], r["total"])
        for r in shoppers.groupBy(*cell).agg(F.countDistinct("member_card").alias("cards"), F.count(F.lit(1)).alias("total")).collect()
    }
    approx = {tuple(r[c] for c in cell): (r["cards"], r["total"]) for r in jobs.approx_period_shopper_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errors = []
    for k, (cards, total) in exact.items():
        assert approx[k][1] == total
        if cards:
            errors.append(abs(approx[k][0] - cards) / cards)
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_label_changes_between_runs(spark, sf001):
    first = jobs.customer_labels(spark, sf001)
    same = jobs.label_changes(first, first).collect()
    assert same and all(r["changed"] == 0 for r in same)
    clean = jobs.customer_labels_no_noise(spark, sf001)
    rows = jobs.label_changes(first, clean).collect()
    assert sum(r["pairs"] for r in rows) == clean.count()
    noisy = jobs.label_noise_sensitivity(spark, sf001).collect()
    assert all(0 <= r["changed"] <= r["pairs"] for r in noisy)
