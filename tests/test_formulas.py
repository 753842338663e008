"""Hand-sized cases for each formula: small frames built here, expected values worked by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopseg.config import SegmentRules
from shopseg.functions.text import brand_family_token, family_token, strip_bracketed, strip_edges
from shopseg.operators import approx as apx
from shopseg.operators import catalog as cat
from shopseg.operators import dashboard as dash
from shopseg.operators import embeddings as emb
from shopseg.operators import joins
from shopseg.operators import segments as seg
from shopseg.operators import value as val


def test_brand_prefix(spark):
    rows = [("F1", d) for d in ("ACME paste", "ACME rinse", "BOLT gel", "BORN gel", "QU", "QUX", "Z")]
    catalog = spark.createDataFrame(rows, "family_code string, item_desc string")
    got = {r["prefix2"]: r["brand_"] for r in cat.infer_brand(catalog).collect()}
    assert got == {"AC": "ACM", "BO": "BO", "QU": "QU", "Z": "Z"}


def test_brand_prefix_counts_code_points_and_ignores_repeats(spark):
    rows = [("F1", "泰佳经典酸奶"), ("F1", "泰佳经典酸奶"), ("F1", "泰佳有机"), ("F2", "　泰佳")]
    catalog = spark.createDataFrame(rows, "family_code string, item_desc string")
    got = {(r["family_code"], r["prefix2"]): r["brand_"] for r in cat.infer_brand(catalog).collect()}
    assert got == {("F1", "泰佳"): "泰佳", ("F2", "　泰"): "　泰佳"}


def test_family_name_merge(spark):
    sold = spark.createDataFrame(
        [
            ("1810", "进口啤酒", "D"),
            ("1811", "国产啤酒(罐)", "D"),
            ("1718", "国产啤酒", "E"),
            ("1713", "进口水", "D"),
            ("1114", "进口牛肉", "D"),
            ("1914", "牙膏（儿童）", "D"),
            ("2199", None, "D"),
        ],
        "family_code string, family_chn_name string, dept_nm_lcl string",
    )
    rules = cat.import_suffix_rules(sold)
    assert sorted(tuple(r) for r in rules.collect()) == [("啤酒", "D"), ("牛肉", "D")]
    got = {r["family_code"]: r["new_family_name"] for r in cat.canonical_family_names(sold, rules).collect()}
    assert got == {
        "1810": "D|啤酒",
        "1811": "D|啤酒",
        "1718": "国产啤酒",
        "1713": "进口水",
        "1114": "牛肉",
        "1914": "牙膏（儿童）",
        "2199": None,
    }


def test_empty_suffix_rule_matches_whole_department(spark):
    sold = spark.createDataFrame(
        [("1", "果汁进口", "D"), ("2", "苹果", "D"), ("3", "苹果", "E")],
        "family_code string, family_chn_name string, dept_nm_lcl string",
    )
    rules = cat.import_suffix_rules(sold)
    got = {r["family_code"]: r["new_family_name"] for r in cat.canonical_family_names(sold, rules).collect()}
    assert got == {"1": "D|", "2": "D|", "3": "苹果"}


def test_text_cleaning(spark):
    # Made-up names exercising padding, brackets, quotes and commas.
    df = spark.createDataFrame(
        [("　 牙膏(大) ", 'A"B,C\'_x ', ' 鲜鱼""，\'"', "杯|壶", "a(b)c|d")],
        "a string, b string, c string, d string, e string",
    )
    r = df.select(
        strip_edges(F.col("a")).alias("a"),
        brand_family_token(F.col("b")).alias("b"),
        family_token(F.col("c")).alias("c"),
        strip_bracketed(F.col("d")).alias("d"),
        strip_bracketed(F.col("e")).alias("e"),
    ).first()
    assert r["a"] == "牙膏(大)"
    assert r["b"] == "ABC_x"
    assert r["c"] == '鲜鱼"'
    assert r["d"] == "杯|壶"
    # From the first opening bracket through the last closing one, the bar included.
    assert r["e"] == "ad"


def test_representative_stores(spark):
    sales = spark.createDataFrame(
        [("T1", "a", 10.0), ("T1", "b", 20.0), ("T1", "c", 30.0), ("T1", "d", 40.0), ("T2", "e", 5.0),
         ("T8", "f", 99.0), ("T2", "g", None)],
        "territory_code string, store_code string, sales_amount double",
    )
    got = sorted(r[0] for r in emb.representative_stores(sales, ("T1", "T2"), ("114",)).collect())
    assert got == ["114", "c", "d", "e"]


def test_pleasure_axis_and_scaling(spark):
    vectors = spark.createDataFrame(
        [("family", "lo", [1.0, 0.0]), ("family", "mid", [3.0, 4.0]), ("family", "hi", [0.0, 1.0])],
        "model string, token string, vec array<double>",
    )
    anchors = spark.createDataFrame([("pleasure", "lo", "hi")], "axis string, low string, high string")
    got = {r["family"]: (round(r["score"], 6), round(r["n_score"], 6)) for r in emb.pleasure_scores(vectors, anchors).collect()}
    assert got == {"lo": (-0.707107, 0.0), "mid": (0.141421, 0.6), "hi": (0.707107, 1.0)}


def test_missing_anchor_names_every_token(spark):
    vectors = spark.createDataFrame([("family", "lo", [1.0, 0.0])], "model string, token string, vec array<double>")
    anchors = spark.createDataFrame([("pleasure", "lo", "hi"), ("pleasure", "x", "lo")], "axis string, low string, high string")
    with pytest.raises(emb.MissingAnchorError) as err:
        emb.pleasure_scores(vectors, anchors)
    assert "hi" in str(err.value) and "x" in str(err.value)


def test_zero_vector_stays_zero(spark):
    vectors = spark.createDataFrame([("family", "z", [0.0, 0.0]), ("family", "v", [3.0, 4.0])], "model string, token string, vec array<double>")
    got = {r["token"]: r["unit"] for r in emb.normalized_vectors(vectors).collect()}
    assert got["z"] == [0.0, 0.0] and got["v"] == pytest.approx([0.6, 0.8])


def _value_lines(spark):
    # ticket, member, item, quantity, amount; one city and one store.
    rows = [(1, "m1", 1, 1.0, 10.0), (2, "m2", 1, 3.0, 15.0), (2, "m2", 2, 1.0, 4.0)]
    data = [
        ("C1", "S1", m, t, i, "10", "FX" if i == 1 else "FY", "B", q, a, a / q) for t, m, i, q, a in rows
    ]
    return spark.createDataFrame(
        data,
        "city_code string, store_code string, member_card string, ticket_id long, item_id long, dept_code string, "
        "family_code string, item_brand string, sales_qty double, sales_amt double, price double",
    )


def test_three_values(spark):
    lines = _value_lines(spark)
    pools = val.city_pools(lines, 1)
    stats = val.item_city_stats(lines)
    catalog = spark.createDataFrame([(1, "BX_x"), (2, "BY_y")], "item_id long, brand_family_ string")
    amplitudes = spark.createDataFrame([("BX_x", 0.5)], "brand_family_ string, amplitude double")
    weights = val.brand_family_weights(lines, pools, catalog)
    scores = spark.createDataFrame([("FX", 1.0), ("FY", 0.0)], "family_code string, n_score double")
    vd = {r[0]: r[2] for r in val.discount_value(lines, stats).collect()}
    vf = {r[0]: r[2] for r in val.finest_value(lines, pools, catalog, amplitudes, weights).collect()}
    vp = {r[0]: r[2] for r in val.pleasure_value(lines, pools, scores, stats).collect()}
    assert vd == pytest.approx({"m1": 0.0, "m2": 0.390499}, abs=1e-6)
    assert vf == pytest.approx({"m1": 0.5, "m2": 0.193426}, abs=1e-6)
    assert vp == pytest.approx({"m1": 1.0, "m2": 0.6}, abs=1e-6)
    tickets = {r[0]: r[3] for r in val.member_tickets(lines).collect()}
    assert tickets == {"m1": 1, "m2": 1}


def test_repeated_line_and_zero_price(spark):
    lines = _value_lines(spark)
    extra = spark.createDataFrame(
        [("C1", "S1", "m2", 2, 2, "10", "FY", "B", 1.0, 4.0, 4.0), ("C1", "S1", "m3", 3, 3, "10", "FY", "B", 1.0, 0.0, 0.0)],
        lines.schema,
    )
    both = lines.unionByName(extra)
    stats = val.item_city_stats(both)
    vd = {r[0]: r[2] for r in val.discount_value(both, stats).collect()}
    # The replay counts in the item statistics (Y now averages 2 per ticket) but
    # collapses among the distinct lines; an item whose top price is 0 has no depth.
    assert vd["m2"] == pytest.approx(0.467245, abs=1e-6)
    assert vd["m3"] is None


@pytest.mark.parametrize(
    "values, scores",
    [
        ([1, 2, 3, 4, 5], [None, 0.3, 0.5, 0.8, 1.0]),
        ([1, 1, 1, 2, 2], [None, None, None, 0.8, 0.8]),
        ([7, 7], [None, None]),
        ([1, None, 2], [None, None, 1.0]),
    ],
)
def test_deciles(spark, values, scores):
    rows = [(f"m{i}", "C", "S", float(v) if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "member_card string, city_code string, store_code string, value_d double")
    got = {r["member_card"]: r["d_score"] for r in seg.decile_scores(df, value_cols=("value_d",)).collect()}
    assert [got[f"m{i}"] for i in range(len(values))] == scores


def test_deciles_monotone_and_partition_independent(spark):
    rows = [(f"m{i}", f"C{i % 3}", "S", float((i * 37) % 101) / 7) for i in range(600)]
    df = spark.createDataFrame(rows, "member_card string, city_code string, store_code string, value_d double")
    a = seg.decile_scores(df.repartition(5), value_cols=("value_d",)).collect()
    b = seg.decile_scores(df.repartition(1), value_cols=("value_d",)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for city in ("C0", "C1", "C2"):
        pts = sorted((r["value_d"], r["d_score"] or 0) for r in a if r["city_code"] == city)
        assert all(x[1] <= y[1] for x, y in zip(pts, pts[1:]))


def test_rows_are_not_moved_for_their_deciles(spark, capsys):
    rows = [(f"m{i}", "C", "S", float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "member_card string, city_code string, store_code string, value_d double")
    seg.decile_scores(df, value_cols=("value_d",)).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(city_code" in plan
    assert "hashpartitioning(member_card" not in plan


LABEL_CASES = [
    # value_d, value_f, d, f, p, label
    (0.1, 0.1, 0.1, 1.0, 0.5, "smart"),
    (0.1, 0.1, 0.1, 1.0, 1.0, "pleasure"),
    (0.1, 0.8, 0.7, 1.0, 0.5, "finest"),
    (0.8, 0.8, 1.0, 1.0, 0.5, "bargain"),
    (0.1, 0.1, 0.1, 0.2, 0.1, "quick"),
    (0.5, 0.1, 1.0, 0.5, 0.5, None),
    (0.0, 0.1, None, 0.5, 0.1, None),
]


def test_labels_without_noise(spark):
    rows = [(f"m{i}", "C", "S", 1, vd, vf, d, f, p) for i, (vd, vf, d, f, p, _) in enumerate(LABEL_CASES)]
    df = spark.createDataFrame(
        rows,
        "member_card string, city_code string, store_code string, ticket_num int, value_d double, value_f double, "
        "d_score double, f_score double, p_score double",
    )
    out = {r["member_card"]: r for r in seg.assign_labels(seg.segment_flags(df, SegmentRules())).collect()}
    assert [out[f"m{i}"]["label"] for i in range(len(LABEL_CASES))] == [c[-1] for c in LABEL_CASES]
    assert out["m0"]["s_score"] == pytest.approx(0.9765, abs=1e-4)
    assert out["m4"]["q_score"] == pytest.approx(0.8276, abs=1e-4)


def test_noise_is_bounded_and_reproducible(spark):
    rows = [(f"m{i}", "C", "S", 1, 0.1, 0.1, 0.1, 0.9, 0.1) for i in range(200)]
    df = spark.createDataFrame(
        rows,
        "member_card string, city_code string, store_code string, ticket_num int, value_d double, value_f double, "
        "d_score double, f_score double, p_score double",
    )
    noisy = SegmentRules(noise=True, seed=7)
    a = seg.segment_flags(df, noisy).orderBy("member_card").collect()
    b = seg.segment_flags(df, noisy).orderBy("member_card").collect()
    clean = seg.segment_flags(df, SegmentRules()).orderBy("member_card").collect()
    assert a == b
    for x, c in zip(a, clean):
        assert x["s_score"] == 0 or abs(x["s_score"] - c["s_score"]) <= 0.01 + 1e-12
        assert x["q_score"] == 0 or abs(x["q_score"] - c["q_score"]) <= 0.1 + 1e-12
    assert len({round(x["q_score"], 9) for x in a}) > 100


def test_dashboard_shares(spark):
    activity = spark.createDataFrame(
        [
            ("c1", "B", "S1", "T", "Cat", date(2025, 6, 2)),
            ("c1", "B", "S1", "T", "Cat", date(2025, 6, 3)),
            ("c2", "B", "S1", "T", "Cat", date(2025, 6, 2)),
            ("c3", "B", "S1", "T", "Cat", date(2025, 6, 2)),
            ("c4", "B", "S1", "T", "Cat", date(2025, 6, 2)),
            ("c5", "B", "S1", "T", "Cat", date(2025, 6, 10)),
            ("c6", "B", "S9", "T", "Cat", date(2025, 6, 2)),
            ("c7", "B", "S1", "T", None, date(2025, 6, 2)),
        ],
        "card_account string, brandname string, store_code string, territoryname string, categoryname string, ticket_date date",
    )
    labels = spark.createDataFrame(
        [("c1", "S1", "smart"), ("c2", "S1", "smart"), ("c3", "S1", "quick")],
        "member_card string, store_code string, label string",
    )
    stores = spark.createDataFrame([("S1", "HYPER")], "store_code string, store_format string")
    period = dash.explicit_period(spark, "P", date(2025, 6, 1), date(2025, 6, 10))
    got = {(r["store_format"], r["label"]): (r["number"], r["perct"]) for r in dash.dashboard(activity, labels, stores, period).collect()}
    assert got == {
        ("HYPER", "smart"): (2, 0.5),
        ("HYPER", "quick"): (1, 0.25),
        ("HYPER", "others"): (1, 0.25),
        (None, "others"): (1, None),
    }


def test_reporting_periods(spark):
    req = spark.createDataFrame(
        [("WTD", date(2019, 3, 26), None, None), ("L4W", date(2019, 3, 26), None, None),
         ("L3M", date(2019, 3, 26), None, None), ("L3M", date(2019, 3, 26), None, None),
         ("L1Y", date(2019, 3, 26), None, None), ("PROMO", date(2019, 3, 26), date(2019, 1, 5), date(2019, 1, 9)),
         ("ODD", date(2019, 3, 26), None, None)],
        "period_type string, as_of date, date_start date, date_end date",
    )
    got = {r[0]: (r[1], r[2]) for r in dash.reporting_periods(req).collect()}
    assert got == {
        "WTD": (date(2019, 3, 25), date(2019, 3, 26)),
        "L4W": (date(2019, 2, 25), date(2019, 3, 25)),
        "L3M": (date(2018, 12, 1), date(2019, 3, 1)),
        "L1Y": (date(2018, 1, 1), date(2019, 1, 1)),
        "PROMO": (date(2019, 1, 5), date(2019, 1, 9)),
    }


def test_clock_time(spark):
    from datetime import datetime

    from shopseg.operators.lines import clock_time

    df = spark.createDataFrame(
        [(datetime(2025, 1, 5, 0, 0, 0),), (datetime(2025, 1, 5, 9, 7, 3),), (datetime(2025, 1, 5, 23, 59, 59),), (None,)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(clock_time(F.col("ts"))).collect()]
    assert got == ["00:00:00", "09:07:03", "23:59:59", None]


def test_lines_are_dealt_by_rows_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 10)
    rows = [("C1", i % 3, i // 2, f"m{i % 4}", float(i), 2.0) for i in range(200)]
    lines = spark.createDataFrame(rows, "city_code string, item_id long, ticket_id long, member_card string, price double, sales_qty double")
    stats = val.item_city_stats(lines)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(city_code#" in plan and ", 20)" in plan
    assert "Expand" not in plan
    got = {r["item_id"]: (r["max_price"], r["tickets_num"], r["member_card_num"], r["total_num"]) for r in stats.collect()}
    assert got == {0: (198.0, 67, 4, 134.0), 1: (199.0, 67, 4, 134.0), 2: (197.0, 66, 4, 132.0)}


def test_items_with_two_catalogue_rows_count_both_once(spark):
    lines = spark.createDataFrame(
        [("C1", "S", 1, 7, "m"), ("C1", "S", 1, 7, "m"), ("C1", "S", 2, 8, "m"), ("C1", "S", 2, 9, "m")],
        "city_code string, store_code string, ticket_id long, item_id long, member_card string",
    )
    pools = spark.createDataFrame([("C1", 0)], "city_code string, pool_id int")
    catalog = spark.createDataFrame([(7, "A"), (7, "B"), (7, "B"), (8, "A"), (8, None)], "item_id long, brand_family_ string")
    amplitudes = spark.createDataFrame([("A", 1.0), ("B", -0.5)], "brand_family_ string, amplitude double")
    weights = spark.createDataFrame([(0, "A", 1.0), (0, "B", 2.0)], "pool_id int, brand_family string, weight double")
    (row,) = val.finest_value(lines, pools, catalog, amplitudes, weights).collect()
    assert row["value_f"] == pytest.approx((1.0 - 1.0 + 1.0) / (1.0 + 2.0 + 1.0))


def test_sketches_are_made_after_the_shuffle(spark):
    rows = [("C1", i % 3, i // 2, f"m{i % 4}", 2.0) for i in range(60)]
    lines = spark.createDataFrame(rows, "city_code string, item_id long, ticket_id long, member_card string, sales_qty double")
    stats = apx.approx_item_city_stats(lines)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1
    assert sorted(r["member_card_num"] for r in stats.collect()) == [4, 4, 4]


def test_a_visit_is_moved_once_for_all_its_periods(spark, capsys):
    visits = [("m1", date(2025, 6, 1)), ("m1", date(2025, 6, 9)), ("m2", date(2025, 6, 9)), (None, date(2025, 6, 1)), ("m3", date(2025, 7, 1))]
    activity = spark.createDataFrame(
        [(card, "B", "S", "T", "C", day) for card, day in visits],
        "card_account string, brandname string, store_code string, territoryname string, categoryname string, ticket_date date",
    )
    spans = [("MONTH", date(2025, 6, 1), date(2025, 7, 1)), ("DAY", date(2025, 6, 1), date(2025, 6, 2)), (None, date(2025, 6, 9), date(2025, 6, 10))]
    periods = spark.createDataFrame(spans, "period_type string, date_start date, date_end date")
    found = dash.period_shoppers(activity, periods)
    got = sorted((str(r["period_type"]), str(r["member_card"])) for r in found.collect())
    assert got == [("DAY", "None"), ("DAY", "m1"), ("MONTH", "None"), ("MONTH", "m1"), ("MONTH", "m2"), ("None", "m1"), ("None", "m2")]
    assert dash.period_shoppers(activity, periods.limit(0)).count() == 0
    found.explain()
    assert "hashpartitioning(period_type" not in capsys.readouterr().out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_brands_are_inferred_from_items_without_sorting_lines(spark):
    rows = [(1, None, "abcd", "F1"), (1, None, "abcd", "F1"), (2, None, "abce", "F1"), (3, None, None, "F1")]
    lines = spark.createDataFrame(rows, "item_id long, item_brand string, item_desc string, family_code string")
    families = spark.createDataFrame([("F1", "n1")], "family_code string, family_chn_name string")
    items = cat.sold_items(lines, families)
    assert sorted(r["item_id"] for r in items.collect()) == [1, 2]
    brands = cat.infer_brand(items)
    assert "keys=[item_id" in _plan(brands)
    assert [tuple(r) for r in brands.collect()] == [("F1", "ab", "abc")]


def test_tickets_are_counted_where_their_lines_were_dealt(spark):
    rows = [("m1", "C1", "S1", t // 2) for t in range(6)] + [("m1", "C1", "S2", 9), ("m2", None, "S1", 9)]
    lines = spark.createDataFrame(rows, "member_card string, city_code string, store_code string, ticket_id long")
    tickets = val.member_tickets(lines)
    assert _plan(tickets).count("Exchange") == _plan(tickets).count("REPARTITION_BY_NUM") == 1
    assert sorted(map(tuple, tickets.collect())) == [("m1", "C1", "S1", 3), ("m1", "C1", "S2", 1)]


def test_lines_are_moved_once_for_their_premium_value(spark):
    lines = _value_lines(spark)
    pools = val.city_pools(lines)
    catalog = spark.createDataFrame([(1, "X_n"), (2, "Y_n")], "item_id long, brand_family_ string")
    amplitudes = spark.createDataFrame([("X_n", 0.5)], "brand_family_ string, amplitude double")
    weights = spark.createDataFrame([(0, "X_n", 1.0), (0, "Y_n", 1.0)], "pool_id int, brand_family string, weight double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(val.finest_value(lines, pools, catalog, amplitudes, weights))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [p for p in plan.splitlines() if "Exchange hashpartitioning(pool_id" in p and ", item_id" in p]
    assert len(moved) == 2 and all("REPARTITION_BY_NUM" in p for p in moved)
