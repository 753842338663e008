"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

Jobs that publish a table write it under the session's shared folder (see
``shopseg.sources.storage``) in a folder fixed by the job name and the input folder,
so that reruns replace their own output.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.config import DEFAULT_CONFIG, MODEL_BRAND_FAMILY, MODEL_FAMILY, SegmentConfig, SegmentRules
from shopseg.functions.text import brand_family_token
from shopseg.operators import approx as apx
from shopseg.operators import catalog as cat
from shopseg.operators import dashboard as dash
from shopseg.operators import embeddings as emb
from shopseg.operators import lines as ln
from shopseg.operators import segments as seg
from shopseg.operators import value as val
from shopseg.operators.joins import fixed_broadcast
from shopseg.plans.segmentation import Segmentation, publish_dashboard
from shopseg.schemas import CUSTOMER_LABELS
from shopseg.sources.files import read_csv, write_csv
from shopseg.sources.storage import input_state, is_complete, run_dir, write_parquet, write_stage
from shopseg.sources.tables import InputTables
from shopseg.sources.vectors import check_vectors, save_vectors

NO_NOISE = DEFAULT_CONFIG
WITH_NOISE = DEFAULT_CONFIG.with_(rules=SegmentRules(noise=True))
POOL_TEN = DEFAULT_CONFIG.with_(pool_size=10)


def _tables(spark: SparkSession, folder: str) -> InputTables:
    return InputTables(spark, folder)


# Shared stage folders belong to one process, so concurrent processes never write the
# same folder.
_PROCESS_TOKEN = uuid.uuid4().hex


def stage_plan(spark: SparkSession, folder: str, config: SegmentConfig = DEFAULT_CONFIG, vectors: str = "saved") -> Segmentation:
    """A plan whose stages (lines, catalogue, values, labels...) are written once each
    as they are first used, so that later stages start from files instead of re-running
    the whole lineage. Jobs of one process over the same input and configuration share
    these stage tables."""
    stage_dir = run_dir(spark, "stages", folder, input_state(spark, folder), config.lines_key(), _PROCESS_TOKEN)
    return Segmentation(_tables(spark, folder), config, vectors, stage_dir=stage_dir, share=True)


def _publish(spark: SparkSession, df: DataFrame, folder: str, job: str, table: str) -> DataFrame:
    return write_stage(df, f"{run_dir(spark, job, folder)}/{table}")


# --- dimensions and lines ----------------------------------------------------------------


def current_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each department, written as the department table."""
    return stage_plan(spark, folder).departments


def family_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Family codes with English and Chinese names, written as the family dictionary."""
    return stage_plan(spark, folder).families


def family_dictionary_four_char(spark: SparkSession, folder: str) -> DataFrame:
    """Family dictionary restricted to four-character family codes."""
    return ln.family_dictionary(_tables(spark, folder).family_master, code_length=4)


def eligible_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible, enriched loyalty lines of the 2025 window, written as the lines table."""
    return stage_plan(spark, folder).lines


def eligible_lines_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible lines selected by posting year 2025 instead of the transaction date."""
    return stage_plan(spark, folder, DEFAULT_CONFIG.with_(year_key="2025")).lines


def lines_family_from_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible line's family code next to the one its item master row implies."""
    p = stage_plan(spark, folder)
    return ln.family_from_item(p.lines, p.t.item_master)


def ingest_receipt_lines_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Reads receipt lines against their declared schema, writes the clean lines and the
    quarantined lines with the first rule they fail, and returns lines and tickets per
    reason (``ok`` for clean lines)."""
    t = _tables(spark, folder)
    c = DEFAULT_CONFIG
    classified = ln.classify_lines(t.receipt_lines, c.window_start, c.window_end, c.year_key)
    base = run_dir(spark, "ingest_receipt_lines_validated", folder)
    clean = write_stage(classified.filter(F.col("reason") == "ok").drop("reason"), f"{base}/clean_lines")
    quarantined = write_stage(classified.filter(F.col("reason") != "ok"), f"{base}/quarantined_lines")
    return ln.reason_summary(clean.withColumn("reason", F.lit("ok")).unionByName(quarantined))


def items_missing_from_master(spark: SparkSession, folder: str) -> DataFrame:
    """Sold items unknown to the item master with the lines, tickets, stores and sales they carry."""
    t = _tables(spark, folder)
    return ln.items_missing_from_master(t.receipt_lines, t.item_master)


# --- catalogue -----------------------------------------------------------------------------


def inferred_brand_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Brand guessed per (family, first two description characters)."""
    p = stage_plan(spark, folder)
    return cat.infer_brand(cat.sold_items(p.lines, p.families))


def item_detail_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue of sold items with brand-family tokens, written as the item catalogue."""
    return stage_plan(spark, folder).catalog


def sold_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families that sold, with their Chinese name and current department name."""
    return stage_plan(spark, folder).sold_families


def import_suffix_rules(spark: SparkSession, folder: str) -> DataFrame:
    """(suffix, department) merge rules from imported family names."""
    return stage_plan(spark, folder).suffix_rules


def canonical_family_names(spark: SparkSession, folder: str) -> DataFrame:
    """Merged Chinese name per sold family."""
    return stage_plan(spark, folder).canonical_names


def family_name_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with their merged family name, written as the merged catalogue."""
    return stage_plan(spark, folder).merged_catalog


def brand_family_token_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalogue brand-family tokens have a saved vector."""
    p = stage_plan(spark, folder)
    known = (
        p.t.saved_vectors.filter(F.col("model") == MODEL_BRAND_FAMILY)
        .select(F.col("token").alias("_known"))
        .distinct()
    )
    per_key = (
        p.catalog.filter(F.col("brand_family_").isNotNull())
        .groupBy("brand_family_")
        .agg(F.countDistinct("item_id").alias("items"))
        .withColumn("token", brand_family_token(F.col("brand_family_")))
    )
    return per_key.join(known, F.col("token") == F.col("_known"), "left").select(
        "brand_family_", "token", "items", F.col("_known").isNotNull().alias("has_vector")
    )


# --- vectors and axes ----------------------------------------------------------------------


def load_saved_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid saved vectors; malformed rows are written aside with a reason."""
    t = _tables(spark, folder)
    valid, quarantined = check_vectors(t.saved_vectors)
    base = run_dir(spark, "load_saved_vectors", folder)
    write_parquet(quarantined, f"{base}/quarantined_vectors")
    return write_stage(valid, f"{base}/vectors")


def normalized_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved vectors scaled to unit length."""
    return emb.normalized_vectors(_tables(spark, folder).saved_vectors)


def anchor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every anchor token has a vector in its model."""
    t = _tables(spark, folder)
    return emb.anchor_coverage(t.saved_vectors, t.anchor_pairs)


def semantic_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Premium and pleasure axes from anchor pairs, one row per axis and position.

    Both axes' anchors are checked first, so a failure names every missing token.
    """
    t = _tables(spark, folder)
    emb.require_anchors(t.saved_vectors, t.anchor_pairs)
    premium = emb.axis_positions(emb.semantic_axis(t.saved_vectors, t.anchor_pairs, "premium"))
    pleasure = emb.axis_positions(emb.semantic_axis(t.saved_vectors, t.anchor_pairs, "pleasure"))
    return premium.unionByName(pleasure)


def premium_amplitude(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap-to-premium amplitude of every saved brand-family token, written as a table."""
    t = _tables(spark, folder)
    return _publish(spark, emb.premium_amplitude(t.saved_vectors, t.anchor_pairs), folder,
                    "premium_amplitude", "premium_amplitude")


def pleasure_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Utility-to-pleasure score of every saved family token, and its 0..1 rescaling."""
    t = _tables(spark, folder)
    return emb.pleasure_scores(t.saved_vectors, t.anchor_pairs)


def family_pleasure_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pleasure scores attached to every family code, written as the pleasure score table."""
    t = _tables(spark, folder)
    scores = emb.pleasure_scores(t.saved_vectors, t.anchor_pairs)
    fams = ln.family_dictionary(t.family_master)
    return _publish(spark, emb.family_pleasure_scores(fams, scores), folder,
                    "family_pleasure_scores", "family_pleasure_scores")


# --- training --------------------------------------------------------------------------------


def store_sales_by_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per territory and store over eligible lines."""
    return emb.store_sales(stage_plan(spark, folder).lines)


def representative_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose loyalty baskets train the embeddings."""
    return stage_plan(spark, folder).training_stores


def training_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Training-store lines with their tokens, written as the training lines table."""
    p = stage_plan(spark, folder)
    return _publish(spark, p.training_lines, folder, "training_lines", "training_lines")


def purchase_sentences_brand_family(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered brand-family sentence per (store, member) of the training stores."""
    return emb.purchase_sentences(emb.brand_family_tokens(stage_plan(spark, folder).training_lines))


def purchase_sentences_family(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered Chinese family name sentence per (store, member) of the training stores."""
    return emb.purchase_sentences(emb.family_tokens(stage_plan(spark, folder).training_lines))


def training_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens frequent enough to get a vector, per model."""
    p = stage_plan(spark, folder)
    c = DEFAULT_CONFIG
    bf = emb.vocabulary(emb.brand_family_tokens(p.training_lines), c.brand_family_embedding.min_count)
    fam = emb.vocabulary(emb.family_tokens(p.training_lines), c.family_embedding.min_count)
    return bf.select(F.lit(MODEL_BRAND_FAMILY).alias("model"), "token", "occurrences").unionByName(
        fam.select(F.lit(MODEL_FAMILY).alias("model"), "token", "occurrences")
    )


def trained_vectors_path(spark: SparkSession, folder: str, model: str) -> str:
    """Where the vectors last trained on ``folder`` lie, also for later processes."""
    return f"{run_dir(spark, 'trained-vectors', folder)}/{model}"


def _train_and_save(spark: SparkSession, folder: str, model: str) -> DataFrame:
    p = stage_plan(spark, folder, vectors="trained")
    trained = p.brand_family_vectors if model == MODEL_BRAND_FAMILY else p.family_vectors
    return save_vectors(trained, trained_vectors_path(spark, folder, model), mode="overwrite").select("token", "vec")


def train_brand_family_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """32-number brand-family vectors learned from purchase sentences, saved for reuse."""
    return _train_and_save(spark, folder, MODEL_BRAND_FAMILY)


def train_family_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """8-number family vectors learned from purchase sentences, saved for reuse."""
    return _train_and_save(spark, folder, MODEL_FAMILY)


def finest_amplitude_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trains brand-family vectors and scores every trained token on the premium axis."""
    s = stage_plan(spark, folder, vectors="trained")
    emb.require_anchors(s.brand_family_vectors, s.t.anchor_pairs, ("premium",))
    return s.premium_amplitude


def pleasure_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trains family vectors and scores every family from utility to pleasure."""
    s = stage_plan(spark, folder, vectors="trained")
    emb.require_anchors(s.family_vectors, s.t.anchor_pairs, ("pleasure",))
    return s.family_pleasure_scores


# --- values --------------------------------------------------------------------------------


def city_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with eligible lines and the pool each belongs to (one city per pool)."""
    return stage_plan(spark, folder).pools


def member_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tickets per member, city and store."""
    return stage_plan(spark, folder).member_tickets


def item_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and item: top price, reach, quantity per ticket and discount weight."""
    return stage_plan(spark, folder).item_city_stats


def line_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Discount depth of each distinct purchase against the city's top price."""
    return stage_plan(spark, folder).line_discounts


def discount_value(spark: SparkSession, folder: str) -> DataFrame:
    """Discount-seeking value per member and store."""
    return stage_plan(spark, folder).discount_value


def brand_family_rarity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rarity weight of each brand family within each city pool."""
    return stage_plan(spark, folder).rarity_weights


def finest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Premium-taste value per member and store."""
    return stage_plan(spark, folder).finest_value


def pleasure_value(spark: SparkSession, folder: str) -> DataFrame:
    """Pleasure-buying value per member and store."""
    return stage_plan(spark, folder).pleasure_value


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """The three values per member and store, written as the customer value table."""
    return stage_plan(spark, folder).customer_value


def customer_value_pool_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Customer values with cities pooled ten at a time."""
    return stage_plan(spark, folder, POOL_TEN).customer_value


# --- segments --------------------------------------------------------------------------------


def decile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """City decile scores of the three values, scored stores only."""
    return stage_plan(spark, folder).decile_scores


def segment_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Segment flags and smart and quick scores, without noise."""
    return stage_plan(spark, folder).segment_flags


def customer_labels_no_noise(spark: SparkSession, folder: str) -> DataFrame:
    """One label per member and store with noise off, written as the label table."""
    return stage_plan(spark, folder, NO_NOISE).customer_labels


def customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One label per member and store with seeded score noise, written as the label table."""
    return stage_plan(spark, folder, WITH_NOISE).customer_labels


def discount_deciles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Discount value and its city decile for every scored member and store; no model."""
    p = stage_plan(spark, folder)
    c = p.config
    rows = p.member_tickets.join(p.discount_value, list(val.MEMBER_STORE), "left")
    rows = seg.exclude_stores(rows, c.excluded_store_prefixes, c.excluded_stores)
    return seg.decile_scores(rows, value_cols=("value_d",)).select(
        "member_card", "city_code", "store_code", "ticket_num", "value_d", "d_score"
    )


def top_discount_members_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The ten member-store pairs with the highest discount value in each city."""
    p = stage_plan(spark, folder)
    c = p.config
    rows = p.member_tickets.join(p.discount_value, list(val.MEMBER_STORE))
    rows = seg.exclude_stores(rows, c.excluded_store_prefixes, c.excluded_stores).filter(
        F.col("value_d").isNotNull()
    )
    order = Window.partitionBy("city_code").orderBy(
        F.col("value_d").desc(), F.col("member_card").asc(), F.col("store_code").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= 10)
        .select("city_code", F.col("rank").cast("int"), "member_card", "store_code", "value_d", "ticket_num")
    )


def label_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How the labels split each city's member-store rows."""
    labels = stage_plan(spark, folder).customer_labels
    counted = labels.groupBy("city_code", F.coalesce("label", F.lit("none")).alias("label")).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    return counted.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("city_code")))


def members_with_several_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Members holding different labels at different stores."""
    labels = stage_plan(spark, folder).customer_labels.filter(F.col("label").isNotNull())
    return (
        labels.groupBy("member_card")
        .agg(F.count(F.lit(1)).alias("stores"), F.array_sort(F.collect_set("label")).alias("labels"))
        .filter(F.size("labels") >= 2)
    )


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What each label means in each city: member-store rows, average tickets and the
    average of each of the three values (NULL values skipped), unlabelled rows as none."""
    p = stage_plan(spark, folder)
    values = p.customer_value.select("member_card", "city_code", "store_code", "value_d", "value_f", "value_p")
    rows = p.customer_labels.join(values, ["member_card", "city_code", "store_code"], "left")
    return rows.groupBy("city_code", F.coalesce("label", F.lit("none")).alias("label")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("ticket_num").alias("avg_tickets"),
        F.avg("value_d").alias("avg_value_d"),
        F.avg("value_f").alias("avg_value_f"),
        F.avg("value_p").alias("avg_value_p"),
    )


def store_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares among the scored members of each store, with the store's format, so
    store teams see which segments their loyal shoppers fall into."""
    p = stage_plan(spark, folder)
    counted = p.customer_labels.groupBy("store_code", F.coalesce("label", F.lit("none")).alias("label")).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    shares = counted.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("store_code")))
    formats = fixed_broadcast(p.t.store_master.select("store_code", "store_format"))
    return shares.join(formats, "store_code", "left").select("store_code", "store_format", "label", "pairs", "share")


def label_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per city: member-store rows labelled in both runs and how many changed label."""
    a = first.select("member_card", "city_code", "store_code", F.col("label").alias("_a"))
    b = second.select("member_card", "city_code", "store_code", F.col("label").alias("_b"))
    both = a.join(b, ["member_card", "city_code", "store_code"])
    return both.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum((~F.col("_a").eqNullSafe(F.col("_b"))).cast("long")).alias("changed"),
    ).withColumn("share_changed", F.col("changed") / F.col("pairs"))


def label_noise_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How many member-store labels the score noise decides: labels with noise under two
    seeds compared city by city, to judge whether the noise should stay on."""
    other_seed = DEFAULT_CONFIG.with_(rules=SegmentRules(noise=True, seed=WITH_NOISE.rules.seed + 1))
    return label_changes(stage_plan(spark, folder, WITH_NOISE).customer_labels, stage_plan(spark, folder, other_seed).customer_labels)


def label_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Label moves between the first and second half of 2025 for pairs in both halves."""
    halves = (DEFAULT_CONFIG.with_(window_end=date(2025, 7, 1)), DEFAULT_CONFIG.with_(window_start=date(2025, 7, 1)))
    # The two halves share nothing, so their stages are built at the same time.
    with ThreadPoolExecutor(max_workers=2) as pool:
        first, second = pool.map(lambda c: stage_plan(spark, folder, c).customer_labels, halves)
    a = first.select("member_card", "store_code", F.coalesce("label", F.lit("none")).alias("label_first"))
    b = second.select("member_card", "store_code", F.coalesce("label", F.lit("none")).alias("label_second"))
    return a.join(b, ["member_card", "store_code"]).groupBy("label_first", "label_second").agg(
        F.count(F.lit(1)).alias("pairs")
    )


def labels_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Exports labels as a CSV folder with a header and reads them back with their schema."""
    labels = stage_plan(spark, folder).customer_labels
    path = f"{run_dir(spark, 'labels_csv_roundtrip', folder)}/labels_csv"
    write_csv(labels, path, mode="overwrite")
    return read_csv(spark, path, CUSTOMER_LABELS)


# --- dashboard ------------------------------------------------------------------------------


def reporting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Requested periods resolved into half-open date ranges."""
    return dash.reporting_periods(_tables(spark, folder).report_periods)


def period_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shoppers per period."""
    t = _tables(spark, folder)
    return dash.period_shoppers(t.card_activity, dash.reporting_periods(t.report_periods))


def period_shoppers_closed_end(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shoppers per period, activity on the end date included."""
    t = _tables(spark, folder)
    return dash.period_shoppers(t.card_activity, dash.reporting_periods(t.report_periods), closed_end=True)


def _shoppers_with_format(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    shoppers = dash.period_shoppers(t.card_activity, dash.reporting_periods(t.report_periods))
    return dash.with_format(shoppers, t.store_master)


def cell_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers per period and dashboard cell."""
    return dash.cell_totals(_shoppers_with_format(spark, folder))


def _label_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = stage_plan(spark, folder)
    return dash.label_counts(dash.labelled_shoppers(p.t.card_activity, p.customer_labels, p.t.store_master, p.periods))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers per period, cell and label, unlabelled shoppers included."""
    return _label_counts(spark, folder)


def label_mix_by_store_format(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares per period and store format."""
    return dash.label_mix_by_format(_label_counts(spark, folder))


def shoppers_at_unknown_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Period shoppers at stores missing from the store master."""
    t = _tables(spark, folder)
    shoppers = dash.period_shoppers(t.card_activity, dash.reporting_periods(t.report_periods))
    return dash.shoppers_at_unknown_stores(shoppers, t.store_master)


def _promo_period(p: Segmentation) -> DataFrame:
    return p.periods.filter(F.col("period_type") == "PROMO")


def label_shares(spark: SparkSession, folder: str, period_type: str | None = None,
                 date_start: date | None = None, date_end: date | None = None) -> DataFrame:
    """Label shares for one explicit range (by default the PROMO request)."""
    p = stage_plan(spark, folder)
    period = (
        dash.explicit_period(spark, period_type, date_start, date_end)
        if period_type is not None
        else _promo_period(p)
    )
    return dash.dashboard(p.t.card_activity, p.customer_labels, p.t.store_master, period)


def _dashboard_table(spark: SparkSession, folder: str) -> str:
    return f"{run_dir(spark, 'dashboard', folder)}/dashboard"


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares for every requested period, replacing those periods in the dashboard table."""
    p = stage_plan(spark, folder)
    rows = dash.dashboard(p.t.card_activity, p.customer_labels, p.t.store_master, p.periods)
    return publish_dashboard(rows, _dashboard_table(spark, folder), p.periods)


def dashboard_period_upsert(spark: SparkSession, folder: str, period_type: str | None = None,
                            date_start: date | None = None, date_end: date | None = None) -> DataFrame:
    """Refreshes one period (by default PROMO) in the dashboard table and returns the table.

    When no finished dashboard table exists yet, a full refresh creates it first.
    """
    table = _dashboard_table(spark, folder)
    if not is_complete(spark, table):
        dashboard_refresh(spark, folder)
    p = stage_plan(spark, folder)
    period = (
        dash.explicit_period(spark, period_type, date_start, date_end)
        if period_type is not None
        else _promo_period(p)
    )
    rows = dash.dashboard(p.t.card_activity, p.customer_labels, p.t.store_master, period)
    return publish_dashboard(rows, table, period)


def segment_customers_saved_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on saved vectors with noise off; writes every stage and the dashboard."""
    return stage_plan(spark, folder).run()


def segment_customers_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with both embeddings trained here and noisy label scores."""
    return stage_plan(spark, folder, WITH_NOISE, vectors="trained").run()


def resume_segment_customers(spark: SparkSession, folder: str, stage_dir: str) -> Segmentation:
    """A saved-vector run over ``stage_dir`` that reuses stages whose writes finished."""
    return Segmentation(_tables(spark, folder), DEFAULT_CONFIG, "saved", stage_dir=stage_dir, resume=True)


# --- approximate variants ------------------------------------------------------------------


def approx_item_city_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Item reach per city from approximate distinct counts."""
    return apx.approx_item_city_stats(stage_plan(spark, folder).lines)


def approx_period_shopper_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards and exact shopper rows per period and cell."""
    return dash.approx_cell_cards(_shoppers_with_format(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the three values per city."""
    p = stage_plan(spark, folder)
    c = p.config
    rows = seg.exclude_stores(p.customer_value, c.excluded_store_prefixes, c.excluded_stores)
    return apx.approx_value_quantiles(rows)


def approx_decile_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Decile scores from approximate per-city quantiles."""
    p = stage_plan(spark, folder)
    c = p.config
    rows = seg.exclude_stores(p.customer_value, c.excluded_store_prefixes, c.excluded_stores)
    return apx.approx_decile_scores(rows)
