"""Tables that outlive the run that made them: published stages, stored labels, label history.

They lie in the session's shared folder under names fixed by the input folder, where a later
job in another process finds them. Another run replaces them; a table whose write stopped
part-way has no ``_SUCCESS`` marker and is refused.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.config import DEFAULT_CONFIG, SegmentConfig
from shopseg.operators import dashboard as dash
from shopseg.plans.segmentation import Segmentation, publish_dashboard, read_dashboard
from shopseg.schemas import CUSTOMER_LABELS
from shopseg.sources.storage import is_complete, run_dir, write_stage
from shopseg.sources.tables import InputTables

#: Published name of each stage table, and the stage that fills it.
PUBLISHED = {
    "current_departments": "departments",
    "family_dictionary": "family_dictionary",
    "eligible_receipt_lines": "lines",
    "item_detail_catalog": "item_catalog",
    "family_name_merge": "merged_catalog",
    "premium_amplitude": "premium_amplitude",
    "family_pleasure_scores": "family_pleasure_scores",
    "customer_value": "customer_value",
    "customer_labels_no_noise": "customer_labels",
    "dashboard_refresh": "dashboard",
}
QUARTERS = tuple((date(2025, m, 1), date(2025 + (m + 3) // 13, (m + 2) % 12 + 1, 1)) for m in (1, 4, 7, 10))
HISTORY = "window_start date, member_card string, city_code string, store_code string, ticket_num int, label string"
#: Receipt lines up to this day decide the labels that the dashboard uses by default.
LABELS_UNTIL = date(2025, 10, 1)


def _published_dir(spark: SparkSession, folder: str) -> str:
    return run_dir(spark, "published", folder)


def publish_stages(spark: SparkSession, folder: str, config: SegmentConfig = DEFAULT_CONFIG) -> None:
    """Runs the segmentation on saved vectors and replaces all published tables."""
    Segmentation(InputTables(spark, folder), config, stage_dir=_published_dir(spark, folder), lasting=True).run()


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published table, also from a later process; ``folder`` is the input it was made from."""
    path = f"{_published_dir(spark, folder)}/{PUBLISHED[name]}"
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{name} is not published for {folder}, or is being replaced: {path}")
    return read_dashboard(spark, path) if name == "dashboard_refresh" else spark.read.parquet(path)


def published_stage_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes all stage tables and reports rows and distinct cards of each, read back by name."""
    publish_stages(spark, folder)

    def describe(name: str) -> DataFrame:
        table = read_published(spark, folder, name)
        cards = F.count_distinct("member_card") if "member_card" in table.columns else F.lit(None).cast("long")
        return table.agg(F.count(F.lit(1)).alias("row_count"), cards.alias("cards")).select(F.lit(name).alias("stage"), "row_count", "cards")

    return reduce(DataFrame.union, map(describe, PUBLISHED))


def label_window(spark: SparkSession, folder: str, start: date, end: date) -> DataFrame:
    """Labels computed from the receipt lines of one window [``start``, ``end``) alone."""
    stages = f"{run_dir(spark, 'label-windows', folder)}/{start}"
    config = DEFAULT_CONFIG.with_(window_start=start, window_end=end)
    return Segmentation(InputTables(spark, folder), config, stage_dir=stages, lasting=True).customer_labels


def segment_history_by_quarter(spark: SparkSession, folder: str, windows: Sequence[tuple[date, date]] = QUARTERS) -> DataFrame:
    """Member labels of every window run so far, side by side.

    Each window is a run of its own and replaces its part of the history, also when it has no
    rows any more; the parts of other windows stay.
    """
    table = f"{run_dir(spark, 'label-history', folder)}/labels"

    def refresh(window: tuple[date, date]) -> None:
        labels = label_window(spark, folder, *window).select("member_card", "city_code", "store_code", "ticket_num", "label")
        write_stage(labels, f"{table}/window_start={window[0]}")

    with ThreadPoolExecutor(max_workers=2) as pool:  # windows share nothing
        list(pool.map(refresh, windows))
    return spark.read.schema(HISTORY).parquet(table).select(*(c.split()[0] for c in HISTORY.split(", ")))


def store_labels(spark: SparkSession, folder: str, path: str, until: date = LABELS_UNTIL) -> DataFrame:
    """Labels from the receipt lines before ``until``, stored for later dashboards."""
    return write_stage(label_window(spark, folder, DEFAULT_CONFIG.window_start, until), path)


def refresh_from_labels(spark: SparkSession, folder: str, labels: DataFrame) -> DataFrame:
    """Replaces the requested periods of the dashboard by the latest card activity under
    ``labels``, which are taken as they are. Other periods of the table stay."""
    t = InputTables(spark, folder)
    periods = dash.reporting_periods(t.report_periods)
    table = f"{run_dir(spark, 'dashboard-from-labels', folder)}/dashboard"
    rows = dash.dashboard(t.card_activity, labels, t.store_master, periods)
    return publish_dashboard(rows, table, periods)


def stored_labels(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Labels that an earlier run stored at ``path``; without one, those stored for this input,
    which the first call stores."""
    if path is None:
        path = f"{run_dir(spark, 'stored-labels', folder)}/labels"
        if not is_complete(spark, path):
            store_labels(spark, folder, path)
    return spark.read.schema(CUSTOMER_LABELS).parquet(path)


def dashboard_from_saved_labels(spark: SparkSession, folder: str, labels_path: str | None = None) -> DataFrame:
    """The dashboard from labels that an earlier run stored, without scoring members again."""
    return refresh_from_labels(spark, folder, stored_labels(spark, folder, labels_path))
