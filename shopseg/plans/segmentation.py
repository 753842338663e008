"""The whole segmentation job as named stages over one set of input tables.

Each stage is a DataFrame built lazily from earlier stages. With a stage folder the
stages that downstream work reuses are written as Parquet tables and read back, which
cuts lineage and lets a stopped run resume: in ``resume`` mode a stage whose write
finished is read instead of recomputed, and any other stage is rebuilt and replaces
its folder (never appended to).
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopseg.config import (
    AXIS_MODELS,
    DEFAULT_CONFIG,
    MODEL_BRAND_FAMILY,
    MODEL_FAMILY,
    SegmentConfig,
)
from shopseg.operators import catalog as cat
from shopseg.operators import dashboard as dash
from shopseg.operators import embeddings as emb
from shopseg.operators import lines as ln
from shopseg.operators import segments as seg
from shopseg.operators import value as val
from shopseg.schemas import DASHBOARD, DASHBOARD_COLUMNS
from shopseg.sources.storage import is_complete, write_stage
from shopseg.sources.tables import InputTables
from shopseg.sources.vectors import check_vectors

# Stage tables in the order a full run writes them.
STAGES = (
    "departments",
    "family_dictionary",
    "lines",
    "item_catalog",
    "merged_catalog",
    "brand_family_vectors",
    "family_vectors",
    "premium_amplitude",
    "family_pleasure_scores",
    "customer_value",
    "customer_labels",
    "dashboard",
)

VECTOR_SOURCES = ("saved", "trained")

# Stage folders this process has written completely; a plan built with
# ``share=True`` reads them instead of computing the same stage again. One lock per
# folder keeps two threads of one process from writing the same stage at once.
_written_here: set[str] = set()
_folder_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _folder_lock(path: str) -> threading.Lock:
    with _locks_guard:
        return _folder_locks.setdefault(path, threading.Lock())


class Segmentation:
    """Stages of one run. ``vectors`` is ``saved`` (reloaded, checked) or ``trained``.

    A ``lasting`` run gives its tables names that do not depend on the settings, so that the
    next run replaces them.
    """

    def __init__(
        self,
        tables: InputTables,
        config: SegmentConfig = DEFAULT_CONFIG,
        vectors: str = "saved",
        stage_dir: str | None = None,
        resume: bool = False,
        share: bool = False,
        lasting: bool = False,
    ):
        if vectors not in VECTOR_SOURCES:
            raise ValueError(f"vectors must be one of {VECTOR_SOURCES}")
        self.t = tables
        self.spark = tables.spark
        self.config = config
        self.vectors_source = vectors
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.resume = resume
        self.share = share
        self.lasting = lasting
        self.reused: list[str] = []

    # --- stage materialisation ----------------------------------------------------

    def stage_path(self, name: str) -> str:
        return f"{self.stage_dir}/{name}"

    def _v(self, name: str) -> str:
        """Stage name of a table that depends on the vectors, tagged by what they depend on."""
        return name if self.lasting else f"{name}-{self.config.vectors_tag(self.vectors_source)}"

    def _vp(self, name: str) -> str:
        """Stage name of a table that depends on the vectors and the city pools."""
        return name if self.lasting else f"{self._v(name)}-{self.config.values_tag()}"

    def _vpl(self, name: str) -> str:
        """Stage name of a table that also depends on the segment rules."""
        return name if self.lasting else f"{self._vp(name)}-{self.config.labels_tag()}"

    def _stage(self, name: str, build, parallel: bool = False) -> DataFrame:
        if self.stage_dir is None:
            return build()
        path = self.stage_path(name)
        with _folder_lock(path):
            if (self.resume or (self.share and path in _written_here)) and is_complete(self.spark, path):
                self.reused.append(name)
                return self.spark.read.parquet(path)
            out = write_stage(build(), path, parallel)
            _written_here.add(path)
            return out

    # --- dimensions and lines -------------------------------------------------------

    @cached_property
    def departments(self) -> DataFrame:
        return self._stage("departments", lambda: ln.current_departments(self.t.dept_history))

    @cached_property
    def families(self) -> DataFrame:
        return self._stage("family_dictionary", lambda: ln.family_dictionary(self.t.family_master))

    @cached_property
    def lines(self) -> DataFrame:
        c = self.config
        return self._stage(
            "lines",
            lambda: ln.eligible_receipt_lines(
                self.t.receipt_lines, self.t.item_master, c.window_start, c.window_end, c.year_key
            ),
            parallel=True,
        )

    # --- catalogue ---------------------------------------------------------------------

    @cached_property
    def catalog(self) -> DataFrame:
        return self._stage("item_catalog", lambda: cat.item_catalog(self.lines, self.families))

    @cached_property
    def sold_families(self) -> DataFrame:
        return cat.sold_families(self.families, self.lines, self.departments)

    @cached_property
    def suffix_rules(self) -> DataFrame:
        return cat.import_suffix_rules(self.sold_families)

    @cached_property
    def canonical_names(self) -> DataFrame:
        return cat.canonical_family_names(self.sold_families, self.suffix_rules)

    @cached_property
    def merged_catalog(self) -> DataFrame:
        return self._stage("merged_catalog", lambda: cat.attach_family_name(self.catalog, self.canonical_names))

    # --- vectors and axes --------------------------------------------------------------

    @cached_property
    def training_stores(self) -> DataFrame:
        c = self.config
        return emb.representative_stores(
            emb.store_sales(self.lines), c.training_territories, c.always_training_stores
        )

    @cached_property
    def training_lines(self) -> DataFrame:
        return emb.training_lines(self.lines, self.training_stores, self.catalog)

    def _trained(self, model: str) -> DataFrame:
        params = (
            self.config.brand_family_embedding if model == MODEL_BRAND_FAMILY else self.config.family_embedding
        )
        tokens = (
            emb.brand_family_tokens(self.training_lines)
            if model == MODEL_BRAND_FAMILY
            else emb.family_tokens(self.training_lines)
        )
        # Written once, as training reads it several times.
        corpus = self._stage(self._v(f"{model}_sentences"), lambda: emb.training_corpus(tokens, params.max_sentence_length))
        return emb.train_embeddings(corpus, params).select(F.lit(model).alias("model"), "token", "vec")

    @cached_property
    def checked_saved_vectors(self) -> DataFrame:
        valid, _ = check_vectors(self.t.saved_vectors)
        return valid

    def _vectors(self, model: str) -> DataFrame:
        if self.vectors_source == "trained":
            return self._trained(model)
        return self.checked_saved_vectors.filter(F.col("model") == model)

    @cached_property
    def brand_family_vectors(self) -> DataFrame:
        return self._stage(self._v("brand_family_vectors"), lambda: self._vectors(MODEL_BRAND_FAMILY))

    @cached_property
    def family_vectors(self) -> DataFrame:
        return self._stage(self._v("family_vectors"), lambda: self._vectors(MODEL_FAMILY))

    @cached_property
    def vectors(self) -> DataFrame:
        return self.brand_family_vectors.unionByName(self.family_vectors)

    def check_anchors(self) -> None:
        emb.require_anchors(self.vectors, self.t.anchor_pairs, tuple(AXIS_MODELS))

    @cached_property
    def premium_amplitude(self) -> DataFrame:
        return self._stage(
            self._v("premium_amplitude"), lambda: emb.premium_amplitude(self.brand_family_vectors, self.t.anchor_pairs)
        )

    @cached_property
    def pleasure_scores(self) -> DataFrame:
        return emb.pleasure_scores(self.family_vectors, self.t.anchor_pairs)

    @cached_property
    def family_pleasure_scores(self) -> DataFrame:
        return self._stage(
            self._v("family_pleasure_scores"), lambda: emb.family_pleasure_scores(self.families, self.pleasure_scores)
        )

    # --- values --------------------------------------------------------------------------

    @cached_property
    def pools(self) -> DataFrame:
        return self._stage("city_pools" if self.lasting else f"city_pools-{self.config.values_tag()}", lambda: val.city_pools(self.lines, self.config.pool_size))

    @cached_property
    def item_city_stats(self) -> DataFrame:
        return self._stage("item_city_stats", lambda: val.item_city_stats(self.lines))

    @cached_property
    def member_tickets(self) -> DataFrame:
        return val.member_tickets(self.lines)

    @cached_property
    def line_discounts(self) -> DataFrame:
        return val.line_discounts(self.lines, self.item_city_stats)

    @cached_property
    def discount_value(self) -> DataFrame:
        return val.discount_value(self.lines, self.item_city_stats)

    @cached_property
    def rarity_weights(self) -> DataFrame:
        return val.brand_family_weights(self.lines, self.pools, self.merged_catalog)

    @cached_property
    def finest_value(self) -> DataFrame:
        return val.finest_value(self.lines, self.pools, self.catalog, self.premium_amplitude, self.rarity_weights)

    @cached_property
    def pleasure_value(self) -> DataFrame:
        return val.pleasure_value(self.lines, self.pools, self.family_pleasure_scores, self.item_city_stats)

    @cached_property
    def customer_value(self) -> DataFrame:
        def build() -> DataFrame:
            self.prefetch("lines", "catalog", "families")
            self.prefetch("merged_catalog", "premium_amplitude", "family_pleasure_scores", "pools", "item_city_stats")
            return val.customer_value(self.member_tickets, self.discount_value, self.finest_value, self.pleasure_value)

        return self._stage(self._vp("customer_value"), build)

    # --- labels and dashboard ------------------------------------------------------------

    @cached_property
    def decile_scores(self) -> DataFrame:
        c = self.config
        scored = seg.decile_scores(seg.exclude_stores(self.customer_value, c.excluded_store_prefixes, c.excluded_stores))
        return scored.select(*seg.DECILE_COLUMNS)

    @cached_property
    def segment_flags(self) -> DataFrame:
        return seg.segment_flags(self.decile_scores, self.config.rules).select(*seg.FLAG_COLUMNS)

    @cached_property
    def customer_labels(self) -> DataFrame:
        c = self.config
        return self._stage(
            self._vpl("customer_labels"),
            lambda: seg.customer_labels(self.customer_value, c.rules, c.excluded_store_prefixes, c.excluded_stores),
        )

    @cached_property
    def periods(self) -> DataFrame:
        return dash.reporting_periods(self.t.report_periods)

    @cached_property
    def dashboard(self) -> DataFrame:
        rows = dash.dashboard(self.t.card_activity, self.customer_labels, self.t.store_master, self.periods)
        if self.stage_dir is None:
            return rows
        path = self.stage_path(self._vpl("dashboard"))
        finished = is_complete(self.spark, path)
        if self.resume and finished:
            self.reused.append("dashboard")
            return read_dashboard(self.spark, path)
        return publish_dashboard(rows, path)

    def prefetch(self, *names: str) -> None:
        """Builds independent stages at the same time, one Spark job per thread, so small
        stages overlap instead of queueing behind each other."""
        pending = [n for n in names if n not in self.__dict__]
        if len(pending) < 2:
            for n in pending:
                getattr(self, n)
            return
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            for future in [pool.submit(getattr, self, n) for n in pending]:
                future.result()

    def run(self) -> DataFrame:
        """Builds every stage in order (writing them when a stage folder is set) and
        returns the dashboard rows."""
        self.prefetch("departments", "families", "lines")
        self.prefetch("brand_family_vectors", "family_vectors")
        self.check_anchors()
        for name in ("catalog", "merged_catalog", "premium_amplitude", "family_pleasure_scores", "customer_value",
                     "customer_labels"):
            getattr(self, name)
        return self.dashboard


def read_dashboard(spark, path: str, schema: StructType = DASHBOARD) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*DASHBOARD_COLUMNS)


def publish_dashboard(rows: DataFrame, path: str, refreshed: DataFrame | None = None) -> DataFrame:
    """Writes dashboard rows partitioned by period type and returns the table.

    ``refreshed`` lists the periods that ``rows`` replace; all other periods of the table
    stay, also when an earlier refresh stopped while it replaced the table. A refreshed period
    without activity is left without rows. Without ``refreshed`` the table is replaced whole.
    """
    spark, schema, following = rows.sparkSession, rows.schema, f"{path}_next"

    def replace(table: DataFrame) -> None:
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period_type").parquet(path)

    if refreshed is not None:
        if not is_complete(spark, path) and is_complete(spark, following):
            replace(read_dashboard(spark, following, schema))
        if is_complete(spark, path):
            kept = read_dashboard(spark, path, schema).join(refreshed.select("period_type").distinct(), "period_type", "left_anti")
            # The table is read and replaced, so its new contents are written elsewhere first.
            rows = write_stage(rows.unionByName(kept.select(*rows.columns)), following)
    replace(rows)
    return read_dashboard(spark, path, schema)
