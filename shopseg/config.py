"""Run configuration for the segmentation job.

Every threshold, store list and model setting lives here so that a run is
described by one frozen value that can be logged, compared and fingerprinted.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field, replace
from datetime import date

# Department of services (carrier bags, gift cards): never part of a basket.
SERVICES_DEPT = "22"
# Back-office tills.
BACK_OFFICE_POS_GROUP = 9
# Convenience stores start with this prefix; the second store is excluded by name.
EXCLUDED_STORE_PREFIXES = ("9",)
EXCLUDED_STORES = ("353",)
# Territories whose stores are sampled for training, and the store always added.
TRAINING_TERRITORIES = ("T1", "T2", "T3", "T4", "T5", "T6", "T7")
ALWAYS_TRAINING_STORES = ("114",)
# The "imported" marker in Chinese family names and suffixes that never form a rule
# (water, food, tea).
IMPORT_MARKER = "进口"
IMPORT_STOP_SUFFIXES = ("水", "食品", "茶")
# Meat words that absorb any family name ending with them (pork, chicken, mutton, beef).
MEAT_SUFFIXES = ("猪肉", "鸡肉", "羊肉", "牛肉")
# The five labels in claim priority order.
LABELS = ("smart", "finest", "bargain", "quick", "pleasure")
# Vector model names and which axis of anchor pairs each serves.
MODEL_BRAND_FAMILY = "brand_family"
MODEL_FAMILY = "family"
AXIS_MODELS = {"premium": MODEL_BRAND_FAMILY, "pleasure": MODEL_FAMILY}
VECTOR_SIZES = {MODEL_BRAND_FAMILY: 32, MODEL_FAMILY: 8}


@dataclass(frozen=True)
class EmbeddingParams:
    """Word2Vec settings for one token model."""

    vector_size: int
    min_count: int
    window: int = 5
    iterations: int = 50
    seed: int = 42
    num_partitions: int = 1
    tokens_per_task: int = 5_000_000
    max_sentence_length: int = 10000


BRAND_FAMILY_EMBEDDING = EmbeddingParams(vector_size=32, min_count=15)
FAMILY_EMBEDDING = EmbeddingParams(vector_size=8, min_count=5)


@dataclass(frozen=True)
class SegmentRules:
    """Geometric and threshold rules that flag each segment."""

    smart_center: tuple[float, float] = (1.0, 0.05)
    smart_x_radius: float = 0.25
    smart_y_radius: float = 0.6
    smart_rotation: float = 0.7853981633974483  # pi / 4
    smart_jitter: float = 0.01
    bargain_cut: float = 0.75
    finest_cut: float = 0.75
    pleasure_cut: float = 0.75
    quick_intercept: float = 0.75
    quick_slope: float = 1.7
    quick_jitter: float = 0.1
    noise: bool = False
    seed: int = 42


@dataclass(frozen=True)
class SegmentConfig:
    """Everything that decides the result of one segmentation run."""

    window_start: date = date(2025, 1, 1)
    window_end: date = date(2026, 1, 1)
    year_key: str | None = None
    pool_size: int = 1
    excluded_store_prefixes: tuple[str, ...] = EXCLUDED_STORE_PREFIXES
    excluded_stores: tuple[str, ...] = EXCLUDED_STORES
    training_territories: tuple[str, ...] = TRAINING_TERRITORIES
    always_training_stores: tuple[str, ...] = ALWAYS_TRAINING_STORES
    rules: SegmentRules = field(default_factory=SegmentRules)
    brand_family_embedding: EmbeddingParams = BRAND_FAMILY_EMBEDDING
    family_embedding: EmbeddingParams = FAMILY_EMBEDDING

    def with_(self, **changes) -> "SegmentConfig":
        return replace(self, **changes)

    def fingerprint(self) -> str:
        """A short stable hash of the configuration, used to tell runs apart."""
        return _digest(asdict(self))

    def lines_key(self) -> str:
        """What the eligible lines (and everything built only from them) depend on."""
        return _digest([self.window_start, self.window_end, self.year_key])

    def vectors_tag(self, source: str) -> str:
        """What product vectors depend on: their source and, when trained, the sample and model settings."""
        if source == "saved":
            return "saved"
        return "trained-" + _digest(
            [self.training_territories, self.always_training_stores,
             asdict(self.brand_family_embedding), asdict(self.family_embedding)]
        )

    def values_tag(self) -> str:
        return f"pool{self.pool_size}"

    def labels_tag(self) -> str:
        return _digest([asdict(self.rules), self.excluded_store_prefixes, self.excluded_stores])


def _digest(value) -> str:
    text = json.dumps(value, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


DEFAULT_CONFIG = SegmentConfig()
