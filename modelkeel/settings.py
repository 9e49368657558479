"""Settings for all jobs, validated on construction and loadable from a single TOML file."""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, fields, replace

from modelkeel.errors import SettingsError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class SplitPercentages:
    """Fraction of the examples assigned to each split; each must be a multiple of 0.01."""

    train: float = 0.6
    val: float = 0.2
    test: float = 0.2

    def __post_init__(self) -> None:
        fractions = (self.train, self.val, self.test)
        _require(min(fractions) >= 0, f"Split shares cannot be negative: {fractions}.")
        _require(
            math.isclose(sum(fractions), 1),
            f"Split shares must add up to 1: {fractions}.",
        )
        are_whole_percents = all(
            math.isclose(fraction, round(fraction, 2), abs_tol=1e-9)
            for fraction in fractions
        )
        _require(
            are_whole_percents, f"Split shares must be whole percents: {fractions}."
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Architecture and optimizer settings for the neural classifier; they do not scale with the data size.

    Training runs in ``shards`` tasks, with each step's ``batch_size`` split across them; increase both for large data.
    """

    hidden_units: tuple[int, ...] = (64, 32)
    epochs: int = 15
    batch_size: int = 64
    learning_rate: float = 0.001
    dropout: float = 0.1
    seed: int = 42
    shards: int = 8

    def __post_init__(self) -> None:
        sizes = (self.epochs, self.batch_size, self.shards, *self.hidden_units)
        _require(
            min(sizes) >= 1,
            "epochs, batch_size, shards and hidden_units must be at least 1.",
        )
        _require(
            self.batch_size % self.shards == 0,
            "batch_size must be a multiple of shards.",
        )
        _require(self.learning_rate > 0, "learning_rate must be positive.")
        _require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1.")


@dataclass(frozen=True)
class DriftRule:
    """Drift thresholds: a batch has drifted when its mean KS or mean PSI across features reaches the threshold."""

    ks_threshold: float = 0.15
    psi_threshold: float = 0.25
    psi_bins: int = 10

    def __post_init__(self) -> None:
        _require(2 <= self.psi_bins <= 100, "psi_bins must be from 2 to 100.")


@dataclass(frozen=True)
class FeatureStoreSettings:
    """Number of batches per merge and of serving table buckets. The bucket count cannot change after first use."""

    batches_per_merge: int = 4
    buckets: int = 16

    def __post_init__(self) -> None:
        _require(
            min(self.batches_per_merge, self.buckets) >= 1,
            "batches_per_merge and buckets must be at least 1.",
        )


@dataclass(frozen=True)
class PromotionRule:
    """Thresholds a canary must meet to be promoted, both absolute and relative to the primary."""

    min_auc_delta: float = -0.005
    min_canary_rps: float = 0.02
    max_latency_ratio: float = 1.1
    max_error_share: float = 0.01
    max_error_ratio: float = 1.2


@dataclass(frozen=True)
class RollbackRule:
    """Rollback thresholds for the primary's error rate and its latency relative to the canary."""

    max_latency_ratio: float = 1.3
    max_error_share: float = 0.05


@dataclass(frozen=True)
class RolloutRule:
    """Canary traffic percentages for a staged rollout, and the stability check run before each step."""

    ladder: tuple[int, ...] = (10, 25, 50, 100)
    lookback_minutes: int = 15
    patience_minutes: int = 30
    min_ok_rps: float = 0.02
    max_error_share: float = 0.02

    def __post_init__(self) -> None:
        is_increasing = list(self.ladder) == sorted(set(self.ladder))
        in_range = bool(self.ladder) and 0 < self.ladder[0] and self.ladder[-1] <= 100
        _require(
            is_increasing and in_range,
            f"The ladder must rise within 1 to 100: {self.ladder}.",
        )
        _require(self.lookback_minutes >= 1, "lookback_minutes must be at least 1.")
        _require(self.patience_minutes >= 0, "patience_minutes cannot be negative.")


@dataclass(frozen=True)
class RoutingSettings:
    """Canary routing for the scoring service. ``canary_percent`` applies until a stored traffic change overrides it."""

    canary_enabled: bool = True
    canary_percent: int = 10

    def __post_init__(self) -> None:
        _require(
            0 <= self.canary_percent <= 100, "canary_percent must be from 0 to 100."
        )


@dataclass(frozen=True)
class Tracking:
    """The experiment and model that a job's runs, gauges and versions are recorded under."""

    experiment: str = "default"
    model_id: int = 0


@dataclass(frozen=True)
class Settings:
    """All settings; each field is a section of the TOML file."""

    tracking: Tracking = Tracking()
    split: SplitPercentages = SplitPercentages()
    training: TrainingSettings = TrainingSettings()
    drift: DriftRule = DriftRule()
    feature_store: FeatureStoreSettings = FeatureStoreSettings()
    routing: RoutingSettings = RoutingSettings()
    rollout: RolloutRule = RolloutRule()
    promotion: PromotionRule = PromotionRule()
    rollback: RollbackRule = RollbackRule()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML text, using defaults for omitted values."""
        return cls().updated(tomllib.loads(text))

    def updated(self, overrides: dict[str, dict]) -> Settings:
        """Return a copy with per-section overrides applied. Unknown sections or keys raise ``SettingsError``."""
        updated_sections = {}
        for name, values in overrides.items():
            _require(
                name in {field.name for field in fields(self)},
                f"Unknown settings section: {name}.",
            )
            section = getattr(self, name)
            unknown_keys = sorted(
                set(values) - {field.name for field in fields(section)}
            )
            _require(
                not unknown_keys,
                f"Unknown settings in [{name}]: {', '.join(unknown_keys)}.",
            )
            frozen_values = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
            updated_sections[name] = replace(section, **frozen_values)
        return replace(self, **updated_sections)
