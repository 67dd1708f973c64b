"""Configurable business rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds for cleaning readings and scoring legs.

    Attributes:
        duplicate_gap_seconds: A reading at most this many whole seconds after the previous one is a duplicate.
        drift_min_legs: Minimum number of legs a device needs before it can be flagged for calibration drift.
        drift_limit_c: Mean offset from the safe range midpoint at which a device is flagged for calibration drift.
        risk_threshold_minutes: A leg is at risk when its minutes out of range exceed this threshold.
        unknown_range_unscoreable: Treat legs without a known safe range as unscoreable instead of "not at risk".
    """

    duplicate_gap_seconds: int = 60
    drift_min_legs: int = 3
    drift_limit_c: float = 1.5
    risk_threshold_minutes: int = 30
    unknown_range_unscoreable: bool = False


DEFAULT_RULES = Rules()
