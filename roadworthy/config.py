"""Readiness score configuration, dimension names and band names."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Maps each dimension's score column to its display label, in the same order as the weights.
DIMENSION_LABELS = {
    "d1_sensor_coverage": "Sensor Coverage",
    "d2_frame_completeness": "Frame Completeness",
    "d3_timestamp_alignment": "Timestamp Alignment",
    "d4_annotation_validity": "Annotation Validity",
    "d5_scene_diversity": "Scene Diversity",
}
DIMENSIONS = tuple(DIMENSION_LABELS)
SCORES = (*DIMENSIONS, "drs_score")

# Readiness bands, best first.
BANDS = ("Excellent", "Good", "Marginal", "Needs Repair", "Reject")

# Modality sets for measuring sensor synchronization. None means all modalities.
SYNC_SCOPES = {"camera_lidar": ("camera", "lidar"), "all_sensors": None}


@dataclass(frozen=True)
class ScoringConfig:
    """Thresholds, expected values and weights used to score scenes.

    Attributes:
        sync_threshold_ms: Maximum allowed timestamp spread across a sample's captures.
        sync_modalities: Modalities whose captures must be synchronized; None means all.
            Radar is excluded by default because it is triggered independently.
        expected_channels: Number of sensors on a fully operational vehicle.
        capture_hz: Keyframes per second.
        total_categories: Number of object categories required for the maximum diversity score.
        min_lidar_points: Minimum lidar point count to confirm an annotation at load time.
        weights: Weight of each dimension, in the order of ``DIMENSIONS``.
        band_cutoffs: Minimum score for each band except the last, in the order of ``BANDS``.
        tight_spread: Score range below which scores are considered tightly clustered.
    """

    sync_threshold_ms: float = 60
    sync_modalities: tuple[str, ...] | None = SYNC_SCOPES["camera_lidar"]
    expected_channels: int = 12
    capture_hz: float = 2
    total_categories: int = 23
    min_lidar_points: int = 1
    weights: tuple[float, ...] = (0.25, 0.25, 0.2, 0.2, 0.1)
    band_cutoffs: tuple[float, ...] = (90, 76, 61, 41)
    tight_spread: float = 10

    def __post_init__(self) -> None:
        for name in (
            "sync_threshold_ms",
            "expected_channels",
            "capture_hz",
            "total_categories",
            "min_lidar_points",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if self.sync_modalities is not None and not self.sync_modalities:
            raise ValueError("sync_modalities must name a modality, or be None for all")
        validate_weights(self.weights, len(DIMENSIONS))
        sorted_cutoffs = sorted(set(self.band_cutoffs), reverse=True)
        if len(sorted_cutoffs) != len(BANDS) - 1 or sorted_cutoffs != list(
            self.band_cutoffs
        ):
            raise ValueError(f"band_cutoffs must be {len(BANDS) - 1} falling scores")

    @property
    def frame_period_us(self) -> int:
        """Keyframe interval in microseconds."""
        return round(1_000_000 / self.capture_hz)

    @property
    def frame_gap_us(self) -> int:
        """Minimum gap in microseconds that indicates a dropped keyframe (1.5 frame periods)."""
        return self.frame_period_us * 3 // 2


def validate_weights(weights: tuple[float, ...], count: int) -> None:
    """Raise ``ValueError`` unless there are ``count`` non-negative weights that sum to 1."""
    if (
        len(weights) != count
        or min(weights) < 0
        or not math.isclose(sum(weights), 1, abs_tol=1e-6)
    ):
        raise ValueError(
            f"weights must be {count} non-negative numbers that sum to 1: {weights}"
        )


DEFAULT = ScoringConfig()
