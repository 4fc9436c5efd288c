"""Annotation predicates and aggregates based on lidar and radar point counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNOTATION_COUNTS = ("total_annotations", "valid_annotations", "ghost_annotations")


def is_confirmed(min_lidar_points: int = 1) -> Column:
    """Check whether lidar or radar detected the object. Null if that depends on a null count."""
    return (F.col("num_lidar_pts") >= min_lidar_points) | (F.col("num_radar_pts") > 0)


def is_ghost() -> Column:
    """Check whether both point counts are exactly zero. False if either is null or negative."""
    return F.col("num_lidar_pts").eqNullSafe(0) & F.col("num_radar_pts").eqNullSafe(0)


def annotation_counts() -> dict[str, Column]:
    """Build the ``ANNOTATION_COUNTS`` aggregates. Validity uses ``valid_flag``, not point counts."""
    return {
        "total_annotations": F.count("*"),
        "valid_annotations": F.count_if("valid_flag"),
        "ghost_annotations": F.count_if(is_ghost()),
    }


def ghost_ratio() -> Column:
    """Return the fraction of ghost annotations. Requires the ``ANNOTATION_COUNTS`` columns."""
    return F.col("ghost_annotations") / F.col("total_annotations")
