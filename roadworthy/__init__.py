"""Score the training readiness of multi-sensor driving data with Apache Spark."""

from roadworthy.config import ScoringConfig
from roadworthy.dataset import Dataset
from roadworthy.operators.scoring import score_scenes
from roadworthy.plans.runs import ingest
from roadworthy.session import build_session
from roadworthy.sources.store import Store, open_dataset

__all__ = [
    "Dataset",
    "ScoringConfig",
    "Store",
    "build_session",
    "ingest",
    "open_dataset",
    "score_scenes",
]
