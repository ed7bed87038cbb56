"""Deterministic train/holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column

HOLDOUT_FOLDS = 5


def is_held_out(key: Column) -> Column:
    """Return true for one fifth of the keys. Splitting by key keeps the split stable across runs."""
    return key % HOLDOUT_FOLDS == 0
