"""Bounded, repeatable samples of documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, held_out

SEED = 17


def smallest_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows with the smallest hash of ``id``: a random sample that is the same on every run."""
    return ids.orderBy(F.xxhash64("id", F.lit(SEED)), "id").limit(rows)


def labelled_ids(labels: DataFrame, id_col: str, label_col: str, value: int, rows: int) -> DataFrame:
    """Ids labelled ``value`` outside the held-out fold, ``rows`` at most."""
    open_ids = labels.filter((col(label_col) == value) & ~held_out(col(id_col)))
    return smallest_by_hash(open_ids.select(col(id_col).alias("id")).dropna().distinct(), rows)
