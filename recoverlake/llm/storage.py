"""Cutting lineage and choosing join sides safely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.session import checkpoint_root

#: Rows of two or three numbers up to which a join side is broadcast (some 20 MB).
BROADCAST_ROWS = 500_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a
    lost executor costs a read and not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of a few numbers per row for broadcast when its counted
    size allows it; a larger one is left to an ordinary shuffled join."""
    return F.broadcast(df) if df.count() <= rows else df
