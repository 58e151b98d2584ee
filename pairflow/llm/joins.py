"""Joins that depend on how large a side is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT_ROWS = 1 << 20


def small_side(rows: DataFrame, most: int = SENT_ROWS) -> DataFrame:
    """``rows`` (a few numbers each, already stored) marked for broadcast if there are at most ``most``.

    By default that is about 16 MB; a larger table is joined by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
