"""Tables from literal rows with a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """Exactly the given rows, in one small local relation.

    Meant for fixtures and lookup tables of a known, small size: the rows
    travel from the Python process, so large inputs belong in files.
    """
    return spark.createDataFrame(list(rows), schema)
