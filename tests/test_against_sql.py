"""Each job against the SQL statement kept beside it, run in DuckDB over the same tables."""

import os

import pytest

from compare import differences, duck
from pairflow.plans import  pairs, profile, vocabulary, words


@pytest.mark.parametrize("width,fan_in", [(1, 7), (1, 1024), (977, 3)])
def test_lateness_with_many_chunks(spark, data_root, width, fan_in):
    tables_dir = os.path.join(data_root, "sf0.01")
    found = differences(pairs.lateness_profile(spark, tables_dir, chunk_width=width, fan_in=fan_in),
                        duck(tables_dir), pairs.LATENESS_PROFILE_SQL)
    assert not found, found
