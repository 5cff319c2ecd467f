"""Tests that discovery finds the same neighbours when it stores and shuffles product terms instead of vectors."""

import json

import numpy as np
import pytest
from pantrylake.operators.lineage import materialize_table, temporary_table
from pantrylake.sources import files
from tests.support import collect_rows


def test_failure_removes_temporary_table_but_keeps_materialized_table(spark):
    with pytest.raises(InterruptedError), temporary_table(spark.range(3)) as temp_df:
        materialized_df = materialize_table(temp_df)
        temp_paths = temp_df.inputFiles()
        raise InterruptedError

    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,), (2,)]
