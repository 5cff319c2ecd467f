"""Test that each rank is assigned to its run and that bucketing limits the number of candidate runs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pantrylake.llm.runs import bucket_runs, assign_runs
from tests.support import assert_same_rows


@pytest.mark.parametrize("counts", [[], [1], [1] * 40 + [900] + [3] * 20])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_assigns_ranks_to_runs_in_order(spark, counts, broadcast_bytes):
    ranked_df = spark.range(sum(counts)).toDF("rank")
    assigned_df = assign_runs(
        ranked_df,
        np.array(counts, np.int64),
        {"run": np.arange(len(counts))},
        broadcast_bytes,
    )
    assignments = [
        (run, offset) for run, count in enumerate(counts) for offset in range(count)
    ]
    assert_same_rows(
        assigned_df,
        [(rank, *assignment) for rank, assignment in enumerate(assignments)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 5) | st.integers(1, 10**12), min_size=1, max_size=300))
def test_join_fanout_is_bounded_for_skewed_run_sizes(counts):
    bucket_width, run_ids, _ = bucket_runs(np.array(counts))
    assert len(run_ids) < 2 * len(counts)
    assert bucket_width * len(run_ids) < 2 * (sum(counts) + len(counts))
