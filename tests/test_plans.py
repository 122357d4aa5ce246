"""Compare each plan with its reference SQL on regular, edge-case and empty snapshots."""

import pytest

from tests.stated import PLANS, REFERENCE_QUERIES, assert_matches_reference


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_large_data_code_paths_match_reference_on_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    result_df = PLANS[name](spark, awkward_dir)
    assert assert_matches_reference(result_df, REFERENCE_QUERIES[name], awkward_dir) > 0


@pytest.mark.thorough
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_regular_snapshots(spark, data_dir, name):
    snapshot_dir = str(data_dir / "sf0.01")
    assert (
        assert_matches_reference(
            PLANS[name](spark, snapshot_dir), REFERENCE_QUERIES[name], snapshot_dir
        )
        > 0
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_snapshots(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in REFERENCE_QUERIES:
        assert_matches_reference(result_df, REFERENCE_QUERIES[name], empty_dir)
    else:
        assert result_df.collect() == []
