"""Tests for the isolated Spark session used by large steps and streaming queries."""

from claimbook.session import build_session, create_isolated_session
from claimbook.workspace import materialize_with_shuffle_cleanup, get_checkpoint_dir


def test_checkpoint_dir_override_on_running_session_propagates_to_isolated_session(
    spark, tmp_path
):
    original_dir = get_checkpoint_dir(spark)
    try:
        parent_session = build_session(
            overrides={"spark.checkpoint.dir": str(tmp_path)}
        )
        assert get_checkpoint_dir(create_isolated_session(parent_session, {})) == str(
            tmp_path
        )
        materialized_df = materialize_with_shuffle_cleanup(parent_session.range(3))
        assert materialized_df.count() == 3 and all(
            str(tmp_path) in path for path in materialized_df.inputFiles()
        )
    finally:
        build_session(overrides={"spark.checkpoint.dir": original_dir})
