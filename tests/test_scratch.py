from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.scratch import CHECKPOINT_DIR_SETTING, ScratchSpace, get_checkpoint_dir
from tallyhouse.session import default_settings, run_concurrently


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    unrelated_file = checkpoint_dir / "of another job"
    unrelated_file.write_text("")
    with ScratchSpace(spark) as scratch:
        checkpointed_df, metrics = scratch.keep_and_measure(
            spark.range(5), total=F.sum("id")
        )
        paths = [Path(urlparse(uri).path) for uri in checkpointed_df.inputFiles()]
        assert metrics == {"total": 10}
        assert all(
            path.is_relative_to(checkpoint_dir) and path.exists() for path in paths
        )
    assert paths and not any(path.exists() for path in paths)
    assert unrelated_file.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {explicit_key: "99", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("4", "5")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "4",
        None,
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
        )
    assert counts == [9]
