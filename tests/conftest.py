import os
from collections.abc import Iterator
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import skew
from tallyhouse.scratch import CHECKPOINT_DIR_SETTING, generate_unique_name
from tallyhouse.session import build_local_session
from tallyhouse.sources.extracts import ExtractStore
from tallyhouse.warehouse.catalog import Warehouse
from tests.awkward import write_edge_case_snapshots, write_snapshots
from tests.rows import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_local_session(
        cores=4,
        settings={
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_snapshots(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshots(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-data code paths on small inputs: split hot keys and disable broadcast joins."""
    settings = {
        skew.HOT_KEY_ROWS_SETTING: "4",
        skew.HOT_KEY_LOAD_SETTING: "0",
        skew.BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the query plan of each DataFrame that is collected, counted or written."""
    plans = []
    df_class = type(spark.range(0))
    explain_lock = Lock()

    def capture_plan(action):
        def wrapper(df):
            with explain_lock:
                plans.append(get_query_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "count", capture_plan(df_class.count))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, generate_unique_name("stg"), generate_unique_name("cdm")
    ).initialise(str(tmp_path))


@pytest.fixture
def extracts(spark, tmp_path) -> ExtractStore:
    return ExtractStore(spark, str(tmp_path / "extracts"))
