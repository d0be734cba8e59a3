from __future__ import annotations

import os
from pathlib import Path

import pytest

from caderneta.models.training_jobs import state_boosted_model
from caderneta.plain_sql import build_standalone_sql
from caderneta.session import build_session
from caderneta.sources.store import Snapshots, Store
from caderneta.sources.tables import SCHEMAS
from tests.awkward_data import write_edge_case_tables
from tests.support import Stopped, make_input_table, force_plan_size, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose calculations that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.caderneta.fitPartitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_examples(sample_dir):
    """Return the labelled training set as a pandas DataFrame, computed from the sample tables with SQL."""
    return run_sql(build_standalone_sql("credit_training_set"), sample_dir).to_pandas()


@pytest.fixture(scope="session")
def boosted_store(spark, sample_dir, tmp_path_factory) -> Store:
    """Return a store containing the boosted model trained on the sample tables."""
    store_dir = str(tmp_path_factory.mktemp("boosted"))
    state_boosted_model(spark, sample_dir, store_dir)
    return Store(spark, store_dir)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the query plans for small and large intermediate results."""
    with force_plan_size(request.param):
        yield request.param


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def store(spark, out_dir) -> Store:
    return Store(spark, out_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table as a DataFrame from tuples or dicts."""
    return lambda name, rows: spark.createDataFrame(
        make_input_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure into a table's n-th commit: files are written, but the snapshot never becomes visible."""

    def inject_failure(table_name: str, occurrence: int = 1) -> None:
        original_commit, attempts = Snapshots.commit, []

        def failing_commit(self, snapshot, **metadata):
            if self.folder.name == table_name:
                attempts.append(snapshot)
                if len(attempts) == occurrence:
                    raise Stopped(f"Stopped before committing {table_name}")
            return original_commit(self, snapshot, **metadata)

        monkeypatch.setattr(Snapshots, "commit", failing_commit)

    return inject_failure
