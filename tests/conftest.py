"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import os

import pytest

from calibrant.models import boosting, row_blocks, tfidf
from calibrant.operators import claims, joins, selection, stability
from calibrant.session import CHECKPOINT_DIR_KEY, build_session, create_small_dataframe
from tests.made_up_tables import generate_tables, write_tables

# On small inputs, codegen takes far longer than execution. Tests that use the sample tables re-enable it.
INTERPRETED_MODE_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.buffer.pageSize": "1m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("calibrant tests", conf | INTERPRETED_MODE_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def sample_tables(setting) -> str:
    """Return the directory of the supplied sample tables, and enable codegen to match production."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    setting("spark.sql.codegen.wholeStage", "true")
    setting("spark.sql.codegen.factoryMode", "FALLBACK")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def made_up() -> dict[str, list[tuple]]:
    """Generate the rows of the small synthetic tables."""
    return generate_tables()


@pytest.fixture(scope="session")
def made_up_tables(spark, made_up, tmp_path_factory) -> str:
    """Write the synthetic tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("tables"), made_up)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = []

    def set_conf(name: str, value: str) -> None:
        original_values.append((name, spark.conf.get(name)))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_values):
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(monkeypatch, setting):
    """Lower every size threshold so that small inputs exercise the code paths for very large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(selection, "MAX_CELL_ROWS", 4)
    monkeypatch.setattr(claims, "CLAIMS_PER_TASK", 10)
    monkeypatch.setattr(stability, "MAX_SORTED_ROWS", 50)
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 15)
    monkeypatch.setattr(tfidf, "MAX_SORTED_TERMS", 15)
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 300)
    monkeypatch.setattr(row_blocks, "FAN_IN", 2)
    monkeypatch.setattr(row_blocks, "MAX_PARTITION_ROWS", 400)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
