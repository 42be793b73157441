import os
from pathlib import Path

import pytest

from tallyflow.operators import skew
from tallyflow.session import build_session, temporary_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallyflow-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            # Use an unusual UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd_tables"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture(params=["recorded", "odd"])
def data_dir(request, data_root, odd_tables) -> str:
    return odd_tables if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Simulate large data: lower the hot-key threshold and disable AQE partition coalescing."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
