import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def recorded_texts(small_tables) -> dict[int, str]:
    rows = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}
