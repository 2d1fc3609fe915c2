import pytest

from tests import datasets
from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    session = start_session()
    yield session
    session.stop()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def lost_caches(spark, monkeypatch) -> None:
    """Simulate losing all executors: make ``persist`` a no-op so each use recomputes the data."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("odd"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dataset() -> str:
    return datasets.sample("sf0.001")
