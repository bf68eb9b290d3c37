import os
from pathlib import Path

import pytest

from tests import made_up
from wagewright.session import get_local_session

pytest.register_assert_rewrite("tests.comparing")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    postings = made_up.generate_edge_case_postings(900, seed=1)
    feed = made_up.generate_edge_case_feed(900, seed=2)
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), postings, feed, made_up.TERMS
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), [], [], [])
