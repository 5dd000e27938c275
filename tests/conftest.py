import pytest

from formlearn.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "formlearn tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to sample tables with over 1,000 training rows, enough to fit meaningful models."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small tables with skewed keys, duplicates, nulls and edge-case values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_sample_folder("sf0.001"), folder)
    return str(folder)
