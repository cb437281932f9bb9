import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from airshed.operators import hot_cities
from airshed.operators.lookup import BROADCAST_BYTES_SETTING
from airshed.operators.salting import HOT_ROWS_SETTING
from airshed.session import build_session
from airshed.sources.lake import Lake
from tests.builders import make_edge_case_tables
from tests.support import write_landing_file, copy_to_landing, setting

# Treat any city with more than 100 rows as a hot key, and disable lookup broadcasts.
FORCE_SKEW_SETTINGS = {HOT_ROWS_SETTING: "100", BROADCAST_BYTES_SETTING: "0"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with two attempts per task and a time zone far from UTC to catch time zone dependencies."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "12g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            # Code generated by thousands of small queries overflows the JVM's default code cache.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def make_landing(tmp_path_factory, small_data):
    """Return a factory that writes the edge-case tables to a new landing directory, with optional table overrides."""

    def create_landing_dir(**overrides) -> str:
        landing_dir = tmp_path_factory.mktemp("landing")
        copy_to_landing(landing_dir, small_data, "breakpoints")
        for table, rows in (make_edge_case_tables() | overrides).items():
            write_landing_file(landing_dir, table, rows)
        return str(landing_dir)

    return create_landing_dir


@pytest.fixture(scope="session")
def odd_data(make_landing) -> str:
    return make_landing()


@pytest.fixture
def lake(spark, odd_data, tmp_path) -> Lake:
    """Create a lake over the edge-case tables with an empty warehouse."""
    return Lake(spark, odd_data, str(tmp_path / "warehouse"))


@pytest.fixture
def cut_cities(spark):
    """Force small tables through the skew-handling code paths meant for large ones."""
    with ExitStack() as stack:
        for name, value in FORCE_SKEW_SETTINGS.items():
            stack.enter_context(setting(spark, name, value))
        yield


@pytest.fixture
def countless_hot_cities(cut_cities, monkeypatch):
    """Extend ``cut_cities`` to simulate too many hot cities to collect or broadcast."""
    monkeypatch.setattr(hot_cities, "FEW_CITIES", 0)


@pytest.fixture(scope="session")
def cutting_spark(spark):
    """Create a second session with ``FORCE_SKEW_SETTINGS`` always applied."""
    session = spark.newSession()
    for name, value in FORCE_SKEW_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["whole", "cut"])
def either_layout(request):
    """Run a test once with unsplit cities and once with skew handling forced on."""
    if request.param == "cut":
        request.getfixturevalue("cut_cities")
