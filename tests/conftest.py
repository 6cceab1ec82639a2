import os
from pathlib import Path

import pytest

from cartilha.session import build_session
from cartilha.sources.warehouse import LAYERS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Allow two attempts per task so that tests can inject a task failure.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_catalog(request):
    """Drop catalog tables on teardown, as the next test's warehouse would reject their names."""
    session = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    yield
    if session:
        for layer in filter(session.catalog.databaseExists, LAYERS):
            for table in session.sql(f"SHOW TABLES IN {layer}").collect():
                session.sql(f"DROP TABLE {layer}.{table.tableName}")


@pytest.fixture(scope="session")
def typical_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["typical", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def settings(spark):
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Mimic large-data plans by disabling auto broadcast joins and shuffle partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
