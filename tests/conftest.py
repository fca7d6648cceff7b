import os
from contextlib import contextmanager

import pytest

from salesgap import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import SCHEMAS, add_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def inputs(tmp_path_factory):
    """Provide a factory that writes input tables and returns their directory. Unspecified tables are empty."""

    def write_inputs(**tables) -> str:
        data_dir = tmp_path_factory.mktemp("inputs")
        for table in SCHEMAS:
            add_input_file(data_dir, table, tables.get(table, []))
        return str(data_dir)

    return write_inputs


def _get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(inputs) -> str:
    return inputs(**make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(inputs) -> str:
    return inputs()


@pytest.fixture
def settings(spark):
    """Temporarily override Spark session configuration within a ``with`` block."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf
