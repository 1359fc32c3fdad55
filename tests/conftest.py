import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import broadcasts_off, write_tables
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has DST and a half-hour offset, to expose time zone bugs.

    Failed tasks are retried, as they would be on a cluster.
    """
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session(local_cores=4, **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    with broadcasts_off(spark):
        yield
