import os

import pytest

from costloom.session import create_session
from costloom.sources.warehouse import Warehouse
from tests.learnable_tables import make_learnable_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, Stop, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so compilation and connection overhead dominate.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    """Return the path to the dataset with about 1,000 patients."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir):
    """Return the path to the dataset with about 10,000 patients."""
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), files=2, **make_learnable_tables()
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def stop_before(monkeypatch):
    """Simulate a crash just before the next call to a given warehouse method on a given table."""

    def inject_crash(method: str, table: str) -> None:
        original = getattr(Warehouse, method)

        def crash_once(self, name, *args, **kwargs):
            if name != table:
                return original(self, name, *args, **kwargs)
            monkeypatch.setattr(Warehouse, method, original)
            raise Stop

        monkeypatch.setattr(Warehouse, method, crash_once)

    return inject_crash
