from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from filmlake.session import build_session
from filmlake.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, generate_skewed_tables
from tests.catalogue import SMALL_CATALOGUE
from tests.support import write_input_tables


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def skewed_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("skewed"), **generate_skewed_tables(seed=2)
    )


@pytest.fixture(scope="session")
def small_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("small"), **SMALL_CATALOGUE)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., type[Stopped]]:
    """Inject a one-time job failure immediately before or after the next write to a given table."""
    original_write = Warehouse._write
    pending_failures = []

    def write_or_fail(self, table, mode, *args, **kwargs):
        if (
            not pending_failures
            or pending_failures[0][0] is not table
            or mode == "create"
        ):
            return original_write(self, table, mode, *args, **kwargs)
        if pending_failures.pop()[1]:
            original_write(self, table, mode, *args, **kwargs)
        raise Stopped(table.name)

    def inject_failure(table, after: bool = False) -> type[Stopped]:
        pending_failures[:] = [(table, after)]
        return Stopped

    monkeypatch.setattr(Warehouse, "_write", write_or_fail)
    return inject_failure
