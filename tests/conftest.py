import os
from contextlib import contextmanager

import pytest

from daybook.session import create_local_session
from daybook.sources.database import embedded_database
from daybook.sources.files import HadoopFileSystem
from tests import odd_rows
from tests.build import write_datasets

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time-zone-dependent results."""
    session = create_local_session(
        cores=4,
        **{
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("odd"), odd_rows.DATASETS)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_rows.DATASETS, [])
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Simulate large inputs by forcing multiple shuffle partitions and disabling auto-broadcast."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def stop_at_commit(monkeypatch):
    """A block that must end in a simulated stop, when a table has written rows and would commit."""
    create_text = HadoopFileSystem.create_text

    def fail_unless_initial_commit(fs: HadoopFileSystem, path: str, text: str) -> None:
        if not path.endswith("/0000000000.json"):
            raise InterruptedError(path)
        create_text(fs, path, text)

    @contextmanager
    def expect_commit_failure():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "create_text", fail_unless_initial_commit)
            yield

    return expect_commit_failure
