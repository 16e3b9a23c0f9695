"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack, contextmanager

import pytest

from haulhouse import settings
from haulhouse.storage.files import Folder
from haulhouse.storage.warehouse import Warehouse
from tests import messy
from tests.builders import overridden, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, since no result may depend on the zone."""
    session = (
        settings.create_session_builder("haulhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", 2)
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, {key: value}))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(messy.tables(seed=1), [])
    )


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that injects and expects a failure just before a table's commit."""
    create_text = Folder.create_text

    @contextmanager
    def fail_before_commit(table_name):
        def create_text_or_fail(folder, name, text):
            if folder.location.endswith(f"/{table_name}/commits"):
                raise InterruptedError("stopped by the test")
            create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_text_or_fail)
            yield

    return fail_before_commit
