"""Shared fixtures: the Spark session and the input table folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from spikewatch.session import build_session
from spikewatch.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import write_edge_case_tables, write_rows

# The tests run many tiny jobs, for which the optimising JIT compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST, to verify that results are time zone independent."""
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


class Mount(NamedTuple):
    """A ViewFS URI that only the Spark session can resolve, and the local path backing it."""

    uri: str
    local: Path


@pytest.fixture
def mount(tmp_path: Path, configure: Callable[[str, str], None]) -> Mount:
    cluster = f"c{uuid.uuid4().hex}"
    local_path = tmp_path / "mounted"
    local_path.mkdir()
    configure(f"fs.viewfs.mounttable.{cluster}.link./data", tmp_path.as_uri())
    return Mount(f"viewfs://{cluster}/data/mounted", local_path)


@pytest.fixture(params=["local", "viewfs"])
def storage(request: pytest.FixtureRequest, mount: Mount) -> str:
    return mount.uri if request.param == "viewfs" else str(mount.local)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, [])
    return str(folder)


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
