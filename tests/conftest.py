import inspect
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import ordering
from anaquel.plans.catalogue import JOBS
from anaquel.session import build_session, session_settings
from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            # Test tables are tiny, so favour fast JIT compilation over full optimisation.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                f" -Dderby.stream.error.file={os.devnull}"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def run(spark, tmp_path, root) -> Callable[[str, dict], DataFrame]:
    """Return a function that runs a named job on the given rows, storing data under ``root``."""

    def run_job(name: str, tables: dict[str, list[dict]]) -> DataFrame:
        storage_kwargs = (
            {"root": root} if "root" in inspect.signature(JOBS[name]).parameters else {}
        )
        return JOBS[name](
            spark, write_tables(tmp_path / "landing", tables), **storage_kwargs
        )

    return run_job


@pytest.fixture
def tiny_tasks(spark, monkeypatch) -> Iterator[None]:
    """Force small groups to be split into many slices, as if they were too large for one task."""
    monkeypatch.setattr(ordering, "MAX_TASK_ROWS", 0)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
