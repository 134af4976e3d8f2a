"""Shared pytest fixtures for the Spark session and source data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stallbook.session import build_session
from stallbook.sources.versions import Versions
from tests.builders import write_sources
from tests.odd_market import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys, configure) -> Callable[[DataFrame], str]:
    """Get a DataFrame's physical plan: the final plan if collected, otherwise the initial plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test, in order."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans


@pytest.fixture
def collected_plans(spark, monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame collected during the test, in order."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect

    def collect_spy(df: DataFrame) -> list:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def market(tmp_path_factory) -> Callable[..., str]:
    """Write a source directory from rows keyed by table name; omitted tables are empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[..., None]:
    """Make one write to an output fail after its files are written but before publishing."""

    def inject_failure(output: str, after: int = 0) -> None:
        original_publish = Versions.publish
        write_counter = count()

        def failing_publish(versions: Versions, version: str, **entries) -> None:
            if versions.root.endswith(f"/{output}") and next(write_counter) == after:
                raise InterruptedError("stopped by the test")
            original_publish(versions, version, **entries)

        monkeypatch.setattr(Versions, "publish", failing_publish)

    return inject_failure


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "outputs")
