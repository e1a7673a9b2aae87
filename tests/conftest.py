"""Shared fixtures for the Spark session and test input directories."""

import os
from pathlib import Path

import pytest

from doorstep.operators import cleaning, selection, skew, staffing
from doorstep.operators.features import with_spatiotemporal_features
from doorstep.session import build_session
from doorstep.sources import folders
from doorstep.sources.schemas import get_schema_ddl
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving, so that no job can rely on UTC."""
    session = build_session(
        "local[*]",
        {
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """Return the sample directory with the smallest scale factor."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small synthetic tables with many ties, nulls, duplicates and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every input table."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with an input table's schema from dict rows."""
    return lambda name, rows: spark.createDataFrame(
        made_up.make_arrow_table(name, rows), get_schema_ddl(name)
    )


@pytest.fixture
def placed(table):
    """Return a factory that builds clean orders with spatiotemporal features from raw dict rows."""
    return lambda rows: with_spatiotemporal_features(
        cleaning.clean_orders(table("raw_deliveries", rows), table("city_labels", []))
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Force the large-table code paths on small inputs: no automatic broadcasts, many hot keys."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    monkeypatch.setattr(cleaning, "MAX_INLINE_LABELS", 0)
    monkeypatch.setattr(skew, "SLICE_ROWS", 7)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 4)
    monkeypatch.setattr(selection, "SORTABLE_VALUES", 5)
    monkeypatch.setattr(staffing, "HOT_SHIFT_ORDERS", 20)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes the first publish to a path ending in ``suffix`` fail."""

    def inject_failure(suffix: str) -> None:
        original_rename = folders.rename
        failure_pending = [True]

        def rename_with_failure(spark, source, target):
            if target.endswith(suffix) and failure_pending:
                failure_pending.clear()
                raise OSError("made-up failure")
            original_rename(spark, source, target)

        monkeypatch.setattr(folders, "rename", rename_with_failure)

    return inject_failure
