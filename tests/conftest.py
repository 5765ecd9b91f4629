from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from feedweir.distributed import skew
from feedweir.session import build_session

# Spark shares the machine with the tests, so example generation can be intermittently slow.
settings.register_profile("beside spark", suppress_health_check=[HealthCheck.too_slow])
settings.load_profile("beside spark")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Tests run many small plans once each, which suits the JVM's C1 compiler best.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A half-hour offset with daylight saving time exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def small_keys_are_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key threshold to 12 rows. A key still needs a large enough share of all rows."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default plan and once with its frequent keys treated as hot."""
    if request.param == "hot":
        request.getfixturevalue("small_keys_are_hot")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
