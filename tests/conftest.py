from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tillflow.session import build_session
from tillflow.streaming.runtime import Mode, Run


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short queries, so favour fast, shared compilation over optimised code.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        # Differs from both UTC and the shop's time zone, with a DST change in the test data's week.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-shop")
    odd_shop.write_tables(odd_shop.generate_tables(), output_dir)
    return str(output_dir)


@pytest.fixture
def run(tmp_path) -> Run:
    """Return a streaming run that uses live-mode watermark delays and stops once caught up."""
    return Run(
        f"{tmp_path}/checkpoint", Mode.CATCH_UP, state_partitions=2, state_on_disk=False
    )
