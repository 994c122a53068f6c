import os
from pathlib import Path

import pytest

from starmart.plans.star import StarBuild
from starmart.session import build_session, checkpoint_dir
from starmart.sources.tables import read_order_lines


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("starmart-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    odd = data_root / "odd"
    return str(odd if odd.exists() else data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_build(spark, small_dir) -> StarBuild:
    return StarBuild(read_order_lines(spark, small_dir))


@pytest.fixture(scope="session")
def odd_build(spark, odd_dir) -> StarBuild:
    return StarBuild(read_order_lines(spark, odd_dir))
