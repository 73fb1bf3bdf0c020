import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lastleg.session import build_session
from lastleg.sources.folders import Location
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("lastleg-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset folders by name: the supplied scale factors, one with ties and bad data, and an empty one."""
    paths_by_scale = {
        scale: str(Path(os.environ["TEST_DATA_DIR"], scale))
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    edge_case_tables = samples.make_edge_case_tables()
    return {
        **paths_by_scale,
        "awkward": samples.write_dataset(
            tmp_path_factory.mktemp("awkward"), edge_case_tables
        ),
        "empty": samples.write_dataset(
            tmp_path_factory.mktemp("empty"), {name: [] for name in edge_case_tables}
        ),
    }
