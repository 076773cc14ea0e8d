import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.compare import collect_sql_rows
from undertone.functions.dictionaries import Dictionaries
from undertone.sources.dictionaries import FILE_NAMES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_scores(sample_dir) -> list[dict]:
    """Scored reviews for the sample dataset, computed by the reference SQL."""
    return collect_sql_rows(sample_dir, "scored_reviews")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of a small edge-case dataset, skewed so that one product has a third of the reviews."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of a dataset that is empty apart from the dictionaries."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def dictionaries() -> Dictionaries:
    return samples.DICTIONARIES


@pytest.fixture(scope="session")
def dictionary_paths(tmp_path_factory) -> dict[str, Path]:
    """Paths to the sample dictionaries, written as five text files with no trailing newline."""
    directory = tmp_path_factory.mktemp("dictionaries")
    for name in FILE_NAMES:
        (directory / f"{name}.txt").write_text(
            "\n".join(samples.make_dictionary_files()[name]), encoding="utf-8"
        )
    return {name: directory / f"{name}.txt" for name in FILE_NAMES}


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of a test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
