import os

import pytest

from zonemeter.session import build_session
from zonemeter.sources.log_folder import LogFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # Small Arrow batches expose state lost between batches; an unusual time zone exposes UTC assumptions.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("zonemeter-tests", "local[4]", spark_conf)


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture
def folder(spark, tmp_path):
    return LogFolder(spark, str(tmp_path / "output"))
