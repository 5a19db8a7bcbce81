import os

import pytest

from strandwise.models import blocks
from strandwise.operators import distribution, scan
from strandwise.plans.inputs import DataFolder
from strandwise.session import build_session
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dir():
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture
def odd(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(distribution, "TRIVIAL_BYTES", -1)
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(distribution, "SPLIT_BYTES", 0)
    monkeypatch.setattr(distribution, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(scan, "PANEL_POSITIONS", 30)
    monkeypatch.setattr(blocks, "BLOCK_REGIONS", 100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
