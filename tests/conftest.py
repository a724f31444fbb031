import os

import pytest

from hearthrisk.operators import encoding, joins, quantiles
from hearthrisk.session import build_session
from hearthrisk.sources.tables import MODEL_BUNDLES
from tests.awkward_tables import write_edge_case_tables
from tests.made_up import write_portfolio


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Generated code is too short-lived in tests to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Disable checksum files: without its native library, Hadoop spawns a process for each local file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def models_path(small_dir):
    return MODEL_BUNDLES.path(small_dir)


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def portfolio_dir(models_path, tmp_path_factory):
    """Write synthetic loans, applications and extract records with a known default signal, plus the saved models."""
    output_dir = str(tmp_path_factory.mktemp("portfolio"))
    write_portfolio(output_dir, models_path)
    return output_dir


@pytest.fixture
def low_limits(monkeypatch):
    """Lower thresholds so a few hundred rows hit the large-group, hot-key, non-broadcast and high-cardinality paths."""
    monkeypatch.setattr(quantiles, "MAX_IN_MEMORY_ROWS", 60)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 40)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(encoding, "MAX_LISTED_CLASSES", 6)
