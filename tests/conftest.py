import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hopweave.plans.skew import HOT_KEY_ROWS_SETTING
from hopweave.session import build_session
from tests import datasets

OUTCOME = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="run every query on every input"
    )


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the stored outcome of a test that the ``side_by_side`` fixture has already run."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory, strained_spark, cluster) -> None:
    """Run a module's tests concurrently, since one small query leaves most cores idle.

    Tests that use ``monkeypatch`` or Hypothesis run sequentially afterwards.
    """

    def resolve_arg(item: pytest.Function, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request if name == "request" else request.getfixturevalue(name)

    with ThreadPoolExecutor(max_workers=6) as pool:
        for item in (
            item for item in request.session.items if item.module is request.module
        ):
            if "monkeypatch" not in item.fixturenames and not hasattr(
                item.function, "hypothesis"
            ):
                args = [
                    resolve_arg(item, n)
                    for n in inspect.signature(item.function).parameters
                ]
                item.stash[OUTCOME] = pool.submit(item.function, *args)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "hopweave tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # On tables this small, compilation and plan retention dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session that forces large-table plans: no auto-broadcast and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "6")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """A session with 12 shuffle partitions and adaptive partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.make_adversarial_tables()
    )
