"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest

from coverbook.catalogue import all_queries
from coverbook.operators.hot_groups import HOT_ROWS_SETTING
from coverbook.session import build_session
from coverbook.sources.versioned import Area, PendingVersion
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, malformed values and skewed keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    changed_keys = set()

    def set_conf(key: str, value: str) -> None:
        changed_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(setting):
    """Lower the hot-key row threshold so that small tables exercise the skew-handling paths."""
    setting(HOT_ROWS_SETTING, "28")


@pytest.fixture
def stop_before(monkeypatch):
    """Inject and expect a job failure after a table version is written but before it is committed."""
    original_commit = PendingVersion.commit

    @contextmanager
    def fail_before_commit(table: str, label: str = ""):
        def commit_or_fail(pending: PendingVersion) -> None:
            version_path = Path(pending.folder.path)
            if version_path.parent.name == table and version_path.name.endswith(label):
                raise RuntimeError("stopped by the test")
            original_commit(pending)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(PendingVersion, "commit", commit_or_fail)
            yield

    return fail_before_commit


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run the test on the sample tables, then on the edge-case tables with skewed groups split."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def area(spark, tmp_path) -> Area:
    return Area(spark, str(tmp_path / "area"))


@pytest.fixture(scope="module")
def finished_queries() -> dict:
    return {}


@pytest.fixture
def result_of(spark, request, finished_queries):
    """Return a function that fetches a query's result, for tests parametrized by `name`.

    Small queries leave most cores idle, so the first call runs all selected queries concurrently.
    """
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    query_names = {case.callspec.params["name"] for case in cases}
    queries = all_queries()

    def run_query(name: str, input_dir: str) -> pa.Table:
        return queries[name](spark, input_dir).toArrow()

    def get_result(name: str, input_dir: str) -> pa.Table:
        if input_dir not in finished_queries:
            with ThreadPoolExecutor(4) as pool:
                finished_queries[input_dir] = {
                    query: pool.submit(run_query, query, input_dir)
                    for query in query_names
                }
        return finished_queries[input_dir][name].result()

    return get_result
