import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from kithbook.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings, write_tables

# The edge-case dataset runs with the large-input config and a session time zone far from UTC.
INPUT_SETTINGS = {
    "sample": {},
    "awkward": {**LARGE_INPUT_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty": {},
}


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Spark retains 1,000 past query plans by default, which uses too much of a small heap.
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("kithbook-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=INPUT_SETTINGS)
def any_tables(request, spark):
    """Yield each input dataset with its Spark config applied."""
    with settings(spark, INPUT_SETTINGS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=INPUT_SETTINGS)
def comparisons(request, spark):
    """For each dataset, concurrently compare the module's ``STATED_IN_SQL`` queries to their SQL."""
    input_dir = request.getfixturevalue(request.param)

    def compare(query, reference_sql):
        assert_matches_sql(query(spark, input_dir), reference_sql, input_dir)

    cases = request.module.STATED_IN_SQL
    with settings(spark, INPUT_SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query, cases[query]) for query in cases}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new input directory, leaving other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
