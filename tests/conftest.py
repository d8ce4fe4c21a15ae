"""Shared fixtures for the Spark session, test datasets and end-to-end analysis results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables, worked_tables
from tiecast.session import build_session
from tiecast.sources.scratch import scratch_scope

_MAX_CONCURRENT_ANALYSES = 6


@pytest.fixture(scope="session")
def spark():
    """Create a local session tuned for many small queries, deliberately in a non-UTC time zone."""
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Create a session with partition coalescing and auto-broadcast off, to force shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


class DataFolders(dict):
    """Mapping of dataset name to directory. Only the sample datasets require TEST_DATA_DIR."""

    def __missing__(self, name):
        scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[name]
        return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Write the synthetic datasets and return the directories of both synthetic and sample data."""
    datasets = {
        "odd": odd_tables.generate_tables(),
        "worked": worked_tables.TABLES,
        "empty": {},
    }
    return DataFolders(
        {
            name: odd_tables.write(tmp_path_factory.mktemp(name), datasets[name])
            for name in datasets
        }
    )


@pytest.fixture
def data_dir(data_dirs, data_set):
    """Return the directory of the dataset selected by `helpers.parametrize_analyses`."""
    return data_dirs[data_set]


@pytest.fixture(scope="session")
def pending_results(request, spark, data_dirs):
    """Run the analyses required by the selected tests concurrently and yield their futures."""

    def run_analysis(analysis, data_set):
        session = spark.newSession()
        args = [data_dirs[data_set]] if data_set else []
        with scratch_scope(session):
            return analysis(session, *args).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    result_keys = [
        (t.callspec.params["analysis"], t.callspec.params["data_set"]) for t in tests
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_ANALYSES)
    yield {key: pool.submit(run_analysis, *key) for key in dict.fromkeys(result_keys)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, analysis, data_set):
    """Return the Arrow result of the analysis selected by `helpers.parametrize_analyses`."""
    return pending_results[analysis, data_set].result()
