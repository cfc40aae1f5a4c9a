import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.operators.joins import BROADCAST_LIMIT_SETTING
from kerbside.queries import catalogue
from kerbside.session import build_session
from kerbside.sources.warehouse import Warehouse
from tests import made_up_operator
from tests.support import ExpectedResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST and a half-hour offset; results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A Spark session with broadcast joins disabled, to exercise the code paths for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def archives(tmp_path_factory):
    """The directories of the sample dataset and the synthetic edge-case dataset."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    made_up_operator.write_archive(edge_case_dir)
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": str(edge_case_dir),
    }


@pytest.fixture(scope="session")
def expected(archives):
    return {
        archive: ExpectedResults(data_dir) for archive, data_dir in archives.items()
    }


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, spark, shuffling_spark, archives):
    """Run the selected tests' queries in background threads, since planning dominates runtime on small tables."""
    sessions = {"sample": spark.newSession(), "awkward": shuffling_spark}

    def run_query(name, archive):
        return catalogue()[name](sessions[archive], archives[archive]).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys(
            (params["name"], params["archive"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name, archive):
    """The result of query ``name`` on ``archive``, as an Arrow table."""
    return running_queries[name, archive].result()
