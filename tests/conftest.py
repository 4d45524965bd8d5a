"""Shared fixtures for the Spark session, study datasets and job runs."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.runs import AWKWARD, SAMPLE, JobRun
from tests.support.studies import write_edge_case_study
from windtally.catalog import all_jobs
from windtally.runtime.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # JIT compilation, rather than execution, dominates the runtime of many short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def pytest_collection_modifyitems(items):
    """Order tests that block on a shared job run last, so the others execute in the meantime."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, sample, awkward, tmp_path_factory):
    """Submit the job runs required by the selected tests.

    Small jobs leave cores idle, so they run concurrently. They share a process with the other
    tests, which therefore must not inject failures by monkeypatching.
    """
    study_dirs = {SAMPLE: sample, AWKWARD: awkward}
    output_root = tmp_path_factory.mktemp("runs")

    def run_job(job_name: str, study: str) -> JobRun:
        job = all_jobs()[job_name]
        out_dir = str(output_root / study / job_name)
        options = (
            {"out_dir": out_dir}
            if "out_dir" in inspect.signature(job).parameters
            else {}
        )
        return JobRun(
            job_name,
            study_dirs[study],
            out_dir,
            job(spark, study_dirs[study], **options).toArrow(),
        )

    tests = [item for item in request.session.items if "run" in item.fixturenames]
    cases = dict.fromkeys(test.callspec.params["run"] for test in tests)
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, job_runs) -> JobRun:
    return job_runs[request.param].result()
