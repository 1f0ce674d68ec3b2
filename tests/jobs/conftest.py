"""Fixtures that provide the job ``result`` to tests parametrised by ``job`` and ``folder``."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tellerlake.catalog import JOBS

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="package")
def results(request, spark, harsh_spark):
    """Run jobs concurrently, since scheduling overhead dominates on small datasets."""

    def run_job(job, folder, data_dir):
        return JOBS[job](harsh_spark if folder == "odd" else spark, data_dir).toArrow()

    required_runs = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["folder"])
        for test in request.session.items
        if "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (job, folder): pool.submit(
            run_job, job, folder, request.getfixturevalue(f"{folder}_dir")
        )
        for job, folder in required_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, folder):
    return results[job, folder].result()


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(f"{folder}_dir")
