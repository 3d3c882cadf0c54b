from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright.jobs.registry import get_all_jobs
from tablewright.plans.migration import Migration
from tablewright.sources.staging import Staging
from tablewright.sources.warehouse import Warehouse
from tests import shops
from tests.support import LARGE_DATA_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session that forces large-data code paths on small tables: no broadcasts, many blocks."""
    return create_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("untidy"), shops.generate_dirty_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("small"), shops.SMALL_SHOP)


@pytest.fixture(scope="session")
def small(spark, small_dir) -> Staging:
    return Staging.in_folder(spark, small_dir)


@pytest.fixture(scope="session")
def keyed(spark, small, tmp_path_factory) -> Warehouse:
    """Migrate the small shop dataset with unique keys. Tests must copy the warehouse before modifying it."""
    migrated = Warehouse(spark, str(tmp_path_factory.mktemp("keyed")))
    Migration(small, migrated, unique_keys=True).run()
    return migrated


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def job_inputs(spark, untidy_dir, empty_dir) -> dict[str, tuple[SparkSession, str]]:
    """Return the job arguments (session, input directory) for each shop dataset."""
    non_utc_settings = {"spark.sql.session.timeZone": "Pacific/Auckland"}
    inputs = {
        "untidy": (
            create_session(spark, LARGE_DATA_SETTINGS | non_utc_settings),
            untidy_dir,
        ),
        "empty": (spark.newSession(), empty_dir),
    }
    if "TEST_DATA_DIR" in os.environ:
        inputs["sample"] = spark.newSession(), f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    return inputs


@pytest.fixture(scope="session", autouse=True)
def job_results(request, job_inputs):
    """Run the jobs for the selected tests in the background while the other tests execute.

    Query planning dominates on small inputs, so running the jobs sequentially would leave cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if {"job", "shop"} <= set(item.fixturenames)
    ]
    cases = [case for case in cases if case["shop"] in job_inputs]
    pool = ThreadPoolExecutor(4)

    def run_job(job: str, shop: str):
        return get_all_jobs()[job](*job_inputs[shop]).toArrow()

    yield {
        (case["job"], case["shop"]): pool.submit(run_job, case["job"], case["shop"])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lone_patch(job_results, monkeypatch) -> pytest.MonkeyPatch:
    """Return ``monkeypatch`` after all background jobs finish, so patching shared code cannot affect them."""
    wait(job_results.values())
    return monkeypatch


def pytest_collection_modifyitems(items) -> None:
    """Order tests so that those waiting on background jobs run last."""
    items.sort(
        key=lambda item: ("lone_patch" in item.fixturenames, "job" in item.fixturenames)
    )
