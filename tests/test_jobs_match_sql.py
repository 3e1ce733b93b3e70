"""Run every job on sample, messy and empty datasets, and compare it with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from threading import current_thread
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from inkledger.jobs import discover_jobs, get_reference_sql
from tests.support import (
    assert_matches_sql,
    get_plan_operators,
    write_inputs,
    written_plans,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
INPUT_DATASETS = ("sample", "messy", "empty")

# These jobs broadcast at most one row per day or month, or check the row count before broadcasting.
BOUNDED_BROADCASTS = {
    "compact_earning_partitions",
    "erase_withdrawn_publishers",
    "heavy_accounts",
    "like_for_like_traffic_index",
    "linked_accounts",
    "monthly_articles_by_day_type",
    "removed_account_distance",
    "removed_account_lookalikes",
    "report_weekly_traffic",
    "revenue_by_day_type",
    "revenue_on_fined_days",
    "weekly_publisher_traffic",
}


class JobRun(NamedTuple):
    query: DataFrame
    rows: pa.Table


@pytest.fixture(scope="module")
def folders(sample_data, messy_data, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(sample_data / "sf0.01"),
        "messy": messy_data,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def stored_plans():
    """Capture the plan of every DataFrame a job writes, labelled by job name and dataset."""
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, stored_plans):
    """Yield futures for the jobs the selected tests need. Jobs mostly wait on small inputs, so run them concurrently."""

    def run_job(name: str, dataset: str) -> JobRun:
        current_thread().name = f"{name} {dataset}"
        result_df = JOBS[name](spark, folders[dataset])
        return JobRun(result_df, result_df.toArrow())

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (case["name"], dataset)
        for case in test_params
        for dataset in INPUT_DATASETS
        if case.get("tables", dataset) == dataset
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUT_DATASETS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    assert_matches_sql(results[name, tables].result().rows, JOBS[name], folders[tables])


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_has_same_schema_on_all_datasets(results, name):
    sample, messy, empty = (
        results[name, dataset].result().rows for dataset in INPUT_DATASETS
    )
    assert len(sample) > 0
    assert sample.schema.names == messy.schema.names == empty.schema.names
    assert sample.schema.types == messy.schema.types == empty.schema.types


def get_all_plan_operators(results, stored_plans, name: str, dataset: str) -> set[str]:
    result_operators = get_plan_operators(results[name, dataset].result().query)
    return set(result_operators).union(
        *(ops for writer, ops in list(stored_plans) if writer == f"{name} {dataset}")
    )


@pytest.mark.parametrize(("name", "tables"), [(name, "sample") for name in JOBS])
def test_job_avoids_cross_joins_and_row_at_a_time_python_udfs(
    results, stored_plans, name, tables
):
    operators = get_all_plan_operators(results, stored_plans, name, tables)
    if name.startswith("stream_"):
        # Micro-batches run on Spark-managed threads and can't be attributed to a job, so check those of all streams.
        operators.update(
            *(
                ops
                for writer, ops in list(stored_plans)
                if writer.split()[0] not in JOBS
            )
        )
    assert operators
    assert not operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize(
    ("name", "tables"),
    [(name, "sample") for name in JOBS if name not in BOUNDED_BROADCASTS],
)
def test_job_avoids_unbounded_broadcasts(results, stored_plans, name, tables):
    assert "BroadcastExchange" not in get_all_plan_operators(
        results, stored_plans, name, tables
    )
