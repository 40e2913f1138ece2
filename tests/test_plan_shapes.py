"""Tests that physical plans avoid operators that do not scale and push filters down to the scan."""

from __future__ import annotations

import re
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from haulwire.plans.catalog import discover_jobs
from tests.support import LARGE_INPUT_SETTINGS, settings

JOBS = discover_jobs()

FORBIDDEN_PLAN_PATTERNS = {
    "a join without an equal key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "a sort of all rows in one task": r"Sort .*\n.*Exchange SinglePartition",
    "rows that only live on executors": r"InMemoryRelation",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, rough_tables) -> dict[str, str]:
    """Return the physical plans of each job's Parquet writes and final result on the large-input code path."""
    plans_by_job = defaultdict(str)
    thread_state = threading.local()
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        # Micro-batches run in their own threads, where no job name is set.
        plans_by_job[
            getattr(thread_state, "job", "micro-batches")
        ] += get_physical_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_job(name: str) -> None:
        thread_state.job = name
        result_df = JOBS[name](spark, str(rough_tables))
        plans_by_job[name] += get_physical_plan(result_df)

    spark_conf = {**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "5000"}
    write_patch = patch.object(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, spark_conf), write_patch, ThreadPoolExecutor(8) as pool:
        list(pool.map(run_job, JOBS))
    return plans_by_job


@pytest.mark.parametrize("step", FORBIDDEN_PLAN_PATTERNS)
def test_plans_contain_no_forbidden_operators(plans, step):
    assert [
        name
        for name, plan in plans.items()
        if re.search(FORBIDDEN_PLAN_PATTERNS[step], plan)
    ] == []


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("milestone_feed_publish", "StringContains(object_key,shipment-milestone)"),
        ("subscription_create", "EqualTo(op,subscribe)"),
        ("semi_anti_open_orders", "In(new_image.fk_order_status_id.s"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans, job, condition):
    assert re.search(rf"PushedFilters: .*{re.escape(condition)}", plans[job])
