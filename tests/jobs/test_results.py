"""Test job results against reference SQL or row counts on sample, damaged and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from basinframe.cli import jobs
from basinframe.sql import has_sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

JOBS = {
    name: job
    for name, job in jobs().items()
    if "landing_dir" not in signature(job).parameters
}
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")

# Audit jobs return rows even for empty input tables. All other jobs return none.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_table": 6,
    "level_describe": 3,
    "null_profile": 36,
    "reconcile_counts": 4,
    "run_all": 17,
}


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan
    return df


def job_futures(request, spark, data_dir):
    """Run the jobs for a class's selected tests concurrently, as a single job leaves cores idle.

    Yields a dict mapping each job name to a future of its (Arrow table, DataFrame) result.
    """

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), result_df

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {params["name"]: pool.submit(run_job, params["name"]) for params in selected}
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        """Run the jobs, checking plans at each checkpoint and write, where lineage is truncated."""
        df_class = type(spark.range(0))
        checkpoint = df_class.checkpoint
        write = df_class.write.fget
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                df_class, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
            )
            patch.setattr(
                df_class, "write", property(lambda df: write(assert_scalable_plan(df)))
            )
            yield from job_futures(request, spark, data_dir)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result(self, results, data_dir, name):
        rows, result_df = results.pop(name).result()
        assert_matches_sql(rows, name, data_dir)
        assert_scalable_plan(result_df)


class TestOnDamagedTablesWithLargeDataPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, damaged_dir):
        session = spark.newSession()
        for setting, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(setting, value)
        yield from job_futures(request, session, damaged_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_result(self, results, damaged_dir, name):
        rows, _ = results.pop(name).result()
        if name in JOBS_WITH_SQL:
            assert_matches_sql(rows, name, damaged_dir)
        else:
            assert len(rows) > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        yield from job_futures(request, spark, empty_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_result(self, results, name):
        rows, _ = results.pop(name).result()
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
