"""Test that jobs return the same rows after losing an executor's shuffle files and cached blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from cytolake.plans.catalog import discover_queries
from cytolake.plans.statements import build_sql_statement
from tests.support import assert_same_rows, run_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle output and drop all cached blocks, as the scheduler does on executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["repeat_sample_drift", "subject_mixup_groups", "cohort_page_rows"]
)
def test_multi_step_job_recovers_from_executor_loss_after_each_step(
    strained, awkward_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    write_calls = []

    def write_then_lose_executor(writer, *args):
        original_write(writer, *args)
        simulate_executor_loss(strained)
        write_calls.append(args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    result_df = discover_queries()[name](strained, awkward_dir)
    result_df.toArrow()
    simulate_executor_loss(strained)
    assert len(write_calls) > 1
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_dir, build_sql_statement(name))
    )
