"""Tests that results stay correct after losing an executor's shuffle files and cached blocks."""

import pytest

from grandlivre.plans.audit import job
from grandlivre.plans.balances.accounts import account_running_balance
from grandlivre.statements import get_statement
from tests.helpers import assert_equals_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def simulate_executor_loss(spark):
    """Simulate losing the only executor by removing its shuffle outputs and cached RDD blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_running_balance_is_correct_after_executor_loss(spark, awkward_dir):
    balances_df = account_running_balance(spark, awkward_dir)
    balances_df.collect()
    simulate_executor_loss(spark)
    assert_equals_sql(
        balances_df, get_statement("account_running_balance"), awkward_dir
    )
