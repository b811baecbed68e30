"""Tests that results are recoverable after losing an executor's shuffle output and cache."""

import pytest

from embergrid.plans import density, history, zones
from tests.support import assert_same_rows


def drop_shuffle_output_and_cached_blocks(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "plan", [zones.hot_geofences, history.hot_regions, density.density_peak_basins]
)
def test_checkpointed_result_is_readable_after_executor_loss(spark, small_dir, plan):
    result_df = plan(spark, small_dir)
    expected = result_df.collect()
    drop_shuffle_output_and_cached_blocks(spark)
    assert_same_rows(result_df.collect(), expected)
