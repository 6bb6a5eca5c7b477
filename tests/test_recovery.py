"""Test that jobs return the same results when Spark recomputes lost shuffle output."""

from __future__ import annotations

import time

import pytest

from starcast.plans.collaborative import item_cf_job
from starcast.plans.ratings import business_rating_lists
from starcast.plans.similarity import item_similarity
from tests.lost_machines import losing_shuffle_files
from tests.support import assert_same_rows


def test_shuffle_file_loss_triggers_stage_retries(spark):
    slow_rdd = spark.sparkContext.parallelize(range(16), 16).repartition(16)
    slow_rdd = slow_rdd.mapPartitions(lambda rows: time.sleep(0.3) or rows)
    expected = slow_rdd.sum()
    with losing_shuffle_files(spark) as retried_stages:
        assert slow_rdd.sum() == expected
    assert retried_stages


@pytest.mark.parametrize("job", [item_cf_job, item_similarity, business_rating_lists])
def test_salted_jobs_recover_from_shuffle_file_loss(skewed_spark, small_dir, job):
    expected = job(skewed_spark, small_dir).toArrow()
    with losing_shuffle_files(skewed_spark):
        assert_same_rows(job(skewed_spark, small_dir), expected)
