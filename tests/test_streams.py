"""Streams over small made-up requests and training epochs."""

import datetime as dt
import math
import random

import pytest
from sceneflow.session import LISTING_KEY, few_listing_tasks, new_scratch
from sceneflow.sources import model_store as M
from tests.test_refresh import png, put


@pytest.fixture(scope="module")
def store(spark):
    weights = [0.1] * 12 + [-0.1] * 12 + [0.0, 0.0]
    return M.model_row(spark, "model_cnn.h5", "mlp", 2, [12, 2], ["A", "B"], weights, {}, dt.datetime(2024, 3, 1))


def test_the_files_of_a_batch_are_looked_up_in_few_tasks(spark, tmp_path):
    for name in range(200):
        put(str(tmp_path), f"uploads/2024-05-01/{name}.png", png(90))
    paths = [str(p) for p in tmp_path.rglob("*.png")]
    before = spark.conf.get(LISTING_KEY)

    def listing_tasks():
        spark.sparkContext.setJobGroup(group := new_scratch(spark, "listing"), "")
        spark.read.format("binaryFile").load(paths)
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        return max(tracker.getStageInfo(s).numTasks for s in stages)

    with few_listing_tasks(spark):
        with few_listing_tasks(spark):
            assert listing_tasks() <= 64
        assert listing_tasks() <= 64
    assert spark.conf.get(LISTING_KEY) == before
