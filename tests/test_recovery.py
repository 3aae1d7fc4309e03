"""Results must not change when shuffle output is lost mid-run, as after an executor failure."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.jobs.inputs import load_holdout
from shelfrank.models import warp
from shelfrank.plans import events
from tests.comparison import collect_sorted


@pytest.fixture
def unsteadily(spark, configure):
    """Return a function that runs a callable while dropping all shuffle output once per stage."""
    # Run several waves of tasks so that some finish before the shuffle loss and others fail after it.
    num_partitions = str(3 * spark.sparkContext.defaultParallelism)
    configure({"spark.sql.shuffle.partitions": num_partitions})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()

    def run_with_shuffle_loss(func):
        affected_stages = set()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(func)
            while not future.done():
                if (
                    new_stages := set(status_tracker.getActiveStageIds())
                    - affected_stages
                ):
                    affected_stages |= new_stages
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                time.sleep(0.005)
        result = future.result()
        if not any(
            status_tracker.getStageInfo(stage_id).currentAttemptId
            for stage_id in affected_stages
        ):
            pytest.skip("every stage finished before its input was lost")
        return result

    return run_with_shuffle_loss


def test_training_is_deterministic_under_shuffle_loss(
    spark, sample_shop, unsteadily, monkeypatch
):
    monkeypatch.setattr(warp, "MIN_BLOCKS", 2 * spark.sparkContext.defaultParallelism)
    train_df = load_holdout(
        spark, f"{sample_shop}/visitor_events.parquet", 1, None
    ).train

    def fit():
        return collect_sorted(warp.train(train_df, warp.WarpSettings(epochs=2)))

    assert unsteadily(fit) == fit()
