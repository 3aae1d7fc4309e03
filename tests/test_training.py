"""Validate trained models by holdout accuracy and against the equations they must satisfy."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.jobs.inputs import load_holdout
from shelfrank.models import least_squares, warp
from shelfrank.models.least_squares import AlsSettings, fit_als
from shelfrank.plans.events_sql import INTERACTION_MATRIX
from shelfrank.sources.folder import Folder
from tests.comparison import make_df, collect_sorted

FAST_WARP_SETTINGS = warp.WarpSettings(epochs=2, factors=3)


@pytest.fixture(scope="module")
def holdout(spark, clustered_shop):
    return load_holdout(spark, f"{clustered_shop}/visitor_events.parquet", 0.8, None)


def solve_dense_least_squares(
    item_factors: dict, scores: dict, confidence: float, ridge: float
) -> np.ndarray:
    """Minimise one visitor's loss over all items, as a dense weighted least-squares problem."""
    item_matrix = np.array(list(item_factors.values()))
    sqrt_weights = np.sqrt(
        [1 + confidence * scores.get(item, 0) for item in item_factors]
    )
    design_matrix = np.vstack(
        [
            item_matrix * sqrt_weights[:, None],
            np.sqrt(ridge) * np.eye(item_matrix.shape[1]),
        ]
    )
    targets = np.pad(
        sqrt_weights * [item in scores for item in item_factors],
        (0, item_matrix.shape[1]),
    )
    return np.linalg.lstsq(design_matrix, targets)[0]


def test_model_depends_on_seed_but_not_partitioning(holdout):
    baseline = collect_sorted(warp.train(holdout.train, FAST_WARP_SETTINGS))
    assert (
        collect_sorted(
            warp.train(
                holdout.train.repartition(3), replace(FAST_WARP_SETTINGS, save_every=1)
            )
        )
        == baseline
    )
    assert (
        collect_sorted(warp.train(holdout.train, replace(FAST_WARP_SETTINGS, seed=-1)))
        != baseline
    )


def test_training_resumes_from_last_checkpoint(spark, holdout, tmp_path, monkeypatch):
    checkpoint_dir = Folder(spark, str(tmp_path))
    extended_settings = replace(FAST_WARP_SETTINGS, epochs=3)
    expected = collect_sorted(warp.train(holdout.train, extended_settings))
    warp.train(holdout.train, FAST_WARP_SETTINGS, checkpoint_dir)
    executed_epochs, run_epoch = [], warp._epoch
    monkeypatch.setattr(
        warp,
        "_epoch",
        lambda *args: executed_epochs.append(args[-1]) or run_epoch(*args),
    )
    assert (
        collect_sorted(warp.train(holdout.train, extended_settings, checkpoint_dir))
        == expected
    )
    assert executed_epochs == [3]


def test_warm_start_preserves_initial_parameters(spark):
    initial_rows = [
        (0, 1, [1, 2, 3, 0, 9]),
        (1, 10, [4, 5, 6, 1, 9]),
        (1, 11, [7, 8, 9, 2, 9]),
    ]
    pairs_df = make_df(spark, [(1, 10), (2, 10)], "visitorid bigint, itemid bigint")
    zero_lr_settings = replace(
        FAST_WARP_SETTINGS, epochs=1, learning_rate=0, weighted=False
    )
    result = collect_sorted(
        warp.train(
            pairs_df,
            zero_lr_settings,
            start=make_df(spark, initial_rows, warp.PARAMETERS_SCHEMA),
        )
    )
    assert [row[:2] for row in result] == [(0, 1), (0, 2), (1, 10), (1, 11)]
    for (*_, initial_params), (*_, trained_params) in zip(
        initial_rows, result[:1] + result[2:]
    ):
        # The last element is the sum of squared gradients, which keeps accumulating.
        assert (
            trained_params[:-1] == initial_params[:-1]
            and trained_params[-1] > initial_params[-1]
        )


def test_negative_sampling_covers_all_items_and_fetches_only_sampled_ones(spark):
    item_params_df = spark.range(300_000).selectExpr(
        "1 kind", "id", "array_repeat(0.1F, 5) numbers"
    )
    pairs_df = spark.range(10).selectExpr("id AS visitorid", "id AS itemid")
    trained_df = warp.train(
        pairs_df, replace(FAST_WARP_SETTINGS, weighted=False), start=item_params_df
    )
    assert (
        200
        < trained_df.filter("kind = 1").count()
        <= 10 + 10 * FAST_WARP_SETTINGS.epochs * FAST_WARP_SETTINGS.max_trials
    )

    large_pairs_df = spark.range(50_000).selectExpr(
        "0 AS block", "id AS visitorid", "0L AS itemid"
    )
    items_df = item_params_df.selectExpr("id AS itemid")
    assert (
        warp._sample_negatives(
            large_pairs_df, items_df, 300_000, warp.WarpSettings()
        ).count()
        == 300_000
    )


@pytest.mark.parametrize("solver", ["mllib", "joins"])
def test_als_visitor_factors_minimise_loss(holdout, solver):
    pairs_df = holdout.train.selectExpr(
        "visitorid + 5000000000 AS visitorid", "itemid", "score"
    )
    model = fit_als(pairs_df, AlsSettings(factors=4, iterations=3, solver=solver))
    item_factors = {row.itemid: row.factors for row in model.items.collect()}
    interactions = pairs_df.collect()
    visitors = model.visitors.collect()
    assert len(visitors) == 200
    for visitor in visitors:
        scores = {
            row.itemid: row.score
            for row in interactions
            if row.visitorid == visitor.visitorid
        }
        expected = solve_dense_least_squares(
            item_factors, scores, 10, 0.01 * len(scores)
        )
        assert np.linalg.norm(visitor.factors - expected) < 1e-4 * np.linalg.norm(
            expected
        )


def test_epoch_checkpoint_stores_each_vector_once(spark, holdout, tmp_path):
    trained_df = warp.train(
        holdout.train,
        replace(FAST_WARP_SETTINGS, blocks=8),
        Folder(spark, str(tmp_path)),
    )
    checkpoint_df = spark.read.parquet(str(tmp_path / "epoch-2"))
    assert collect_sorted(checkpoint_df.select(trained_df.columns)) == collect_sorted(
        trained_df
    )


def test_large_fit_materializes_between_epochs_without_changing_model(
    holdout, monkeypatch
):
    expected = collect_sorted(warp.train(holdout.train, FAST_WARP_SETTINGS))
    materialized_dfs = []
    original_materialize = warp.materialize
    monkeypatch.setattr(warp, "JOB_PAIRS", 1)
    monkeypatch.setattr(
        warp,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    assert collect_sorted(warp.train(holdout.train, FAST_WARP_SETTINGS)) == expected
    assert len(materialized_dfs) == FAST_WARP_SETTINGS.epochs - 1


def test_als_shuffles_normal_equations_only_for_hot_keys(spark, monkeypatch):
    rows = [
        (visitor, item, 1 + item)
        for visitor in range(40)
        for item in (0, 1 + visitor % 9)
    ]
    rows += [(99, item, 2) for item in range(30)]
    solve_input_counts = []
    original_solve = least_squares._solve
    monkeypatch.setattr(least_squares, "BUSY_PAIRS", 20)
    monkeypatch.setattr(
        least_squares,
        "_solve",
        lambda *args: solve_input_counts.append(args[0].count())
        or original_solve(*args),
    )
    pairs_df = make_df(spark, rows, "visitorid bigint, itemid bigint, score double")
    model = fit_als(pairs_df, AlsSettings(factors=3, iterations=1))
    item_factors = {row.itemid: row.factors for row in model.items.collect()}
    visitors = model.visitors.collect()
    assert (solve_input_counts, len(item_factors), len(visitors)) == ([41, 30], 30, 41)
    for visitor, factors, _ in visitors:
        scores = {
            item: score for row_visitor, item, score in rows if row_visitor == visitor
        }
        assert factors == pytest.approx(
            solve_dense_least_squares(item_factors, scores, 10, 0.01 * len(scores))
        )


def make_block_batches(num_items: int, num_pairs: int) -> list[pa.RecordBatch]:
    """Build Arrow batches for one block of 500 visitors; only `num_pairs` items have an interaction."""
    ids = np.arange(num_items)
    columns = {
        "block": np.zeros(num_items, np.int32),
        "visitorid": ids % 500,
        "itemid": np.random.default_rng(0).permutation(ids),
        "weight": pa.array(np.ones(num_items), mask=ids >= num_pairs),
        "category_id": pa.nulls(num_items, pa.int64()),
        "numbers": [[]] * num_items,
    }
    return [pa.record_batch(columns)]


def count_payload_bytes(batches: list[pa.RecordBatch], content_type: str) -> int:
    rows = pa.Table.from_batches(batches).to_pylist()
    return sum(len(row["records"]) for row in rows if row["content"] == content_type)


def test_visitor_skew_detection_does_not_shuffle_pairs(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    pairs_df = spark.range(50_000).selectExpr(
        "IF(id < 6000, 0, id) AS visitorid", "id AS itemid"
    )
    positives_df = warp._prepare_positives(
        pairs_df, 4, replace(FAST_WARP_SETTINGS, weighted=False)
    )
    positives_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    block_counts_df = (
        positives_df.select("visitorid", "block")
        .distinct()
        .groupBy("visitorid")
        .count()
    )
    assert collect_sorted(block_counts_df.filter("count > 1")) == [(0, 2)]
