"""Test forests and the classifier for accuracy and against a recursive reference tree."""

import numpy as np
import pytest
from pytest import approx

from marketbars.operators import trees, tuning
from marketbars.plans import daily_series_sql, dashboard, trends_sql
from tests.helpers import (
    CLOSES,
    make_bars,
    numbered,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)

LATER_EXAMPLES_SQL = f"""
SELECT *, lead(close) OVER history AS next_close, lag(close, 4) OVER history AS four_back,
       close > lag(close, 5) OVER history AS up_now, next_close > four_back AS up_next
FROM ({trends_sql.BARS}) WHERE close > 0 {trends_sql.HISTORY_WINDOW}
QUALIFY date >= '2024-12-01' AND up_next IS NOT NULL
"""


def reference_tree_predictions(x, y, depth):
    """Return in-sample predictions of a regression tree fitted by exhaustive split search."""
    splits = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    predictions = np.full(len(y), y.mean())
    if depth > 0 and splits:
        left = min(
            splits,
            key=lambda split: sum(
                y[side].var() * side.sum() for side in (split, ~split)
            ),
        )
        for side in (left, ~left):
            predictions[side] = reference_tree_predictions(x[side], y[side], depth - 1)
    return predictions


def make_random_walks(symbol_count: int, length: int) -> list[list[dict]]:
    steps = np.random.default_rng(0).normal(0, 0.02, (symbol_count, length))
    return [
        make_price_rows(f"S{n}", closes)
        for n, closes in enumerate(50 * np.exp(steps.cumsum(axis=1)))
    ]


@pytest.mark.parametrize("depth", [0, 1, 3, 30])
def test_batched_trees_match_reference_trees(depth):
    rng = np.random.default_rng(1)
    x = rng.integers(6, size=(26, 3)).astype(float)
    y = rng.normal(size=26)
    predictions = trees.predict_per_tree(
        trees.fit_forest(x, y, 20, np.random.default_rng(2)), x, depth
    )
    bootstrap_samples = np.random.default_rng(2).integers(26, size=(20, 26))
    for tree_predictions, indices in zip(predictions, bootstrap_samples):
        assert tree_predictions[indices] == approx(
            reference_tree_predictions(x[indices], y[indices], depth)
        )


def test_batched_forests_match_individual_fits_including_ties():
    rng = np.random.default_rng(3)
    tables = [
        rng.integers(4, size=(row_count, 4)) / 10 for row_count in (26, 1, 300, 2, 11)
    ]
    datasets = [
        (table[:, 1:], table[:, 0], np.random.default_rng(n))
        for n, table in enumerate(tables)
    ]
    batched = trees.grow_together(
        [trees.TrainingSet(*dataset) for dataset in datasets], 30
    )
    individual = [
        trees.fit_forest(x, y, 30, np.random.default_rng(n))
        for n, (x, y, _) in enumerate(datasets)
    ]
    x_test = rng.random((20, 3)) * 0.3
    for depth in (0, 2, None):
        expected = np.vstack(
            [trees.predict_per_tree(forest, x_test, depth) for forest in individual]
        )
        assert np.array_equal(trees.predict_per_tree(batched, x_test, depth), expected)


def test_tuning_batches_symbols_without_changing_results(monkeypatch):
    rng = np.random.default_rng(4)
    original_grow = trees.grow_together
    batch_sizes = []
    lengths = [56] * 5 + [0, 8, 40]
    datasets = [
        np.c_[np.arange(n, 0, -1), rng.integers(90, 99, (n, 6)) / 10] for n in lengths
    ]

    def compute_errors(indices):
        rngs = [np.random.default_rng(n) for n in indices]
        return tuning._compute_validation_errors(
            tuning.ParamGrid(), [datasets[n] for n in indices], rngs
        )

    def recording_grow(training_sets, tree_count):
        batch_sizes.append(len(training_sets))
        return original_grow(training_sets, tree_count)

    individual_errors = np.vstack([compute_errors([n]) for n in range(len(datasets))])
    monkeypatch.setattr(trees, "grow_together", recording_grow)
    assert np.array_equal(compute_errors(range(len(datasets))), individual_errors)
    assert individual_errors[:, -1].tolist() == [15] * 5 + [0, 0, 15]
    assert sum(batch_sizes) == 6 * 9 and len(batch_sizes) <= sum(batch_sizes) / 3


def test_importance_ignores_noise_and_is_split_between_duplicate_features():
    rng = np.random.default_rng(1)
    signal, noise = rng.normal(size=(2, 26))
    forest = trees.fit_forest(
        np.column_stack([noise, signal, signal]), signal, 200, rng
    )
    assert trees.compute_feature_importances(forest, 3) == approx(
        [0, 0.5, 0.5], abs=0.08
    )


def test_dashboard_forecasts_use_latest_valid_response(spark, sample):
    result = dashboard.dashboard_forest_forecast(spark, sample).toArrow()
    recent_sql = (
        f"SELECT * FROM ({daily_series_sql.LATEST_VENDOR_BARS}) WHERE recency <= 30"
    )
    expected_sql = f"""
    SELECT symbol, response_id, count(open + high + low + ma_5)
    FROM ({trends_sql.with_trend(recent_sql)}) GROUP BY ALL
    """
    actual = collect_sorted_rows(result, "symbol", "response_id", "train_rows")
    assert actual == collect_sorted_rows(run_sql(expected_sql, sample))
    assert 0.9 <= np.median(result["accuracy"].drop_null()) <= 0.99


def test_tuning_evaluates_all_candidates_on_same_validation_rows(spark):
    grid = tuning.ParamGrid(
        tree_counts=(1, 40), depths=(0, 30), lookbacks=(20, 30), periods=2
    )
    bars_df = make_bars(
        spark, *make_random_walks(20, 60), make_price_rows("SHORT", CLOSES)
    )
    report = tuning.run_grid_search(bars_df, grid).orderBy("place").collect()
    assert [(row.symbols, row.validation_rows) for row in report] == [(20, 200)] * 8
    assert [row.error for row in report] == sorted(row.error for row in report)
    assert [row.is_best for row in report] == [True] + [False] * 7
    assert (report[0].trees, report[0].max_depth, report[-1].max_depth) == (40, 30, 0)


def test_tuning_does_not_leak_validation_period_into_training(spark):
    grid = tuning.ParamGrid(tree_counts=(5,), depths=(30,), lookbacks=(30,), periods=1)
    report = tuning.run_grid_search(
        make_bars(spark, make_price_rows("A", [10] * 30 + [30] * 5)), grid
    )
    assert collect_sorted_rows(report, "error") == [(approx(1.0),)]
