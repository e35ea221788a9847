"""Hyperparameter tuning for the per-symbol forests using walk-forward validation."""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from marketbars.operators import forest, trees
from marketbars.operators.bars import LOOKBACK_BARS, MIN_HISTORY
from marketbars.operators.forest import TREES, WARM_UP_BARS
from marketbars.operators.kernels import (
    apply_batch_kernel,
    repartition_by_symbol,
    collect_rows_by_date,
)

_COLUMNS = ("recency", *forest.FEATURES_AND_LABEL)
_HYPERPARAMETERS = ("lookback", "max_depth", "trees")
# Approximate bootstrap samples per batch of forests, sized so the arrays fit in a core's cache.
_SAMPLES_PER_BATCH = 10_000


@dataclass(frozen=True)
class ParamGrid:
    """The hyperparameter values to search and the validation periods at the end of each series."""

    tree_counts: tuple[int, ...] = (10, 30, TREES)
    depths: tuple[int, ...] = (2, 4, 30)
    lookbacks: tuple[int, ...] = (15, LOOKBACK_BARS, 45)
    periods: int = 3
    period_bars: int = 5


def run_grid_search(bars: DataFrame, grid: ParamGrid = ParamGrid()) -> DataFrame:
    """Rank candidates by validation error across all symbols; the best has `place` 1.

    For each period, a symbol's forest is trained on the preceding `lookback` bars and predicts the
    period's closes. The metric is SMAPE, the mean of 2 |pred - close| / (|pred| + |close|), a
    relative error bounded by 2 even for an outlier close. All candidates are evaluated on the
    same rows, and ties go to the cheaper one.
    """
    candidates = (
        struct(
            *(lit(value).alias(name) for name, value in zip(_HYPERPARAMETERS, values))
        )
        for values in product(grid.lookbacks, grid.depths, grid.tree_counts)
    )
    history_bars = max(grid.lookbacks) + grid.periods * grid.period_bars
    errors = apply_batch_kernel(
        partial(_compute_validation_errors, grid), col("rows"), _COLUMNS
    )
    holdout_count = element_at("errors", -1).cast("bigint")
    return (
        forest.recent_with_features(repartition_by_symbol(bars), history_bars)
        .groupBy("symbol")
        .agg(collect_rows_by_date(_COLUMNS, forest.is_example()).alias("rows"))
        .select(errors.alias("errors"))
        .select("errors", posexplode(array(*candidates)).alias("number", "candidate"))
        .groupBy(
            *(col("candidate")[name].alias(name) for name in reversed(_HYPERPARAMETERS))
        )
        .agg(
            count_if(holdout_count > 0).alias("symbols"),
            F.sum(holdout_count).alias("validation_rows"),
            try_divide(F.sum(get("errors", "number")), F.sum(holdout_count)).alias(
                "error"
            ),
        )
        .filter(col("validation_rows") > 0)
        .withColumn(
            "place",
            row_number().over(Window.orderBy("error", *reversed(_HYPERPARAMETERS))),
        )
        .withColumn("is_best", col("place") == 1)
    )


def _compute_validation_errors(
    grid: ParamGrid, series: list[np.ndarray], randoms: list[np.random.Generator]
) -> np.ndarray:
    """Return each symbol's total error per candidate, followed by its validation row count.

    Smaller and shallower forests are subsets of the largest, so only one is fitted per lookback.
    """
    errors = np.zeros(
        (len(series), len(grid.lookbacks), len(grid.depths) * len(grid.tree_counts))
    )
    holdout_counts = np.zeros(len(series))
    for period in range(1, grid.periods + 1):
        folds = [_build_fold(rows, grid, period) for rows in series]
        usable_idx = [i for i, fold in enumerate(folds) if fold]
        holdout_counts[usable_idx] += [len(folds[i].held_out) for i in usable_idx]
        for lookback_idx, lookback in enumerate(grid.lookbacks):
            batch_size = 1 + _SAMPLES_PER_BATCH // max(
                1, max(grid.tree_counts) * lookback
            )
            for start in range(0, len(usable_idx), batch_size):
                batch = usable_idx[start : start + batch_size]
                inputs = ((folds[i].known[lookback_idx], randoms[i]) for i in batch)
                training_sets = [
                    trees.TrainingSet(train[:, :-1], train[:, -1], rng)
                    for train, rng in inputs
                ]
                holdouts = [folds[i].held_out for i in batch]
                errors[batch, lookback_idx] += _compute_holdout_errors(
                    training_sets, holdouts, grid
                )
    return np.column_stack([*errors.swapaxes(0, 1), holdout_counts])


class _Fold(NamedTuple):
    """One period's validation rows (`held_out`) and its training rows per lookback (`known`)."""

    held_out: np.ndarray
    known: list[np.ndarray]


def _build_fold(rows: np.ndarray, grid: ParamGrid, period: int) -> _Fold | None:
    """Return a fold, or None if the period is empty or any lookback has too few training rows."""
    age = rows[:, 0] - period * grid.period_bars
    values = rows[:, 1:]
    holdout = values[(age <= 0) & (age > -grid.period_bars)]
    train_rows = [
        values[(age > 0) & (age <= lookback - WARM_UP_BARS)]
        for lookback in grid.lookbacks
    ]
    is_usable = len(holdout) and min(map(len, train_rows)) >= MIN_HISTORY - WARM_UP_BARS
    return _Fold(holdout, train_rows) if is_usable else None


def _compute_holdout_errors(
    training_sets: list[trees.TrainingSet], holdouts: list[np.ndarray], grid: ParamGrid
) -> list[np.ndarray]:
    """Fit a forest per symbol and sum its holdout errors for each depth and tree count."""
    tree_counts = np.array(grid.tree_counts)
    sizes = [len(holdout) for holdout in holdouts]
    forests = trees.grow_together(training_sets, tree_counts.max())
    rows = np.concatenate(holdouts)
    tree_idx = forests[0].tree.reshape(len(training_sets), -1).T.repeat(sizes, axis=1)
    pred_sums = trees.predict_by_depth(
        forests, rows[:, :-1], tree_idx, grid.depths
    ).cumsum(axis=1)
    y_pred = pred_sums[:, tree_counts - 1] / tree_counts[:, None]
    y_true = rows[:, -1]
    scale = np.maximum(abs(y_pred) + abs(y_true), np.finfo(float).tiny)
    errors = (2 * abs(y_pred - y_true) / scale).reshape(-1, len(rows))
    return [
        errors[:, start:end].sum(axis=1)
        for start, end in pairwise([0, *accumulate(sizes)])
    ]
