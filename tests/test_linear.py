"""Test the linear regression models against hand-computed values and NumPy."""

from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from marketbars.operators import least_squares, linear, robust, saved_models
from marketbars.plans import linear as jobs
from marketbars.plans import linear_sql, prices_sql
from marketbars.sources.tables import KeyedTable
from tests.helpers import (
    CLOSES,
    make_bars,
    make_df,
    numbered,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)

MULTI_FEATURE_EXAMPLES_SQL = f"""
SELECT open, high, low, close, volume::DOUBLE, label,
       row_number() OVER (PARTITION BY symbol ORDER BY date DESC)
           <= ceil(count(*) OVER (PARTITION BY symbol) / 5) AS is_test
FROM (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS label FROM ({prices_sql.BARS})
)
WHERE open + high + low + close + volume + label IS NOT NULL
"""


def test_forecast_uses_second_latest_close(spark):
    bars_df = make_bars(
        spark,
        make_price_rows("A", CLOSES),
        make_price_rows("FLAT", [0.1] * 12),
        make_price_rows("SHORT", CLOSES[:11]),
    )
    columns = (
        "symbol",
        "pairs",
        "slope",
        "intercept",
        "prediction",
        "score",
        "change_pct",
    )
    golden, flat, short = collect_sorted_rows(
        linear.forecast(bars_df), *columns, "status", "forecast_date"
    )
    assert golden[1:-2] == approx(
        (10, 2 / 7, 76 / 7, 102 / 7, -0.099773, -23.308271), abs=1e-6
    )
    assert golden[-2:] == ("ok", date(2024, 1, 20))
    assert flat[1:-2] == approx((10, 0, 0.1, 0.1, 1, 0))
    assert short == ("SHORT", 9, *[None] * 5, "insufficient_history", None)


def test_holdout_size_is_rounded_up(spark):
    pairs_df = linear.build_training_set(
        make_bars(
            spark, make_price_rows("A", range(13)), make_price_rows("B", range(17))
        )
    )
    assert collect_sorted_rows(pairs_df.groupBy("symbol", "subset").count()) == [
        ("A", "test", 3),
        ("A", "train", 8),
        ("B", "test", 3),
        ("B", "train", 12),
    ]


def test_rerun_upserts_saved_models(spark, inputs, tmp_path):
    inputs.add(
        "stock_prices",
        numbered(make_price_rows("A", CLOSES) + make_price_rows("B", CLOSES)),
    )
    jobs.linear_forecast(spark, inputs.path, str(tmp_path))
    inputs.add(
        "stock_prices",
        numbered(
            make_price_rows("A", range(12)) + make_price_rows("B", [None]), start=100
        ),
    )
    jobs.linear_forecast(spark, inputs.path, str(tmp_path))
    models_df = KeyedTable(f"{tmp_path}/models", ["symbol"]).read(spark)
    assert collect_sorted_rows(models_df, "symbol", "slope") == [
        ("A", approx(1)),
        ("B", approx(2 / 7)),
    ]


def test_model_takes_effect_the_day_after_it_is_saved(spark):
    times = [datetime(2024, 1, 4, 23, 59), datetime(2024, 1, 8), datetime(2024, 1, 8)]
    model_rows = (
        {"symbol": "A", "saved_at": time, "slope": 1.0, "intercept": 0.0}
        for time in times
    )
    models_df = make_df(spark, "saved_models", numbered(model_rows, "model_id"))
    drift_df = saved_models.compute_model_drift(
        models_df, make_bars(spark, make_price_rows("A", range(5)))
    )
    assert collect_sorted_rows(drift_df) == [
        (1, "A", 2, 2, -2),
        (2, "A", 0, None, None),
        (3, "A", 1, 2, -2),
    ]


def test_multiple_regression_matches_numpy(spark, sample):
    examples = np.array(
        collect_sorted_rows(run_sql(MULTI_FEATURE_EXAMPLES_SQL, sample)), dtype=float
    )
    x = np.insert(examples[:, :5], 0, 1, axis=1)
    y = examples[:, 5]
    is_test = examples[:, 6] == 1
    scale = abs(x).max(axis=0)
    weights = np.linalg.lstsq(x[~is_test] / scale, y[~is_test])[0] / scale
    score = 1 - np.mean((x[is_test] @ weights - y[is_test]) ** 2) / y[is_test].var()

    terms = jobs.linear_fit_multi(spark, sample).collect()
    assert [row.term for row in terms] == [
        "intercept",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]
    assert [row.coefficient for row in terms] == approx(weights, rel=1e-7)
    assert terms[0][2:] == approx(((~is_test).sum(), is_test.sum(), score))


def test_fit_handles_duplicate_and_constant_features(spark):
    input_df = spark.range(50).selectExpr(
        "'all' AS part", "id a", "id b", "0.1d c", "3 * id + 1 AS y"
    )
    moments = least_squares.compute_moments_by_group(
        input_df, "part", ["a", "b", "c", "y"]
    )["all"]
    model = least_squares.fit(moments, ["a", "b", "c"])
    assert model.score(moments) == approx(1)
    assert [row[0] for row in input_df.select(model.predict()).collect()] == approx(
        range(1, 150, 3)
    )


def brute_force_min_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum MAE. An optimal line is horizontal or joins two points, so try those."""
    pairs = combinations(range(len(x)), 2)
    slopes = np.array(
        [0.0] + [(y[i] - y[j]) / (x[i] - x[j]) for i, j in pairs if x[i] != x[j]]
    )
    residuals = y - slopes[:, None] * x
    return (
        abs(residuals - np.median(residuals, axis=1, keepdims=True)).mean(axis=1).min()
    )


@pytest.mark.parametrize("cents", [st.integers(0, 3), st.integers(0, 1_000_000)])
@settings(deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_lad_regression_minimises_absolute_error(cents, data):
    x, y = (
        np.array(
            data.draw(st.lists(st.tuples(cents, cents), min_size=8, max_size=25))
        ).T
        / 100
    )
    slope, intercept, error = robust.fit_lad_regression(x, y)
    assert error == approx(abs(intercept + slope * x - y).mean())
    assert error == approx(brute_force_min_error(x, y), rel=1e-6, abs=1e-9)


def test_robust_fit_minimises_mae_for_every_symbol(spark, sample):
    points = defaultdict(list)
    for pair in run_sql(linear_sql.LINEAR_TRAINING_SET, sample).to_pylist():
        if pair["subset"] == "train":
            points[pair["symbol"]].append((pair["prev_close"], pair["target"]))
    models = jobs.robust_linear_fit(spark, sample).collect()
    assert {row.symbol: row.train_pairs for row in models} == {
        s: len(p) for s, p in points.items()
    }
    for model in models:
        x, y = np.array(points[model.symbol]).T
        assert model.train_mae == approx(
            abs(model.intercept + model.slope * x - y).mean(), abs=1e-9
        )
        for slope in model.slope + np.array([-1e-3, -1e-6, 1e-6, 1e-3]):
            residuals = y - slope * x
            assert (
                model.train_mae <= abs(residuals - np.median(residuals)).mean() + 1e-12
            )
