"""Test sketches, clustering, nearest neighbours and symbol rename detection against brute force."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from marketbars.operators import clusters, components, neighbours
from marketbars.plans import market, market_sql, quality
from marketbars.plans.prices_sql import KEYED_PRICES
from marketbars.plans.trends_sql import RETURNS
from tests.helpers import (
    assert_tables_equal,
    numbered,
    price,
    collect_sorted_rows,
    run_sql,
    make_price_rows,
)


def standardise(vectors: np.ndarray) -> np.ndarray:
    return (vectors - vectors.mean(axis=1, keepdims=True)) / vectors.std(
        axis=1, keepdims=True
    )


def make_profile_df(spark, vectors: np.ndarray):
    symbols = [f"S{index:04d}" for index in range(len(vectors))]
    columns = {
        "symbol": symbols,
        "return_days": [30] * len(symbols),
        "profile": list(vectors),
    }
    return symbols, spark.createDataFrame(pa.table(columns))


def sample_profiles(sample):
    returns = run_sql(RETURNS, sample).to_pandas()
    table = returns.pivot(index="symbol", columns="date", values="daily_return").iloc[
        :, -30:
    ]
    table = table[(table.count(axis=1) >= 20) & (table.nunique(axis=1) > 1)]
    return list(table.index), standardise(table.fillna(0).to_numpy())


def check_neighbours_and_get_recall(
    actual: list[tuple], symbols: list[str], profiles: np.ndarray
) -> float:
    """Assert that every pair is valid and return recall against the exact nearest neighbours."""
    correlations = (profiles @ profiles.T / profiles.shape[1]).round(13)
    np.fill_diagonal(correlations, -1)
    symbol_index = {symbol: index for index, symbol in enumerate(symbols)}
    for symbol, neighbour, correlation in actual:
        assert (
            0.7
            <= correlation
            == approx(correlations[symbol_index[symbol], symbol_index[neighbour]])
        )
    assert max(Counter(row[0] for row in actual).values(), default=0) <= 5
    expected_pairs = {
        (symbol, symbols[neighbour_index])
        for symbol, row in zip(symbols, correlations)
        for neighbour_index in np.argsort(-row, kind="stable")[:5]
        if row[neighbour_index] >= 0.7
    }
    return len(expected_pairs & {row[:2] for row in actual}) / len(expected_pairs)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_similar_symbols_recall_on_sample_data(spark, data_dir, size):
    actual = collect_sorted_rows(market.similar_symbols(spark, str(data_dir / size)))
    assert (
        check_neighbours_and_get_recall(actual, *sample_profiles(str(data_dir / size)))
        >= 0.9
    )


def test_neighbour_recall_with_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    sectors = rng.normal(size=(60, 30)).repeat(10, axis=0) + rng.normal(
        0, 0.7, (600, 30)
    )
    dense_cluster = rng.normal(size=30) + rng.normal(0, 0.001, (600, 30))
    duplicates = np.tile(sectors[0], (600, 1))
    profiles = standardise(
        rng.permutation(np.vstack([sectors, dense_cluster, duplicates]))
    )
    symbols, profiles_df = make_profile_df(spark, profiles)
    assert (
        check_neighbours_and_get_recall(
            collect_sorted_rows(neighbours.find_nearest_neighbours(profiles_df)),
            symbols,
            profiles,
        )
        >= 0.95
    )


def test_clusters_report_distance_to_centroid(spark, sample):
    symbols, profiles = sample_profiles(sample)
    actual = collect_sorted_rows(
        market.symbol_clusters(spark, sample), "symbol", "cluster_id", "distance"
    )
    assert [row[0] for row in actual] == symbols
    labels = np.array([row[1] for row in actual])
    assert set(labels) == set(range(8))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[2] for row in actual] == approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.9


def test_empty_clusters_are_filled_up_to_distinct_profile_count(spark):
    _, profiles_df = make_profile_df(spark, np.eye(3).repeat([4, 2, 1], axis=0))
    assigned_df = clusters.fill_empty_clusters(
        profiles_df.withColumn("cluster_id", lit(5)), 8, 3
    )
    sizes = dict(assigned_df.groupBy("cluster_id").count().collect())
    assert sorted(sizes) == [0, 1, 2] and sorted(sizes.values()) == [1, 2, 4]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(100, 2000))]
    roots_df = components.roots(spark.createDataFrame(edges, "one long, other long"))
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 24)] + [
        (n, 100) for n in range(101, 2000)
    ]


def test_rename_detection_is_exact_when_many_symbols_share_bars(spark, inputs):
    rng = np.random.default_rng(0)
    rows = [
        row for copy in range(30) for row in make_price_rows(f"COPY{copy}", range(1, 7))
    ]
    for index in range(14):
        rows += [
            price(f"MIX{index}", int(n), 50.0) for n in rng.choice(14, 6, replace=False)
        ]
    rows += (
        make_price_rows("FOUR", range(1, 5)) + make_price_rows("NEXT", range(1, 12))[1:]
    )
    rows += [
        price(symbol, n, 9.0, volume=0)
        for symbol in ("IDLE1", "IDLE2")
        for n in range(6)
    ]
    inputs.add("stock_prices", numbered(rows))
    expected = run_sql(market_sql.RENAMED_SYMBOL_GROUPS, inputs.path)
    assert ("COPY0", "NEXT", 31) in collect_sorted_rows(expected)
    assert_tables_equal(market.renamed_symbol_groups(spark, inputs.path), expected)


def test_rename_detection_takes_few_passes_when_unrelated_symbols_share_bars(
    spark, inputs, monkeypatch
):
    # Any two of these quadratics mod 13 match on at most two of six days, yet 169 share each bar.
    def make_closes(a, b, c):
        return [10.0 + (a * x * x + b * x + c) % 13 for x in range(6)]

    coefficient_grid = product(range(13), repeat=3)
    rows = [
        row
        for n, coeffs in enumerate(coefficient_grid)
        for row in make_price_rows(f"S{n:04d}", make_closes(*coeffs))
    ]
    inputs.add(
        "stock_prices",
        numbered(
            rows + make_price_rows("TWIN", [*make_closes(12, 12, 12)[:5], 1.0, 1.0])
        ),
    )
    calls, original_roots = [], components.roots
    monkeypatch.setattr(
        components, "roots", lambda edges: calls.append(1) or original_roots(edges)
    )
    groups = collect_sorted_rows(market.renamed_symbol_groups(spark, inputs.path))
    assert [row for row in groups if row[2] > 1] == [
        ("S2196", "TWIN", 2),
        ("TWIN", "TWIN", 2),
    ]
    assert len(groups) == 2198 and len(calls) <= 3


@pytest.mark.parametrize("extra_symbols", [0, 200])
def test_correlation_with_a_short_or_long_watchlist(spark, inputs, extra_symbols):
    closes = np.random.default_rng(0).uniform(5, 9, (2, 12))
    rows = (
        make_price_rows("A", closes[0])
        + make_price_rows("B", closes[1])
        + make_price_rows("FLAT", [3.3] * 12)
    )
    inputs.add("stock_prices", numbered(rows + make_price_rows("SHORT", range(1, 11))))
    watchlist = ["A", "FLAT", *map(str, range(extra_symbols))]
    inputs.add(
        "watchlist",
        numbered(({"symbol": symbol} for symbol in watchlist), "list_order"),
    )
    expected = run_sql(market_sql.WATCHLIST_CORRELATION, inputs.path)
    assert expected.num_rows == 4
    assert_tables_equal(market.watchlist_correlation(spark, inputs.path), expected)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, sample):
    returns = defaultdict(list)
    for date, value in collect_sorted_rows(
        run_sql(RETURNS, sample).drop_null(), "date", "daily_return"
    ):
        returns[date.replace(day=1)].append(value)
    actual = collect_sorted_rows(market.approx_return_quantiles(spark, sample))
    assert len(actual) == 7 * len(returns)
    for month, pct, count, estimate in actual:
        values = np.array(returns[month])
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, sample):
    exact_sql = f"""
    SELECT day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date)),
           (sum(count(*) FILTER (delivery = 1)) OVER (ORDER BY day))::BIGINT
    FROM (
        SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS day,
               row_number() OVER (PARTITION BY symbol, date ORDER BY sent_at) AS delivery
        FROM ({KEYED_PRICES})
    )
    GROUP BY day
    """
    estimates = collect_sorted_rows(quality.approx_distinct_bars(spark, sample))
    for actual, expected in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, sample)), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == approx(
            expected[2:], rel=0.05, abs=2
        )
