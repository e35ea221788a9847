"""Training, iterative and stateful jobs return an empty result for empty input tables."""

from pathlib import Path

import pytest

from marketbars.registry import get_all_jobs
from marketbars.schemas import INPUT_TABLE_SCHEMAS


@pytest.mark.parametrize(
    "name",
    [
        "detect_trends",
        "history_to_trends",
        "linear_forecast",
        "linear_fit_multi",
        "symbol_clusters",
        "similar_symbols",
        "renamed_symbol_groups",
        "watchlist_correlation",
        "bar_revisions",
        "chart_series",
        "format_metrics",
        "stream_price_summary",
        "stream_feed_health",
        "stream_request_delivery",
    ],
)
def test_empty_input_gives_empty_output(spark, inputs, name):
    for table in INPUT_TABLE_SCHEMAS:
        Path(inputs.path, f"{table}.parquet").mkdir(parents=True)
    assert get_all_jobs()[name](spark, inputs.path).collect() == []
