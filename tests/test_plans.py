"""Test the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from marketbars.operators import downloads
from marketbars.plans import prices, trends, trends_sql
from marketbars.registry import get_all_jobs
from marketbars.session import get_checkpoint_dir
from marketbars.sources.catalog_tables import CatalogTable
from marketbars.sources.inputs import Inputs, read_table
from marketbars.streaming import delivery
from tests.helpers import (
    assert_tables_equal,
    timestamp_at,
    day,
    make_df,
    numbered,
    run_sql,
    make_price_rows,
)


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name: str, source=sample, **parameters) -> str:
        get_all_jobs()[name](spark, source, **parameters).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, flags=re.MULTILINE))


def count_shuffles(plan: str, column: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#", plan, flags=re.MULTILINE)
    )


def test_trends_prune_columns_and_deduplicate_before_shuffle(plan_of):
    plan = plan_of("detect_trends")
    assert "ReadSchema: struct<seq:bigint,symbol:string,date:date,close:double>" in plan
    assert "partial_max_by" in plan and count_plan_nodes(plan, "SortAggregate") == 0
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_typical_downloads_use_one_shuffle(spark, sample, capsys):
    downloads.forecast(read_table(spark, sample, "ticker_frames")).explain("formatted")
    assert count_plan_nodes(capsys.readouterr().out, "Exchange") == 1


def test_prices_in_low_traffic_minutes_are_shuffled_once(spark, capsys):
    request_row = {
        "symbol": "A",
        "requested_at": timestamp_at(),
        "start_date": day(0),
        "end_date": day(9),
    }
    events_df = delivery.union_requests_and_prices(
        make_df(spark, "history_requests", numbered([request_row] * 3, "request_id")),
        make_df(spark, "stock_prices", numbered(make_price_rows("A", range(20)))),
    )
    requests_df = events_df.filter("seq IS NULL").drop("seq", "date", "sent_at")
    prices_df = events_df.filter("seq IS NOT NULL").select(
        "seq", "symbol", "slot", "date", "sent_at"
    )
    delivery.deliveries(requests_df, prices_df).explain("formatted")
    assert count_shuffles(capsys.readouterr().out, "sent_at") == 1


def test_typical_bar_revisions_use_one_shuffle(plan_of):
    plan = plan_of("bar_revisions")
    assert (
        count_shuffles(plan, "close") == 1
        and count_plan_nodes(plan, "Scan parquet ?") == 1
    )


def test_latest_close_uses_one_shuffle(plan_of):
    assert count_plan_nodes(plan_of("latest_close"), "Exchange") == 1


@pytest.mark.parametrize("name", ["requested_history", "chart_series"])
def test_salting_adds_no_scans_to_the_plan(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Scan parquet ?") == 2


@pytest.mark.parametrize("name", ["chart_series", "format_metrics"])
def test_ranking_bars_and_joining_views_share_a_shuffle(plan_of, name):
    plan = plan_of(name)
    # Each side needs one shuffle for deduplication and one for the join.
    assert (
        count_plan_nodes(plan, "Exchange") == 4 and count_plan_nodes(plan, "Sort") <= 2
    )


def test_symbol_and_date_filters_are_pushed_down(plan_of, sample):
    plan = plan_of(
        "linear_predict", Inputs(sample, symbols=["A"], dates=(day(0), day(1)))
    )
    assert "EqualTo(symbol,A)" in plan and "LessThan(date,2024-01-05)" in plan
    assert "In(symbol, [A,B])" in plan_of("latest_n_bars", symbols=["A", "B"])


@pytest.mark.parametrize(
    "name",
    [
        "detect_trends",
        "trend_streaks",
        "trend_backtest",
        "price_summary",
        "period_breakouts",
        "linear_predict",
        "history_with_forecast",
        "robust_linear_fit",
    ],
)
def test_bar_cleaning_and_per_symbol_processing_use_one_shuffle_each(plan_of, name):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "Exchange") == 2
    assert count_plan_nodes(plan, "ArrowEvalPython") <= 1
    assert "SinglePartition" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "requested_history",
        "missing_symbols",
        "backfill_ranges",
        "calendar_gaps",
        "watchlist_correlation",
        "saved_model_drift",
        "vendor_reconciliation",
        "forecast_ranking",
    ],
)
def test_all_joins_are_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_bucketed_bars_need_no_shuffle(spark, sample, plan_of, tmp_path):
    for _ in range(2):
        prices.price_table_compact(
            spark, sample, str(tmp_path), register_as="default.clean_bars"
        )
    source = Inputs(prices=CatalogTable("default.clean_bars"))
    for name in ("detect_trends", "price_summary", "linear_predict"):
        assert count_plan_nodes(plan_of(name, source), "Exchange") == 0
    assert_tables_equal(
        trends.detect_trends(spark, source), run_sql(trends_sql.DETECT_TRENDS, sample)
    )


def test_a_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not external"):
        CatalogTable("managed").replace(spark.range(2), str(tmp_path))
    assert spark.table("managed").count() == 1


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
