"""Test the command-line interface."""

from datetime import date

import pytest

from marketbars import cli
from marketbars.registry import get_all_jobs
from marketbars.sources.inputs import Inputs
from marketbars.sources.jdbc import JdbcTable
from marketbars.sources.topics import KafkaTopic
from tests.helpers import day, numbered, collect_sorted_rows, make_price_rows


def parse_job_arguments(command: str) -> dict:
    options = cli.build_parser().parse_args(command.split())
    return cli.get_job_arguments(get_all_jobs()[options.job], options)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_map_to_typed_options():
    assert parse_job_arguments(
        "incremental_trend_refresh --data-dir in --cutoffs 2024-01-02"
    ) == {
        "source": Inputs("in"),
        "out_dir": None,
        "cutoffs": [date(2024, 1, 2)],
    }
    assert parse_job_arguments("return_outliers --threshold 2.5")["threshold"] == 2.5


def test_parses_kafka_and_jdbc_connection_options(tmp_path):
    # These hosts and credentials are dummy test values.
    secrets_path = tmp_path / "jdbc.json"
    secrets_path.write_text('{"password": "made-up"}')
    arguments = parse_job_arguments(
        "stream_ingest_full --follow --from-topic kafka://broker.invalid:9092 --topic-name bars "
        f"--table jdbc:postgresql://db.invalid/prices --jdbc-options {secrets_path}"
    )
    assert arguments["follow"]
    assert arguments["source"].topic == KafkaTopic("broker.invalid:9092", "bars")
    assert arguments["table"] == JdbcTable(
        "jdbc:postgresql://db.invalid/prices", "stock_prices", {"password": "made-up"}
    )


def test_runs_job_and_saves_result(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    inputs.add(
        "stock_prices",
        numbered(make_price_rows("A", range(12)) + make_price_rows("B", range(12))),
    )
    input_options = (
        f"--data-dir {inputs.path} --only-symbols A --only-dates {day(0)} {day(9)}"
    )
    cli.main(
        f"detect_trends {input_options} --count 1 --save {tmp_path}/result".split()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("A", day(8), 8, "Up")
    ]
