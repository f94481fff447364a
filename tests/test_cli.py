"""Test the CLI subcommands in the order they would run against a new warehouse."""

import shlex

import pytest

from busbar import cli

# Commands within a step are independent of each other.
CLI_COMMAND_SEQUENCES = [
    ["daily --inputs {data} --import-history"],
    ["bronze --inputs {data} --no-european-load", "silver --approximate-medians"],
    ["gold", "export-load", "extract --as-of 2024-03-01T10:40+01:00 --days-back 3"],
    [
        "refresh-gold",
        "forecast-carbon --inputs {data}",
        "query demand_summary --inputs {data}",
    ],
    [
        "train --shorten 500",
        "forecast-demand --shorten 150",
        "forecast-renewables --shorten 150",
        "explore",
    ],
    ["score --inputs {data}", "score-gold", "detect-anomalies", "stream-demand"],
    ["stream-alerts", "stream-fuel-mix"],
    [
        "stream-requests --inputs {data} --input-models",
        "forecast-next-day",
        "stream-landing {data} --series CAL",
    ],
    [
        "sql 'SELECT * FROM gold_spike_alerts JOIN gold_fuel_mix USING (region, timestamp)'"
    ],
]


def run(spark, warehouse_dir, command):
    warehouse_args = [
        "--warehouse",
        str(warehouse_dir),
        "--grain",
        "month",
        "--buckets",
        "2",
    ]
    return cli.run_job(
        spark, cli.build_parser().parse_args([*shlex.split(command), *warehouse_args])
    )


def test_query_command_accepts_query_specific_arguments(spark, awkward_data, tmp_path):
    df = run(
        spark,
        tmp_path,
        f"""query requested_demand_records --inputs {awkward_data} --set 'regions=["NY"]'""",
    )
    assert df.isEmpty()


def test_missing_input_error_names_upstream_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    with pytest.raises(SystemExit, match="run the silver job first"):
        cli.main(["gold", "--warehouse", str(tmp_path)])
