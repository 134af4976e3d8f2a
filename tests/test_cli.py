"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from stallbook.cli import build_parser, main
from stallbook.jobs import JOBS
from stallbook.sources.outputs import Outputs
from tests.builders import item, order


@pytest.fixture
def source_dir(market) -> str:
    return market(
        shop_orders=[order("o", "2019-01-05", "shipped")], order_items=[item("o")]
    )


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("name", ["seller_monthly_sales", "state_monthly_sales"])
def test_passes_options_to_job_and_writes_result(spark, source_dir, output_dir, name):
    period_args = ["--cutoff-day", "20190110", "--start-month", "201901"]
    main([name, "--source", source_dir, "--output", output_dir, *period_args])
    assert Outputs(spark, output_dir).read(name).select("refym").collect() == [
        ("201901",)
    ]


def test_prints_rows_when_output_dir_is_omitted(spark, source_dir, capsys):
    main(
        [
            "run_sql",
            "--source",
            source_dir,
            "--statement",
            "SELECT order_status FROM shop_orders",
        ]
    )
    assert "shipped" in capsys.readouterr().out


def test_malformed_day_is_a_usage_error(spark, source_dir, capsys):
    with pytest.raises(SystemExit):
        main(["purchase_ledger", "--source", source_dir, "--cutoff-day", "yesterday"])
    assert "'yesterday' is not a valid day" in capsys.readouterr().err
