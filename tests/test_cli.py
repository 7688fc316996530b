"""Tests for the CLI and the session's scratch directory."""

import json

import pytest

from slotstar import catalog, cli, session
from slotstar.sources.outputs import OutputFolder
from tests.support import assert_matches_sql


def test_help_lists_every_query():
    help_text = cli.build_parser(catalog.queries()).format_help()
    assert all(name in help_text for name in catalog.queries())


def test_query_result_is_printed_and_saved(spark, sample_dir, tmp_path, capsys):
    cli.main(["sales_by_product", "--input", sample_dir, "--output", str(tmp_path)])
    assert "sales_amount" in capsys.readouterr().out
    assert_matches_sql(
        OutputFolder(spark, tmp_path).read("sales_by_product"),
        sample_dir,
        "sales_by_product",
    )


def test_job_thresholds_are_configurable_via_cli_options(spark, sample_dir, tmp_path):
    cli.main(
        [
            "college_compliance_report",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path),
            "--min-span-hours",
            "25",
        ]
    )
    report_df = (
        OutputFolder(spark, tmp_path).read("report").filter("kpi = 'day_under_4_hours'")
    )
    assert {row["percentage"] for row in report_df.collect()} == {100}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["stream_store_returns", "--batches", "0"], "at least one batch"),
        (["cohort_compliance_report", "--cohort-day-ends-at", "noon"], "last_end"),
        (["sales_by_product"], "Path does not exist"),
    ],
)
def test_invalid_input_exits_with_error_message(spark, tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main([*arguments, "--input", str(tmp_path)])


def test_output_folder_defaults_to_checkpoint_directory(spark):
    assert OutputFolder(spark).root.startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )
