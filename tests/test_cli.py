"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from starcast import cli
from starcast.plans import collaborative_sql, features_sql
from starcast.sources.store import Store
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("command", [[], *([job] for job in cli.JOBS)], ids=" ".join)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: starcast" in capsys.readouterr().out


def test_options_override_job_settings(spark, small_dir, tmp_path, capsys):
    options = [
        "--min-co-raters",
        "3",
        "--degenerate",
        "none",
        "--cold-business-takes-user-mean",
    ]
    assert (
        cli.main(["item_cf_job", small_dir, "--output-dir", str(tmp_path), *options])
        == 0
    )
    name, path = capsys.readouterr().out.strip().split(": ")
    assert name == "scored_pairs"
    expected = run_sql(collaborative_sql.STRICT_PREDICTIONS, small_dir)
    assert_same_rows(spark.read.parquet(path), expected)


def test_report_is_published_under_job_name(spark, small_dir, tmp_path):
    assert cli.main(["checkin_totals", small_dir, "--output-dir", str(tmp_path)]) == 0
    published = Store(spark, str(tmp_path)).read("checkin_totals")
    assert_same_rows(published, run_sql(features_sql.CHECKIN_TOTALS, small_dir))


def test_missing_inputs_print_error_without_traceback(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["predict_from_files", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "lacks these inputs: train.csv" in capsys.readouterr().err
