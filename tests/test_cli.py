"""Tests for the command-line interface."""

from datetime import date

import pytest

from gridload.catalog import get_all_jobs
from gridload.cli import build_parser, main
from gridload.operators.ingest import HEADER_NAMES
from gridload.plans.reports import read_report
from gridload.sources.store import Table
from tests.support import assert_matches_sql


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_options_are_parsed_to_job_parameter_types():
    arguments = "extract_selection --data in --out out --origin 2020-01-01 --hi 9 --locations A B"
    options = build_parser().parse_args(arguments.split())
    assert (options.origin, options.lo, options.hi) == (date(2020, 1, 1), 0, 9)
    assert options.locations == ["A", "B"]


def test_result_is_printed_or_written_to_table(spark, awkward_dir, tmp_path, capsys):
    arguments = ["peak_load", "--data", awkward_dir, "--days", "2020-01-01:2020-12-31"]
    main(arguments)
    assert "stuck sensor" in capsys.readouterr().out
    main([*arguments, "--out", str(tmp_path)])
    sql = """SELECT location, max(energy) AS peak
             FROM clean_readings WHERE year(day) = 2020 GROUP BY ALL"""
    assert_matches_sql(Table(spark, f"{tmp_path}/peak_load").read(), sql, awkward_dir)


def test_invalid_offsets_exit_with_error_message(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "range_report",
                "--data",
                awkward_dir,
                "--out",
                str(tmp_path),
                "--hi",
                "400",
            ]
        )
    assert "must lie within 0 to 364" in capsys.readouterr().err


def test_csv_with_custom_date_formats_produces_models_and_cost_shares(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    row = "VT,2021/08/01 05h,2021/08/01,5,1,0.5,70,2,2"
    (tmp_path / "in" / "a.txt").write_text(f"{','.join(HEADER_NAMES)}\n{row}")
    options = [
        "--data",
        f"{tmp_path}/in",
        "--day-format",
        "yyyy/MM/dd",
        "--ts-format",
        "yyyy/MM/dd HH'h'",
    ]
    main(["read_readings_csv", *options])
    assert "2021-08-01 05:00:00" in capsys.readouterr().out
    extra_args = ["--also", "models", "cost_shares"]
    main(
        [
            "csv_range_report",
            *options,
            "--out",
            str(tmp_path),
            "--file-pattern",
            "txt$",
            *extra_args,
        ]
    )
    report = read_report(spark, str(tmp_path))
    assert report["models"].collect() == [("VT", 1, 0.5, 0.0)]
    assert report["cost_shares"].first().energy_cost_pct == 1.0
