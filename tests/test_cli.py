"""Tests for the command-line interface."""

import pytest

from ledgersieve import cli
from ledgersieve.jobs import discover_jobs
from ledgersieve.plans.layers import GOLD_DUPLICATES
from tests.support import award, values, write_tables


def test_every_job_supports_help_flag(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--duplicate-days" in capsys.readouterr().out


def test_job_accepts_thresholds_and_table_command_shows_output(
    tmp_path, warehouse, capsys
):
    rows = [award(100), award(100, 45, award_id="LATE")]
    source = write_tables(tmp_path, {"bronze_awards": rows})
    cli.main(
        [
            "duplicate_awards_audit",
            source,
            "--output",
            warehouse.root,
            "--duplicate-days=45",
        ]
    )
    assert values(warehouse.read(GOLD_DUPLICATES), "days_since_prev") == [45]
    capsys.readouterr()
    cli.main(["table", warehouse.root, GOLD_DUPLICATES])
    assert "LATE" in capsys.readouterr().out


def test_report_is_saved_and_registered_under_job_name(
    spark, awkward_source, warehouse
):
    scope_args = "--type-codes A E --agency Other --last-day 2024-10-01".split()
    output_args = ["--output", warehouse.root, "--database", "engagement"]
    cli.main(["scope_award_population", awkward_source, *scope_args, *output_args])
    population = spark.table("engagement.scope_award_population")
    assert set(values(population, "awarding_agency")) == {"Other"}
    assert set(values(population, "award_type")) <= {"A", "E"}


@pytest.mark.parametrize(
    "option, complaint",
    [
        ("--show=1", "no table bronze_awards"),
        ("--duplicate-pct=200", "must be below 100"),
        ("--database=audit", "needs --output"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, option, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["duplicate_awards_audit", str(tmp_path), option])
    assert complaint in capsys.readouterr().err
