"""Tests for the CLI commands that run jobs and inspect warehouses."""

import csv
from datetime import UTC, datetime, timedelta

import pytest

from keelson.cli import build_parser, main
from keelson.functions.dates import REPORTING_DAY_VARIABLE
from keelson.jobs import JOBS
from keelson.sources.schemas import SESSIONS
from tests.support import parse_utc, list_data_files, write_source


@pytest.fixture
def source(tmp_path):
    sessions = [{"user_id": "ann", "event_timestamp": parse_utc("2025-03-01")}]
    return write_source(tmp_path / "in", {SESSIONS: sessions})


def test_every_job_has_a_subcommand():
    parser = build_parser()

    for name, job in JOBS.items():
        assert parser.parse_args([name, "--source", "events"]).job is job
    assert "daily_refresh" in parser.format_help()


def test_passes_options_to_job_and_saves_result(spark, source, tmp_path):
    save_args = ["--save", str(tmp_path / "result"), "--format", "csv"]

    main(["active_users", "--source", source, "--as-of", "2025-03-05", *save_args])

    (csv_path,) = (tmp_path / "result").glob("*.csv")
    header, *rows = csv.reader(csv_path.read_text().splitlines())
    assert header == ["period", "active_user_count"]
    assert dict(rows) == {"daily": "0", "weekly": "1", "monthly": "1"}


def test_reporting_day_defaults_to_today(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(REPORTING_DAY_VARIABLE)
    timestamps = (datetime.now(UTC) - timedelta(days) for days in (0, 4, 20, 60))
    sessions = [{"user_id": str(ts), "event_timestamp": ts} for ts in timestamps]

    main(["active_users", "--source", write_source(tmp_path, {SESSIONS: sessions})])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(row in stdout for row in ("|daily|1|", "|weekly|2|", "|monthly|3|"))


def test_refreshed_warehouse_is_queryable_from_sql_and_other_jobs(
    spark, source, tmp_path, capsys
):
    main(["daily_refresh", "--source", source, "--output", str(tmp_path / "game")])
    warehouse_args = ["--warehouse", str(tmp_path / "game"), "--as-of", "2025-03-05"]

    main(
        [
            "sql",
            "SELECT 'users: ' || active_user_count FROM active_users_weekly",
            *warehouse_args,
        ]
    )
    assert "users: 1" in capsys.readouterr().out

    main(
        [
            "sql",
            "SELECT 'users: ' || active_user_count FROM active_users_daily",
            *warehouse_args,
        ]
    )
    assert "users: 0" in capsys.readouterr().out
    assert spark.table("game_bi.active_users_daily").first().active_user_count == 1

    main(["active_users", "--database", "game_raw", "--as-of", "2025-03-05"])
    assert "|weekly |1 " in capsys.readouterr().out


def test_builds_and_publishes_layers_with_separate_commands(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.delenv(REPORTING_DAY_VARIABLE)
    sessions = [{"user_id": "ann", "event_timestamp": datetime.now(UTC) - timedelta(4)}]
    source = write_source(tmp_path / "in", {SESSIONS: sessions})
    output_dir = str(tmp_path / "steps")

    main(["raw_layer_load", "--source", source, "--output", output_dir])
    for command in (["build", "warehouse"], ["build", "bi"], ["publish"]):
        main([*command, "--warehouse", output_dir])

    counts = [
        spark.table(f"steps_bi.active_users_{period}").first()[0]
        for period in ("daily", "weekly")
    ]
    assert counts == [0, 1]
    main(["user_day_rollup", "--layer", f"{output_dir}/warehouse"])
    assert "|ann " in capsys.readouterr().out


def test_superseded_lists_directories_from_previous_runs(
    spark, source, tmp_path, capsys
):
    output_dir = str(tmp_path / "out")
    for run_id in ("monday", "tuesday"):
        main(
            [
                "session_dimension",
                "--source",
                source,
                "--output",
                output_dir,
                "--run-id",
                run_id,
            ]
        )
    capsys.readouterr()

    main(["superseded", "--warehouse", output_dir])

    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert "/bi/d_session_started/_data/write=monday-" in superseded_dir
    assert list_data_files(superseded_dir)
