"""Tests for the command-line interface."""

import pytest

from stayledger.cli import build_parser, main
from stayledger.registry import discover_jobs
from tests.support import read_published_table, stored, collect_sorted_tuples


def test_help_lists_every_job_with_description():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_passes_options_to_job_and_prints_output_tables(
    spark, data_dir, tmp_path, capsys
):
    path_args = ["--source", str(data_dir / "sf0.001"), "--target", str(tmp_path)]
    main(
        [
            "folio_total_report",
            *path_args,
            "--date-start",
            "2019-02-01",
            "--date-end",
            "2019-02-28",
        ]
    )
    table, path = capsys.readouterr().out.strip().split(": ")
    stays_df = spark.read.parquet(path).where("row_type = 'folio'")
    assert table == "folio_total_report"
    assert {
        checkin.month for (checkin,) in collect_sorted_tuples(stays_df, "checkin_date")
    } == {2}


def test_first_option_limits_non_draft_payments(spark, data_dir, tmp_path):
    source = data_dir / "sf0.001"
    main(
        [
            "non_draft_payments",
            "--source",
            str(source),
            "--target",
            str(tmp_path),
            "--first",
            "1",
        ]
    )
    first_id = min(
        row["payment_id"]
        for row in stored(source, "payments")
        if row["state"] != "draft"
    )
    assert collect_sorted_tuples(
        read_published_table(spark, tmp_path, "non_draft_payments"), "payment_id"
    ) == [(first_id,)]


def test_streaming_job_accepts_files_per_batch_option(spark, data_dir, tmp_path):
    path_args = ["--source", str(data_dir / "sf0.001"), "--target", str(tmp_path)]
    main(["stream_room_status", *path_args, "--files-per-batch", "1"])
    assert not read_published_table(spark, tmp_path, "live_room_statuses").isEmpty()


@pytest.mark.usefixtures("spark")
def test_prints_result_when_target_is_omitted(data_dir, capsys):
    main(["folio_balance", "--source", str(data_dir / "sf0.001")])
    assert "amount_balance" in capsys.readouterr().out
