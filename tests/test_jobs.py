"""End-to-end tests for the jobs and the CLI."""

import csv
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.cli import main
from holdfast.feed.history import open_history
from holdfast.sources.namespaces import Folder
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.versioned import KeyedTable
from holdfast.streaming.tickets import TicketMixStream
from tests.comparison import assert_same_rows, run_reference_query, run_sql
from tests.portfolio import make_arrow_table, make_edge_case_portfolio, write_portfolio


def holdfast(*args):
    assert main([str(arg) for arg in args]) == 0


def read_csv_rows(export_dir: Path) -> list[dict]:
    """Read a CSV export without Spark, as an external tool would."""
    parts = (
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(export_dir.glob("*.csv"))
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run") / "not there yet"
    holdfast("run", "--input", awkward_dir, "--output", output_dir)
    return output_dir


def test_score_command_loads_saved_model_and_writes_to_catalog(
    spark, awkward_dir, finished_run
):
    model_path = finished_run / "models" / "forest"
    for _ in range(2):
        holdfast(
            "score",
            "--input",
            finished_run / "features",
            "--model",
            model_path,
            "--output",
            "catalog:retention",
        )
    labels = run_reference_query(awkward_dir, "feature_table")["is_churned"].to_pylist()
    assert spark.table("retention.open_account_scores").count() == len(
        labels
    ) - labels.count(1)


def test_missing_column_fails_run_before_writing_output(spark, tmp_path, job_log):
    input_dir = write_portfolio(tmp_path / "inputs")
    pq.write_table(
        make_arrow_table("support_tickets", []).drop_columns("reason"),
        f"{input_dir}/support_tickets.parquet",
    )
    assert main(["run", "--input", input_dir, "--output", str(tmp_path / "out")]) == 1
    assert "support_tickets lacks required columns: reason" in job_log.text
    assert not (tmp_path / "out").exists()


def test_merge_command_keeps_statements_and_features_in_sync(
    spark, awkward_dir, tmp_path
):
    empty_feed_dir = write_portfolio(
        tmp_path / "before", **{**make_edge_case_portfolio(), "activity_feed": []}
    )
    for input_dir in (empty_feed_dir, awkward_dir):
        holdfast("merge", "--input", input_dir, "--output", tmp_path / "out")
    features = KeyedTable(
        spark,
        f"{tmp_path}/out/churn_features",
        SCHEMAS["churn_features"],
        ["customer_id"],
    )
    assert_same_rows(
        features.read(), run_reference_query(awkward_dir, "feature_table_refresh")
    )
    quarantine_dirs = sorted(
        (tmp_path / "out" / "deliveries").glob("*/feed_quarantine.parquet")
    )
    assert [pq.read_table(path).num_rows > 0 for path in quarantine_dirs] == [
        False,
        True,
    ]


def test_stream_command(spark, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        run_sql(awkward_dir, "FROM support_tickets"),
        tmp_path / "inbox" / "tickets.parquet",
    )
    holdfast(
        "stream",
        "tickets",
        "--input",
        awkward_dir,
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "job",
    )
    job = TicketMixStream(
        spark, str(tmp_path / "job"), Folder(spark, awkward_dir).load("customers")
    )
    assert_same_rows(
        job.result(), run_reference_query(awkward_dir, "stream_ticket_reason_mix")
    )


def test_snapshots_command(spark, awkward_dir, tmp_path):
    holdfast(
        "snapshots",
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--months",
        "2025-02-01",
        "2025-11-30",
    )
    assert sorted(path.name for path in tmp_path.glob("snapshot_month=*")) == [
        "snapshot_month=2025-02-01",
        "snapshot_month=2025-11-01",
    ]


def test_query_command_accepts_name_or_sql(spark, awkward_dir, tmp_path, capsys):
    holdfast(
        "query",
        "churn_distribution",
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert len(read_csv_rows(tmp_path / "churn_distribution.csv")) == 3
    holdfast(
        "query", "SELECT max(age) AS oldest FROM {customers}", "--input", awkward_dir
    )
    assert "125" in capsys.readouterr().out


def test_unknown_query_name_is_not_parsed_as_sql(capsys):
    with pytest.raises(SystemExit):
        main(["query", "risk_segmnets", "--input", "anywhere"])
    assert "no query is named risk_segmnets" in capsys.readouterr().err


def test_reports_are_logged_without_logging_configuration():
    script = "from holdfast.reporting import log; log.info('a report')"
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
    )
    assert result.stderr.count(b"a report") == 1


@pytest.mark.parametrize("command", ["models", "score"])
def test_feature_table_without_success_marker_is_rejected(
    spark, finished_run, tmp_path, job_log, command
):
    shutil.copytree(
        finished_run / "features",
        tmp_path / "features",
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    model_args = (
        ["--model", str(finished_run / "models" / "forest")]
        if command == "score"
        else []
    )
    assert (
        main(
            [
                command,
                "--input",
                str(tmp_path / "features"),
                "--output",
                str(tmp_path / "out"),
                *model_args,
            ]
        )
        == 1
    )
    assert "not written to the end" in job_log.text and not (tmp_path / "out").exists()


def test_invalid_tier_thresholds_are_rejected(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "models",
                "--input",
                "anywhere",
                "--output",
                "anywhere",
                "--high-tier-from",
                "0.1",
            ]
        )
    assert "the medium one first" in capsys.readouterr().err


def test_history_command(spark, awkward_dir, tmp_path):
    holdfast("history", "--input", awkward_dir, "--output", tmp_path)
    history = open_history(
        Folder(spark, awkward_dir).load("monthly_activity"), str(tmp_path / "history")
    )
    assert_same_rows(
        history.read(), run_reference_query(awkward_dir, "statement_history_job")
    )
