"""Tests that streaming jobs handle late data, duplicates, restarts and mid-batch failures."""

import os
import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.features.queries import feature_table
from holdfast.models.dataset import prepare_model_data
from holdfast.models.training import fit_forest
from holdfast.sources.namespaces import load_tables
from holdfast.sources.scratch import materialize
from holdfast.sources.versioned import MAX_LAYERS, KeyedTable
from holdfast.streaming.alerts import DeclineAlertStream
from holdfast.streaming.customers import ChurnScoreStream, RiskSegmentStream
from holdfast.streaming.feed import FeedMergeStream
from holdfast.streaming.ingest import ActivityIngest
from holdfast.streaming.job import CheckpointMismatch
from holdfast.streaming.replay import backfill
from holdfast.streaming.tickets import TicketMixStream
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    run_reference_query,
    collect_rows,
)
from tests.portfolio import (
    HOT_CUSTOMER_ID,
    make_arrow_table,
    make_edge_case_portfolio,
    make_feed_row,
    make_df,
    make_statement,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(inbox):
    """Return a helper that writes rows to the inbox as Parquet and runs the job to process them."""
    file_ids = count()

    def write_and_process(job, *rows):
        pq.write_table(
            make_arrow_table(job.source, rows), f"{inbox}/{next(file_ids)}.parquet"
        )
        job.catch_up(inbox)

    return write_and_process


def power_cut(*_, **__):
    raise RuntimeError("power cut")


@pytest.mark.parametrize(
    "kind, fixed_tables, definition",
    [
        (ActivityIngest, [], "stream_activity_ingest"),
        (DeclineAlertStream, [], "stream_decline_alerts"),
        (TicketMixStream, ["customers"], "stream_ticket_reason_mix"),
        (FeedMergeStream, ["monthly_activity"], "stream_feed_merge"),
    ],
)
def test_interrupted_batch_is_applied_exactly_once_after_replay(
    spark,
    awkward_dir,
    tmp_path,
    inbox,
    deliver,
    nothing_is_small,
    kind,
    fixed_tables,
    definition,
):
    def restart():
        return kind(
            spark,
            str(tmp_path / "job"),
            *load_tables(spark, awkward_dir, *fixed_tables),
        )

    rows = make_edge_case_portfolio()[kind.source]
    deliver(restart(), *rows[::2])

    fails_between_writes = restart()
    for table in vars(fails_between_writes).values():
        if isinstance(table, KeyedTable):
            table.upsert = power_cut
    fails_between_writes.apply = lambda *args: power_cut(
        kind.apply(fails_between_writes, *args)
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(fails_between_writes, *rows[1::2])

    fails_before_checkpoint = restart()
    fails_before_checkpoint.apply = lambda *args: power_cut(
        kind.apply(fails_before_checkpoint, *args)
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        fails_before_checkpoint.catch_up(inbox)

    job = restart()
    job.catch_up(inbox)
    assert_same_rows(job.result(), run_reference_query(awkward_dir, definition))


def test_risk_segments_ignore_old_statements_and_skip_unaffected_customers(
    spark, tmp_path, deliver
):
    job = RiskSegmentStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        make_statement(1, 1, 11, 100),
        make_statement(2, 1, 12, 100),
        make_statement(3, 2, 12, 5000),
    )
    deliver(job, make_statement(2, 1, 12, 100), make_statement(9, 1, 1, 9000))
    assert collect_by_key(job.result(), "customer_id", "spend_last_3_months") == {
        1: 300,
        2: 5000,
    }
    assert collect_rows(job.segments.changed_keys(1, 2)) == [(1,)]


def test_late_statement_retracts_one_alert_and_emits_another(spark, tmp_path, deliver):
    job = DeclineAlertStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        make_statement(1, 1, 1, 300),
        make_statement(2, 1, 2, 200),
        make_statement(6, 1, 6, 100),
    )
    assert collect_rows(job.result(), "statement_id") == [(6,)]
    deliver(job, make_statement(4, 1, 4, 50), make_statement(7, 1, None, 1))
    assert collect_rows(job.result(), "statement_id") == [(4,)]
    deliver(job, make_statement(4, 1, 4, 50))
    assert collect_rows(job.result(), "statement_id", "spend_2_months_ago") == [
        (4, 300)
    ]


def test_stale_versions_do_not_overwrite_updates_or_undo_deletes(
    spark, tmp_path, deliver
):
    existing_df = make_df(
        spark,
        "monthly_activity",
        [make_statement(1, 1, 1, 100), make_statement(2, 1, 2, 100)],
    )
    job = FeedMergeStream(spark, str(tmp_path / "job"), existing_df)
    deliver(
        job,
        make_feed_row(1, 1, 1, "55", minute=5),
        make_feed_row(2, 2, 1, minute=5, voided_flag=1),
    )
    deliver(
        job,
        make_feed_row(3, 1, 1, "11"),
        make_feed_row(4, 2, 1, "22"),
        make_feed_row(5, 1, 1, "oops", minute=9),
    )
    assert collect_by_key(
        job.result(), "statement_id", "versions", "outcome", "total_spend"
    ) == {
        1: (2, "replaced", 55),
        2: (2, "removed", None),
    }
    assert collect_rows(job.quarantine.read(), "feed_id", "reject_reason") == [
        (5, "bad_spend")
    ]


def test_catch_up_respects_files_per_batch(spark, tmp_path, inbox):
    for i in range(3):
        rows = [make_statement(i, 1, 1, 1), make_statement(i + 1, 1, 1, 1)]
        pq.write_table(
            make_arrow_table("monthly_activity", rows), f"{inbox}/{i}.parquet"
        )
    job = ActivityIngest(spark, str(tmp_path / "job"))
    job.catch_up(inbox, files_per_batch=1)
    assert job.statements.version() == 3 and collect_rows(
        job.result(), "statements"
    ) == [(4,)]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, inbox, deliver):
    job = ActivityIngest(spark, str(tmp_path / "job"))
    deliver(job, make_statement(1, 1, 1, 1))
    pq.write_table(
        make_arrow_table(job.source, [make_statement(2, 1, 1, 1)]),
        f"{inbox}/restored.parquet",
    )
    os.utime(f"{inbox}/restored.parquet", (10**9, 10**9))
    job.catch_up(inbox)
    assert collect_rows(job.result(), "statements") == [(2,)]


@pytest.mark.parametrize(
    "kind, fixed_tables",
    [
        (ActivityIngest, []),
        (RiskSegmentStream, []),
        (DeclineAlertStream, []),
        (TicketMixStream, ["customers"]),
        (FeedMergeStream, ["monthly_activity"]),
        (ChurnScoreStream, ["customers"]),
    ],
)
def test_new_checkpoint_with_existing_tables_is_rejected(
    spark, awkward_dir, tmp_path, deliver, kind, fixed_tables
):
    job_args = [
        spark,
        str(tmp_path / "job"),
        *load_tables(spark, awkward_dir, *fixed_tables),
    ]
    if kind is ChurnScoreStream:
        data = prepare_model_data(materialize(feature_table(spark, awkward_dir)))
        job_args.append(fit_forest(data.train, data.encoding, trees=1, max_depth=1))
    rows = make_edge_case_portfolio()[kind.source]
    deliver(kind(*job_args), *rows[:5])
    shutil.rmtree(tmp_path / "job" / "checkpoint")
    with pytest.raises(CheckpointMismatch, match="start the job in a new folder"):
        deliver(kind(*job_args), *rows[5:])


def test_many_small_batches_keep_layers_bounded_clean_up_scratch_and_write_alerts_once(
    spark, tmp_path
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(shared_dir.glob("holdfast-*"))
    job = DeclineAlertStream(spark, str(tmp_path))
    for i in range(30):
        job.apply(
            make_df(spark, job.source, [make_statement(i, 1, 6, 100 - i)]), f"batch-{i}"
        )
    assert sorted(collect_rows(job.result(), "statement_id")) == [
        (i,) for i in range(2, 30)
    ]
    assert job.alerts.written_rows(0, 30).count() == 28
    for table in (job.history, job.alerts):
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) <= MAX_LAYERS
        )
    assert (
        set(shared_dir.glob("holdfast-*")) == scratch_before
        and len(list((tmp_path / "work").iterdir())) == 1
    )


def test_pooled_account_is_stored_separately_and_alerts_match_reference(
    spark, awkward_dir, tmp_path, nothing_is_small
):
    job = DeclineAlertStream(spark, str(tmp_path), pooled_rows=100)
    rows = make_edge_case_portfolio()[job.source]
    for i, batch in enumerate([rows[:1000], rows[950:1100], rows[1050:]]):
        job.apply(make_df(spark, job.source, batch), f"batch-{i}")
    assert set(collect_rows(job.pooled.read(), "customer_id")) == {(HOT_CUSTOMER_ID,)}
    assert_same_rows(
        job.result(), run_reference_query(awkward_dir, "stream_decline_alerts")
    )


def test_only_late_statement_and_next_two_are_evaluated(spark, tmp_path):
    job = DeclineAlertStream(spark, str(tmp_path))
    declining_rows = [
        make_statement(month, 1, month, 100 - month) for month in range(1, 13)
    ]
    job.apply(
        make_df(spark, job.source, declining_rows[:3] + declining_rows[4:]), "batch-0"
    )
    job.apply(make_df(spark, job.source, [make_statement(4, 1, 4, 500)] * 2), "batch-1")
    assert sorted(
        pq.read_table(tmp_path / "work" / "assessed")["statement_id"].to_pylist()
    ) == [4, 5, 6]
    assert sorted(collect_rows(job.result(), "statement_id")) == [
        (i,) for i in (3, *range(6, 13))
    ]
