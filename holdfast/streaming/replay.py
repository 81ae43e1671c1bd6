"""Backfill a new streaming job by replaying a stored table through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.slices import SLICE, slice_by_order
from holdfast.sources.files import SharedPath
from holdfast.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    history_df: DataFrame,
    num_batches: int = 3,
    arrival: str | None = None,
) -> DataFrame:
    """Replay ``history_df`` through a new ``job`` in batches of similar size, and return the job's result.

    Each batch (a ``delivery`` partition) is moved to the job's inbox and processed by a separate run that resumes
    from the checkpoint, just like live data. Batches are ordered by the ``arrival`` column if one is given.
    Otherwise rows are assigned at random, since no job's result depends on their order. Calling this again
    resumes with the remaining batches, so the history is never double-counted.
    """
    staging = SharedPath(job.spark, job.folder) / "staging"
    inbox = SharedPath(job.spark, job.inbox)
    inbox.make_folder()
    if staging.is_complete():
        job.catch_up(inbox.location)
    else:
        batched_df = _with_delivery_id(history_df, num_batches, arrival).select(
            *history_df.columns, "delivery"
        )
        batched_df.write.partitionBy("delivery").parquet(
            f"{staging.location}/rows", mode="overwrite"
        )
        staging.mark_complete()
    pending_path = staging / "rows"
    for partition in pending_path.children("delivery=*"):
        (pending_path / partition).move_to(
            inbox / partition.replace("delivery=", "backfill-")
        )
        job.catch_up(inbox.location)
    return job.result()


def _with_delivery_id(
    history_df: DataFrame, num_batches: int, arrival: str | None
) -> DataFrame:
    if arrival:
        history_df = slice_by_order(history_df, [arrival], num_batches).rows
        delivery_id = F.col(SLICE)
    else:
        delivery_id = F.floor(F.rand(seed=0) * num_batches)
    return history_df.withColumn("delivery", F.format_string("%05d", delivery_id))
