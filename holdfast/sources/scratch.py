"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="holdfast-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that lasts until the application ends, and return its path."""
    name = f"holdfast-{purpose}-{uuid.uuid4().hex}"
    return (
        SharedPath(spark, get_shared_folder(spark)).make_temporary_child(name).location
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it can be reused without recomputation.

    Parquet is used rather than a checkpoint because it gives later reads column pruning, predicate pushdown and
    size statistics for the planner.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
