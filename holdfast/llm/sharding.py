"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose ``doc_id`` hash starts with its ``depth``-bit ``prefix``. Starting from a single
bucket, only buckets over the size limit are split in two on the next bit. The directory therefore maps any id to
its shard without a search, and growing the corpus changes only the shards that overflow.

The bucket directory is itself a DataFrame, since a large corpus has millions of shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import columns_except, text_or_empty
from holdfast.operators.joins import join_dimension
from holdfast.sources.scratch import materialize

SHARD_BYTES = 32 << 20

_HASH_BITS = 63
_ID_BYTES = 8
_BITS_PER_PASS = 8
_TASK_BITS = 31


def row_bytes() -> Column:
    """Return the row size in bytes: the UTF-8 text plus the id."""
    return F.octet_length(text_or_empty()).cast("long") + _ID_BYTES


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Compute the ``depth``, ``prefix``, ``n_rows`` and ``n_bytes`` of every non-empty bucket.

    A bucket exceeds the limit only if it cannot be split: it holds one large document, or rows with the same id.
    Each pass aggregates the oversized buckets at several additional depths at once, so a single pass is almost
    always enough.
    """
    rows = materialize(docs.select(_hash().alias("hash"), row_bytes().alias("bytes")))
    total_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min(_HASH_BITS, (total_bytes // max_bytes).bit_length() + 2)
    leaf_dfs = []
    while True:
        totals = F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
        hash_bounds = F.min("hash").alias("low"), F.max("hash").alias("high")
        prefix_stats = rows.groupBy(_prefix(F.col("hash"), F.lit(max_depth))).agg(
            *totals, *hash_bounds
        )
        levels = prefix_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        buckets = levels.groupBy(
            "depth", _prefix(F.col("low"), F.col("depth")).alias("prefix")
        ).agg(
            F.sum("rows").alias("n_rows"),
            F.sum("bytes").alias("n_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
        needs_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
        parent_split = (F.sum("n_bytes").over(siblings) > max_bytes) & (
            F.min("low").over(siblings) < F.max("high").over(siblings)
        )
        flagged = buckets.withColumns(
            {"splits": needs_split, "reached": parent_split | (F.col("depth") == 0)}
        )
        reachable = materialize(flagged.filter("reached"))
        leaf_dfs.append(
            reachable.filter(~F.col("splits")).select(
                "depth", "prefix", "n_rows", "n_bytes"
            )
        )
        oversized = reachable.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        with_prefix = rows.withColumn(
            "prefix", _prefix(F.col("hash"), F.lit(max_depth))
        )
        rows = materialize(
            join_dimension(with_prefix, oversized, "prefix", "left_semi").drop("prefix")
        )
        min_depth = max_depth + 1
        max_depth = min(_HASH_BITS, max_depth + _BITS_PER_PASS)


def assign_shards(
    docs: DataFrame, directory: DataFrame, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a ``shard`` column: ``b`` followed by the bucket's prefix bits, or null if no bucket matches.

    Rows with a duplicate or null id that together exceed the limit go to their bucket's overflow pages, named
    ``<bucket>-<n>-<m>``. A shard therefore exceeds the limit only if it holds a single document, which is never split.
    """
    overflows = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    min_depth, has_overflow = directory.agg(
        F.min("depth"), F.bool_or(overflows)
    ).first()
    slot_bits = F.lit(min_depth or 0)
    # The join key is a slot: a prefix at the minimum bucket depth. Each slot lists the few buckets that share it.
    slot = F.call_function(
        "shiftright", F.col("prefix"), F.col("depth") - slot_bits
    ).alias("slot")
    entries = F.collect_list(
        F.struct("depth", "prefix", overflows.alias("overflows"))
    ).alias("buckets")
    slots = materialize(directory.groupBy(slot).agg(entries))

    row = F.struct(*columns_except(docs, "shard")).alias("row")
    row_size = row_bytes().alias("bytes")
    rows = docs.select(
        row, row_size, _hash().alias("hash"), _prefix(_hash(), slot_bits).alias("slot")
    )
    bucket = F.get(
        F.filter(
            "buckets",
            lambda entry: _prefix(F.col("hash"), entry["depth"]) == entry["prefix"],
        ),
        0,
    )
    prefix_bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), "0")
    assigned = join_dimension(rows, slots, "slot", "left").withColumn("bucket", bucket)
    assigned = assigned.withColumn("shard", F.concat(F.lit("b"), prefix_bits))
    if has_overflow:
        is_overflow = F.col("bucket.overflows").eqNullSafe(True)
        overflow_rows = _overflow_pages(assigned.filter(is_overflow), max_bytes)
        assigned = (
            assigned.filter(~is_overflow)
            .select("row", "shard")
            .unionByName(overflow_rows)
        )
    return assigned.select("row.*", "shard")


def repartition_by_shard(assigned: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the output of ``assign_shards`` so each partition holds a similar number of whole shards.

    Reversing a bucket's prefix bits gives a small unique integer, so buckets are distributed round-robin. This
    avoids the skew caused by hash collisions. Only overflow pages are hash-partitioned.
    """
    bucket_number = F.conv(F.reverse(F.substring("shard", 2, _TASK_BITS)), 2, 10).cast(
        "int"
    )
    partition_key = F.when(F.col("shard").contains("-"), F.hash("shard")).otherwise(
        bucket_number
    )
    return assigned.repartitionById(
        n_partitions, F.pmod(F.coalesce(partition_key, F.lit(0)), F.lit(n_partitions))
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write each shard as one Parquet file in ``<path>/shards/shard=<name>``, then write ``<path>/directory``.

    There is roughly one write task per shard, so the work per task does not grow with the corpus.
    """
    directory = build_directory(docs, max_bytes)
    n_partitions = directory.agg(
        F.sum(F.least("n_rows", F.ceil(F.col("n_bytes") / max_bytes)))
    ).first()[0]
    shards = repartition_by_shard(
        assign_shards(docs, directory, max_bytes), n_partitions or 1
    )
    shards.write.parquet(
        f"{path}/shards", partitionBy="shard" if n_partitions else None
    )
    directory.coalesce(docs.sparkSession.sparkContext.defaultParallelism).write.parquet(
        f"{path}/directory"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents with their ``shard`` column. Filters on that column use partition pruning."""
    return spark.read.parquet(f"{path}/shards")


def _overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow pages within each input partition, so a hot key is never shuffled to a single task.

    Rows are grouped by starting byte offset into intervals of half the limit. Any larger row gets its own page.
    """
    half_limit = max(1, max_bytes // 2)
    with_partition_id = materialize(
        rows.select("row", "shard", "bytes", F.spark_partition_id().alias("part"))
    )
    running_window = (
        Window.partitionBy("shard", "part")
        .orderBy("bytes")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    interval_index = F.floor(
        (F.sum("bytes").over(running_window) - F.col("bytes")) / half_limit
    )
    page = interval_index + F.count_if(F.col("bytes") > half_limit).over(running_window)
    return materialize(
        with_partition_id.select(
            "row", F.concat_ws("-", "shard", "part", page).alias("shard")
        )
    )


def _hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - _HASH_BITS
    )


def _prefix(hash_value: Column, depth: Column) -> Column:
    return F.call_function("shiftright", hash_value, _HASH_BITS - depth)
