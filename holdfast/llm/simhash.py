"""Near-duplicate detection with SimHash, using exact clustering of fingerprints by Hamming distance.

Clustering shuffles only deduplicated fingerprints. They are partitioned into size-bounded cells so that every
matching pair shares at least one cell. Each cell is searched with a Gray-order index and emits at most one edge
per fingerprint instead of all pairs. The groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import apply_in_slices, as_bytes
from holdfast.llm.columns import unique_column_name, columns_except, text_or_empty
from holdfast.llm.components import connected_components
from holdfast.llm.gray_index import GrayIndex
from holdfast.operators.joins import join_dimension
from holdfast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_BUCKET_ROWS = 200_000

_CELL_ROWS = 2048
_SHINGLES_PER_BATCH = 0xFFFF


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms one
    shingle, and a text with no words has fingerprint 0. The result is signed to match Spark's ``bigint``.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column with the ``simhash`` of each text."""

    def hash_batch(texts):
        return pa.array(
            [simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return apply_in_slices(text, lambda: hash_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ``doc_id``
    in the component, or null if all its ids are null. Null texts and texts with no words share fingerprint 0.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    grouped = materialize(group_fingerprints(distinct, max_distance))
    component_ids = materialize(
        grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = materialize(
        join_dimension(grouped, component_ids, "root").select(
            "fingerprint", "component_id"
        )
    )
    return join_dimension(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group of ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest ``doc_id``, with nulls last. Ties are broken by a digest of the id and text.
    If both id and text are equal, an arbitrary row is kept.
    """
    key = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(
        key,
        F.unhex(
            F.sha2(
                F.concat_ws(":", F.array("doc_id").cast("string"), text_or_empty()), 256
            )
        ),
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    fingerprints = keyed.select(
        sort_key.alias("claim"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = group_fingerprints(
        fingerprints.groupBy("fingerprint").agg(F.min("claim").alias("claim")),
        max_distance,
    )
    canonical_keys = materialize(
        grouped.groupBy("root").agg(F.min("claim")[key].alias(key)).select(key)
    )
    rows = keyed.select(key, F.struct(*columns_except(docs)).alias("row"))
    deduplicated = rows.groupBy(key).agg(F.first("row").alias("row"))
    return deduplicated.join(canonical_keys, key).select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's group. The input must have one row per ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints = materialize(fingerprints)
    buckets = _assign_buckets(
        fingerprints.select("fingerprint"), max_distance + 1, max_bucket_rows
    )
    cells = buckets.select(
        F.pmod("bucket", buckets.count() // _CELL_ROWS + 1).alias("cell"), "fingerprint"
    )

    def build_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
        members = index.fingerprints.view(np.int64)
        groups = index.groups(max_distance)
        group_min = members.copy()
        np.minimum.at(group_min, groups, members)
        return pa.table({"node": members, "other": group_min[groups]}).filter(
            members != group_min[groups]
        )

    roots = connected_components(
        cells.groupBy("cell").applyInArrow(build_edges, "node bigint, other bigint")
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_buckets(fingerprints: DataFrame, n_bands: int, max_rows: int) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that any pair fewer than ``n_bands`` bits apart shares a bucket.

    The bits are split into ``n_bands`` bands, so such a pair must match on at least one. Buckets larger than
    ``max_rows`` are split recursively on the bits that still vary within them, so no pair is missed.
    """
    pending = fingerprints.withColumns(
        {
            "bucket": F.lit(0),
            "masks": F.lit(_round_robin_masks(n_bands)).cast("array<bigint>"),
        }
    )
    leaf_dfs = []
    while True:
        band_values = [
            F.col("fingerprint").bitwiseAND(F.col("masks")[band])
            for band in range(n_bands)
        ]
        keys = [
            F.xxhash64("bucket", F.lit(band), value)
            for band, value in enumerate(band_values)
        ]
        bucketed = pending.select(
            F.explode(F.array(*keys)).alias("bucket"), "fingerprint"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(
            (F.col("size") > max_rows) & (F.bit_count("varying") >= n_bands)
        )
        split_masks = materialize(
            oversized.select(
                "bucket", _partition_bits(F.col("varying"), n_bands).alias("masks")
            )
        )
        if split_masks.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs, bucketed)
        with_masks = materialize(
            join_dimension(bucketed, split_masks, "bucket", "left")
        )
        leaf_dfs.append(with_masks.filter(F.col("masks").isNull()).drop("masks"))
        pending = with_masks.filter(F.col("masks").isNotNull())


def _round_robin_masks(n_bands: int) -> list[int]:
    """Distribute all 64 bits round-robin across ``n_bands`` signed masks."""
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _partition_bits(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_bands`` masks."""
    set_bits = F.filter(
        F.lit(_round_robin_masks(64)).cast("array<bigint>"),
        lambda bit: bits.bitwiseAND(bit) != 0,
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask)
