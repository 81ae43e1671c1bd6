"""Store token sequences as checksummed binary records, with an offset index for random access.

A dataset directory contains:

- ``data/part-<n>.records``: one record per sequence (see ``framing``), in ascending ``doc_id`` order across files;
- ``index``: Parquet with the ``doc_id``, ``file``, ``offset``, ``length`` and ``n_tokens`` of every record;
- ``files``: a Parquet manifest with each file's size and starting token offset. It is written last.

Tasks read and write the record files directly, so the directory must be on a file system accessible to both Spark
and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm import framing
from holdfast.llm.batches import (
    SLICE_BYTES,
    BatchFunction,
    lengths_to_offsets,
    slice_bounds,
)
from holdfast.llm.token_ids import ids_column, ids_type
from holdfast.sources.files import SharedPath

_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint"
)
_FILES_SCHEMA = (
    "file string, n_records bigint, n_bytes bigint, n_tokens bigint, start bigint"
)
# Payload header: doc_id, a non-null flag for it, and bytes per token id (2 if all ids fit, otherwise 4).
_PAYLOAD_HEADER_FORMAT = "<q?B"
_FETCHES_PER_BATCH = 256


def write_records(
    df: DataFrame,
    path: str,
    column: str = "ids",
    encode: BatchFunction | None = None,
    files: int | None = None,
) -> None:
    """Write the token id arrays in ``column`` to a new dataset of at most ``files`` files.

    Prefer passing a text ``column`` and a tokenizer as ``encode`` to tokenizing beforehand. Rows are then sorted
    before tokenization, so sampling for range partitioning does not tokenize them a second time.

    Rows with a null ``doc_id`` sort first. Rows with duplicate ids are all written, ordered deterministically by
    content. Null arrays are stored as empty arrays, and null token ids are dropped. Other columns are not stored.
    Each file is moved to its final name only once complete, and a retried task writes identical bytes.
    """
    sort_keys = [F.col("doc_id"), F.xxhash64("content")]
    source = df.select(F.col("doc_id").cast("long"), F.col(column).alias("content"))
    partitioned = (
        source.repartitionByRange(files, *sort_keys)
        if files
        else source.repartitionByRange(*sort_keys)
    )
    spark = df.sparkSession
    write = partial(_write_file, _data_uri(spark, path), encode)
    partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write, _INDEX_SCHEMA
    ).write.parquet(f"{path}/index")

    totals = [
        F.count("*").alias("n_records"),
        F.sum("length").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    read_index(spark, path).groupBy("file").agg(*totals).withColumn(
        "start", start
    ).write.parquet(f"{path}/files")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record offset index. Filter or reorder the result and pass it to ``fetch_records``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read every record's ``doc_id``, ``n_tokens``, ``ids`` and ``start`` (its token offset within the dataset).

    Each file is scanned sequentially. A corrupt file raises ``CorruptRecord``.
    """
    manifest = spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/files")
    read = partial(_read_files, _data_uri(spark, path), packed)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, f"{_sequence_schema(packed)}, start bigint"
    )


def fetch_records(index: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Fetch the ``doc_id``, ``n_tokens`` and ``ids`` of the records listed in ``index``, preserving its order."""
    fetch = partial(_fetch, _data_uri(index.sparkSession, path), packed)
    return index.select("file", "offset", "length").mapInArrow(
        fetch, _sequence_schema(packed)
    )


def read_shuffled(
    spark: SparkSession, path: str, seed: int, packed: bool = False
) -> DataFrame:
    """Read all records in a seeded random order, e.g. for one epoch. Only the index is sorted, not the token data."""
    index = read_index(spark, path).orderBy(
        F.xxhash64(F.lit(seed), "file", "offset"), "file", "offset"
    )
    return fetch_records(index, path, packed)


def _sequence_schema(packed: bool) -> str:
    return f"doc_id bigint, n_tokens bigint, ids {ids_type(packed)}"


def _data_uri(spark: SparkSession, path: str) -> str:
    return SharedPath(spark, f"{path}/data").uri()


def _write_file(
    data_uri: str, encode: BatchFunction | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch["content"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    file_system, data_dir = FileSystem.from_uri(data_uri)
    file_system.create_dir(data_dir)
    name = f"part-{TaskContext.get().partitionId():08d}.records"
    temp_path = f"{data_dir}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chain([first_chunk], chunks):
            payloads, token_counts = _serialize(
                chunk["doc_id"],
                encode(chunk["content"]) if encode else chunk["content"],
            )
            records = framing.frame_records(payloads)
            offsets = stream.tell() + lengths_to_offsets(
                [len(record) for record in records]
            )
            stream.write(b"".join(records))
            locations = {
                "file": [name] * len(chunk),
                "offset": offsets[:-1],
                "length": np.diff(offsets),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **locations, "n_tokens": token_counts}
            )
    file_system.move(temp_path, f"{data_dir}/{name}")


def _read_files(
    data_uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, data_dir = FileSystem.from_uri(data_uri)
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = file_info["start"]
        with file_system.open_input_stream(
            f"{data_dir}/{file_info['file']}", buffer_size=SLICE_BYTES
        ) as stream:
            for payloads in framing.scan_records(
                stream, file_info["n_bytes"], SLICE_BYTES
            ):
                sequences = _deserialize(payloads, packed)
                token_offsets = start + lengths_to_offsets(
                    sequences["n_tokens"].to_numpy()
                )
                start = token_offsets[-1]
                yield sequences.append_column("start", pa.array(token_offsets[:-1]))


def _fetch(
    data_uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, data_dir = FileSystem.from_uri(data_uri)
    for batch in batches:
        for start in range(0, len(batch), _FETCHES_PER_BATCH):
            locations = list(
                zip(*batch[start : start + _FETCHES_PER_BATCH].to_pydict().values())
            )
            records = {}
            for name, group in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with file_system.open_input_file(f"{data_dir}/{name}") as file:
                    records.update(
                        {
                            (name, offset, length): file.read_at(length, offset)
                            for _, offset, length in group
                        }
                    )
            yield _deserialize(
                framing.unframe_records([records[location] for location in locations]),
                packed,
            )


def _serialize(
    doc_ids: pa.Array, sequences: pa.Array
) -> tuple[list[bytes], np.ndarray]:
    values = sequences.flatten().cast(pa.int32())
    offsets = lengths_to_offsets(
        pc.list_value_length(sequences).fill_null(0).to_numpy()
    )
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        values = values.drop_null()
    all_ids = values.to_numpy().view(np.uint32)
    payloads = []
    for doc_id, (start, end) in zip(doc_ids.to_pylist(), pairwise(offsets)):
        ids = all_ids[start:end]
        width = 2 if ids.max(initial=0) <= 0xFFFF else 4
        header = struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width
        )
        payloads.append(header + ids.astype(f"<u{width}").tobytes())
    return payloads, np.diff(offsets)


def _deserialize(payloads: list[bytes], packed: bool) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in payloads:
        doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
            )
        )
    offsets = lengths_to_offsets([len(ids) for ids in sequences])
    ids = ids_column(np.concatenate(sequences), offsets, packed).cast(
        pa.binary() if packed else pa.list_(pa.int32())
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
    )
