"""Versioned Parquet tables with atomic commits, for merges and streaming jobs.

Each commit is written to a new numbered folder and becomes visible only once Spark marks that folder complete, so
a failure at any point leaves either the old version or the new one. A commit may have a label, and is skipped if
the latest commit has the same one, which makes micro-batch replays idempotent. Concurrent writers are not supported.

All folders are bucketed and sorted by the table's key. A commit therefore writes only the affected rows, existing
rows are never shuffled to join with it, and a lookup of a few keys reads only their buckets.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from holdfast.operators.joins import make_key_filter
from holdfast.sources.buckets import read_buckets, write_buckets
from holdfast.sources.files import SharedPath
from holdfast.sources.literal import literal_frame

MAX_LAYERS = 8
# Each bucket is sorted by a single task, which can handle this many rows without spilling.
BUCKET_ROWS = 500_000

_DELETED = "_deleted"
_VERSION = "_version"
_KEY = "_key"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def choose_bucket_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the bucket count for a new table: the session default, or more if the expected ``rows`` require it."""
    default = int(
        spark.conf.get(_SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )
    return max(default, math.ceil(rows / BUCKET_ROWS))


class Commit(NamedTuple):
    """A fully written folder: either the delta for ``version`` or a compaction of ``first`` through ``version``."""

    version: int
    first: int
    buckets: int
    label: str

    @classmethod
    def of_folder(cls, folder: str) -> Commit:
        *numeric_fields, label = folder.split("-", 3)
        return cls(*map(int, numeric_fields), label)

    @property
    def folder(self) -> str:
        return f"{self.version:09d}-{self.first:09d}-{self.buckets}-{self.label}"

    @property
    def is_change(self) -> bool:
        return self.first == self.version


class VersionedTable(ABC):
    """Base class that manages a table's commit folders and their compaction.

    A read merges at most ``max_layers`` folders (layers). When a commit exceeds that limit, the newest layers are
    compacted into one, along with each preceding layer that is no larger than their combined size. The bulk of a
    table is therefore rewritten only once the deltas have grown to match it. For a new table, ``buckets`` defaults
    to the session's shuffle partition count, or to the default parallelism if that is unset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        max_layers: int = MAX_LAYERS,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = self._stored_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.key = key
        self.max_layers = max_layers
        self.buckets = buckets or choose_bucket_count(spark)
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit list from storage. An instance tracks its own commits, but not another writer's."""
        self._commits = [
            Commit.of_folder(name)
            for name in SharedPath(self.spark, self.path).complete_children()
        ]
        self._opened: dict[Commit, DataFrame] = {}
        if self._commits:
            self.buckets = self._commits[-1].buckets

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._commits)

    def version(self) -> int:
        """Return the latest version number, or 0 if there are no commits."""
        return self._commits[-1].version if self._commits else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``."""
        if version not in (None, self.version()):
            self.refresh()
        return self._visible(
            self._combined([self._open(layer) for layer in self._layers(version)])
        )

    def matching(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose key is in ``keys``. Each layer is filtered before the layers are merged."""
        if not self._commits:
            return self.read()
        key_filter = make_key_filter(self._with_key(keys), self.key, self._aligned)
        return self._visible(
            self._combined(
                [key_filter(self._open(layer)) for layer in self._layers(version)]
            )
        )

    def compact(self) -> None:
        """Compact all layers into one folder without changing the table's contents or version."""
        self._fold(self._layers())

    def superseded_folders(self) -> list[str]:
        """Return the folders that only earlier versions need, which a retention policy may delete."""
        layers = self._layers()
        superseded = (
            commit
            for commit in self._commits
            if commit.version < self.version() and commit not in layers
        )
        return [self._location(commit) for commit in superseded]

    @abstractmethod
    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge two or more consecutive layers, given oldest first, into one DataFrame."""

    def _with_key(self, rows: DataFrame) -> DataFrame:
        return rows

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return self._live(stored_df).select(*self.schema.names)

    def _combined(self, layers: Sequence[DataFrame]) -> DataFrame:
        if not layers:
            return literal_frame(self.spark, [], self._stored_schema)
        return self._overlay(layers) if len(layers) > 1 else layers[0]

    def _aligned(self, keys: DataFrame) -> DataFrame:
        """Co-partition ``keys`` with the buckets, and hint a shuffle hash join to avoid sorting the stored rows."""
        return keys.repartition(self.buckets, self.key).hint("shuffle_hash")

    def _commit(
        self, rows: DataFrame, label: str, one_per_key: bool = False
    ) -> DataFrame:
        """Commit ``rows``, unless ``label`` marks a replay of the latest commit, and return the committed rows."""
        commit = next(
            (
                entry
                for entry in self._commits
                if label and entry.is_change and entry.label == label
            ),
            None,
        )
        if commit is None:
            commit = Commit(self.version() + 1, self.version() + 1, self.buckets, label)
            non_null_key = F.coalesce(
                self.key, F.raise_error(f"{self.key} must not be null in {self.path}")
            )
            keyed_df = self._with_key(rows).withColumn(self.key, non_null_key)
            if one_per_key:
                keyed_df = keyed_df.repartition(self.buckets, self.key).dropDuplicates(
                    [self.key]
                )
            self._write(keyed_df, commit)
        elif commit.version != self.version():
            raise ValueError(
                f"{self.path} has changed since {label}, so that cannot be applied again"
            )
        if len(layers := self._layers()) > self.max_layers:
            layer_sizes = [
                SharedPath(self.spark, self._location(layer)).total_bytes()
                for layer in layers
            ]
            start = self.max_layers - 1
            while start and layer_sizes[start - 1] <= sum(layer_sizes[start:]):
                start -= 1
            self._fold(layers[start:])
        return self._visible(self._open(commit))

    def _fold(self, layers: Sequence[Commit]) -> None:
        if len(layers) > 1:
            df = self._overlay([self._open(layer) for layer in layers])
            self._write(
                self._live(df) if layers[0].first == 1 else df,
                layers[-1]._replace(first=layers[0].first),
            )
            self._opened.clear()

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        write_buckets(
            rows.select(*self._stored_schema.names),
            self._location(commit),
            self.key,
            self.buckets,
        )
        self._commits.append(commit)

    def _open(self, commit: Commit) -> DataFrame:
        if commit not in self._opened:
            location = self._location(commit)
            self._opened[commit] = read_buckets(
                self.spark, location, self._stored_schema, self.key, commit.buckets
            )
        return self._opened[commit]

    def _location(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _layers(self, version: int | None = None) -> list[Commit]:
        """Return the fewest commits needed to reconstruct ``version``, oldest first."""
        widest_by_version = {
            commit.version: commit for commit in sorted(self._commits, reverse=True)
        }
        layers = []
        required_version = self.version() if version is None else version
        while required_version:
            if required_version not in widest_by_version:
                raise FileNotFoundError(
                    f"{self.path} does not hold version {required_version}"
                )
            layers.insert(0, widest_by_version[required_version])
            required_version = layers[0].first - 1
        return layers


class InsertOnlyTable(VersionedTable):
    """An append-only table of immutable records."""

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return the committed rows."""
        return self._commit(rows, label)

    def insert_new(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Insert one row for each key that is not already in the table, and return the inserted rows.

        Rows are deduplicated against the table itself, so duplicates are detected however late they arrive.
        """
        existing_keys = self.matching(rows).select(self.key)
        return self.append(
            rows.dropDuplicates([self.key]).join(existing_keys, self.key, "left_anti"),
            label,
        )

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, layers)


class KeyedTable(VersionedTable):
    """A table that supports upserts: a commit replaces or deletes all rows for the keys it contains.

    A single-column key must not be null unless ``null_keys`` is set. For nullable and composite keys, a hash of
    the key is stored with each row, because only a plain equi-join can take advantage of bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        null_keys: bool = False,
        **layout: int,
    ):
        self.keys = list(keys)
        super().__init__(
            spark,
            path,
            schema,
            _KEY if null_keys or len(keys) > 1 else keys[0],
            **layout,
        )
        hash_fields = [StructField(_KEY, StringType())] if self.key == _KEY else []
        self._stored_schema = StructType(
            [*self.schema, StructField(_DELETED, BooleanType()), *hash_fields]
        )

    def upsert(
        self, rows: DataFrame, label: str = "", delete_when: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and return the committed rows. Rows matching ``delete_when`` are applied as deletes."""
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        return self._commit(
            rows.select(*self.schema.names, is_deleted.alias(_DELETED)), label
        )

    def upsert_one_per_key(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Like ``upsert``, but deduplicate ``rows`` by key as part of the bucketing shuffle."""
        return self._commit(
            rows.select(*self.schema.names, F.lit(False).alias(_DELETED)),
            label,
            one_per_key=True,
        )

    def changed_keys(self, after: int, until: int) -> DataFrame:
        """Return the distinct keys inserted, updated or deleted in the version range ``(after, until]``."""
        return self._changes(after, until).select(*self.keys).distinct()

    def written_rows(self, after: int, until: int) -> DataFrame:
        """Return the rows inserted or updated in the version range ``(after, until]``."""
        return self._visible(self._changes(after, until))

    def _changes(self, after: int, until: int) -> DataFrame:
        self.refresh()
        commits = [
            commit
            for commit in self._commits
            if commit.is_change and after < commit.version <= until
        ]
        if len(commits) != until - after:
            raise FileNotFoundError(
                f"{self.path} no longer holds every change after version {after}"
            )
        return reduce(
            DataFrame.unionByName, map(self._open, commits), self._combined([])
        )

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn(_VERSION, F.lit(i)) for i, df in enumerate(deltas)),
        )
        unchanged_df = base_df.join(
            changes_df.select(self.key).hint("shuffle_hash"), self.key, "left_anti"
        )
        if len(deltas) > 1:
            latest_version = F.max(_VERSION).over(Window.partitionBy(self.key))
            changes_df = changes_df.withColumn(
                "_current", F.col(_VERSION) == latest_version
            ).filter("_current")
        return unchanged_df.unionByName(changes_df.select(*base_df.columns))

    def _with_key(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_KEY, F.sha2(F.to_json(F.struct(*self.keys)), 256))
            if self.key == _KEY
            else rows
        )

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~F.col(_DELETED))
