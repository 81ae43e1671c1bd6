"""Table namespaces, backed by either a folder of files or a schema in the Spark catalog."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.dates import EXACT_TIMESTAMPS
from holdfast.reporting import log
from holdfast.session import map_concurrently
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.files import SUCCESS_MARKER_OPTIONS, SharedPath
from holdfast.sources.literal import literal_frame
from holdfast.sources.schemas import (
    INTERMEDIATE_TABLES,
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    count_invalid_dates,
)
from holdfast.sources.scripts import split_statements

CATALOG_PREFIX = "catalog:"


class Namespace(ABC):
    """Table I/O interface that lets jobs run unchanged on files and on catalog tables."""

    def __init__(
        self, spark: SparkSession, location: str, table_format: str = "parquet"
    ):
        self.spark = spark
        self.location = location
        self.table_format = table_format
        self._unreadable_dates: dict[str, dict[str, int]] = {}

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of all tables."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def write(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as table ``name``, overwriting any existing table."""

    @abstractmethod
    def fingerprint(self, name: str) -> str:
        """Return a fingerprint string that changes when the table changes."""

    @abstractmethod
    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        """Read a table that is known to exist."""

    def is_whole(self, name: str) -> bool:
        """Return whether the table was fully written. A catalog lists a table only after the write completes."""
        return self.exists(name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table as stored. Pass ``schema`` to read back a table that was written with that schema."""
        if not self.exists(name):
            raise SchemaError(f"Table {name} does not exist in {self.location}")
        return (
            self.read_output(name, schema)
            if schema or name in INTERMEDIATE_TABLES
            else self._open(name, schema)
        )

    def read_output(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a job's output table, raising ``SchemaError`` if the write did not complete."""
        if not self.is_whole(name):
            raise SchemaError(
                f"Table {name} in {self.location} was not written to the end; run its job again"
            )
        return self._open(name, schema)

    def load(self, name: str) -> DataFrame:
        """Read the table, validate and cast it to its declared schema, and count invalid dates that become null."""
        raw_df = self.read(name)
        conformed_df = conform_to_schema(raw_df, name)
        self._unreadable_dates[name] = count_invalid_dates(raw_df, name)
        for column, count in self._unreadable_dates[name].items():
            if count:
                log.warning(
                    "%d values of %s.%s are not dates, and are read as null",
                    count,
                    name,
                    column,
                )
        return conformed_df

    def load_checks(self) -> dict[str, DataFrame]:
        """Return the ``unreadable_dates`` check for a job to report, if any loaded table stored dates as strings."""
        rows = [
            (name, *column_count)
            for name, counts in sorted(self._unreadable_dates.items())
            for column_count in counts.items()
        ]
        schema = "table_name string, column_name string, unreadable_rows bigint"
        return (
            {"unreadable_dates": literal_frame(self.spark, rows, schema)}
            if rows
            else {}
        )

    def load_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load and validate several tables, keyed by name. File listing runs concurrently."""
        return dict(zip(names, map_concurrently(self.spark, self.load, names)))

    def sql(self, script: str) -> DataFrame:
        """Run a Spark SQL script that uses this namespace's tables by unqualified name, and return the last result.

        The script runs in an isolated session with a copy of the current config, so its views and settings do not leak.
        """
        statements = split_statements(script)
        if not statements:
            raise ValueError("The script holds no statement")
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        namespace = type(self)(session, self.location, self.table_format)

        def register_view(name: str) -> None:
            (
                namespace.load(name) if name in SCHEMAS else namespace.read(name)
            ).createTempView(name)

        tokens = set(re.findall(r"\w+", script.lower()))
        map_concurrently(
            session,
            register_view,
            [name for name in self.names() if name.lower() in tokens],
        )
        return [session.sql(statement) for statement in statements][-1]


class Folder(Namespace):
    """Tables stored as ``<location>/<name>.<format>``, each a single file or a folder of part files."""

    def path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}.{self.table_format}")

    def names(self) -> list[str]:
        suffix = f".{self.table_format}"
        return [
            name.removesuffix(suffix)
            for name in SharedPath(self.spark, self.location).children(f"*{suffix}")
        ]

    def exists(self, name: str) -> bool:
        return self.path(name).exists()

    def is_whole(self, name: str) -> bool:
        return self.path(name).is_file() or self.path(name).is_complete()

    def write(self, df: DataFrame, name: str) -> None:
        path = self.path(name).location
        if self.table_format == "csv":
            write_csv(df, path)
        else:
            df.write.save(
                path,
                format=self.table_format,
                mode="overwrite",
                **EXACT_TIMESTAMPS,
                **SUCCESS_MARKER_OPTIONS,
            )

    def fingerprint(self, name: str) -> str:
        return _file_digest(self.spark, self.path(name).location)

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        path = self.path(name).location
        if self.table_format in ("csv", "json"):
            schema = schema or SCHEMAS.get(name)
        if self.table_format == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.load(path, format=self.table_format, schema=schema)


class Catalog(Namespace):
    """Tables in the catalog schema named by ``location``, given as ``schema`` or ``catalog.schema``."""

    def names(self) -> list[str]:
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", {"name": self.location}
        ).collect()
        return [row.tableName for row in tables if not row.isTemporary]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.location}.{name}")

    def write(self, df: DataFrame, name: str) -> None:
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": self.location}
        )
        df.write.saveAsTable(
            f"{self.location}.{name}", format=self.table_format, mode="overwrite"
        )

    def fingerprint(self, name: str) -> str:
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": f"{self.location}.{name}"}
        )
        metadata = {row.col_name: row.data_type for row in metadata_df.collect()}
        if "Location" in metadata:
            return _file_digest(self.spark, metadata["Location"])
        return f"{self.location}.{name}: {self.read(name).agg(F.sum(F.hash('*'))).first()[0]}"

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}")


def _file_digest(spark: SparkSession, path: str) -> str:
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return f"{path}: {files.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"


def open_namespace(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> Namespace:
    """Return a ``Catalog`` if ``location`` has the form ``catalog:<schema>``, otherwise a ``Folder``."""
    namespace_cls = Catalog if str(location).startswith(CATALOG_PREFIX) else Folder
    return namespace_cls(
        spark, str(location).removeprefix(CATALOG_PREFIX), table_format
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and validate one table from a folder of Parquet tables or a catalog schema."""
    return open_namespace(spark, data_dir).load(name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load and validate several tables, returning them in the requested order."""
    return list(open_namespace(spark, data_dir).load_all(names).values())
