"""Tests for schemas, namespaces, CSV I/O, the shared folder and versioned tables."""

import shutil
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.literal import literal_frame
from holdfast.sources.namespaces import Folder, load_table
from holdfast.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from holdfast.sources.scratch import materialize, get_shared_folder
from holdfast.sources.scripts import split_statements
from holdfast.sources.versioned import InsertOnlyTable, KeyedTable
from tests.comparison import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    collect_rows,
)
from tests.portfolio import make_df, make_statement

ID_TEXT_SCHEMA = "id int, text string"


def test_conform_to_schema_casts_compatible_types(spark):
    raw_df = make_df(
        spark, "monthly_activity", [make_statement(1, 2, 3, 0)]
    ).withColumns(
        {
            "customer_id": F.lit("C-2"),
            "activity_month": F.lit("2025-03-01 00:00:00"),
            "total_spend": F.lit(12.3),
            "late_payment_flag": F.lit(True),
            "unrelated": F.lit(0),
        }
    )
    conformed_df = conform_to_schema(
        raw_df.withColumnRenamed("total_spend", "TOTAL_SPEND"), "monthly_activity"
    )
    assert conformed_df.columns == SCHEMAS["monthly_activity"].names
    assert collect_rows(
        conformed_df,
        "customer_id",
        "activity_month",
        "total_spend",
        "late_payment_flag",
    ) == [("C-2", date(2025, 3, 1), Decimal("12.30"), 1)]


def test_schema_errors_identify_the_column_or_table(spark, tmp_path):
    customers = make_df(spark, "customers", [])
    with pytest.raises(
        SchemaError, match="customers lacks required columns: age, card_type"
    ):
        conform_to_schema(customers.drop("age", "card_type"), "customers")
    with pytest.raises(SchemaError, match="customers.age is string, not int"):
        conform_to_schema(customers.withColumn("age", F.lit("old")), "customers")
    with pytest.raises(SchemaError, match="Table customers does not exist"):
        load_table(spark, str(tmp_path), "customers")


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json", "csv"])
def test_folder_write_overwrites_and_round_trips(
    spark, awkward_dir, tmp_path, table_format
):
    folder = Folder(spark, str(tmp_path), table_format)
    for name in ("support_tickets", "monthly_activity"):
        df = load_table(spark, awkward_dir, name)
        folder.write(df.limit(3), name)
        old_fingerprint = folder.fingerprint(name)
        folder.write(df, name)
        assert_same_rows(folder.load(name), df)
        assert folder.fingerprint(name) != old_fingerprint


def test_csv_round_trips_special_characters(spark, tmp_path):
    # Synthetic edge cases for quoting, escaping and encoding.
    chars = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "a",
        "\ufeff",
        "\u2028",
        "\U0001f641",
    ]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 50_000,
        *{"".join(parts) for parts in product(chars, repeat=3)},
    ]
    rows = [(i, text, text) for i, text in enumerate(texts)]
    df = literal_frame(spark, rows, "id int, inside string, last string")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_external_csv_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "churn_labels.csv").write_bytes(
        b"is_churned,note,customer_id\r\n1,x,5\r\n,,6\r\n"
    )
    assert collect_rows(Folder(spark, str(tmp_path), "csv").load("churn_labels")) == [
        (5, 1),
        (6, None),
    ]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_frame(spark, rows, ID_TEXT_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, pairs):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        ID_TEXT_SCHEMA,
        ["id"],
        null_keys=True,
        max_layers=3,
    )
    assert keyed_table.read().isEmpty() and keyed_table.version() == 0
    keyed_table.upsert(pairs((1, "a"), (2, "b"), (None, "c")))
    return keyed_table


def test_upserts_deletes_and_compaction(table, pairs):
    changes = [
        {1: None, 3: "d"},
        {None: "e", 9: None},
        {1: "back"},
        {3: None},
        {None: None, 2: "f"},
    ]
    snapshots = [{1: "a", 2: "b", None: "c"}]
    for change in changes:
        table.upsert(pairs(*change.items()), delete_when=F.isnull("text"))
        snapshots.append(
            {key: text for key, text in {**snapshots[-1], **change}.items() if text}
        )
    assert [
        collect_by_key(table.read(version), "id", "text") for version in range(1, 7)
    ] == snapshots
    assert set(collect_rows(table.changed_keys(2, 5))) == {(None,), (9,), (1,), (3,)}

    in_use = {Path(path).parent.name for path in table.read().inputFiles()}
    superseded = {Path(path).name for path in table.superseded_folders()}
    assert len(in_use) <= 3 and superseded and not in_use & superseded


def test_deleting_superseded_folders_keeps_current_data_but_breaks_time_travel(
    table, pairs
):
    table.upsert(pairs((1, "x")))
    table.upsert(pairs((2, "y")), "last")
    table.compact()
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.upsert(pairs((2, "replayed")), "last")
    assert collect_by_key(table.read(), "id", "text") == {1: "x", 2: "y", None: "c"}
    for read_history in (lambda: table.read(2), lambda: table.changed_keys(1, 3)):
        with pytest.raises(FileNotFoundError):
            read_history()


def test_upsert_replaces_all_rows_for_matching_keys(table, pairs):
    table.upsert(pairs((1, "x"), (1, "y"), (1, "y")))
    table.upsert(pairs((1, "z"), (1, "z")))
    assert collect_rows(table.read().filter("id = 1"), "text") == [("z",), ("z",)]


def test_upsert_with_repeated_label_is_noop(table, pairs):
    table.upsert(pairs((1, "first")), "batch-0")
    assert collect_rows(table.upsert(pairs((1, "second")), "batch-0")) == [(1, "first")]
    assert (
        table.version() == 2
        and collect_by_key(table.read(), "id", "text")[1] == "first"
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, pairs):
    failing_expr = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise("new")
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(
            spark.range(8).select(F.col("id").cast("int"), failing_expr.alias("text"))
        )
    assert collect_by_key(table.read(), "id", "text") == {1: "a", 2: "b", None: "c"}
    table.upsert(pairs((2, "retried")))
    assert collect_by_key(table.read(), "id", "text") == {
        1: "a",
        2: "retried",
        None: "c",
    }


def test_insert_only_table_deduplicates_by_key(spark, tmp_path, pairs):
    table = InsertOnlyTable(spark, str(tmp_path), ID_TEXT_SCHEMA, "id")
    assert sorted(
        collect_rows(table.insert_new(pairs((1, "a"), (1, "a"), (5, "b")), "one"))
    ) == [(1, "a"), (5, "b")]
    assert collect_rows(table.insert_new(pairs(), "empty")) == []
    for _ in range(2):
        assert collect_rows(
            table.insert_new(pairs((1, "a"), (3, "c"), (5, "b")), "two")
        ) == [(3, "c")]
    assert collect_by_key(table.read(), "id", "text") == {1: "a", 3: "c", 5: "b"}


def test_small_insert_into_large_table_skips_existing_keys(
    spark, tmp_path, pairs, setting
):
    table = InsertOnlyTable(spark, str(tmp_path), ID_TEXT_SCHEMA, "id")
    table.insert_new(pairs(*((i, "old") for i in range(0, 9000, 2))))
    with setting("spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert collect_rows(
            table.insert_new(pairs((0, "old"), (7, "new"), (8998, "old")))
        ) == [(7, "new")]


def test_small_upserts_are_compacted_without_rewriting_base_layer(
    spark, tmp_path, pairs, nothing_is_small
):
    table = KeyedTable(
        spark, str(tmp_path), ID_TEXT_SCHEMA, ["id"], max_layers=3, buckets=4
    )
    table.upsert(pairs(*((i, "old") for i in range(20_000))))
    for i in range(5):
        table.upsert(pairs((i, None), (10, f"new {i}")), delete_when=F.isnull("text"))
    assert [commit.version for commit in table.commits() if commit.first == 1] == [1]
    reopened = KeyedTable(spark, str(tmp_path), ID_TEXT_SCHEMA, ["id"])
    assert reopened.buckets == 4 and reopened.read().count() == 19_995
    assert collect_by_key(
        reopened.matching(pairs((0, ""), (9, ""), (10, ""))), "id", "text"
    ) == {9: "old", 10: "new 4"}
    assert "SelectedBucketsCount: 1 out of 4" in get_query_plan(
        reopened.matching(pairs((9, ""))), "formatted"
    )


def test_upsert_rejects_null_keys_and_stale_labels(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ID_TEXT_SCHEMA, ["id"])
    with pytest.raises(PySparkException, match="id must not be null"):
        table.upsert(pairs((None, "a")))
    for label in ("batch-0", "batch-1"):
        table.upsert(pairs((1, label)), label)
    with pytest.raises(ValueError, match="has changed since batch-0"):
        table.upsert(pairs((1, "again")), "batch-0")


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Auckland"])
def test_timestamp_casts_ignore_session_time_zone(spark, setting, zone):
    timestamps = [datetime(2025, 3, 1, hour, tzinfo=timezone.utc) for hour in (0, 23)]
    df = make_df(
        spark,
        "monthly_activity",
        [make_statement(1, 1, 1, 0, posted_at=ts) for ts in timestamps],
    )
    overrides = {
        "activity_month": F.col("posted_at"),
        "posted_at": F.expr("TIMESTAMP_NTZ '1970-01-02 00:00:00'"),
    }
    with setting("spark.sql.session.timeZone", zone):
        conformed_df = conform_to_schema(df.withColumns(overrides), "monthly_activity")
        actual = conformed_df.select(
            "activity_month", F.unix_seconds("posted_at")
        ).collect()
    assert set(actual) == {(date(2025, 3, 1), 86_400)}


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """-- a; 'b
        SELECT ';{x}\\';', r'\\', "a;", `b;` /* c; /* d; */ it's */ FROM {customers};;
        create or replace view v AS SELECT /*+ COALESCE(1) */ 'it''s;' -- the end;"""
    assert split_statements(script) == [
        """SELECT ';{x}\\';', r'\\', "a;", `b;`   FROM customers""",
        "create or replace TEMPORARY view v AS SELECT /*+ COALESCE(1) */ 'it''s;'",
    ]


def test_sql_script_resolves_unqualified_tables_and_drops_temp_views(
    spark, awkward_dir
):
    script = """CREATE TEMP VIEW old AS SELECT * FROM Customers WHERE string(age) RLIKE '[0-9]{3}';
        SELECT min(age), '{4};', current_timezone() FROM old"""
    for _ in range(2):
        assert Folder(spark, awkward_dir).sql(script).collect() == [
            (125, "{4};", "Pacific/Auckland")
        ]
    assert not spark.catalog.tableExists("old") and not spark.catalog.tableExists(
        "customers"
    )
