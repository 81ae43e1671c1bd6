"""Declared table schemas, and validation and casting of stored tables against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from holdfast.functions.dates import utc_date
from holdfast.reporting import log

_ID = LongType()
_COUNT = LongType()
_INT = IntegerType()
_MONEY = DecimalType(18, 2)
_REAL = DoubleType()
_TEXT = StringType()
_DAY = DateType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customers": _build_schema(
        customer_id=_ID,
        age=_INT,
        card_type=_TEXT,
        home_state=_TEXT,
        is_churned=_INT,
        signup_date=_DAY,
    ),
    "monthly_activity": _build_schema(
        statement_id=_ID,
        customer_id=_ID,
        activity_month=_DAY,
        total_spend=_MONEY,
        transaction_count=_INT,
        rewards_redeemed_flag=_INT,
        customer_support_calls=_INT,
        late_payment_flag=_INT,
        posted_at=_INSTANT,
    ),
    "churn_labels": _build_schema(customer_id=_ID, is_churned=_INT, churn_month=_DAY),
    "support_tickets": _build_schema(
        ticket_id=_ID,
        customer_id=_ID,
        reason=_TEXT,
        resolved_flag=_INT,
        opened_at=_INSTANT,
    ),
    "activity_feed": _build_schema(
        feed_id=_ID,
        statement_id=_ID,
        customer_id=_ID,
        activity_month=_TEXT,
        total_spend=_TEXT,
        transaction_count=_INT,
        rewards_redeemed_flag=_INT,
        customer_support_calls=_INT,
        late_payment_flag=_INT,
        voided_flag=_INT,
        sent_at=_INSTANT,
    ),
    "retention_offers": _build_schema(
        offer_id=_ID,
        customer_id=_ID,
        offered_at=_INSTANT,
        offer_type=_TEXT,
        is_control=_INT,
    ),
    "churn_features": _build_schema(
        customer_id=_ID,
        avg_spend_last_6m=_REAL,
        total_spend_last_6m=_REAL,
        avg_txn_count_last_6m=_REAL,
        total_support_calls_last_6m=_COUNT,
        rewards_redemptions_last_6m=_COUNT,
        late_payments_last_6m=_COUNT,
        months_of_data_available=_COUNT,
        spend_trend_ratio=_REAL,
        txn_trend_ratio=_REAL,
        avg_spend_recent_3m=_REAL,
        age=_INT,
        card_type=_TEXT,
        home_state=_TEXT,
        is_churned=_INT,
        dataset_split=_TEXT,
    ),
}

INPUT_TABLES = ("customers", "monthly_activity", "churn_labels", "support_tickets")
# Tables written by one job and read by another. The downstream job must not read a partial write.
INTERMEDIATE_TABLES = ("churn_features",)

# The ten reports, the feature table and the models do not need these columns, so a basic extract may omit them.
OPTIONAL_COLUMNS = {
    "customers": {"signup_date"},
    "monthly_activity": {"statement_id", "posted_at"},
    "churn_labels": {"churn_month"},
    "support_tickets": {"ticket_id", "resolved_flag", "opened_at"},
}

# Maps each declared type to the source types that can be cast to it.
_CASTABLE_TYPES = {
    LongType: (IntegralType,),
    IntegerType: (IntegralType, BooleanType),
    DecimalType: (NumericType,),
    DoubleType: (NumericType,),
    StringType: (StringType, CharType, VarcharType),
    DateType: (StringType, TimestampType, TimestampNTZType),
    TimestampType: (TimestampNTZType,),
}


class SchemaError(ValueError):
    """A table is missing, is partially written, lacks a required column or has an incompatible column type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types, dropping all others.

    Date columns accept timestamps (interpreted in UTC) or strings (null if unparseable). Monetary columns accept
    any numeric type, and customer ids may be strings.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    target_schema = SCHEMAS[table]
    optional = OPTIONAL_COLUMNS.get(table, set())
    missing_required = [
        name
        for name in target_schema.names
        if name not in source_types and name not in optional
    ]
    if missing_required:
        raise SchemaError(
            f"Table {table} lacks required columns: {', '.join(missing_required)}"
        )
    if missing_optional := sorted(optional - source_types.keys()):
        log.warning(
            "Table %s lacks optional columns: %s", table, ", ".join(missing_optional)
        )
    present_fields = [field for field in target_schema if field.name in source_types]
    return df.select(
        *(
            _cast_column(table, field, source_types[field.name])
            for field in present_fields
        )
    )


def count_invalid_dates(df: DataFrame, table: str) -> dict[str, int]:
    """Count the unparseable values in each date column of ``table`` that ``df`` stores as a string."""
    string_columns = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    date_columns = [
        field.name
        for field in SCHEMAS[table]
        if field.dataType == _DAY and field.name in string_columns
    ]
    invalid_counts = [
        F.count(name) - F.count(F.col(name).try_cast(_DAY)) for name in date_columns
    ]
    return (
        dict(zip(date_columns, df.agg(*invalid_counts).first())) if date_columns else {}
    )


def _cast_column(table: str, field: StructField, source_type: DataType) -> Column | str:
    name, target_type = field.name, field.dataType
    if source_type == target_type or (name == "customer_id" and source_type == _TEXT):
        return name
    if not isinstance(source_type, _CASTABLE_TYPES[type(target_type)]):
        raise SchemaError(
            f"Column {table}.{name} is {source_type.simpleString()}, not {target_type.simpleString()}"
        )
    column = F.col(name)
    if (source_type, target_type) == (_INSTANT, _DAY):
        return utc_date(column).alias(name)
    if target_type == _INSTANT:
        epoch_micros = F.timestamp_diff(
            "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), column
        )
        return F.timestamp_micros(epoch_micros).alias(name)
    return (
        column.try_cast(target_type)
        if target_type == _DAY
        else column.cast(target_type)
    ).alias(name)
