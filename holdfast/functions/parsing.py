"""Strict parsers for raw input strings. Invalid or ambiguous values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a time. Year 0 is not a valid calendar year.
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"
# A plain number that fits decimal(18,2) without rounding.
_AMOUNT = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date, ignoring any trailing time or offset. A plain cast would also accept ``2025-11``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DATE), F.substring(trimmed, 1, 10).try_cast("date"))


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount. A plain cast would also accept ``1e3`` and silently round ``12.345``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_AMOUNT), trimmed.try_cast("decimal(18,2)"))
