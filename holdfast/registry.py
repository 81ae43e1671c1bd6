"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.analysis import drilldowns
from holdfast.analysis import queries as analysis
from holdfast.features import queries as features
from holdfast.feed import queries as feed
from holdfast.models import queries as models
from holdfast.plans import queries as plans
from holdfast.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public queries by name. Each takes a session and a folder of Parquet tables and returns a DataFrame."""
    return {
        name: function
        for module in (analysis, drilldowns, features, feed, models, plans, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
