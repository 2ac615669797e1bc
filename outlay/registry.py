"""Decorator for registering functions as named queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_REGISTRY: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function under its own name and return it unchanged."""
    QUERY_REGISTRY[function.__name__] = function
    return function
