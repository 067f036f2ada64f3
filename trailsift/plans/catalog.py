"""Catalog of the built-in queries available from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from trailsift.plans import access, links, pages, raw_links, sequences, streams, vectors


def list_queries() -> list[Callable[[SparkSession, str], DataFrame]]:
    """List the public functions defined in the query modules that return a DataFrame."""
    return [
        function
        for module in (sequences, pages, raw_links, links, access, vectors, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    ]
