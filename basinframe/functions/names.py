"""Column references that are safe for names taken from data, such as ``N.T.K. (mg/L)``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context


def column(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any special characters."""
    return _quoted_column(get_active_spark_context(), name)


@lru_cache(maxsize=4096)
def _quoted_column(_context: SparkContext, name: str) -> Column:
    """Build a backtick-quoted column reference.

    Cached because wide plans reference a column many times and each build takes several JVM calls.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    if isinstance(names, str):
        raise TypeError(f"Expected a list of column names, such as [{names!r}]")
    return [column(name) for name in names]


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]
