"""Parsers for whitespace-delimited text tables, the format in which ocean indices are published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe import operators as ops


def read_whitespace_table(
    lines: DataFrame, line: str, fields: Sequence[str], *, first_field: str = "[0-9]+"
) -> DataFrame:
    """Replace the ``line`` column with its leading tokens, as string columns named by ``fields``.

    Only lines whose first token matches the regex ``first_field`` are kept, which filters out
    headers and comments anywhere in the file. Missing trailing fields are null.
    """
    data_lines = lines.filter(fn.column(line).rlike(rf"\A\s*+(?:{first_field})(?!\S)"))
    tokenized = ops.compute_once(data_lines, {line: fn.tokens(fn.column(line))})
    field_columns = {
        name: F.get(fn.column(line), index) for index, name in enumerate(fields)
    }
    return tokenized.withColumns(field_columns).drop(line)


def read_index_text(
    lines: DataFrame, line: str, time: str, value: str, *, value_position: int = 3
) -> DataFrame:
    """Parse lines of year, month and values into a month-end ``time`` and one ``value``.

    ``value_position`` is a 1-based token position. Lines with an invalid month or a non-numeric
    value at that position are dropped.
    """
    skipped = [f"_skipped{position}" for position in range(3, value_position)]
    table = read_whitespace_table(lines, line, ["_year", "_month", *skipped, "_value"])
    month = F.when(
        F.col("_month").rlike(r"\A[0-9]+\z"), F.col("_month").try_cast("int")
    )
    typed_columns = {
        time: fn.date_from_parts(F.col("_year").try_cast("int"), month, month_end=True),
        value: fn.parse_number(F.col("_value")),
    }
    parsed = ops.compute_once(table, typed_columns).drop(
        "_year", "_month", *skipped, "_value"
    )
    return ops.filter_present(parsed, [time, value])


def read_wide_index_text(
    lines: DataFrame, line: str, time: str, value: str
) -> DataFrame:
    """Unpivot lines of a year and twelve values into one row per month, dated by month start."""
    month_columns = [f"_month{month}" for month in range(1, 13)]
    table = read_whitespace_table(
        lines, line, ["_year", *month_columns], first_field="[1-9][0-9]{3}"
    )
    wide_df = table.withColumn("_year", F.col("_year").cast("int"))
    long_df = ops.unpivot_months(wide_df, "_year", month_columns, time, value)
    return ops.coerce_types(long_df, numbers=[value])
