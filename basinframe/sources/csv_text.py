"""Read CSV from files on disk or from a string column of whole-file contents."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe import functions as fn

# RFC 4180: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid recursion, regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred in an extra pass.

    Quoted fields may span lines. An empty field is null, or an empty string if it is quoted.
    """
    # Spark reads any field equal to nullValue as null, so use a sentinel that never occurs.
    csv_options = {
        **CSV_DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        **options,
    }
    return spark.read.options(**csv_options).csv(
        path, schema=schema, inferSchema=schema is None
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def read_csv_records(
    files: DataFrame, content_col: str, headers: Mapping[str, str]
) -> DataFrame:
    """Parse a column of whole CSV files into records, using each file's own header row.

    ``headers`` maps each output column to its exact header. The result has the other columns of
    ``files``, a 1-based ``record_no``, the fields as strings (null if empty) and ``problem``.
    ``problem`` is set only for a record with the wrong field count, or for the single row emitted
    for a file that is missing a required header.
    """
    text = F.regexp_replace(fn.column(content_col), "\\A\ufeff", "")
    records = F.col("_records")
    header = F.col("_header")
    positions = {
        name: F.array_position(header, csv_name) for name, csv_name in headers.items()
    }
    missing_headers = F.array_except(F.lit(list(headers.values())), header)
    with_header_df = (
        files.withColumn(
            "_records", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
        )
        .withColumn(
            "_header",
            F.transform(
                _split_fields(F.coalesce(F.get(records, 0), F.lit(""))), _unquote
            ),
        )
        .withColumns(
            {"_absent": missing_headers, "_positions": F.struct(*fn.named(positions))}
        )
    )

    data_records = F.when(F.size("_absent") == 0, F.slice(records, 2, F.size(records)))
    exploded_df = with_header_df.select(
        "*", F.posexplode_outer(data_records).alias("_index", "_record")
    )
    fields = F.col("_fields")
    missing_header_error = F.concat(F.lit("no column "), F.array_join("_absent", ", "))
    field_count_error = F.format_string(
        "%d fields instead of %d: %s", F.size(fields), F.size(header), "_record"
    )
    problem = F.when(F.size("_absent") > 0, missing_header_error)
    problem = problem.when(F.size(fields) != F.size(header), field_count_error)

    def extract_field(name: str) -> Column:
        position = F.col("_positions")[name].cast("int")
        return F.nullif(_unquote(F.get(fields, position - 1)), F.lit("")).alias(name)

    decoded_df = exploded_df.withColumn(
        "_fields", _split_fields(F.col("_record"))
    ).select(
        *fn.columns(name for name in files.columns if name != content_col),
        (F.col("_index") + 1).alias("record_no"),
        *map(extract_field, headers),
        problem.alias("problem"),
    )
    return decoded_df.filter(
        F.col("record_no").isNotNull() | F.col("problem").isNotNull()
    )
