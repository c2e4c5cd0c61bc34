"""Parsers for raw JSON API responses stored in the columns ``http_code`` and ``payload``.

A valid response produces its records with a null ``problem``. An invalid one produces a single row
with the error in ``problem``. All other columns are passed through, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from basinframe import functions as fn
from basinframe import operators as ops

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a JSON array of flat objects with string or null values. Without this check, Spark would
# silently coerce numbers and nested values to strings.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER_PATTERN = rf"{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|null)\s*+"
_OBJECT_PATTERN = rf"\{{\s*+(?:{_MEMBER_PATTERN}(?:,\s*+{_MEMBER_PATTERN})*+)?+\}}\s*+"
_FLAT_RECORDS_PATTERN = (
    rf"\A\s*+\[\s*+(?:{_OBJECT_PATTERN}(?:,\s*+{_OBJECT_PATTERN})*+)?+\]\s*+\z"
)


def _request_error() -> Column:
    status = F.col("http_code")
    http_error = F.when(
        status != 200, F.concat(F.lit("HTTP status "), status.cast("string"))
    )
    return http_error.when(F.col("payload").isNull(), "no payload")


def _passthrough_columns(responses: DataFrame) -> list[Column]:
    return fn.columns(
        name for name in responses.columns if name not in ("http_code", "payload")
    )


def flatten_parameter_json(
    responses: DataFrame, parameters: Mapping[str, str]
) -> DataFrame:
    """Flatten ``properties.parameter.<parameter>.<period>`` into a row per response and ``period``.

    ``parameters`` maps output columns to parameter codes, all of which are required. The output
    covers the union of their periods. Values that are not JSON numbers become null.
    """
    period_map_type = MapType(StringType(), VariantType())
    series_type = StructType(
        [StructField(code, period_map_type) for code in parameters.values()]
    )
    body_type = StructType().add(
        "properties", StructType().add("parameter", series_type)
    )
    # The parser ignores trailing content and returns partial results for malformed JSON. To detect
    # both, wrap the payload in an array followed by its hash as a sentinel. The hash is parsed as
    # the second element only if the payload is exactly one well-formed value.
    payload_hash = F.xxhash64("payload")
    envelope = F.concat(
        F.lit('{"parts":['), "payload", F.format_string(',{"seal":%d}]}', payload_hash)
    )
    schema = StructType().add("parts", ArrayType(body_type.add("seal", "long")))
    parsed = responses.withColumn(
        "_parsed", F.from_json(envelope, schema, _STRICT_JSON)
    )

    hash_matches = F.get("_parsed.parts", 1)["seal"].eqNullSafe(payload_hash)
    is_non_object_json = (
        ~F.col("payload").rlike(r"\A\s*\{") & F.try_parse_json("payload").isNotNull()
    )
    error = _request_error().when(~hash_matches & ~is_non_object_json, "malformed JSON")
    merged = F.create_map().cast("map<string, array<double>>")
    for position, code in enumerate(parameters.values()):
        values = F.get("_parsed.parts", 0)["properties"]["parameter"][code]
        error = error.when(values.isNull(), f"no parameter {code}")
        merged = F.map_zip_with(merged, values, _make_array_appender(position))

    periods = F.explode_outer(F.when(F.col("problem").isNull(), merged)).alias(
        "period", "_values"
    )
    return (
        parsed.withColumn("problem", error)
        .select(*_passthrough_columns(responses), periods, "problem")
        .filter(F.col("period").isNotNull() | F.col("problem").isNotNull())
        .withColumns(
            {name: F.get("_values", index) for index, name in enumerate(parameters)}
        )
        .drop("_values")
    )


def _make_array_appender(position: int) -> Callable[[Column, Column, Column], Column]:
    """Build a ``map_zip_with`` function that adds a number to a period's array at ``position``."""
    null_padding = F.array_repeat(F.lit(None).cast("double"), position)

    def append_value(_: Column, acc: Column, value: Column) -> Column:
        # to_json keeps strings quoted, so only JSON numbers parse as numbers.
        return F.array_append(
            F.coalesce(acc, null_padding), fn.parse_number(F.to_json(value))
        )

    return append_value


def read_json_records(
    responses: DataFrame, fields: Mapping[str, str], optional: Sequence[str] = ()
) -> DataFrame:
    """Explode JSON arrays of flat, string-valued records into rows numbered by ``record_no``.

    Key names may drift between pages, so ``fields`` maps each output column to a regex. In each
    page, the column is read from the first key that matches after trimming whitespace. A page must
    have a key for every field not in ``optional``, but individual records may omit any key.
    """
    payload = F.col("payload")
    records = F.col("_records")
    decoded = F.from_json(payload, "array<map<string, string>>", _STRICT_JSON)

    def find_key(pattern: str) -> Column:
        return F.get(
            F.filter("_keys", lambda key: fn.strip_space(key).rlike(pattern)), 0
        )

    source_keys = F.struct(
        *[find_key(pattern).alias(name) for name, pattern in fields.items()]
    )
    error = _request_error().when(
        records.isNull(), "not a JSON array of flat text records"
    )
    error = error.when(F.size(records) == 0, "no records")
    for name in (name for name in fields if name not in optional):
        error = error.when(F.col("_sources")[name].isNull(), f"no key for {name}")

    pages = ops.compute_once(
        responses, {"_records": F.when(payload.rlike(_FLAT_RECORDS_PATTERN), decoded)}
    )
    with_keys = pages.withColumn(
        "_keys", F.array_distinct(F.flatten(F.transform(records, F.map_keys)))
    )
    validated = ops.compute_once(with_keys, {"_sources": source_keys}).withColumn(
        "problem", error
    )
    exploded_records = F.posexplode_outer(F.when(F.col("problem").isNull(), records))
    return validated.select("*", exploded_records.alias("_index", "_record")).select(
        *_passthrough_columns(responses),
        (F.col("_index") + 1).alias("record_no"),
        *[
            F.try_element_at("_record", F.col("_sources")[name]).alias(name)
            for name in fields
        ],
        "problem",
    )
