"""Strict parsers for numeric and timestamp strings. Malformed input returns null.

Spark's casts alone are too permissive: they accept ``1d`` and ``0x1p3`` as numbers and ``2024`` as
a timestamp. Validating with a regex first also avoids a cast exception for every malformed value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d{3})?+)?+\z"

# Replacements that normalise lab notation before parsing: strip detection-limit signs, convert
# decimal commas to points, and convert no-break spaces to regular spaces.
_LAB_NOTATION = {"<": "", ">": "", ",": ".", "\u00a0": " "}


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, point, exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_measurement(text: Column) -> Column:
    """Parse a lab result, using the detection limit for censored values: ``<1,5`` gives 1.5."""
    for symbol, replacement in _LAB_NOTATION.items():
        text = F.replace(text, F.lit(symbol), F.lit(replacement))
    return parse_number(text)


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd[THH:mm:ss[.SSS]]`` string as ``timestamp_ntz``."""
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
