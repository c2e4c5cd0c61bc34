"""Column expressions that use only Spark built-in functions and are safe under ANSI mode."""

from basinframe.functions.names import column, columns, named
from basinframe.functions.numeric import (
    bounded_mean,
    finite,
    mean,
    pearson,
    rmse,
    standard_score,
    unit_scale,
    varies,
)
from basinframe.functions.parsing import parse_measurement, parse_number, parse_time
from basinframe.functions.periods import (
    date_from_parts,
    has_valid_month,
    is_year_month,
    month_number,
    month_start,
    period_key,
    year_month_to_date,
)
from basinframe.functions.text import (
    contains_any,
    fold_name,
    strip_space,
    tokens,
    upper_case,
)

__all__ = [
    "bounded_mean",
    "column",
    "columns",
    "contains_any",
    "date_from_parts",
    "finite",
    "fold_name",
    "has_valid_month",
    "is_year_month",
    "mean",
    "month_number",
    "month_start",
    "named",
    "parse_measurement",
    "parse_number",
    "parse_time",
    "pearson",
    "period_key",
    "rmse",
    "standard_score",
    "strip_space",
    "tokens",
    "unit_scale",
    "upper_case",
    "varies",
    "year_month_to_date",
]
