"""Jobs that process laboratory results for river water quality."""

from basinframe.plans.quality.checks import (
    count_by,
    distinct_values,
    fold_names,
    frequent_series_approx,
    top_categories,
)
from basinframe.plans.quality.monthly import (
    basin_quality_monthly,
    period_mean,
    pivot_monthly_mean,
    quality_monthly,
)
from basinframe.plans.quality.samples import (
    conform_lab_history,
    keep_top_categories,
    lab_page_extract,
    parse_measurements,
)
from basinframe.plans.quality.trends import quality_trends

__all__ = [
    "basin_quality_monthly",
    "conform_lab_history",
    "count_by",
    "distinct_values",
    "fold_names",
    "frequent_series_approx",
    "keep_top_categories",
    "lab_page_extract",
    "parse_measurements",
    "period_mean",
    "pivot_monthly_mean",
    "quality_monthly",
    "quality_trends",
    "top_categories",
]
