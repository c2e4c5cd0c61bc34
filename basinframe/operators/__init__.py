"""Generic DataFrame transformations with no study-specific logic.

``keys`` lists the columns that identify a series; without keys, a table is treated as one series.
Column names that begin with an underscore are reserved for internal use by the operators.
"""

from basinframe.operators.audit import (
    Rule,
    Stage,
    audit_feature_matrix,
    audit_table,
    cells_outside_unit_range,
    feature_metrics,
    null_cells,
    null_profile,
    quality_gate,
    reconcile_counts,
    reconcile_merge,
)
from basinframe.operators.components import connected_components
from basinframe.operators.conform import (
    coerce_types,
    compute_once,
    conform_columns,
    stack_series,
    union_all,
    with_finite,
)
from basinframe.operators.correlation import (
    correlate,
    correlation_matrix,
    lagged_correlation,
    series_correlations,
    target_correlations,
)
from basinframe.operators.distribution import (
    QUARTILES,
    describe,
    describe_approx,
    discrete_percentile,
    exact_quantiles,
)
from basinframe.operators.filters import (
    filter_bbox,
    filter_contains,
    filter_max_threshold,
    filter_present,
    filter_time_range,
    filter_valid_year_month,
    filter_values,
)
from basinframe.operators.hashing import Likeness
from basinframe.operators.impute import (
    impute_chained,
    impute_mean,
    impute_nearest,
    impute_seasonal_mean,
    seasonal_anomalies,
)
from basinframe.operators.joins import (
    enrich_mean_fill,
    enrich_monthly_mean,
    enrich_yearly_mean,
    fuse_monthly,
)
from basinframe.operators.ordering import Series, sort_evenly
from basinframe.operators.profile import (
    completeness_matrix,
    count_by,
    distinct_counts_approx,
    distinct_values,
    value_range,
)
from basinframe.operators.ranking import (
    frequent_items,
    keep_top_categories,
    sort_head,
    top_categories,
)
from basinframe.operators.resample import (
    add_previous_period,
    complete_common_periods,
    complete_periods,
    missing_periods,
    monthly_mean_of_means,
    period_mean,
    resample_monthly,
)
from basinframe.operators.reshape import (
    align_series,
    melt,
    pivot_monthly_mean,
    pivot_series,
    unpivot_months,
)
from basinframe.operators.revisions import apply_revisions, unrevised, winning_revisions
from basinframe.operators.scaling import (
    apply_minmax,
    cap_outliers,
    fit_minmax,
    minmax_scale,
    scale_numeric_columns,
    zscore_scale,
)
from basinframe.operators.series import (
    add_diffs,
    add_lags,
    assign_calendar,
    fill_forward_backward,
    interpolate_linear,
    summarise_runs,
)
from basinframe.operators.similarity import (
    identical_series,
    identical_series_groups,
    near_identical_series,
    redundant_series_groups,
)
from basinframe.operators.skew import (
    HeavyKeys,
    Lookup,
    heavy_keys,
    lookup,
    reduce_per_key,
    with_group_stats,
)
from basinframe.operators.spatial import (
    BOUNDS,
    Box,
    assign_boxes,
    distinct_boxes,
    touching_boxes,
)
from basinframe.operators.training import sliding_windows, train_validation_split

__all__ = [
    "BOUNDS",
    "QUARTILES",
    "Box",
    "HeavyKeys",
    "Likeness",
    "Lookup",
    "Rule",
    "Series",
    "Stage",
    "add_diffs",
    "add_lags",
    "add_previous_period",
    "align_series",
    "apply_minmax",
    "apply_revisions",
    "assign_boxes",
    "assign_calendar",
    "audit_feature_matrix",
    "audit_table",
    "cap_outliers",
    "cells_outside_unit_range",
    "coerce_types",
    "complete_common_periods",
    "complete_periods",
    "completeness_matrix",
    "compute_once",
    "conform_columns",
    "connected_components",
    "correlate",
    "correlation_matrix",
    "count_by",
    "describe",
    "describe_approx",
    "discrete_percentile",
    "distinct_boxes",
    "distinct_counts_approx",
    "distinct_values",
    "enrich_mean_fill",
    "enrich_monthly_mean",
    "enrich_yearly_mean",
    "exact_quantiles",
    "feature_metrics",
    "fill_forward_backward",
    "filter_bbox",
    "filter_contains",
    "filter_max_threshold",
    "filter_present",
    "filter_time_range",
    "filter_valid_year_month",
    "filter_values",
    "fit_minmax",
    "frequent_items",
    "fuse_monthly",
    "heavy_keys",
    "identical_series",
    "identical_series_groups",
    "impute_chained",
    "impute_mean",
    "impute_nearest",
    "impute_seasonal_mean",
    "interpolate_linear",
    "keep_top_categories",
    "lagged_correlation",
    "lookup",
    "melt",
    "minmax_scale",
    "missing_periods",
    "monthly_mean_of_means",
    "near_identical_series",
    "null_cells",
    "null_profile",
    "period_mean",
    "pivot_monthly_mean",
    "pivot_series",
    "quality_gate",
    "reconcile_counts",
    "reconcile_merge",
    "reduce_per_key",
    "redundant_series_groups",
    "resample_monthly",
    "scale_numeric_columns",
    "seasonal_anomalies",
    "series_correlations",
    "sliding_windows",
    "sort_evenly",
    "sort_head",
    "stack_series",
    "summarise_runs",
    "target_correlations",
    "top_categories",
    "touching_boxes",
    "train_validation_split",
    "union_all",
    "unpivot_months",
    "unrevised",
    "value_range",
    "winning_revisions",
    "with_finite",
    "with_group_stats",
    "zscore_scale",
]
