"""Jobs for monthly rainfall and temperature data at each basin's climate nodes."""

from basinframe.plans.climate.checks import (
    audit_feature_matrix,
    climate_describe,
    climate_range_audit,
)
from basinframe.plans.climate.ingest import (
    climate_ingest,
    climate_refresh_upsert,
    climate_workbook_load,
)
from basinframe.plans.climate.panel import (
    align_series,
    assign_calendar,
    climate_features,
    climate_master,
    scale_numeric_columns,
    seasonal_anomalies,
    zscore_scale,
)
from basinframe.plans.climate.redundancy import (
    identical_node_groups,
    identical_series,
    near_identical_nodes,
    node_correlation_matrix,
    redundant_node_groups,
)

__all__ = [
    "align_series",
    "assign_calendar",
    "audit_feature_matrix",
    "climate_describe",
    "climate_features",
    "climate_ingest",
    "climate_master",
    "climate_range_audit",
    "climate_refresh_upsert",
    "climate_workbook_load",
    "identical_node_groups",
    "identical_series",
    "near_identical_nodes",
    "node_correlation_matrix",
    "redundant_node_groups",
    "scale_numeric_columns",
    "seasonal_anomalies",
    "zscore_scale",
]
