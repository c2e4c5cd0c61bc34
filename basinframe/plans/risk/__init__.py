"""Drinking-water risk jobs."""

from basinframe.plans.risk.panel import (
    missing_periods,
    risk_correlation_matrix,
    risk_coverage_report,
    risk_directed_search,
    risk_fusion,
    risk_panel,
    risk_sliding_windows,
)

__all__ = [
    "missing_periods",
    "risk_correlation_matrix",
    "risk_coverage_report",
    "risk_directed_search",
    "risk_fusion",
    "risk_panel",
    "risk_sliding_windows",
]
