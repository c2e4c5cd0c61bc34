"""Jobs for basin context data: ocean indices and reservoir storage."""

from basinframe.plans.context.ocean_index import (
    climate_index_describe,
    climate_index_monthly,
    climate_index_wide,
)
from basinframe.plans.context.reservoirs import (
    fill_forward_backward,
    impute_seasonal_mean,
    macro_context_correlation,
    reservoir_csv_load,
    reservoir_upsert,
    value_range,
)

__all__ = [
    "climate_index_describe",
    "climate_index_monthly",
    "climate_index_wide",
    "fill_forward_backward",
    "impute_seasonal_mean",
    "macro_context_correlation",
    "reservoir_csv_load",
    "reservoir_upsert",
    "value_range",
]
