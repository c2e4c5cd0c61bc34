"""Jobs that process river levels."""

from basinframe.plans.hydrology.checks import (
    completeness_matrix,
    describe_approx,
    distinct_counts_approx,
    level_describe,
    station_audit,
)
from basinframe.plans.hydrology.incremental import hydrology_incremental_update
from basinframe.plans.hydrology.monthly import (
    basin_hydrology_monthly,
    hydrology_monthly,
    level_workbook_monthly,
    resample_monthly,
)
from basinframe.plans.hydrology.readings import (
    cap_outliers,
    high_water_episodes,
    interpolate_linear,
    reading_diffs_lags,
    river_level_extract,
    sort_head,
)

__all__ = [
    "basin_hydrology_monthly",
    "cap_outliers",
    "completeness_matrix",
    "describe_approx",
    "distinct_counts_approx",
    "high_water_episodes",
    "hydrology_incremental_update",
    "hydrology_monthly",
    "interpolate_linear",
    "level_describe",
    "level_workbook_monthly",
    "reading_diffs_lags",
    "resample_monthly",
    "river_level_extract",
    "sort_head",
    "station_audit",
]
