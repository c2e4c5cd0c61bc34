"""Jobs that merge all sources into monthly feature matrices."""

from basinframe.plans.master.all_basins import (
    basin_training_matrix,
    feature_correlation_matrix,
    sliding_windows,
)
from basinframe.plans.master.causal import basin_training_matrix_causal
from basinframe.plans.master.checks import fusion_gap_profile, quality_gate
from basinframe.plans.master.study_basin import (
    master_enrichment,
    master_fusion,
    run_all,
    target_correlations,
    training_matrix,
)

__all__ = [
    "basin_training_matrix",
    "basin_training_matrix_causal",
    "feature_correlation_matrix",
    "fusion_gap_profile",
    "master_enrichment",
    "master_fusion",
    "quality_gate",
    "run_all",
    "sliding_windows",
    "target_correlations",
    "training_matrix",
]
