"""Jobs that audit, export and backfill the raw data."""

from basinframe.plans.inventory.backfill import landing_folder_backfill
from basinframe.plans.inventory.tables import (
    audit_table,
    null_profile,
    reconcile_counts,
    workbook_inventory,
    write_artifact,
)

__all__ = [
    "audit_table",
    "landing_folder_backfill",
    "null_profile",
    "reconcile_counts",
    "workbook_inventory",
    "write_artifact",
]
