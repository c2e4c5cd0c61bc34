"""Output sinks: overwritable artifacts with their reports, and tables that support merges."""

from basinframe.sinks.artifacts import Artifacts, exact_names
from basinframe.sinks.merged_table import MergedTable
from basinframe.sinks.revised_table import Revisions, revise_table
from basinframe.sinks.streams import StreamOutputs

__all__ = [
    "Artifacts",
    "MergedTable",
    "Revisions",
    "StreamOutputs",
    "exact_names",
    "revise_table",
]
