"""Incrementally apply revisions to a table, parsing each landed input only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.runtime import run_concurrently, materialize
from basinframe.sinks.artifacts import Artifacts


@dataclass(frozen=True)
class Revisions:
    """Landed ``inputs`` and the functions that convert them to table changes.

    ``decode`` parses inputs into records, setting ``problem`` on invalid ones, and ``changes``
    converts the valid records to table rows. ``identifiers`` are the columns that identify a
    record, starting with the input ID. ``rejects`` names the artifact that lists invalid records.
    """

    inputs: DataFrame
    identifiers: Sequence[str]
    decode: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame], DataFrame]
    precedence: Mapping[str, str]
    rejects: str


def revise_table(
    artifacts: Artifacts,
    name: str,
    base_df: DataFrame,
    keys: Sequence[str],
    partition: Column,
    revisions: Revisions,
) -> DataFrame:
    """Create the table from ``base_df`` if needed, merge unprocessed inputs, and return its rows.

    Inputs are tracked by ID rather than timestamp, to handle late arrivals. Only partitions in
    which a change takes precedence are rewritten. Inputs are logged last, so an interrupted run
    reapplies them, which is idempotent because conflicts are resolved by precedence.
    """
    input_id_col = revisions.identifiers[0]
    order_cols = list(revisions.precedence)
    initial_df = ops.unrevised(base_df, revisions.precedence)
    table = artifacts.table(name, initial_df, partition)
    log_cols = [*revisions.identifiers, "problem"]
    input_log = artifacts.table(
        f"{name}_inputs", revisions.decode(revisions.inputs).select(*log_cols)
    )
    new_ids = revisions.inputs.select(input_id_col).join(
        input_log.read(), input_id_col, "left_anti"
    )
    new_id_lookup = ops.Lookup(new_ids, {"inputs": F.count("*")})
    if input_log.exists and not new_id_lookup.measured["inputs"]:
        return table.read()

    new_inputs = new_id_lookup.join(
        revisions.inputs, [input_id_col], "inner", bounded=True
    )
    records, _ = run_concurrently(
        artifacts.spark,
        lambda: materialize(revisions.decode(new_inputs)),
        lambda: table.create(initial_df),
    )
    problem = F.col("problem")
    changes = revisions.changes(records.filter(problem.isNull()))
    new_rejects = records.filter(problem.isNotNull()).select(*log_cols)

    def merge_changes() -> None:
        updates = ops.winning_revisions(
            table.read_around(changes), changes, keys, order_cols
        )
        table.merge(
            updates,
            lambda target, source: ops.apply_revisions(
                target, source, keys, order_cols
            ),
        )

    all_rejects = input_log.read().unionByName(new_rejects)
    run_concurrently(
        artifacts.spark,
        merge_changes,
        lambda: artifacts.list_rejects(revisions.rejects, all_rejects),
    )
    input_log.append(ops.union_all([new_rejects, new_id_lookup.table]))
    return table.read()
