"""Upsert revisions into a table, keeping the latest version of each key.

``precedence`` lists the columns that order revisions; the first must be non-null in every revision.
They are stored with each row, so upserts are idempotent and independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn


def unrevised(df: DataFrame, precedence_types: Mapping[str, str]) -> DataFrame:
    """Prepare base rows for upserts: add null precedence columns and an ``outcome`` of ``kept``."""
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in precedence_types.items()
    }
    return df.withColumns({**null_columns, "outcome": F.lit("kept")})


def apply_revisions(
    target: DataFrame,
    revisions: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert whole rows. ``outcome`` records each row's status relative to the original table."""
    value_cols = [
        name for name in target.columns if name not in (*keys, *precedence, "outcome")
    ]
    version_cols = [*precedence, *value_cols]
    version = F.struct(*fn.columns(version_cols))
    latest = revisions.groupBy(*fn.columns(keys)).agg(F.max(version).alias("_revision"))

    revision = F.col("_revision")
    outcome = F.col("outcome")
    max_version = F.greatest(version, revision)
    status = F.when(outcome.isNull(), "inserted")
    status = status.when(
        revision.isNotNull() & (outcome == "kept"), "updated"
    ).otherwise(outcome)
    return (
        target.join(latest, list(keys), "full")
        .withColumns(
            {**{name: max_version[name] for name in version_cols}, "outcome": status}
        )
        .select(*fn.columns(target.columns))
    )


def winning_revisions(
    target: DataFrame,
    revisions: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return each key's latest revision, unless ``target`` already has it or a later one."""
    non_key_cols = [name for name in revisions.columns if name not in keys]
    version = F.struct(*fn.columns(precedence))
    latest_row = F.max_by(F.struct(*fn.columns(non_key_cols)), version).alias(
        "_revision"
    )
    latest = (
        revisions.groupBy(*fn.columns(keys))
        .agg(latest_row)
        .select(*fn.columns(keys), "_revision.*")
    )
    revised = target.filter(fn.column(precedence[0]).isNotNull())
    joined = latest.join(
        revised.select(*fn.columns(keys), version.alias("_held")), list(keys), "left"
    )
    return joined.filter(F.isnull("_held") | (version > F.col("_held"))).drop("_held")
