"""A Parquet-backed table with merge and upsert support, which plain Parquet lacks."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe.runtime import empty_table, materialize_with_metrics, session_settings
from basinframe.sinks.storage import Folder
from basinframe.sources.files import literal_path

# Takes the affected partitions' existing rows and the changes; returns those partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# An offset in the change source, such as a batch ID, or a batch ID and a part within that batch.
Progress = int | list[int] | None

_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    progress: Progress = None
    versions: dict[str, list[str]] = field(default_factory=dict)


class MergedTable:
    """A copy-on-write table in which a merge rewrites only the affected partitions.

    Partitions are written to a new version directory, and a small commit file then records the
    current directories of every partition. Merges are therefore atomic: an interrupted merge
    changes nothing, and readers never see partial results. Superseded directories are retained.
    Concurrent writers are not supported.

    ``partition`` is a non-null, low-cardinality integer expression on the table's key, such as a
    year. Without one, every merge rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = (F.lit(0) if partition is None else partition).cast("long")
        self._is_partitioned = partition is not None
        self._commits = Folder(spark, f"{path}/commits")
        self._current = _Commit()
        if commit_files := self._commits.names():
            self._current = _Commit(**json.loads(self._commits.read(commit_files[-1])))

    @property
    def exists(self) -> bool:
        return self._current.number > 0

    @property
    def progress(self) -> Progress:
        """The last committed source offset."""
        return self._current.progress

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._current.versions)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        partition_values = (
            df.select(self._partition).distinct().collect() if self.exists else []
        )
        return self._read(f"part={value}" for (value,) in partition_values)

    def has_reached(self, progress: Progress) -> bool:
        """Return whether changes up to this offset have already been committed."""
        return None not in (progress, self.progress) and progress <= self.progress

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append rows without rewriting existing data. See ``merge`` for ``progress``."""
        if not self.has_reached(progress):
            self._commit(df, [], progress)

    def create(self, df: DataFrame, progress: Progress = None) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists:
            self._commit(df, [], progress)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, progress: Progress = None
    ) -> None:
        """Merge changes using ``merge_fn``. If the table does not exist, write them as they are.

        Pass ``progress``, such as a batch ID, to make the merge idempotent where a replay would
        double-count. It is committed with the rows, and changes that do not advance it are skipped.
        """
        if self.has_reached(progress):
            return
        if not self.exists:
            self.create(changes, progress)
            return
        changes, metrics = materialize_with_metrics(
            changes, {"parts": F.collect_set(self._partition)}
        )
        affected_parts = [f"part={value}" for value in metrics["parts"]]
        if affected_parts:
            self._commit(
                merge_fn(self._read(affected_parts), changes), affected_parts, progress
            )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert the changes, replacing any existing rows with the same non-null keys."""

        def replace_matching(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return source_df.unionByName(
                target_df.join(source_df, list(keys), "left_anti")
            )

        self.merge(changes, replace_matching)

    def superseded(self) -> list[str]:
        """List the unreferenced version directories, for a retention job to delete.

        Deletion is safe once no merge is running and no reader is using an older snapshot.
        """
        entries = set(Folder(self._spark, self._path).names())
        unused = entries.difference(*self._current.versions.values())
        return [
            f"{self._path}/{name}"
            for name in sorted(unused)
            if name.startswith("version-")
        ]

    def _read(self, parts: Iterable[str]) -> DataFrame:
        versions = self._current.versions
        paths = [
            f"{self._path}/{version}/{part}"
            for part in parts
            for version in versions.get(part, [])
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        # Listing a few hundred directories on the driver is faster than launching a task for each.
        with session_settings(self._spark, {_LISTING_THRESHOLD: "512"}):
            return self._spark.read.schema(self._schema).parquet(
                *map(literal_path, paths)
            )

    def _commit(
        self, df: DataFrame, replaced_parts: Sequence[str], progress: Progress
    ) -> None:
        commit_number = self._current.number + 1
        version = f"version-{commit_number:010d}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self._path}/{version}"
        with_part_df = df.withColumn("part", self._partition)
        # Rebalance so that tasks do not each write a small file to every partition.
        output_df = (
            with_part_df.hint("rebalance", "part")
            if self._is_partitioned
            else with_part_df
        )
        output_df.write.partitionBy("part").parquet(version_dir)

        written_parts = [
            name
            for name in Folder(self._spark, version_dir).names()
            if name.startswith("part=")
        ]
        versions = {
            p: v for p, v in self._current.versions.items() if p not in replaced_parts
        }
        versions |= {part: [*versions.get(part, []), version] for part in written_parts}
        progress = self.progress if progress is None else progress
        commit = _Commit(commit_number, progress, versions)
        self._commits.write_new(
            f"{commit_number:010d}.json", json.dumps(asdict(commit))
        )
        self._current = commit
