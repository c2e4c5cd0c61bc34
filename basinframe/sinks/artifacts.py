"""Publish a job's tables and reports under one output directory."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any, Literal

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinframe import functions as fn
from basinframe.operators import Rule
from basinframe.runtime import materialize, session_settings, get_checkpoint_dir
from basinframe.sinks.merged_table import MergedTable
from basinframe.sinks.storage import Folder
from basinframe.sources.csv_text import CSV_DIALECT, read_csv
from basinframe.sources.files import literal_path

log = logging.getLogger("basinframe")

FileFormat = Literal["parquet", "csv"]
OUTPUT_SETTING = "spark.basinframe.outputDir"

# Multiline CSV files are not splittable, so each file is kept small enough for one task.
_CSV_ROWS_PER_FILE = 1_000_000
# Matches data files, commit markers, partition directories and saved model subdirectories.
_SPARK_OUTPUT_PATTERN = r"part-.+|_.+|.+=.*|metadata|stages"


class Artifacts:
    """An output directory with tables in ``<name>/`` and reports in ``reports/<name>.json``.

    ``folder`` defaults to ``spark.basinframe.outputDir``. If that is not set either, a new
    directory under the shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        folder = folder or spark.conf.get(OUTPUT_SETTING, None)
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/basinframe-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return an artifact's path, validating the name to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z]\w*", name) or name == "reports":
            raise ValueError(f"Not a valid artifact name: {name!r}")
        return f"{self.folder.rstrip('/')}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the artifact has been written completely."""
        return Folder(self.spark, self.path(name)).has("_SUCCESS")

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        metrics: Mapping[str, Column] | None = None,
        rules: Sequence[Rule] = (),
        partition_by: Sequence[str] = (),
        file_format: FileFormat = "parquet",
    ) -> dict[str, Any]:
        """Write or overwrite a table, then save and return its report.

        The report contains the ``path``, the row count (``rows``), the aggregates in ``metrics``
        and the results of the ``rules``. These are collected during the write. A failed rule is
        logged as a warning and does not fail the job.
        """
        aggregates = {"rows": F.count("*"), **(metrics or {})}
        if rules:
            aggregates["checks"] = F.array(*[rule.outcome for rule in rules])
        observation = Observation()
        with exact_names(self.spark, df.columns):
            writer = df.observe(observation, *fn.named(aggregates)).write.format(
                file_format
            )
            if file_format == "csv":
                writer = writer.options(
                    **CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE
                )
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(*partition_by).save(self._replaceable_path(name))
        return self.report(name, {"path": self.path(name), **observation.get})

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        file_format: FileFormat = "parquet",
    ) -> DataFrame:
        """Read an artifact as a DataFrame."""
        path = literal_path(self.path(name))
        if file_format == "csv":
            return read_csv(self.spark, path, schema, lineSep="\n")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def publish(self, name: str, df: DataFrame, **options: Any) -> DataFrame:
        """``write`` a table and read it back, so that callers avoid recomputing it."""
        self.write(name, df, **options)
        written_df = self.read(name, df.schema, options.get("file_format", "parquet"))
        return written_df.select(*fn.columns(df.columns))

    def table(
        self, name: str, template: DataFrame, partition: Column | None = None
    ) -> MergedTable:
        """Return a ``MergedTable`` with the schema of ``template``."""
        return MergedTable(self.spark, self.path(name), template.schema, partition)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted model, overwriting any existing one with that name."""
        model.write().overwrite().save(self._replaceable_path(name))

    def report(self, name: str, results: Mapping[str, Any]) -> dict[str, Any]:
        """Save and log fixed-size results as JSON. Use a table for results that grow with the data.

        Rule results go under ``checks``, and each failure is logged as a warning.
        """
        payload = _to_json_value(results)
        text = json.dumps(payload, indent=2, ensure_ascii=False, default=str)
        Folder(self.spark, f"{self.folder}/reports").write(f"{name}.json", text + "\n")
        log.info("%s: %s", name, text)
        for check in payload.get("checks", []):
            if not check["passed"]:
                log.warning(
                    "%s fails %s with %s", name, check["rule_name"], check["observed"]
                )
        return payload

    def set_aside(
        self, name: str, decoded_df: DataFrame, id_cols: Sequence[str]
    ) -> DataFrame:
        """Quarantine rows with a ``problem``, listing them under ``name``, and return the rest."""
        materialized_df = materialize(decoded_df)
        self.list_rejects(name, materialized_df.select(*fn.columns(id_cols), "problem"))
        return materialized_df.filter(F.isnull("problem")).drop("problem")

    def list_rejects(self, name: str, records: DataFrame) -> None:
        """Write the records that have a ``problem``, and log a warning if there are any."""
        rejected_df = records.filter(F.isnotnull("problem"))
        self.write(
            name, rejected_df, rules=[Rule.equals("nothing_rejected", F.count("*"), 0)]
        )

    def _replaceable_path(self, name: str) -> str:
        """Return an artifact's path, raising if it contains anything other than Spark output."""
        path = self.path(name)
        for entry in Folder(self.spark, path).names():
            if not re.fullmatch(_SPARK_OUTPUT_PATTERN, entry):
                raise FileExistsError(
                    f"{path} holds {entry}, so it is not an artifact to replace"
                )
        return path


def exact_names(
    spark: SparkSession, names: Sequence[str]
) -> AbstractContextManager[None]:
    """Temporarily enable case sensitivity if any names differ only in case (``pH`` and ``PH``)."""
    if len({name.lower() for name in names}) == len(names):
        return nullcontext()
    return session_settings(spark, {"spark.sql.caseSensitive": "true"})


def _to_json_value(value: Any) -> Any:
    if isinstance(value, Row):
        return value.asDict(recursive=True)
    if isinstance(value, Mapping):
        return {key: _to_json_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_to_json_value(item) for item in value]
    return value
