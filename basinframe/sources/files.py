"""Read a landing directory into a DataFrame with one row per file or line, ready for decoding."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.runtime import get_parallelism, session_settings, estimate_task_count

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def read_binary_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the path (``archivo``) and bytes (``contenido``) of matching files under ``path``."""
    return _select_file_contents(_list_files(spark, path, pattern))


def read_text_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read files like ``read_binary_files``, decoding the content as UTF-8."""
    return as_text_files(read_binary_files(spark, path, pattern))


def read_files_by_suffix(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> list[DataFrame]:
    """Return one ``read_binary_files``-style DataFrame per suffix, listing ``path`` only once."""
    files = _list_files(spark, path, "*")
    file_name = F.col("_metadata.file_name")
    return [
        _select_file_contents(files.filter(file_name.endswith(suffix)))
        for suffix in suffixes
    ]


def as_text_files(files: DataFrame) -> DataFrame:
    """Decode the binary ``contenido`` column as UTF-8 text."""
    return files.withColumn("contenido", F.col("contenido").cast("string"))


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each line (``linea``) of the matching files with its 1-based number (``linea_no``)."""
    lines = F.split(F.regexp_replace("contenido", r"\r?\n\z", ""), r"\r?\n")
    exploded_df = read_text_files(spark, path, pattern).select(
        "archivo", F.posexplode(lines)
    )
    return exploded_df.select(
        "archivo",
        (F.col("pos") + 1).cast("long").alias("linea_no"),
        F.col("col").alias("linea"),
    )


def _list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    # By default Spark launches a task per directory, whose overhead outweighs listing a few files.
    with session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: str(get_parallelism(spark))}
    ):
        return spark.read.load(
            path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )


def _select_file_contents(files: DataFrame) -> DataFrame:
    # Coalesce because Spark's 4 MB file open cost results in one task for every 32 small files.
    num_tasks = max(estimate_task_count(files), get_parallelism(files.sparkSession))
    return (
        files.select("path", "content").toDF("archivo", "contenido").coalesce(num_tasks)
    )
