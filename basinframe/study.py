"""Study configuration: the basin, locations, date range and thresholds used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import Box

SETTING_PREFIX = "spark.basinframe.study."


@dataclass(frozen=True)
class StudyConfig:
    """Settings that can be overridden per session with ``spark.basinframe.study.<name>``.

    Bounding boxes are given as four comma-separated bounds, and lists are semicolon-separated.
    """

    # The study basin: its name, its bounding box in degrees, the keyword that identifies its river
    # in lab records, and the code for its aggregate reservoir storage.
    basin: str = "BOGOTA"
    box: Box = Box(lat_min=4.0, lat_max=5.5, lon_min=-74.5, lon_max=-73.5)
    river: str = "BOGOTA"
    reservoir: str = "AGREGADO_BOGOTA"

    # Official names of the study municipalities, and normalized keywords that match any spelling.
    municipalities: tuple[str, ...] = (
        "Bogotá, D.C.",
        "Sopó",
        "Tocancipá",
        "Villapinzón",
    )
    municipality_words: tuple[str, ...] = ("BOGOTA", "SOPO", "TOCANCIPA", "VILLAPINZON")

    # Levels above this many metres are sensor faults or were sent in centimetres.
    max_level: float = 5.0

    # The ocean index file used to build the master table.
    index_file: str = "oni.txt"


def of(source: SparkSession | DataFrame) -> StudyConfig:
    """Return the study configuration of a SparkSession or of a DataFrame's session."""
    spark = source.sparkSession if isinstance(source, DataFrame) else source
    overrides = {
        field: spark.conf.get(SETTING_PREFIX + field.name, None)
        for field in fields(StudyConfig)
    }
    return StudyConfig(
        **{
            f.name: _parse_setting(text, f.default)
            for f, text in overrides.items()
            if text
        }
    )


def _parse_setting(text: str, default: Any) -> Any:
    if isinstance(default, Box):
        return Box(*map(float, text.split(",")))
    return tuple(text.split(";")) if isinstance(default, tuple) else type(default)(text)


# Climate nodes expected in a complete basin.
NODES = ("Alta", "Media", "Sabana", "Sur")

# Number of most frequently sampled lab parameters to use as features.
TOP_PARAMETERS = 10

# Date range retained for every ocean index.
PERIOD_START = date(2015, 1, 1)
PERIOD_END = date(2026, 3, 31)

# Model lookback window, in periods, and the start of each validation split.
LOOK_BACK = 12
LEVEL_VALIDATION_START = date(2024, 1, 1)
RISK_VALIDATION_START = 2022
