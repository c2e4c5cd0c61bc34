"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "row digest host line kept fingerprint lead first stays n ids start score spans tree cohort "
    "verdict rule path n_items best windows base cleaned a.b"
).split()


def generate_text(seed: int, num_words: int, per_line: int = 15) -> str:
    """Generate reproducible random text. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("ghijklmnoprstuvwé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, num_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "12 34,5 !!! ???",
    "don't  'tis   we'll\n\n\nend <|endoftext|> \x00 \x1c\x85\xa0x \u2003 \u3000y  ",
    "ÉCOLE Straße İı ǅ 漢字かな 😀👩‍👩‍👧 e\u0301",
    "a" * 3000,
    "ha " * 500,
    generate_text(1, 40_000),
]
# All edge-case texts, followed by a duplicate row, a duplicate ID and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(2, 60))] * 2,
    (51, generate_text(3, 60)),
    (51, generate_text(4, 60)),
    (None, generate_text(5, 60)),
    (None, generate_text(6, 60)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the colliding columns."""
    return with_colliding_columns(
        table(spark, f"doc_id long, text string, {extra_schema}".rstrip(", "), rows)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
