"""Quality filters: remove per-host boilerplate lines and reject documents with too little content.

Uses only built-in Spark functions. Texts are read twice, once to count lines and once to apply the
rules. Only hashes are shuffled to count the lines and to find their positions in each document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.llm.batches import row_struct
from basinframe.operators.skew import lookup
from basinframe.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A line is boilerplate if it appears in more than ``max_line_docs`` of a host's documents,
    regardless of host size. If ``max_line_percent`` is set, a repeated line that appears in more
    than that percentage of them is also boilerplate; on a small host this also removes lines
    shared by two near-duplicates. A document is ``depleted`` if removing boilerplate leaves fewer
    than ``min_words`` or under ``min_kept_percent`` of its words. It fails the base rules if the
    original text has fewer than ``min_words``, or if over ``max_repeat_percent`` of its words are
    covered by repeated n-grams of ``repeat_window`` words.
    """

    max_line_docs: int = 5
    max_line_percent: float | None = None
    min_kept_percent: float = 50
    min_words: int = 20
    max_repeat_percent: float = 30
    repeat_window: int = 8


def boilerplate_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each boilerplate ``line`` hash with its ``host``, ``n_docs`` and ``host_docs``.

    Line comparison ignores case, digits and whitespace, and lines of only digits and whitespace are
    never boilerplate. Documents with identical text count once, so duplicated articles are left to
    deduplication rather than treated as boilerplate. Null hosts are grouped as one host.
    """
    return _find_frequent_lines(_hash_document_lines(docs, host_col), rules)


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, flags, and ``text`` without boilerplate.

    Metrics are computed on the full original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_removed_lines`` and ``n_removed_words``. A row is
    ``kept`` unless it is ``base_failed`` or ``depleted``. Null text is treated as empty and fails.
    Duplicate rows and null ids are evaluated normally, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules, host_col, F.col("doc_id"))


def filter_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns and the cleaned ``text``."""
    passthrough_col = row_struct(docs).withField("text", F.lit("")).alias("row")
    passing_docs = _apply_quality_rules(docs, rules, host_col, passthrough_col).filter(
        "kept"
    )
    return passing_docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _key_columns(host_col: str) -> list[Column]:
    return [fn.column(host_col).alias("host"), F.xxhash64(_text()).alias("digest")]


def _hash_document_lines(docs: DataFrame, host_col: str) -> DataFrame:
    # Exploding in the same select would rehash the full text once per line.
    return docs.select(
        *_key_columns(host_col),
        F.transform(_split_lines(_text()), _line_hash).alias("lines"),
    )


def _find_frequent_lines(hashed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    line, n_docs = F.col("line"), F.col("n_docs")
    is_candidate = is_boilerplate = n_docs > rules.max_line_docs
    if rules.max_line_percent is not None:
        is_candidate |= n_docs > 1
        is_boilerplate |= 100 * n_docs > rules.max_line_percent * F.col("host_docs")
    # Add a null sentinel line to every document. Its count is the host's document count.
    lines = F.array_union("lines", F.array(F.lit(None)))
    exploded_lines = hashed_docs.select(
        "host", "digest", F.explode_outer(lines).alias("line")
    )
    counts = exploded_lines.groupBy("host", line).agg(
        F.count_distinct("digest").alias("n_docs")
    )
    candidates = materialize(counts.filter(is_candidate))
    host_sizes = candidates.filter(line.isNull()).select(
        "host", n_docs.alias("host_docs")
    )
    return lookup(
        candidates.filter(line.isNotNull()), host_sizes, ["host"], "inner"
    ).filter(is_boilerplate)


def _find_boilerplate_positions(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    """Return ``boilerplate`` line positions for each ``host`` and text ``digest`` that has any."""
    hashed_docs = materialize(_hash_document_lines(docs, host_col))
    frequent_lines = _find_frequent_lines(hashed_docs, rules).select("host", "line")
    indexed_lines = hashed_docs.select(
        "host", "digest", F.posexplode("lines").alias("place", "line")
    )
    matched_lines = lookup(
        indexed_lines.filter(F.isnotnull("line")),
        frequent_lines,
        ["host", "line"],
        "inner",
    )
    positions = F.sort_array(F.collect_set("place")).alias("boilerplate")
    return matched_lines.groupBy("host", "digest").agg(positions)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str, passthrough_col: Column
) -> DataFrame:
    positions = _find_boilerplate_positions(docs, rules, host_col)
    keyed_docs = docs.select(
        passthrough_col, *_key_columns(host_col), _text().alias("text")
    )
    passthrough_name = keyed_docs.columns[0]
    text = F.col("text")

    # A generator's output is computed once, while a filter on a projection would repeat the work.
    metrics = F.struct(
        _text_metrics(text, rules.repeat_window).alias("base"),
        _remove_lines(text, F.col("boilerplate")).alias("cleaned"),
    )
    with_positions = lookup(keyed_docs, positions, ["host", "digest"])
    with_metrics = with_positions.select(
        passthrough_name, F.inline_outer(F.array(metrics))
    )
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_kept_percent * n_words
    )
    depleted = (n_remaining < n_words) & is_too_short
    return with_metrics.select(passthrough_name, "base.*", "cleaned.*").withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would run for every element."""
    return F.transform(F.array(value), body)[0]


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    normalized = F.replace(
        F.regexp_replace(F.lower(line), r"[\x09-\x0D0-9]", ""), F.lit(" ")
    )
    return _let(
        F.xxhash64(normalized),
        lambda value: F.when(value != F.xxhash64(F.lit("")), value),
    )


def _as_long_columns(**values: Column) -> list[Column]:
    return [value.cast("long").alias(name) for name, value in values.items()]


def _text_metrics(text: Column, window_size: int) -> Column:
    non_blank_lines = F.filter(
        _split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            *_as_long_columns(
                n_words=F.size(words),
                word_chars=F.length(F.concat_ws("", words)),
                n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                n_dup_lines=_let(non_blank_lines, _count_duplicates),
                n_repeat_words=F.when(
                    F.size(words) > window_size,
                    _let(
                        _window_hashes(words, window_size),
                        _repeated_window_coverage(window_size),
                    ),
                ).otherwise(0),
            )
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column, window_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, window_size))
        ),
    )


def _repeated_window_coverage(window_size: int) -> Callable[[Column], Column]:
    """Return a function that takes window hashes and counts the words in repeated windows."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (prev_window["hash"] == window["hash"]) | (
                next_window["hash"] == window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(F.get(starts, index + 1) - start, width),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, index: F.struct(value.alias("hash"), index.alias("start")),
        )
        n_covered = _let(
            _let(F.sort_array(windows), find_repeated_starts), count_covered_words
        )
        return F.when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    width = F.lit(window_size)
    return count_repeated_words


def _sorted_array_contains(value: Column, sorted_values: Column) -> Column:
    """Check membership by binary search. ``array_contains`` is quadratic on long boilerplate."""

    def advance(index: Column, bit: Column) -> Column:
        probe = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_values, probe) <= value, probe).otherwise(index)

    bits = F.sequence(F.floor(F.log2(F.size(sorted_values))), F.lit(0))
    return F.coalesce(
        F.get(sorted_values, F.aggregate(bits, F.lit(0), advance)) == value,
        F.lit(False),
    )


def _remove_lines(text: Column, boilerplate_positions: Column) -> Column:
    def flag_line(line: Column, position: Column) -> Column:
        return F.struct(
            line.alias("line"),
            _sorted_array_contains(position, boilerplate_positions).alias("goes"),
        )

    def build_result(flagged_lines: Column) -> Column:
        removed_lines = F.filter(flagged_lines, lambda x: x["goes"])["line"]
        retained_lines = F.filter(flagged_lines, lambda x: ~x["goes"])["line"]
        n_removed_words = F.regexp_count(
            F.concat_ws("\n", removed_lines), F.lit(WORD_PATTERN)
        )
        counts = _as_long_columns(
            n_removed_lines=F.size(removed_lines), n_removed_words=n_removed_words
        )
        return F.struct(*counts, F.concat_ws("\n", retained_lines).alias("text"))

    return _let(F.transform(_split_lines(text), flag_line), build_result)
