import re
from collections import Counter

import duckdb

from basinframe import llm
from basinframe.llm import jobs
from basinframe.sql import load_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows, physical_plan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FOOTER = "Copyright {} by the Example Gazette, all rights reserved"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    basic_counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return *basic_counts, len(lines) - len(set(lines)), n_repeat_words, base_failed


def make_documents_with_source(spark, rows):
    return make_documents(spark, rows, "source string")


def test_sample_quality_verdicts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        expected = conn.sql(load_sql("quality_verdicts")).to_arrow_table()
    result_df = jobs.quality_verdicts(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)


def test_edge_case_metrics_match_reference(spark):
    repeat_template = f"{generate_text(8, 15)} {{}} {generate_text(8, 15)}"
    boundary_texts = [
        repeat_template.format(generate_text(9, 70)),
        repeat_template.format(generate_text(9, 69)),
        "x\n\nx\n \nx \n \n<#|>",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*boundary_texts, "a " * 8, "a " * 9], 70)]
    result_df = llm.judge_quality(
        make_documents_with_source(spark, [(*row, None) for row in rows])
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_boilerplate_removal_is_scoped_to_host(spark, either_plan):
    rows = [
        (n, f"{generate_text(n, 30)}\n\n7\n{FOOTER.format(2000 + n)}", None)
        for n in range(4)
    ]
    rows += [
        (4, f" {FOOTER.upper().format(1)}\t\n{generate_text(4, 30)}\n\n7", None),
        (5, f"{generate_text(5, 15)}\n\n7\n{FOOTER.format(1)}", None),
        (6, f"{generate_text(6, 15)}\n{FOOTER.format(1)}", "elsewhere"),
    ]
    docs_df = make_documents_with_source(spark, rows)
    filtered_df = llm.filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    cleaned_rows = [(n, f"{generate_text(n, 30)}\n\n7") for n in range(5)]
    assert_rows(filtered_df.select("doc_id", "text"), [*cleaned_rows, rows[6][:2]])


def test_duplicate_documents_and_lines_within_count_threshold_are_not_boilerplate(
    spark,
):
    rows = [(n, generate_text(0, 30), "copies") for n in range(50)]
    rows += [
        (n, generate_text(n, 30) + "\nsee also" * (n < 55), "large")
        for n in range(50, 450)
    ]
    assert llm.boilerplate_lines(make_documents_with_source(spark, rows)).isEmpty()
    over_threshold_df = make_documents_with_source(
        spark, [*rows, (450, "see also", "large")]
    )
    boilerplate_df = llm.boilerplate_lines(over_threshold_df).select(
        "host", "n_docs", "host_docs"
    )
    assert_rows(boilerplate_df, [("large", 6, 401)])


def test_flags_boilerplate_heavy_documents_in_small_fraction_of_large_host(
    spark, either_plan
):
    rows = [
        (n, f"{generate_text(999, 60)}\n" * (n < 7) + generate_text(n, 30), "large")
        for n in range(500)
    ]
    result_df = llm.judge_quality(make_documents_with_source(spark, rows * 2))
    expected = [(n, 4 * (n < 7), generate_text(n, 30), n < 7) for n in range(500)]
    assert_rows(
        result_df.select("doc_id", "n_removed_lines", "text", "depleted"), expected * 2
    )


def test_line_exceeding_count_or_percent_threshold_is_boilerplate(spark):
    rows = [
        (n, generate_text(n, 30) + "\nsee also" * (n < docs_with_line), host)
        for host, docs_with_line, host_docs in [
            ("count", 6, 100),
            ("share", 2, 3),
            ("neither", 5, 100),
        ]
        for n in range(host_docs)
    ]
    boilerplate_df = llm.boilerplate_lines(
        make_documents_with_source(spark, rows), llm.QualityRules(max_line_percent=10)
    )
    assert_rows(boilerplate_df.select("host", "n_docs"), [("count", 6), ("share", 2)])


def test_removes_all_lines_of_large_boilerplate_block(spark):
    boilerplate = generate_text(0, 60_000, per_line=3)
    rows = [
        (
            n,
            f"{generate_text(n + 1, 15)}\n{boilerplate}\n{generate_text(n + 9, 15)}",
            "mirror",
        )
        for n in range(6)
    ]
    result_df = llm.judge_quality(make_documents_with_source(spark, rows))
    expected = [
        (n, 20_000, f"{generate_text(n + 1, 15)}\n{generate_text(n + 9, 15)}", True)
        for n in range(6)
    ]
    assert_rows(
        result_df.select("doc_id", "n_removed_lines", "text", "depleted"), expected
    )


def test_filter_quality_handles_empty_input(spark):
    assert llm.filter_quality(make_documents_with_source(spark, [])).isEmpty()


def test_filter_quality_plan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = physical_plan(
        llm.filter_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|hashpartitioning|RoundRobin", plan)
