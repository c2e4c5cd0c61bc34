import re

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.templates import SlotType, build_token_views
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import assert_rows, table

# Synthetic question template and the instance of it used in the test benchmark.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {5} to the school. "
    "How much farther does {6} walk than {7}, in {8}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 12, "miles", "Bob", 7, "miles", "Alice", "Bob", "miles"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, generate_text(20, 60)),
    (3, "name the longest river there is"),
    (4, "two words"),
    (5, None),
    (6, ""),
    (7, generate_text(20, 60)),
    (7, generate_text(20, 60)),
]


def make_benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_colliding_columns(table(spark, "item_id long, text string", rows))


def test_numbers_names_and_units_become_typed_slots():
    views = build_token_views(
        ["If Mary Ann pays $1,250.50 for twenty five kg, NASA wins 3.", "Bob"]
    )
    expected_types = "NONE NAME NONE UNIT NUMBER NONE NUMBER UNIT NONE NONE NUMBER NAME"
    assert [
        SlotType(slot).name for slot in views["template"].slot
    ] == expected_types.split()


def test_flags_verbatim_and_template_matches_but_not_near_misses(spark, either_plan):
    words = generate_text(20, 60).split()
    consistent_variant = QUESTION_TEMPLATE.format(
        "Mary Ann", 2.5, "km", "Li", "forty two", "km", "Mary Ann", "Li", "km"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Eve", 3, "km", "Dan", 4, "hours", "Fay", "Gus", "kg"
    )
    cases = [
        (ORIGINAL_QUESTION, 1, 1, "verbatim"),
        (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), 1, 1, "verbatim"),
        (consistent_variant, 1, 1, "template"),
        (f"{inconsistent_variant} and {consistent_variant}", 1, 1, "template"),
        (" ".join(words[10:23]), 2, 2, "verbatim"),
        (" ".join([*words[:9], "inserted", *words[9:18]]), 2, 2, "verbatim"),
        ("Name the longest river there is!", 1, 3, "verbatim"),
        (inconsistent_variant, 0, None, None),
        (" ".join(words[10:22]), 0, None, None),
        ("two words", 0, None, None),
    ]
    rows = [
        (n, f"{generate_text(n, 40)} {case[0]} {generate_text(n + 50, 9)}")
        for n, case in enumerate(cases)
    ]
    result_df = llm.find_contamination(
        make_documents(spark, rows), make_benchmark(spark)
    )
    expected = [(n, case[1] > 0, *case[1:]) for n, case in enumerate(cases)]
    assert_rows(
        result_df.select("doc_id", "contaminated", "n_items", "item_id", "reading"),
        expected,
    )


def test_matches_do_not_span_document_boundaries(spark):
    docs_df = make_documents(
        spark, [(1, "name the longest"), (2, "river there is")]
    ).coalesce(1)
    assert llm.drop_contaminated(docs_df, make_benchmark(spark)).count() == 2


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.casefold()), ""])

    items = [
        normalize(text) for (text,) in read_stored_rows(data_dir, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = jobs.benchmark_contamination(spark, data_dir)
    assert_rows(result_df.select("doc_id", "contaminated"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (51, ORIGINAL_QUESTION),
        *[(60, f"{generate_text(1, 40_000)} {ORIGINAL_QUESTION}")] * 2,
    ]
    docs_df = make_documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_df = llm.drop_contaminated(docs_df, make_benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_corpus_or_benchmark(spark):
    assert llm.find_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    docs_df = make_documents(spark, [(1, ORIGINAL_QUESTION)])
    assert llm.drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 1
