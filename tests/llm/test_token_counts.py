from collections import Counter

import pytest
from tokenizers import Tokenizer

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.token_counts import suffix_sums
from basinframe.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_stored_rows
from tests.support import assert_rows, table

LENGTHS = [3] * 7 + [4] * 43 + [1023] * 20 + [1024] * 20 + [2500] * 9 + [9000]


def reference_token_counts(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def truncated(limit):
    retained_tokens = sum(min(length, limit) for length in LENGTHS)
    return (
        limit,
        retained_tokens,
        sum(LENGTHS) - retained_tokens,
        sum(length > limit for length in LENGTHS),
    )


@pytest.fixture(scope="module")
def histogram(spark):
    return suffix_sums(
        table(spark, "length long, n_docs long", Counter(LENGTHS).items())
    )


def test_truncated_totals_are_exact_for_every_context_limit(histogram):
    assert_rows(llm.truncated_totals(histogram), map(truncated, range(9001)))
    limits = [0, 2, 3, 1023, 2048, 9000, 10**6]
    assert_rows(llm.truncated_totals(histogram, limits), map(truncated, limits))


def test_length_quantiles_use_nearest_rank(histogram):
    expected = {0.0: 3, 0.07: 3, 0.071: 4, 0.5: 4, 0.51: 1023, 0.99: 2500, 1.0: 9000}
    assert_rows(llm.length_quantiles(histogram, list(expected)), expected.items())


def test_sample_histogram_matches_reference_counts(spark, data_dir):
    texts = [text for (text,) in read_stored_rows(data_dir, "documents", "text")]
    lengths = reference_token_counts(jobs.TOKENIZER_FILE, texts)
    expected = []
    for length, count in Counter(lengths).items():
        longer = [other for other in lengths if other > length]
        stats = (
            min(longer, default=None),
            len(longer),
            sum(longer),
            len(lengths),
            sum(lengths),
        )
        retained_tokens = sum(min(other, length) for other in lengths)
        expected.append(
            (length, count, *stats, 1 - len(longer) / len(lengths), retained_tokens)
        )
    assert_rows(jobs.token_length_histogram(spark, data_dir), expected)


@pytest.mark.parametrize("file", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_histogram_counts_all_edge_case_rows_with_each_tokenizer(spark, file):
    actual = llm.length_histogram(
        make_documents(spark, EDGE_CASE_ROWS), resolve_vocabulary_path(file)
    )
    lengths = reference_token_counts(file, [text for _, text in EDGE_CASE_ROWS])
    assert_rows(actual.select("length", "n_docs"), Counter(lengths).items())


def test_empty_input_returns_empty_histogram(spark):
    empty = llm.length_histogram(
        make_documents(spark, []), resolve_vocabulary_path(jobs.TOKENIZER_FILE)
    )
    assert empty.isEmpty() and llm.truncated_totals(empty, [8]).isEmpty()
