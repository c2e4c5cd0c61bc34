import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.grammar import compress, pack, unpack
from basinframe.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows, collect_rows

TOKENIZER = resolve_vocabulary_path(jobs.TOKENIZER_FILE)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=300), st.data())
def test_grammar_round_trips_any_token_range(ids, data):
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    grammar = compress(np.array(ids))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_replaces_more_frequent_overlapping_pair_first():
    ids = [token for n in range(4) for token in (1, 2, 3, 10 + n, 2, 3, 20 + n)]
    grammar = compress(np.array(ids))
    assert list(zip(grammar.left, grammar.right)) == [(2, 3), (1, grammar.n_terminals)]
    assert grammar.expansion_lengths.tolist() == [2, 3]


@pytest.mark.parametrize("vocabulary", [50_000, 1 << 24])
def test_compresses_repeated_passages_and_runs(vocabulary):
    passage = np.random.default_rng(0).integers(vocabulary, size=1000)
    ids = np.concatenate([np.tile(passage, 50), np.full(4096, vocabulary)])
    grammar = compress(ids)
    assert len(grammar.sequence) + 2 * len(grammar.left) < len(ids) / 20
    assert (grammar.expand(0, len(ids)) == ids).all()


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**31 - 1)))
def test_bit_packing_round_trips_with_minimal_width(values):
    packed = pack(np.array(values, np.int32))
    assert unpack(packed).tolist() == values
    assert len(packed) <= 16 + len(values) * max(values, default=0).bit_length() / 8


def test_index_matches_reference_tokenizer_in_doc_id_order(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    )
    encoded = reference_token_ids(texts)
    sizes = [len(ids) // 4 for ids in encoded]
    expected = zip(
        doc_ids, accumulate(sizes, initial=0), sizes, map(zlib.crc32, encoded)
    )
    assert_rows(jobs.token_store_index(spark, data_dir), expected)


def test_stores_all_edge_case_rows_contiguously(spark, tmp_path):
    llm.write_token_shards(
        make_documents(spark, EDGE_CASE_ROWS), str(tmp_path), TOKENIZER, shard_bytes=500
    )
    actual = sorted(
        collect_rows(llm.read_token_shards(spark, str(tmp_path))),
        key=lambda row: row[1],
    )
    doc_ids, offsets, sizes, encoded = zip(*actual)
    input_doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert_rows(zip(doc_ids, encoded), zip(input_doc_ids, reference_token_ids(texts)))
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))


def test_supports_document_and_token_range_reads(spark, tmp_path):
    texts = [generate_text(n % 5, 40) for n in range(60)]
    path = str(tmp_path)
    llm.write_token_shards(
        make_documents(spark, enumerate(texts)), path, TOKENIZER, shard_bytes=6000
    )
    encoded = reference_token_ids(texts)
    subset = llm.read_token_shards(spark, path, between=(17, 31)).select(
        "doc_id", "ids"
    )
    assert_rows(subset, list(enumerate(encoded))[17:32])
    slices = sorted(collect_rows(llm.read_token_range(spark, path, 333, 5000)))
    assert len(slices) > 1
    assert b"".join(ids for _, ids in slices) == b"".join(encoded)[4 * 333 : 4 * 5000]


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    llm.write_token_shards(make_documents(spark, []), str(tmp_path), TOKENIZER)
    assert llm.read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        llm.write_token_shards(make_documents(spark, []), str(tmp_path), TOKENIZER)
