import codecs
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.bpe import (
    SPLIT_PATTERN,
    Transducer,
    parse_ranks,
    decode_utf8_stream,
)
from basinframe.llm.tokenizing import (
    SegmentEncoder,
    read_vocabulary,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows, table

RANKS = resolve_vocabulary_path(jobs.RANKS_FILE)
EDGE_CASE_CHARS = (
    "abst'lre AZ@[`{01.,!\n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000é¿ẞ—あ漢😀"
)


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    return make_reference_encoder(parse_ranks(read_vocabulary(RANKS)))


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([n]) for n in range(256)] + tokens)
    }
    transducer = Transducer(ranks, capacity=64)
    reference_encode = make_reference_encoder(ranks, ".+")
    for _ in range(100):
        piece = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(piece.encode()) == reference_encode(piece)
    assert len(transducer.transitions) <= 64


def test_transitions_are_built_lazily_with_bounded_lookahead():
    transducer = Transducer(parse_ranks(read_vocabulary(RANKS)))
    assert not transducer.transitions
    for piece in [
        b"a" * 20_000,
        b"-" * 20_000,
        "".join(generate_text(0, 4000).split()).encode(),
    ]:
        transducer.encode(piece)
    assert max(len(state) // 2 for state, _ in transducer.transitions.values()) < 256


@settings(max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=4))
def test_segmentation_preserves_token_ids(library, texts):
    def encode_each(segments):
        return pa.array(map(library, segments.to_pylist()), pa.binary())

    encoder = SegmentEncoder(encode_each, table_bits=3)
    sliced = pa.array(["skipped", *texts])[1:]
    assert encoder(sliced) == encoder(sliced) == encode_each(sliced)


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from("aé漢😀".encode() + b"\xe0\xed\xf4\xff\x90")).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_batch_decode(chunks):
    assert "".join(decode_utf8_stream(chunks)) == b"".join(chunks).decode(
        errors="replace"
    )


def test_streaming_decode_emits_complete_characters_immediately():
    chunks = [bytes([byte]) for byte in "aé漢😀".encode()]
    expected = map(codecs.getincrementaldecoder("utf-8")().decode, chunks)
    assert list(decode_utf8_stream(chunks)) == list(expected)


def test_sample_encoding_matches_tiktoken_and_round_trips(spark, data_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        packed_ids = library(text)
        digests = (
            sha256(packed_ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        expected.append((doc_id, len(packed_ids) // 4, *digests))
    assert_rows(jobs.bpe_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("file", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_round_trip(spark, file):
    path = resolve_vocabulary_path(file)
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(EDGE_CASE_CHARS, k=40))) for n in range(500)
    ]
    reference_encode = make_reference_encoder(parse_ranks(read_vocabulary(path)))
    decoded_df = llm.bpe_decode(llm.bpe_encode(make_documents(spark, rows), path), path)
    assert_rows(
        decoded_df.drop("n_tokens"),
        [(n, reference_encode(text), text or "") for n, text in rows],
    )
    assert llm.bpe_decode(
        llm.bpe_encode(make_documents(spark, []), path), path
    ).isEmpty()


def test_decode_handles_null_unknown_and_truncated_ids(spark, library):
    rows = [(1, None), (2, library("a") + b"\xff" * 4), (3, library("a😀")[:-4])]
    decoded_df = llm.bpe_decode(table(spark, "doc_id long, ids binary", rows), RANKS)
    assert_rows(decoded_df.drop("ids"), [(1, ""), (2, "a\ufffd"), (3, "a\ufffd")])
