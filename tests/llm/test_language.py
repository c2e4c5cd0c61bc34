import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from basinframe import llm
from basinframe.llm import jobs
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_stored_rows
from tests.support import collect_rows

LABELLED = [
    (1, "the river rises with the rain and the water is measured every month", "en"),
    (2, "el río crece con la lluvia y el agua se mide todos los meses", "es"),
    (3, "река поднимается после дождя и воду измеряют каждый месяц", "ru"),
    (4, "words without a label", None),
    (5, None, "fr"),
    (6, "12345", "de"),
]


def reference_bundle(text):
    def encode_char(char):
        hash_bytes = np.frombuffer(
            hashlib.shake_128(f"0:{char}".encode()).digest(2048), np.uint8
        )
        return np.where(hash_bytes & 2, 1, -1)

    padded, total = f"  {text}  ", np.zeros(2048)
    for (a, b, c), count in Counter(zip(padded, padded[1:], padded[2:])).items():
        total += (
            count.bit_length()
            * np.roll(encode_char(a), 2)
            * np.roll(encode_char(b), 1)
            * encode_char(c)
        )
    return total


def test_trigram_hypervectors_match_reference():
    vectors = llm.Profiles().bundle(
        ["A", "", "...Ha, ha; HA 12 ne\u0301e!", "漢字", "?"]
    )
    expected = [
        reference_bundle("a"),
        0,
        reference_bundle("ha ha ha nee"),
        reference_bundle("漢字"),
        0,
    ]
    assert all(
        (vector == reference).all() for vector, reference in zip(vectors, expected)
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(jobs.language_predictions(spark, data_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and 0 <= score <= 1
        for doc_id, held_out, _, score in predictions
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_assigns_language_only_to_texts_with_letters(spark):
    model = llm.train_language_model(make_documents(spark, LABELLED, "lang string"))
    assert model.languages == ["en", "es", "ru"]
    rows = [*EDGE_CASE_ROWS, (70, "THE WATER"), (71, "la lluvia"), (72, "воду")]
    predictions = collect_rows(
        llm.identify_languages(make_documents(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    assert {doc_id: score for doc_id, lang, score in predictions if lang == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        5: 0,
    }
    assert [lang for doc_id, lang, _ in predictions if doc_id in (70, 71, 72)] == [
        "en",
        "es",
        "ru",
    ]


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_documents(spark, LABELLED * 5, "lang string")
    baseline_model, partitioned_model = (
        llm.train_language_model(docs_df.repartition(count)) for count in (1, 7)
    )
    assert (baseline_model.prototypes == partitioned_model.prototypes).all()


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = llm.train_language_model(make_documents(spark, [], "lang string"))
    assert collect_rows(
        llm.identify_languages(make_documents(spark, [(1, "a")]), model)
    ) == [(1, "und", 0)]
    assert llm.identify_languages(make_documents(spark, []), model).isEmpty()


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(Exception, match="More than 2 languages"):
        llm.train_language_model(
            make_documents(spark, LABELLED, "lang string"), max_languages=2
        )
