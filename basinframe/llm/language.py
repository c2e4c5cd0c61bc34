"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is a random vector of +1 and -1. A trigram is the elementwise product of its letters,
each rotated by its position (binding). A text is the sum of its trigrams, and a language the sum of
its texts (bundling). The model is one vector per language, regardless of corpus or alphabet size.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import (
    dictionary_encode_chars,
    split_batches,
    select_id_and_text,
    run_starts,
    sanitize_text,
)
from basinframe.runtime import materialize_with_metrics

UNDETERMINED = "und"

_PAD = "  "
_TEXTS_PER_BATCH = 256
_TRIGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class Profiles:
    """Encodes texts as vectors. All sums are integers, so they do not depend on partitioning."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(self, texts: list[str], groups: np.ndarray | None = None) -> np.ndarray:
        """Return one vector per text, or per group if ``groups`` gives each text's group index.

        A trigram that occurs c times in a text has weight 1 + floor(log2 c), so that repeated
        trigrams do not dominate.
        """
        groups = np.arange(len(texts)) if groups is None else groups
        letters, trigrams, text_ids, counts = _count_trigrams(texts)
        vectors = np.array([self._letter(letter) for letter in letters])
        rotated = [np.roll(vectors, shift, axis=1) for shift in range(3)]
        offsets = np.append(run_starts(trigrams), len(trigrams))
        bundles = np.zeros((groups.max() + 1, self.dimensions))
        for start in range(0, len(offsets) - 1, _TRIGRAMS_PER_BATCH):
            block = offsets[start : start + _TRIGRAMS_PER_BATCH + 1]
            first, second, third = np.unravel_index(
                trigrams[block[:-1]], (len(letters),) * 3
            )
            encoded = rotated[2][first] * rotated[1][second] * rotated[0][third]
            entries = slice(block[0], block[-1])
            columns = np.arange(len(encoded))
            cells = groups[text_ids[entries]] * len(encoded) + columns.repeat(
                np.diff(block)
            )
            weights = np.bincount(
                cells, np.frexp(counts[entries])[1], len(bundles) * len(encoded)
            )
            bundles += weights.astype("f4").reshape(len(bundles), -1) @ encoded.astype(
                "f4"
            )
        return bundles

    def _letter(self, letter: str) -> np.ndarray:
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions
        )
        return (np.frombuffer(digest, np.int8) & 2) - 1


def _count_trigrams(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel trigram, text index and count arrays, sorted by trigram.

    Letters are lower-cased, combining marks are dropped, and other runs collapse to a space.
    """
    characters, codes = dictionary_encode_chars(
        "".join(f"{_PAD}{text} " for text in texts) + _PAD
    )
    normalized = [char.lower()[0] if char.isalpha() else " " for char in characters]
    letters, code_to_letter = np.unique(normalized, return_inverse=True)
    key_type = np.promote_types(
        np.min_scalar_type(-len(letters) ** 3 * len(texts)), np.int32
    )
    sizes = np.array([len(_PAD) + len(text) + 1 for text in texts] + [len(_PAD)])
    text_ids = np.arange(len(sizes), dtype=key_type).repeat(sizes)
    is_mark = np.array([unicodedata.category(char)[0] == "M" for char in characters])
    if is_mark.any():
        text_ids = text_ids[~is_mark[codes]]
        codes = codes[~is_mark[codes]]
    letter_ids = code_to_letter.astype(key_type)[codes]
    keep_mask = letter_ids > 0
    keep_mask[1:] |= letter_ids[:-1] > 0
    keep_mask[run_starts(text_ids)[:, None] + np.arange(len(_PAD))] = True
    letter_ids = letter_ids[keep_mask]
    text_ids = text_ids[keep_mask]
    trigrams = (letter_ids[:-2] * len(letters) + letter_ids[1:-1]) * len(
        letters
    ) + letter_ids[2:]
    keys, counts = np.unique(trigrams * len(texts) + text_ids[:-2], return_counts=True)
    first_nonblank = np.searchsorted(keys, len(texts))
    return (
        letters.tolist(),
        *np.divmod(keys[first_nonblank:], len(texts)),
        counts[first_nonblank:],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with sorted ``languages`` and one ``prototypes`` row per language."""

    profiles: Profiles
    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    docs: DataFrame, profiles: Profiles = Profiles(), *, max_languages: int = 1000
) -> LanguageModel:
    """Aggregate ``text`` vectors into one prototype per ``lang``. No other column is read.

    Rows with no language or no letters contribute nothing, and duplicate rows count each time.
    Each task emits one vector per language. More than ``max_languages`` labels raise an error.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for chunk in split_batches(batches, max_rows=_TEXTS_PER_BATCH):
            labels = chunk["lang"].dictionary_encode()
            bundles = profiles.bundle(
                chunk["text"].to_pylist(), labels.indices.to_numpy()
            )
            for language, bundle in zip(
                labels.dictionary.to_pylist(), bundles.astype(np.int64)
            ):
                sums[language] = sums.get(language, 0) + bundle
            if len(sums) > max_languages:
                raise ValueError(f"More than {max_languages} languages")
        if sums:
            yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})

    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).dropna(
        subset="lang"
    )
    partial_sums = labelled.mapInArrow(sum_partition, "lang string, bundle array<long>")
    totals = (
        partial_sums.select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    materialized, metrics = materialize_with_metrics(
        totals, {"languages": F.count_if(F.col("pos") == 0)}
    )
    if metrics["languages"] > max_languages:
        raise ValueError(f"More than {max_languages} languages")
    table = materialized.toArrow().sort_by(
        [("lang", "ascending"), ("pos", "ascending")]
    )
    prototypes = table[2].to_numpy().reshape(-1, profiles.dimensions)
    is_nonzero = prototypes.any(axis=1)
    languages = (
        table["lang"].unique().filter(pa.array(is_nonzero, pa.bool_())).to_pylist()
    )
    return LanguageModel(profiles, languages, _l2_normalize(prototypes[is_nonzero]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``.

    Predictions use only the text, untruncated. Negative similarities are clipped to 0, and ties go
    to the first language. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if the model is empty. Duplicate rows and null ids are preserved, and empty input
    returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_rows=_TEXTS_PER_BATCH):
            bundles = model.profiles.bundle(chunk["text"].to_pylist())
            cosines = (_l2_normalize(bundles) @ model.prototypes.T).round(9)
            undetermined = np.where(bundles.any(axis=1), -np.inf, np.inf)
            best = np.column_stack([cosines, undetermined]).argmax(axis=1)
            scores = cosines.max(axis=1, initial=0)
            yield pa.record_batch(
                {"doc_id": chunk[0], "lang_pred": labels[best], "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
