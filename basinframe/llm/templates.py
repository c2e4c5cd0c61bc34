"""Convert texts to hashed token windows, both verbatim and as templates with typed slots."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from basinframe.llm.batches import dictionary_encode_chars, ranks_in_runs

# Spelled-out numbers that appear in questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen"""
# Units of length, mass, volume, time, speed, currency and percentage. Plurals in -s are generated.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro peso rupee degree percent"""
# Abbreviated units, and those with irregular plurals.
UNIT_FORMS = "mm cm m km ft inch inches foot feet mg g kg oz lb lbs ml l sec min h hr hrs mph kph"
# Words that are often capitalized because they start a sentence, and should not be tagged as names.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate each every find for from he her his how i if
    in is it its of on she so that the their then there these they this to we what when where which
    while who why with you"""

_GAP, _LETTER, _DIGIT, _SIGN, _IDEOGRAPH, _POINT = range(6)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SlotType(IntEnum):
    """The type of placeholder that replaces a token in a template."""

    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class Tokens(NamedTuple):
    """Ordered tokens of several texts: text index, case-insensitive hash and slot type."""

    text: np.ndarray
    value: np.ndarray
    slot: np.ndarray

    def window_hashes(self, widths: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with its sliding-window hashes. Slots are hashed by type only."""
        symbols = np.where(self.slot > 0, self.slot.astype(np.uint64), self.value)
        hashes = np.ones(len(symbols) + 1, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = hashes[:-1] * _ODD_MULTIPLIER + symbols[width - 1 :]
            if width in widths:
                yield width, _mix_bits(hashes)

    def slot_values(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return one row per window, with the value of each slot and 0 for literal tokens."""
        indices = starts[:, None] + np.arange(width)
        return np.where(self.slot[indices] > 0, self.value[indices], 0).view(np.int64)


def build_token_views(texts: Sequence[str]) -> dict[str, Tokens]:
    """Build the ``verbatim`` and ``template`` token views. Both ignore case and punctuation.

    A token is a run of letters, a number such as 1,250.5, a currency or percent sign, or one
    ideograph. A name is a capitalized word that is not a common sentence opener. In a template,
    adjacent slots of the same type, as in "Mary Ann" or "twenty five", are merged into one.
    """
    text_indices, hashes, slots = _tokenize(texts)
    for slot_type, words in [
        (SlotType.NONE, SENTENCE_OPENERS),
        (SlotType.NUMBER, NUMBER_WORDS),
        (
            SlotType.UNIT,
            " ".join([UNIT_FORMS, *(f"{unit} {unit}s" for unit in UNIT_WORDS.split())]),
        ),
    ]:
        slots[_find_member_indices(hashes, _tokenize([words]).value)] = slot_type
    is_start = slots == SlotType.NONE
    is_start[:1] = True
    is_start[1:] |= (slots[1:] != slots[:-1]) | (text_indices[1:] != text_indices[:-1])
    starts = np.flatnonzero(is_start)
    return {
        "verbatim": Tokens(text_indices, hashes, np.zeros_like(slots)),
        "template": Tokens(
            text_indices[starts], np.add.reduceat(hashes, starts), slots[starts]
        ),
    }


def _tokenize(texts: Sequence[str]) -> Tokens:
    # ß uppercases to SS, so both must normalize to the same form.
    normalized = [
        unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
    ]
    alphabet, codes = dictionary_encode_chars(" ".join(["", *normalized, " "]))
    kind = np.array(list(map(_character_kind, alphabet)), np.uint8)[codes]
    separators = np.flatnonzero(kind == _POINT)
    in_number = (kind[separators - 1] == _DIGIT) & (kind[separators + 1] == _DIGIT)
    kind[separators] = np.where(in_number, _DIGIT, _GAP)

    boundaries = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] >= _SIGN)) + 1
    is_token = kind[boundaries[:-1]] != _GAP
    starts = boundaries[:-1][is_token]
    sizes = np.diff(boundaries)[is_token]
    char_hashes = _mix_bits(
        np.array([ord(char.casefold()[0]) for char in alphabet], np.uint64)
    )
    weights = (
        _mix_bits(np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64) << 32) | 1
    )
    weighted = char_hashes[codes[kind != _GAP]] * weights[ranks_in_runs(sizes)]
    token_hashes = np.add.reduceat(weighted, np.cumsum(sizes) - sizes)

    is_upper = np.array([char.isupper() for char in alphabet])
    is_capitalized = is_upper[codes[starts]] & ~is_upper[codes[starts + 1]]
    conditions = [kind[starts] == _DIGIT, kind[starts] == _SIGN, is_capitalized]
    slots = np.select(
        conditions, [SlotType.NUMBER, SlotType.UNIT, SlotType.NAME]
    ).astype(np.uint8)
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in normalized)])
    )
    return Tokens(
        np.arange(len(normalized)).repeat(np.diff(offsets)), token_hashes, slots
    )


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    if category == "Sc" or character in "%°":
        return _SIGN
    if character in ".,":
        return _POINT
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _find_member_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of the values found in the small array ``targets``.

    A prefilter on the top 16 bits rules out nearly all non-members.
    """
    prefix_bitmap = np.zeros(1 << 16, bool)
    prefix_bitmap[targets >> 48] = True
    candidate_indices = np.flatnonzero(prefix_bitmap[(values >> 48).view(np.int64)])
    return candidate_indices[np.isin(values[candidate_indices], targets)]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an invertible bit mixer so that every input bit affects every output bit."""
    for shift in (32, 29):
        values = (values ^ values >> shift) * _ODD_MULTIPLIER
    return values ^ values >> 32
