"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

The published algorithm replaces one pair at a time, most frequent first. Here each vectorized pass
replaces every occurrence that is more frequent than the two pairs it overlaps. This preserves the
precedence between overlapping pairs and takes a few array passes instead of one step per rule.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from basinframe.llm.batches import run_starts

# A rule is stored as two symbols and a length, so it only saves space with four or more uses.
_MIN_RULE_USES = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.005


class Grammar(NamedTuple):
    """Symbols below ``n_terminals`` are token ids, and ``n_terminals + k`` refers to rule k."""

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int32), self.expansion_lengths]
        )
        symbols = self.sequence
        sizes = lengths[self.sequence]
        offsets = np.cumsum(sizes, dtype=np.int32) - sizes - start
        is_partial = stop - start < sizes.sum()
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A later iteration overwrites each rule symbol with its first token id.
            ids[np.maximum(offsets, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminals] - self.n_terminals
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of token ids into a grammar."""
    sequence = ids.astype(np.int32)
    n_terminals = int(ids.max(initial=0)) + 1
    lengths = np.ones(n_terminals, np.int32)
    lefts, rights = [sequence[:0]], [sequence[:0]]
    positions = np.arange(len(sequence) - 1)
    while len(positions) >= _MIN_RULE_USES:
        ranks = _rank_pairs(sequence, positions, len(lengths))
        replace_idx, rule_ids = _select_replacements(ranks)
        rule_positions = np.empty(rule_ids.max(initial=-1) + 1, np.int64)
        rule_positions[rule_ids] = replace_idx
        lefts.append(sequence[rule_positions])
        rights.append(sequence[rule_positions + 1])
        sequence[replace_idx] = len(lengths) + rule_ids
        lengths = np.concatenate([lengths, lengths[lefts[-1]] + lengths[rights[-1]]])

        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][replace_idx] = False
        keep_idx = np.flatnonzero(keep_mask)
        # A rare pair stays rare, as does any longer pair that spans the same boundary.
        sequence = sequence.take(keep_idx)
        positions = np.flatnonzero((ranks > 0).take(keep_idx[1:] - 1))
        if len(replace_idx) < _MIN_GAIN * len(sequence):
            break
    rules = np.concatenate(lefts), np.concatenate(rights)
    return Grammar(n_terminals, *rules, lengths[n_terminals:], sequence)


def _sorted_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pairs at ``positions`` as integers and return them sorted, with positions."""
    pairs = np.multiply(sequence.take(positions), n_symbols, dtype=np.int64)
    pairs += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if (n_symbols**2).bit_length() + position_bits >= 64:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    # Sorting with the position packed into the low bits is three times as fast as an argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    positions = pairs & ((1 << position_bits) - 1)
    pairs >>= position_bits
    return pairs, positions


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Rank the distinct pairs at ``positions`` from 1 by ascending frequency. Rare pairs get 0."""
    pairs, positions = _sorted_pairs(sequence, positions, n_symbols)
    counts = np.diff(run_starts(pairs), append=len(pairs))
    frequent = np.flatnonzero(counts >= _MIN_RULE_USES)
    pair_ranks = np.zeros(len(counts), np.int32)
    pair_ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = (
        np.arange(len(frequent)) + 1
    )
    ranks = np.zeros(len(sequence) - 1, np.int32)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return ranks


def _select_replacements(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and new rule ids of pairs that are local maxima often enough."""
    positions = _find_local_maxima(ranks)
    pair_ids = ranks.take(positions).astype(np.int64)
    is_frequent = np.bincount(pair_ids) >= _MIN_RULE_USES
    selected = np.flatnonzero(is_frequent.take(pair_ids))
    return positions.take(selected), (np.cumsum(is_frequent) - 1).take(
        pair_ids.take(selected)
    )


def _find_local_maxima(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of local rank maxima, taking every second one in a run of one symbol."""
    padded = np.pad(ranks, 1)
    positions = np.flatnonzero(
        (ranks > 0) & (ranks >= padded[:-2]) & (ranks >= padded[2:])
    )
    is_consecutive = np.diff(positions, prepend=-2) == 1
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) & 1 == 0]


def pack(values: np.ndarray) -> bytes:
    """Bit-pack integers using the bit width of the largest value.

    Layout: the count and the width as little-endian 32-bit integers, one byte plane per full byte
    of the width (least significant first), and one bit plane per remaining bit.
    """
    width = int(values.max(initial=0)).bit_length()
    aligned_width = width - width % 8
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, aligned_width, 8)
    ]
    planes += [
        np.packbits(values & 1 << shift != 0) for shift in range(aligned_width, width)
    ]
    return b"".join([np.array([len(values), width], "<u4"), *planes])


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers serialized by ``pack``."""
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    data = np.frombuffer(packed, np.uint8)[8:]
    values = np.zeros(count, np.int32)
    shift = 0
    while shift < width:
        if width - shift >= 8:
            plane, data, bits = data[:count], data[count:], 8
        else:
            plane = np.unpackbits(data, count=count)
            data = data[(count + 7) // 8 :]
            bits = 1
        values |= plane.astype(np.int32) << shift
        shift += bits
    return values
