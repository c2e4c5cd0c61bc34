"""Connect 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two fingerprints within the distance are within the threshold in at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such allocation is
exact, so each fingerprint uses its cheapest one: it skips partitions where it falls in a hot bucket
and probes a larger radius in the others. Statistics affect only the cost, never the matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import PerWorker, ranks_in_runs, run_starts, chunk_bounds
from basinframe.operators.components import merge_components
from basinframe.operators.tiles import assign_join_cells
from basinframe.runtime import materialize_with_metrics

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_MAX_PROBE_RADIUS = 3
_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 1 << 19
# The bit positions in each partition of a fingerprint.
Partitions = list[list[int]]


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    *,
    n_partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect all ``fingerprint`` pairs within ``distance``.

    Fingerprints are deduplicated first, and each task returns a spanning forest of its verified
    pairs to avoid a quadratic number of edges per cluster. Buckets larger than ``tile_rows`` are
    split into tiles for separate tasks. By default, larger tables get fewer, wider bit partitions.
    """
    if not 0 <= distance < 64:
        raise ValueError("The distance lies between 0 and 63 bits")
    if n_partitions is not None and n_partitions not in _candidate_partition_counts(
        distance
    ):
        raise ValueError(
            f"Partitions must be in {_candidate_partition_counts(distance)}"
        )
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), {"rows": F.count("*")}
    )
    count = max(metrics["rows"], 1)
    cooccurrence = (
        _sum_count_vectors(distinct, _count_bit_pairs, 64 * 64).reshape(64, 64) / count
    )
    partitions = group_bits(
        cooccurrence, n_partitions or _choose_partition_count(count, distance)
    )
    blocks = [block for bits in partitions for block in _split_bit_blocks(bits)]
    size = len(blocks) << _HISTOGRAM_BITS
    histograms = _sum_count_vectors(
        distinct, lambda values: _build_histograms(values, blocks), size
    )
    planner = PerWorker(
        fingerprints.sparkSession,
        lambda args: ProbePlanner(*args),
        (partitions, histograms, distance),
    )

    def to_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.get().entries(batch["fingerprint"].to_numpy())

    entries = distinct.mapInArrow(
        to_entries, "bucket long, probe boolean, fingerprint long"
    )
    tiled = assign_join_cells(
        entries, "bucket", "probe", F.xxhash64("fingerprint"), tile_rows
    )
    cells = tiled.select("cell", "probe", "fingerprint").repartition("cell")

    def to_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            yield _verify_candidates(
                *(column.to_numpy() for column in table.columns), distance
            )

    return cells.sortWithinPartitions("cell", "probe").mapInArrow(
        to_edges, "a long, b long"
    )


def group_bits(cooccurrence: np.ndarray, n_partitions: int) -> Partitions:
    """Group correlated bits into partitions, given the fraction of rows with each bit pair set.

    This concentrates the skew in a few partitions, which fingerprints in hot buckets can skip.
    """
    mean = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    affinity = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(stddev, stddev)
    unused, partitions = list(range(64)), []
    for width in map(len, np.array_split(range(64), n_partitions)):
        bits: list[int] = []
        while len(bits) < width:
            bits.append(
                unused.pop(
                    affinity[np.ix_(unused, bits or unused)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by partition and row.

    ``costs`` is indexed by partition, threshold and row. A threshold of t uses t + 1 of
    ``distance + 1`` units, and -1 costs nothing. ``min_cost[u]`` is the minimum cost of allocating
    u units to the partitions processed so far.
    """
    rows = np.arange(costs.shape[2])
    min_cost = np.full((distance + 2, len(rows)), np.inf)
    min_cost[0], choices = 0, []
    for cost in costs:
        options = np.full((len(cost) + 1, *min_cost.shape), np.inf)
        options[0] = min_cost
        for units in range(1, len(options)):
            options[units, units:] = min_cost[:-units] + cost[units - 1]
        choices.append(options.argmin(axis=0))
        min_cost = options.min(axis=0)
    remaining = np.full(len(rows), distance + 1)
    thresholds = []
    for choice in reversed(choices):
        thresholds.append(choice[remaining, rows] - 1)
        remaining = remaining - choice[remaining, rows]
    return np.array(thresholds[::-1])


class ProbePlanner:
    """Estimates candidates from histograms of up to 16 bits and emits index and probe entries."""

    def __init__(
        self, partitions: Partitions, histograms: np.ndarray, distance: int
    ) -> None:
        self.partitions = partitions
        self.distance = distance
        self.reach = min(distance, _MAX_PROBE_RADIUS)
        tables = iter(histograms.reshape(-1, 1 << _HISTOGRAM_BITS))
        self.count = max(histograms[: 1 << _HISTOGRAM_BITS].sum(), 1)
        self.rings = [
            [self._rings(next(tables), len(block)) for block in _split_bit_blocks(bits)]
            for bits in partitions
        ]
        self.flips = {
            len(bits): _flip_masks(len(bits), self.reach) for bits in partitions
        }

    def _rings(self, histogram: np.ndarray, width: int) -> np.ndarray:
        """Return the fraction of fingerprints at each exact distance from each block value."""
        values = np.arange(1 << width)
        fractions = np.zeros((self.reach + 1, len(values)))
        fractions[0] = histogram[: len(values)] / self.count
        for bit in range(width):
            fractions[1:] += fractions[:-1, values ^ 1 << bit]
        return fractions

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Allocate thresholds per fingerprint, treating a partition's blocks as independent."""
        costs = []
        for bits, tables in zip(self.partitions, self.rings):
            pmf, *others = (
                t[:, _gather_bits(values, b)]
                for b, t in zip(_split_bit_blocks(bits), tables)
            )
            for other in others:
                pmf = np.array(
                    [(pmf[: d + 1] * other[d::-1]).sum(0) for d in range(len(pmf))]
                )
            probes = np.array(
                [[_hamming_ball_size(len(bits), radius)] for radius in range(len(pmf))]
            )
            costs.append(self.count * pmf.cumsum(axis=0) + _PROBE_COST * probes)
        return allocate_thresholds(np.array(costs), self.distance)

    def entries(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and any probe entries for every partition."""
        for partition_id, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(values))
        ):
            buckets = partition_id << 32 | _gather_bits(values, bits)
            yield _build_entries(buckets, False, values)
            for radius in range(self.reach + 1):
                masks = self.flips[len(bits)][: _hamming_ball_size(len(bits), radius)]
                rows = np.flatnonzero(thresholds == radius)
                for start, stop in chunk_bounds(
                    np.full(len(rows), len(masks)), _ROWS_PER_BATCH
                ):
                    chunk_rows = rows[start:stop]
                    probe_buckets = (buckets[chunk_rows, None] ^ masks).ravel()
                    yield _build_entries(
                        probe_buckets, True, values[chunk_rows].repeat(len(masks))
                    )


def _build_entries(
    buckets: np.ndarray, is_probe: bool, values: np.ndarray
) -> pa.RecordBatch:
    probe_flags = np.full(len(values), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "probe": probe_flags, "fingerprint": values}
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_cell_start = run_starts(batch["cell"].to_numpy())[-1]
        if last_cell_start and sum(map(len, buffered)) >= _ROWS_PER_BATCH // 8:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_cell_start)])
            buffered, batch = [], batch.slice(last_cell_start)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _verify_candidates(
    cells: np.ndarray, is_probe: np.ndarray, values: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Compare probes with the preceding index entries in their cell and return cluster edges."""
    starts = run_starts(cells)
    probes = np.flatnonzero(is_probe)
    cell_idx = np.searchsorted(starts, probes, "right") - 1
    offsets = starts[cell_idx]
    sizes = np.add.reduceat(~is_probe, starts, dtype=np.int64)[cell_idx]
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = values.view(np.uint64)
    for start, stop in chunk_bounds(sizes, _ROWS_PER_BATCH):
        chunk_sizes = sizes[start:stop]
        a = probes[start:stop].repeat(chunk_sizes)
        b = offsets[start:stop].repeat(chunk_sizes) + ranks_in_runs(chunk_sizes)
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= distance
        roots = merge_components(roots, node_ids[a[is_match]], node_ids[b[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[non_roots], "b": distinct[roots[non_roots]]})


def _sum_count_vectors(
    df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum count vectors of length ``size`` over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"slot": np.flatnonzero(total), "n": total[total > 0]})

    sums = (
        df.mapInArrow(sum_partition, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(64) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _build_histograms(values: np.ndarray, blocks: Partitions) -> np.ndarray:
    bins = [
        i << _HISTOGRAM_BITS | _gather_bits(values, block)
        for i, block in enumerate(blocks)
    ]
    return np.bincount(np.concatenate(bins), minlength=len(blocks) << _HISTOGRAM_BITS)


def _gather_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _split_bit_blocks(bits: list[int]) -> Partitions:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set, in ascending order of popcount."""
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for n in range(radius + 1)
            for subset in combinations(bit_masks, n)
        ]
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n) for n in range(radius + 1))


def _candidate_partition_counts(distance: int) -> range:
    min_partitions = max(2, math.ceil((distance + 1) / (_MAX_PROBE_RADIUS + 1)))
    return range(min_partitions, max(min_partitions, distance + 1) + 1)


def _choose_partition_count(n_rows: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(count: int) -> float:
        allocations = np.array_split(range(distance + 1), count)
        probes = sum(
            _hamming_ball_size(64 // count, len(units) - 1) for units in allocations
        )
        return _PROBE_COST * (count + probes) + probes * n_rows / 2 ** (64 / count)

    return min(_candidate_partition_counts(distance), key=estimate_cost)
