import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.hamming import (
    ProbePlanner,
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows, collect_rows, table


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find(a), find(b)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_hamming_pairs(values, max_distance):
    bits = np.array(values).astype(np.uint64)
    return zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance))


def make_clustered_fingerprints():
    """Generate chains of near-duplicates and a dense cluster varying in 18 non-adjacent bits."""
    rng = np.random.default_rng(0)
    values = rng.integers(2**64, size=100, dtype=np.uint64).tolist()
    for _ in range(500):
        flips = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in flips)
        )
    for mask in rng.random((400, 18)) < 0.5:
        values.append(sum(1 << 3 * bit for bit in np.flatnonzero(mask).tolist()))
    return np.array(values, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "distance, partitions", [(3, 4), (3, 3), (3, 2), (0, None), (5, None)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, partitions):
    values = make_clustered_fingerprints()
    fingerprints = table(spark, "fingerprint long", zip(values))
    edges = collect_rows(
        find_hamming_edges(fingerprints, distance, n_partitions=partitions, tile_rows=8)
    )
    pairs = [
        (values[a], values[b]) for a, b in brute_force_hamming_pairs(values, distance)
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, pairs)


def test_dense_cluster_produces_sparse_connected_graph(spark):
    values = list(range(2048))
    edges = collect_rows(
        find_hamming_edges(
            table(spark, "fingerprint long", zip(values)), 3, tile_rows=512
        )
    )
    assert set(reference_connected_components(values, edges).values()) == {0}
    assert (
        len(edges)
        < 10 * len(values)
        < len(list(brute_force_hamming_pairs(values, 3))) / 20
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 4, 50)).cumsum(axis=1)
    valid = [
        alloc for alloc in product(range(-1, 4), repeat=3) if sum(alloc) == 3 - 3 + 1
    ]
    for row, actual in enumerate(allocate_thresholds(costs, 3).T):
        total_costs = {
            alloc: sum(costs[p, t, row] for p, t in enumerate(alloc) if t >= 0)
            for alloc in valid
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_planner_skips_partition_when_fingerprint_is_in_hot_bucket():
    histograms = np.ones((4, 1 << 16))
    histograms[0] = 0
    histograms[0, 0] = 1 << 16
    planner = ProbePlanner(np.arange(64).reshape(4, 16).tolist(), histograms.ravel(), 3)
    hot_thresholds, cold_thresholds = planner.thresholds(np.array([0, -1])).T.tolist()
    assert hot_thresholds[0] == -1 and sorted(hot_thresholds[1:]) == [0, 0, 1]
    assert cold_thresholds == [0, 0, 0, 0]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(2, size=(2000, 64)).astype(float)
    bits[:, ::4] = bits[:, :1]
    partitions = group_bits(bits.T @ bits / len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(partitions, [])) == list(range(64))


def test_sample_components_match_brute_force(spark, data_dir):
    ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = brute_force_hamming_pairs(np.array(fingerprints, np.uint64), 3)
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in pairs]
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert_rows(jobs.simhash_components(spark, data_dir), expected)


def test_assigns_group_to_every_edge_case_row(spark):
    actual = collect_rows(
        llm.near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (n, plain_fingerprint(t), n if (t or "").strip() else 0)
        for n, t in EDGE_CASE_ROWS
    ]
    assert_rows([(n, value % 2**64, group) for n, value, group in actual], expected)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, either_plan):
    long_text = generate_text(7, 5000)
    rows = [
        *EDGE_CASE_ROWS,
        (61, long_text),
        (60, long_text + " more"),
        (None, long_text),
        (62, "ONE"),
    ]
    docs = make_documents(spark, rows)
    deduplicated = llm.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2)} | {
        (60, long_text + " more")
    }
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_deduplication_handles_empty_input(spark):
    assert llm.drop_near_duplicates(make_documents(spark, [])).isEmpty()
