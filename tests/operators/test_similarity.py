import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from basinframe import operators as ops
from basinframe.operators import hashing
from basinframe.operators.tiles import split_into_tiles, pair_tiles_between_groups
from basinframe.runtime import session_settings
from tests.support import NAN, assert_rows, collect_rows, table

KEYS = ["region", "name"]
SIMILARITY_THRESHOLDS = ops.Likeness(min_r=0.99, min_months=60)


def panel(spark, series):
    rows = [
        (*key, date(2010 + month // 12, month % 12 + 1, 1), value)
        for key, values in series.items()
        for month, value in enumerate(values)
    ]
    return table(spark, "region string, name string, m date, x double", rows)


def reference_correlated_pairs(series):
    pdf = pd.DataFrame(series)
    r = pdf.corr(min_periods=60)
    observed = pdf.notna().astype(int)
    overlap = observed.T @ observed
    pairs = combinations(sorted(series), 2)
    return {
        (a, b): (int(overlap[a][b]), float(r[a][b]))
        for a, b in pairs
        if r[a][b] >= 0.99
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.usefixtures("either_plan")
def test_identical_series(spark):
    duplicates = {
        ("r", f"copy{i}"): [1.0, [None, NAN][i % 2], [0.0, -0.0][i % 2]]
        for i in range(7)
    }
    unique = {("r", "shorter"): [1.0, None], ("s", "moved"): [None, 1.0, 0.0]}
    df = panel(spark, duplicates | unique)
    pairs_df = ops.identical_series(df, KEYS, "m", "x", tile_size=2)
    assert_rows(pairs_df, [(*a, *b, 3) for a, b in combinations(duplicates, 2)])
    groups = [(*key, "r", "copy0", 7) for key in duplicates] + [
        (*key, *key, 1) for key in unique
    ]
    assert_rows(ops.identical_series_groups(df, KEYS, "m", "x"), groups)


@pytest.mark.parametrize("gaps", ["few", "scattered", "short_overlap", "every_other"])
def test_near_identical_search_has_no_false_positives_and_high_recall(spark, gaps):
    rng = np.random.default_rng(0)
    series = {("r", "flat"): np.ones(132), ("r", "flat_too"): np.ones(132)}
    for i in range(40):
        rain = rng.gamma(3, size=132)
        correlated = 5 + 2 * (rain + rng.normal(scale=0.11 * rain.std(), size=132))
        if gaps == "short_overlap":
            rain[97:], correlated[:35] = np.nan, np.nan
        elif gaps == "every_other":
            rain[::2], correlated[::2] = np.nan, np.nan
        else:
            correlated[rng.random(132) < (0.03 if gaps == "few" else 0.3)] = np.nan
        series |= {("r", f"n{i}"): rain, ("s", f"n{i}"): correlated}
    series |= {("t", f"copy{i}"): series["r", "n0"] for i in range(3)}

    expected = reference_correlated_pairs(series)
    actual = collect_rows(
        ops.near_identical_series(
            panel(spark, series), KEYS, "m", "x", SIMILARITY_THRESHOLDS, tile_size=2
        )
    )
    assert_rows(
        actual,
        [
            (*pair, *expected[pair[:2], pair[2:]])
            for pair in {row[:4] for row in actual}
        ],
    )
    assert len(expected) > 35 and len(actual) >= 0.9 * len(expected)


@pytest.mark.parametrize("tile_size", [8, 256])
def test_large_near_duplicate_cluster_yields_each_pair_once(spark, tile_size):
    rng = np.random.default_rng(0)
    cluster_base, pair_base = rng.gamma(3, size=(2, 80))
    series = {
        ("r", f"n{i}"): cluster_base + rng.normal(scale=0.15, size=80)
        for i in range(50)
    }
    series |= {
        ("s", "copy"): series["r", "n0"],
        ("s", "one"): pair_base,
        ("s", "two"): 2 * pair_base,
    }
    pairs_df = ops.near_identical_series(
        panel(spark, series), KEYS, "m", "x", SIMILARITY_THRESHOLDS, tile_size=tile_size
    )
    assert_rows(
        pairs_df,
        [
            (*a, *b, *stats)
            for (a, b), stats in reference_correlated_pairs(series).items()
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_redundant_groups_link_transitively_only_in_same_or_adjacent_regions(spark):
    rng = np.random.default_rng(0)
    drift = rng.normal(size=72) + rng.normal(scale=0.1, size=(18, 72)).cumsum(axis=0)
    series = {
        ("aaaabc"[index // 3], f"n{index * 7 % 18}"): row
        for index, row in enumerate(drift)
    }
    series |= {("a", f"copy{i}"): drift[0] for i in range(4)}
    series |= {
        ("far", "copy"): drift[0],
        ("a", "flat"): np.ones(72),
        ("a", "flat_too"): np.ones(72),
    }
    adjacency = [("a", "b"), ("b", "c"), ("c", "unmeasured")]

    edges = [
        (a, b)
        for a, b in reference_correlated_pairs(series)
        if a[0] == b[0] or (a[0], b[0]) in adjacency
    ]
    roots = reference_connected_components(series, edges)
    sizes = Counter(roots.values())
    assert max(sizes.values()) > 15
    groups_df = ops.redundant_series_groups(
        panel(spark, series),
        KEYS,
        "m",
        "x",
        SIMILARITY_THRESHOLDS,
        region="region",
        neighbours=table(spark, "a string, b string", adjacency),
        tile_size=4,
    )
    assert_rows(groups_df, [(*key, *root, sizes[root]) for key, root in roots.items()])


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_connected_components_on_path_and_star_graphs(spark, batch_rows):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path_nodes),
        *[(199, leaf) for leaf in range(100, 130)],
        (7, 7),
        (300, 300),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        components_df = ops.connected_components(
            table(spark, "a int, b int", edges * 2)
        )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def generate_seasonal_rain(num_series, missing_rate=0.0, seed=0):
    """Generate rainfall series with shared seasonality and independent noise."""
    rng = np.random.default_rng(seed)
    rain = (3 + 2 * np.sin(np.arange(132) * np.pi / 3)) * rng.gamma(
        9, 1 / 9, (num_series, 132)
    )
    return np.where(rng.random(rain.shape) < missing_rate, np.nan, rain)


def make_series_table(spark, matrix):
    observed = ~np.isnan(matrix)
    rows = [
        (i, np.flatnonzero(mask), row[mask])
        for i, (row, mask) in enumerate(zip(matrix, observed))
    ]
    return table(spark, "id int, months array<int>, values array<double>", rows)


@pytest.mark.parametrize(
    "gaps", ["one_side", "thin_stretches", "short_overlap", "seasons_alone"]
)
def test_hashing_has_high_recall_across_missing_data_patterns(spark, gaps):
    rng, num_pairs = np.random.default_rng(1), 3000
    left = generate_seasonal_rain(num_pairs)
    if gaps == "seasons_alone":
        left = np.tile(left[:, :12], 11)
    right = left + rng.normal(scale=0.11, size=left.shape) * left.std(
        axis=1, keepdims=True
    )
    if gaps == "one_side":
        right[rng.random(right.shape) < 0.3] = np.nan
    elif gaps == "thin_stretches":
        left[:, 20::3], right[:, :20] = np.nan, np.nan
    elif gaps == "short_overlap":
        left[:, 97:], right[:, :35] = np.nan, np.nan
    series_df = make_series_table(
        spark, np.concatenate([left, right, generate_seasonal_rain(1200, seed=2)])
    )
    cells_df = hashing.assign_candidate_cells(series_df, SIMILARITY_THRESHOLDS, 256)
    actual = collect_rows(
        hashing.verify_candidate_pairs(cells_df, SIMILARITY_THRESHOLDS).where(
            f"abs(a - b) = {num_pairs}"
        )
    )
    is_match = pd.DataFrame(left).corrwith(pd.DataFrame(right), axis=1) >= 0.99
    assert not cells_df.where("band > 0").isEmpty()
    assert (
        len({min(a, b) for a, b, *_ in actual})
        == len(actual)
        >= 0.9 * is_match.sum()
        > 2000
    )


def test_candidate_pair_count_grows_subquadratically(spark):
    def count_candidate_pairs(num_series):
        cells_df = hashing.assign_candidate_cells(
            make_series_table(spark, generate_seasonal_rain(num_series, 0.1)),
            SIMILARITY_THRESHOLDS,
            256,
        )
        sizes = Counter(collect_rows(cells_df.select("cell", "is_left")))
        return sum(
            size * sizes[cell, False]
            for (cell, is_left), size in sizes.items()
            if is_left
        )

    assert count_candidate_pairs(16_000) < 8**1.5 * count_candidate_pairs(2000)


def test_tile_pairs_of_a_skewed_group_are_distributed_across_partitions(spark):
    members_df = table(
        spark, "group int, member struct<id: int>", [(n, {"id": n}) for n in range(400)]
    )
    for edges in ([(n, 0) for n in range(1, 400)], [(0, n) for n in range(1, 400)]):
        tile_pairs_df = pair_tiles_between_groups(
            split_into_tiles(members_df), table(spark, "a int, b int", edges)
        )
        partition_sizes = Counter(
            collect_rows(tile_pairs_df.selectExpr("spark_partition_id()"))
        )
        assert partition_sizes.total() == 399 and max(partition_sizes.values()) < 150
