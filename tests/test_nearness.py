"""Tests for spatial and fuzzy string matching against brute-force pairwise comparison."""

import math
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from panelspark.operators.components import connected_components
from panelspark.operators.linkage import link_clusters
from panelspark.operators.neighbours import nearest_neighbours
from panelspark.operators.spelling import join_within_one_edit
from tests.support import assert_same_rows


def groups_from_edges(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in group_by_node[source]:
            merged = group_by_node[source] | group_by_node[target]
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def groups_from_labels(df, member_col: str, label_col: str) -> set[frozenset]:
    return {
        frozenset(row[1])
        for row in df.groupBy(label_col).agg(F.collect_list(member_col)).collect()
    }


@pytest.mark.usefixtures("tiny_tasks")
def test_connected_components_handles_chain_star_and_pair(spark):
    chain = [("hot", node, node + 1) for node in range(120)]
    star = [("hot", 500, node) for node in range(501, 540)]
    edges = [
        *chain,
        *star,
        ("hot", 600, 601),
        ("small", -1, -2),
        ("small", -2, -1),
        ("small", -3, -3),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "scope string, source bigint, target bigint"),
        "scope",
    )
    pairs = [edge[1:] for edge in edges]
    assert groups_from_labels(result_df, "node", "component") == groups_from_edges(
        {n for pair in pairs for n in pair}, pairs
    )


def test_link_clusters_handles_dense_clusters_near_threshold(spark):
    rng = Random(2)

    def make_cluster(x: float, y: float, day: int) -> list[tuple]:
        # The points lie on a diagonal, so the bounding boxes of two clusters are much closer than their points.
        return [
            (x + offset, y + 0.6 - offset, day)
            for offset in (rng.uniform(0, 0.6) for _ in range(70))
        ]

    points = [
        *[*make_cluster(0.05, 0.05, 0), *make_cluster(0.77, 0.77, 1)],
        *[
            *make_cluster(0.05, 0.05, 20),
            *make_cluster(0.77, 0.77, 22),
            (0.37, 0.37, 20),
        ],
        *[(5.0, 5.0, day) for day in (0, 2, 4, 7)] * 20,
        *[
            (rng.uniform(-9, -3), rng.uniform(-3, 3), rng.randrange(-9, 9))
            for _ in range(150)
        ],
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
        if math.dist(a[:2], b[:2]) <= 1 and abs(a[2] - b[2]) <= 2
    ]
    rows = [(point_id, "land", *point) for point_id, point in enumerate(points)]
    points_df = spark.createDataFrame(
        rows, "id bigint, scope string, x double, y double, day int"
    )
    result_df = link_clusters(points_df, "id", "scope", ["x", "y"], 1.0, "day", 2)
    assert groups_from_labels(result_df, "id", "cluster") == groups_from_edges(
        range(len(points)), edges
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_neighbours_handles_dense_clusters_duplicates_and_outliers(spark, size):
    rng = Random(size)
    scales = [rng.choice([0, 0, 1e-4, 1, 1, 100]) for _ in range(size)]
    points = {
        f"p{i:03d}": [50 + rng.gauss(0, scale) for _ in range(3)]
        for i, scale in enumerate(scales)
    }
    points_df = spark.createDataFrame(
        [(point_id, *coords) for point_id, coords in points.items()],
        "id string, x double, y double, z double",
    )
    expected = [
        (point_id, rank, other_id, distance)
        for point_id, coords in points.items()
        for rank, (distance, other_id) in enumerate(
            sorted(
                (math.dist(coords, other_coords), other_id)
                for other_id, other_coords in points.items()
                if other_id != point_id
            )[:5],
            start=1,
        )
    ]
    assert_same_rows(nearest_neighbours(points_df, "id", ["x", "y", "z"], 5), expected)


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    names = [
        ("".join(letters),)
        for length in range(5)
        for letters in product("aé ", repeat=length)
    ]
    left_df = spark.createDataFrame(names, "one string")
    right_df = spark.createDataFrame(names, "other string")
    pairs_df = spark.createDataFrame(
        [(*left, *right) for left, right in product(names, repeat=2)],
        "one string, other string",
    )
    expected_df = pairs_df.withColumn("distance", F.levenshtein("one", "other")).filter(
        "distance <= 1"
    )
    assert_same_rows(
        join_within_one_edit(left_df, right_df, "one", "other"), expected_df
    )
