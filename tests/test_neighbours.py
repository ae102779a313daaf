import numpy as np
import pytest

from pitchframe.operators import neighbours
from pitchframe.operators.neighbours import nearest_neighbours
from tests.support import assert_same_rows, collect_rows


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    expected = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbour_ids = [
            i for i in np.argsort(distances, kind="stable") if i != point_id
        ][:k]
        expected += [
            (point_id, rank, int(i), float(distances[i]))
            for rank, i in enumerate(neighbour_ids, 1)
        ]
    return expected


def assert_equals_brute_force(spark, points: np.ndarray, k: int = 5) -> None:
    rows = [(point_id, *map(float, point)) for point_id, point in enumerate(points)]
    result = nearest_neighbours(
        spark.createDataFrame(rows, "id long, x double, y double, z double"), k
    )
    assert_same_rows(collect_rows(result), brute_force_neighbours(points, k))


def make_edge_case_points() -> np.ndarray:
    """Generate a Gaussian cloud at the origin, a tight cluster, a line, duplicates, a lattice and distant outliers."""
    rng = np.random.default_rng(0)
    point_sets = [
        rng.normal(0, 1, (300, 3)),
        rng.normal(0.5, 1e-7, (200, 3)),
        rng.random((200, 3)) * [0, 0, 1],
        np.tile([0.0, 0.0, 1.0], (400, 1)),
        rng.integers(0, 3, (100, 3)) / 4,
        rng.normal(0, 1e9, (4, 3)),
    ]
    return rng.permutation(np.vstack(point_sets))


def test_edge_case_points_match_brute_force(spark):
    assert_equals_brute_force(spark, make_edge_case_points())


def test_edge_case_points_match_brute_force_with_low_group_and_broadcast_limits(
    spark, tiny_groups, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MOST_BROADCAST_CELLS", 3_000)
    assert_equals_brute_force(spark, make_edge_case_points(), k=8)


def test_outliers_do_not_inflate_candidate_pairs_or_point_replication(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    main_cluster = rng.normal(0, 1, (3_000, 3))
    outlier_clusters = [rng.normal(20 * i, 4.0**-i, (6, 3)) for i in range(1, 13)]
    points = np.vstack([[[6.0, 0, 0], [0, -7.0, 0]], main_cluster, *outlier_clusters])
    join_sides = []
    make_join_sides = neighbours._searches_and_residents
    monkeypatch.setattr(
        neighbours,
        "_searches_and_residents",
        lambda df: join_sides.extend(make_join_sides(df)) or join_sides,
    )

    assert_equals_brute_force(spark, points)

    queries_df, candidates_df = join_sides
    assert queries_df.select(
        "width"
    ).distinct().count() > 12 and candidates_df.count() < 5 * len(points)
    assert (
        queries_df.filter("id < 2").join(candidates_df, neighbours._CELL).count()
        < len(main_cluster) / 4
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_points(spark, count):
    assert_equals_brute_force(
        spark, np.random.default_rng(count).normal(0, 1, (count, 3))
    )
