import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import embedding_dedup, jobs
from pitchframe.llm.embedding_dedup import (
    find_similar_vectors,
    sketch_radius,
    compute_sketches,
)
from pitchframe.llm.spill_trees import ForestConfig, find_best_split
from tests.llm.corpus import expected_component_ids, with_clashing_columns
from tests.support import assert_same_rows, read_table, collect_rows, collect_column

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table))


def brute_force_dedup(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, matrix, labels = (list(column) for column in zip(*rows))
    normalized = np.array(matrix) / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    groups = expected_component_ids(ids, adjacency.tolist())
    return [
        (vec_id, int(n_links), group, vec_id == group)
        for vec_id, n_links, group in zip(ids, adjacency.sum(axis=1), groups)
    ]


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> list[float]:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def make_similar_vectors(
    rng: np.random.Generator, count: int, cosine: float, dimensions: int = 128
) -> np.ndarray:
    """Generate unit vectors whose pairwise cosine similarity is approximately `cosine`."""
    matrix = math.sqrt(cosine) + math.sqrt(1 - cosine) * rng.standard_normal(
        (count, dimensions)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng, rows = np.random.default_rng(0), []
    for pair, vector in enumerate(rng.standard_normal((1_200, 48))):
        neighbour = make_vector_at_cosine(
            rng, vector, 0.980001 if pair < 1_000 else 0.979999
        )
        rows += [(2 * pair, vector.tolist(), 1), (2 * pair + 1, neighbour, 1)]
    links = dict(
        collect_rows(
            find_similar_vectors(
                make_embeddings_df(spark, rows), 0.98, ForestConfig(max_leaf=16)
            ),
            "vec_id",
            "n_links",
        )
    )
    true_links = {vec_id: count for vec_id, count, *_ in brute_force_dedup(rows, 0.98)}
    assert all(links[vec_id] <= count for vec_id, count in true_links.items())
    assert sum(links.values()) >= 0.99 * sum(true_links.values()) == 0.99 * 2_000


def test_large_near_duplicate_cluster_counts_each_pair_once_in_bounded_tiles(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(32)
    matrix = [
        make_vector_at_cosine(rng, centre, rng.uniform(0.985, 1)) for _ in range(300)
    ] + [centre.tolist()] * 200
    matrix += rng.standard_normal((400, 32)).tolist()
    rows = [
        (int(vec_id), vector, int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(900), matrix)
    ]
    tiles, make_tiles = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[0],
    )

    result = find_similar_vectors(
        make_embeddings_df(spark, rows), 0.98, ForestConfig(trees=12, max_leaf=50)
    )

    assert_same_rows(collect_rows(result), brute_force_dedup(rows, 0.98))
    assert max(Counter(collect_column(tiles[0], "tile")).values()) <= 3 * 50


def test_fetches_full_vectors_once_and_only_for_near_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((1_000, 64))
    matrix = [
        *matrix.tolist(),
        *(make_vector_at_cosine(rng, vector, 0.995) for vector in matrix[:100]),
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(matrix)]
    tiles, make_tiles = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[0],
    )

    result = find_similar_vectors(
        make_embeddings_df(spark, rows), 0.98, ForestConfig(max_leaf=200)
    )

    assert_same_rows(collect_rows(result), brute_force_dedup(rows, 0.98))
    assert tiles[0].count() == 200


@pytest.mark.parametrize(
    ("count", "cosine", "most_copies"),
    [(5_000, 0.8, 1), (20_000, 0.8, 1), (5_000, 0.93, 40)],
)
def test_partitions_anisotropic_vectors_with_bounded_replication(
    spark, monkeypatch, record_property, count, cosine, most_copies
):
    rng = np.random.default_rng(count)
    matrix = make_similar_vectors(rng, count, cosine)
    matrix = [
        *matrix,
        *(make_vector_at_cosine(rng, vector, 0.980001) for vector in matrix[:400]),
    ]
    tiles, make_tiles = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiles.append(make_tiles(*args)) or tiles[0],
    )

    result = find_similar_vectors(
        make_embeddings_df(
            spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(matrix)]
        ),
        0.98,
    )

    recall = sum(collect_column(result, "n_links")) / 800
    tile_sizes = np.array([*Counter(collect_column(tiles[0], "tile")).values()])
    replication_factor = tile_sizes.sum() / len(matrix)
    pair_fraction = (tile_sizes**2).sum() / len(matrix) ** 2
    record_property("figures", (recall, replication_factor, pair_fraction))
    assert (
        0.98 <= recall <= 1
        and replication_factor < most_copies
        and (cosine > 0.8 or pair_fraction < 0.01)
    )


def test_sketch_distance_is_within_radius_at_cosine_threshold():
    rng = np.random.default_rng(3)
    matrix = make_similar_vectors(rng, 5_000, 0)

    def compute_distances(others: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            compute_sketches(matrix, seed=0).astype(int)
            - compute_sketches(others, seed=0),
            axis=1,
        )

    for cosine in (0.5, 0.98, 0.99999, 1.0):
        assert compute_distances(
            np.array([make_vector_at_cosine(rng, vector, cosine) for vector in matrix])
        ).max() <= sketch_radius(cosine)
    assert compute_distances(matrix[::-1]).min() > sketch_radius(0.98)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (100 + 2 * i + copy_index, vector, 1)
        for i, vector in enumerate(invalid_vectors)
        for copy_index in (0, 1)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(24, [-1.0, 0.0], 1), (None, [0.0, 1.0], 3)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    chain = [[1e300, -0.0], [1e-300, 0.15e-300], [1.0, 0.3]]
    rows += [(3, chain[0], 1), (2, chain[1], 1), (1, chain[2], 1), (1, chain[2], 1)]
    expected += [(3, 1, 1, False), (2, 3, 1, False), (1, 2, 1, True), (1, 2, 1, True)]
    assert_same_rows(
        collect_rows(
            find_similar_vectors(
                make_embeddings_df(spark, rows), 0.98, ForestConfig(max_leaf=2)
            )
        ),
        expected,
    )


def test_deep_or_narrow_cells_get_more_overlap_and_near_duplicates_are_not_split():
    def plan_split(cosine: float, size: int):
        return find_best_split(
            make_similar_vectors(np.random.default_rng(4), 64, cosine),
            size,
            ForestConfig().risk,
            0.98,
            ForestConfig(),
        )

    wide = plan_split(0, 10**5)
    deep = plan_split(0, 10**12)
    narrow = plan_split(0.9, 10**5)
    assert wide.margin < min(deep.margin, narrow.margin) and wide.levels < deep.levels
    assert (
        max(wide.risk, deep.risk, narrow.risk) <= ForestConfig().risk
        and deep.blocks**4 < 10**12
    )
    assert np.linalg.norm(narrow.centre) > 0.9 and plan_split(0.99, 10**5) is None


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings_df(spark, []), 0.98).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    rows = [
        tuple(row.values()) for row in read_table(data_root / "sf0.1", "embeddings")
    ]
    assert_same_rows(
        collect_rows(jobs.embedding_groups(spark, str(data_root / "sf0.1"))),
        brute_force_dedup(rows, 0.98),
    )
