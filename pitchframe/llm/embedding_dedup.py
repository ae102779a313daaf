"""Near-duplicate vector detection using a forest of random-projection spill trees.

Exact duplicates are merged first, and the remaining vectors are assigned to leaves by ``spill_trees``. Within a
leaf, vectors are compared using compact sketches. Full vectors are fetched only for the resulting clusters, which
are deduplicated across trees and verified by exact cosine similarity. Oversized leaves, such as those with many
near duplicates, are verified in tiles of bounded size. Tasks emit counts and a spanning forest, never the pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import union_trees, mix64, find_run_offsets
from pitchframe.llm.components import with_components
from pitchframe.llm.spill_trees import (
    ForestConfig,
    split_batches_by_dimension,
    directions,
    assign_leaves,
    max_link_distance,
    to_unit_vectors,
)
from pitchframe.llm.tasks import map_each_group, map_groups, map_partitions
from pitchframe.sources.scratch import materialize

# A sketch is a vector's projection onto SKETCH_BYTES random directions, quantised to one byte each. It preserves
# distances regardless of the data distribution, and misses a link at the threshold with probability at most
# SKETCH_MISS_RATE.
SKETCH_BYTES = 32
SKETCH_MISS_RATE = 1e-6

_STEPS_PER_UNIT = 40


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Link rows that have the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    lowest id in its connected component) and ``kept`` (whether that id is its own). Similarities are computed in
    double precision, and there are no false positives.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions never link. Duplicate rows link to each other and share the same
    ``kept`` value. ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives empty output.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    hashes = (
        F.xxhash64(F.lit(field), "label", "embedding").alias(field)
        for field in ("high", "low")
    )
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.when(is_valid, F.struct(*hashes)).alias("digest"),
    )
    rows = rows.withColumn("vec_id", F.col("vec_id").cast("bigint"))

    classes = rows.filter(F.isnotnull("digest")).groupBy("digest", "label", "embedding")
    classes = classes.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()))

    candidates = _find_candidate_cells(
        classes, assign_leaves(classes, min_cosine, forest), min_cosine, forest
    )
    tiles = _tiles(classes, candidates, forest.max_leaf)
    compare_tile = partial(_compare_tile, min_cosine=min_cosine)
    schema = "node bigint, partners bigint, root bigint"
    matches = materialize(
        map_each_group(tiles, "tile", compare_tile, schema, order=["node"])
    )

    neighbour_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = classes.join(neighbour_counts, "node", "left")
    nodes = nodes.selectExpr(
        "node", "digest", "first_id", "coalesce(partners, 0) + copies - 1 AS n_links"
    )
    components = with_components(
        nodes, matches.selectExpr("node AS source", "root AS target")
    )
    result = rows.select("vec_id", "digest").join(components, "digest", "left")
    result = result.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def compute_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    projections = vectors @ directions(vectors.shape[1], seed)[-SKETCH_BYTES:].T
    return np.rint(_STEPS_PER_UNIT * projections).clip(-127, 127).astype(np.int8)


def sketch_radius(min_cosine: float) -> float:
    """Return the distance threshold for the sketches of two linked vectors, allowing for rounding error.

    The squared distance has a chi-squared distribution, whose quantile uses the Wilson-Hilferty approximation.
    """
    stddev = math.sqrt(2 / (9 * SKETCH_BYTES))
    quantile = (
        SKETCH_BYTES
        * (1 - stddev**2 - stddev * NormalDist().inv_cdf(SKETCH_MISS_RATE)) ** 3
    )
    return math.sqrt(
        quantile * ((_STEPS_PER_UNIT * max_link_distance(min_cosine)) ** 2 + 1)
    )


def _find_candidate_cells(
    classes: DataFrame, leaves: DataFrame, min_cosine: float, forest: ForestConfig
) -> DataFrame:
    """Return the cells to verify: clusters of close sketches within small leaves, plus entire oversized leaves."""
    sketch_batches = partial(_sketch_batches, seed=forest.seed)
    sketches = map_partitions(
        classes.select("node", "embedding"),
        sketch_batches,
        "node bigint, sketch binary",
    )
    is_small = F.col("size") <= forest.max_leaf
    leaf_sketches = leaves.filter(is_small).drop("size").join(sketches, "node")
    cluster_sketches = partial(_cluster_sketches, radius=sketch_radius(min_cosine))
    clusters = map_groups(
        leaf_sketches, "cell", cluster_sketches, "node bigint, cell bigint, size bigint"
    )
    return clusters.unionByName(leaves.filter(~is_small))


def _sketch_batches(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[dict]:
    for batch in split_batches_by_dimension(batches):
        yield {
            "node": batch["node"],
            "sketch": list(
                map(bytes, compute_sketches(to_unit_vectors(batch["embedding"]), seed))
            ),
        }


def _cluster_sketches(leaves: pa.Table, radius: float) -> Iterator[dict]:
    """Yield the members of non-singleton clusters. ``cell`` hashes the members, so it is the same in every tree."""
    nodes = leaves["node"].to_numpy().view(np.uint64)
    roots = np.arange(len(leaves))
    sketches = np.frombuffer(b"".join(leaves["sketch"].to_numpy()), np.int8).reshape(
        -1, SKETCH_BYTES
    )
    for start, end in pairwise(find_run_offsets(leaves["cell"].to_numpy())):
        leaf = sketches[start:end].astype(np.float32)
        dot_products = leaf @ leaf.T
        is_close = (
            dot_products.diagonal()[:, None]
            + dot_products.diagonal()
            - 2 * dot_products
            <= radius**2
        )
        roots[start:end] = start + union_trees(
            np.arange(end - start), *np.nonzero(is_close)
        )
    cells = np.zeros_like(nodes)
    np.add.at(cells, roots, mix64(~nodes))
    sizes = np.bincount(roots)[roots]
    in_cluster = sizes > 1
    yield {
        "node": nodes[in_cluster].view(np.int64),
        "cell": cells[roots[in_cluster]].view(np.int64),
        "size": sizes[in_cluster],
    }


def _tiles(classes: DataFrame, candidates: DataFrame, max_leaf: int) -> DataFrame:
    """Replicate each vector to the tiles of its distinct cells. Cells are split into blocks; a tile is a block pair."""
    node_cells = candidates.groupBy("node").agg(
        F.collect_set(F.struct("cell", "size")).alias("cells")
    )
    rows = (
        classes.select("node", "copies", "embedding")
        .join(node_cells, "node")
        .select("*", F.inline("cells"))
    )
    n_blocks = F.ceil(F.col("size") / max_leaf)
    earlier_cells = F.filter("cells.cell", lambda cell: cell < F.col("cell"))
    rows = rows.withColumns(
        {"earlier_cells": earlier_cells, "block": F.pmod(F.xxhash64("node"), n_blocks)}
    )
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    tile = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    return rows.select(
        tile.alias("tile"),
        "block",
        "other",
        "node",
        "copies",
        "embedding",
        "earlier_cells",
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> Iterator[dict]:
    """Yield the tile's neighbour counts and union-find roots. A pair is counted only in its first shared cell."""
    vectors = to_unit_vectors(tile["embedding"])
    adjacency = (vectors @ vectors.T >= min_cosine) & (
        tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
    )
    adjacency = np.triu(adjacency, 1)
    linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    if not len(linked_rows):
        return
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)] & ~_overlap_matrix(
        tile["earlier_cells"].combine_chunks()
    )

    degrees = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    roots = union_trees(np.arange(len(nodes)), *np.nonzero(adjacency))
    yield {
        "node": nodes[degrees > 0],
        "partners": degrees[degrees > 0],
        "root": nodes[roots[degrees > 0]],
    }


def _overlap_matrix(lists: pa.ListArray) -> np.ndarray:
    values, columns = np.unique(pc.list_flatten(lists).to_numpy(), return_inverse=True)
    membership = np.zeros((len(lists), len(values)), dtype=np.float32)
    membership[pc.list_parent_indices(lists).to_numpy(), columns] = 1
    return membership @ membership.T > 0
