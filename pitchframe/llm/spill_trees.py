"""A forest of random-projection spill trees, built a few levels per pass over all vectors.

See Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004. Each tree recursively
splits a label's vectors with random hyperplanes, and vectors near a hyperplane are assigned to both sides.

Embeddings often share a dominant direction, so hyperplanes through the origin separate them poorly. Each oversized
cell is therefore sampled to choose the spill margin, the number of levels and whether its hyperplanes pass through
the origin or its centroid. Sampling only affects the structure of the index; every vector is indexed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import product
from operator import attrgetter
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import mix64
from pitchframe.llm.tasks import map_each_group, map_partitions
from pitchframe.operators.joins import lookup_aggregates, union_all
from pitchframe.sources.scratch import materialize

_NUM_DIRECTIONS = 4096
_VECTOR_BATCH_SIZE = 512
_TRIAL_PLANES = 64
_SPILL_FACTORS = (1, 1.5, 2, 3, 5)
_MAX_LEVELS_PER_PASS = 48
# Fraction of a tree's remaining false-negative budget that a single pass may use.
_RISK_PER_PASS = 0.75
# A cell is not split if this fraction of its pairs match, or if splitting would leave this fraction of the cost.
_DENSE_FROM, _FUTILE_FROM = 0.25, 0.8


@dataclass(frozen=True)
class ForestConfig:
    """Index settings. ``spill`` is the minimum margin on each side of a hyperplane, relative to the max link distance.

    The margin is widened until a typical pair at the similarity threshold shares a leaf in at least one tree with
    probability ``min_recall``. Each split is planned from about ``sample_size`` of the cell's vectors.
    """

    trees: int = 8
    max_leaf: int = 512
    spill: float = 0.25
    min_recall: float = 0.99
    sample_size: int = 64
    seed: int = 0

    @property
    def risk(self) -> float:
        """The negative log of the per-tree recall required to reach ``min_recall``."""
        return -math.log(1 - (1 - self.min_recall) ** (1 / self.trees))


class SplitPlan(NamedTuple):
    """A plan to split a cell ``levels`` deep, with its miss ``risk`` and its cost in ``blocks`` compared per vector."""

    blocks: float
    centre: np.ndarray
    margin: float
    levels: int
    risk: float


def assign_leaves(
    nodes: DataFrame, min_cosine: float, forest: ForestConfig
) -> DataFrame:
    """Return a row for each ``node`` and leaf ``cell`` containing it, with the leaf ``size``. Singletons are dropped.

    ``nodes`` holds each node's ``label``, ``embedding`` and a ``digest`` of both, used for deterministic sampling.
    """
    roots = [
        F.xxhash64(F.lit(forest.seed), F.lit(tree), "label", F.size("embedding"))
        for tree in range(forest.trees)
    ]
    members = nodes.select(
        "node", F.hash("digest").alias("draw"), F.explode(F.array(*roots)).alias("cell")
    )
    members = members.withColumn("risk_left", F.lit(forest.risk))
    vectors = nodes.select("node", "embedding")
    plan_cell = partial(_plan_cell, min_cosine=min_cosine, forest=forest)
    descend = partial(_descend, seed=forest.seed)

    leaves = []
    while True:
        members = materialize(
            lookup_aggregates(members, members, ["cell"], size=F.count("*"))
        )
        leaves.append(members.filter(F.col("size").between(2, forest.max_leaf)))
        oversized = members.filter(F.col("size") > forest.max_leaf)
        if oversized.isEmpty():
            return union_all(leaves).select("node", "cell", "size")
        sample = materialize(
            oversized.filter(
                F.pmod(F.xxhash64("draw", "cell"), "size") < forest.sample_size
            )
        )
        schema = "cell bigint, centre array<float>, margin double, levels bigint, risk_left double"
        splits = materialize(
            map_each_group(
                sample.join(vectors, "node"), "cell", plan_cell, schema, order=["draw"]
            )
        )
        leaves.append(oversized.join(splits, "cell", "left_anti"))

        node_cells = (
            oversized.groupBy("node", "draw")
            .agg(F.collect_list("cell").alias("cell"))
            .join(vectors, "node")
        )
        node_splits = node_cells.withColumn("cell", F.explode("cell")).join(
            splits, "cell"
        )
        members = materialize(
            map_partitions(
                node_splits,
                descend,
                "node bigint, draw int, cell bigint, risk_left double",
            )
        )


def find_best_split(
    sample: np.ndarray,
    cell_size: int,
    risk_budget: float,
    min_cosine: float,
    forest: ForestConfig,
) -> SplitPlan | None:
    """Return the cheapest split based on a sample of a cell's unit vectors, or None if splitting is not worthwhile."""
    off_diagonal = ~np.eye(len(sample), dtype=bool)
    if (
        len(sample) < 2
        or (sample @ sample.T >= min_cosine)[off_diagonal].mean() >= _DENSE_FROM
    ):
        return None
    # Target half-full leaves so that most do not need another pass.
    unsplit_cost = 2 * cell_size / forest.max_leaf
    distance = max_link_distance(min_cosine)

    def iter_candidate_splits(centre: np.ndarray, spill: float) -> Iterator[SplitPlan]:
        projections = (sample - centre) @ directions(len(centre), forest.seed)[
            :_TRIAL_PLANES
        ].T
        sides = np.hstack(
            [projections < spill * distance, projections >= -spill * distance]
        ).astype(float)
        shared_sides = sides @ sides.T / _TRIAL_PLANES
        shared_cells = np.ones(off_diagonal.shape)
        level_risk = _risk_per_level(
            distance, spill, np.median(np.linalg.norm(sample - centre, axis=1))
        )
        for levels in range(
            1, int(min(_MAX_LEVELS_PER_PASS, risk_budget / level_risk)) + 1
        ):
            shared_cells *= shared_sides
            collision_cost = unsplit_cost * shared_cells.mean(
                axis=1, where=off_diagonal
            )
            blocks = np.maximum(shared_cells.diagonal(), collision_cost).mean()
            yield SplitPlan(
                blocks, centre, spill * distance, levels, levels * level_risk
            )

    centres = (np.zeros(sample.shape[1]), sample.mean(axis=0))
    spills = (forest.spill * f for f in _SPILL_FACTORS)
    splits = (
        split
        for params in product(centres, spills)
        for split in iter_candidate_splits(*params)
    )
    viable_splits = (
        split for split in splits if split.blocks < _FUTILE_FROM * unsplit_cost
    )
    return min(viable_splits, key=attrgetter("blocks"), default=None)


def max_link_distance(min_cosine: float) -> float:
    """Convert a cosine similarity threshold to the maximum Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


def split_batches_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
                yield batch.take(rows[start : start + _VECTOR_BATCH_SIZE])


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=2)
def directions(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (_NUM_DIRECTIONS, dimensions)
    )


def _risk_per_level(distance: float, spill: float, radius: float) -> float:
    """Return a bound on the risk that one hyperplane separates two vectors at ``radius`` from the split centre."""
    gap, normal = 2 * spill, NormalDist()
    separation_prob = (
        normal.pdf(0)
        / max(radius, 1e-12)
        * distance
        * 2
        * (normal.pdf(gap) - gap * normal.cdf(-gap))
    )
    return -math.log1p(-min(max(separation_prob, 1e-12), 0.999))


def _plan_cell(
    sample: pa.Table, min_cosine: float, forest: ForestConfig
) -> Iterator[dict]:
    cell, cell_size, risk_left = (
        sample[name][0].as_py() for name in ("cell", "size", "risk_left")
    )
    if split := find_best_split(
        to_unit_vectors(sample["embedding"]),
        cell_size,
        _RISK_PER_PASS * risk_left,
        min_cosine,
        forest,
    ):
        split_fields = {
            "centre": split.centre.astype(np.float32),
            "margin": split.margin,
            "levels": split.levels,
        }
        yield {
            name: [value]
            for name, value in {
                "cell": cell,
                **split_fields,
                "risk_left": risk_left - split.risk,
            }.items()
        }


def _descend(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[dict]:
    """Route each vector down the planned number of levels from its cell. The cell id selects the hyperplane."""
    for batch in split_batches_by_dimension(batches):
        vectors = to_unit_vectors(batch["embedding"])
        vectors -= pc.list_flatten(batch["centre"]).to_numpy().reshape(vectors.shape)
        margins = batch["margin"].to_numpy()
        levels = batch["levels"].to_numpy()
        rows, cells = np.arange(len(batch)), batch["cell"].to_numpy().view(np.uint64)
        for level in range(1, levels.max() + 1):
            projections = np.einsum(
                "ij,ij->i",
                vectors[rows],
                directions(vectors.shape[1], seed)[cells % _NUM_DIRECTIONS],
            )
            parents, sides = np.nonzero(
                np.stack(
                    [projections < margins[rows], projections >= -margins[rows]], axis=1
                )
            )
            rows, cells = rows[parents], mix64(
                mix64(cells[parents]) + sides.astype(np.uint64)
            )
            is_done = levels[rows] == level
            node, draw, risk_left = (
                batch[name].take(rows[is_done])
                for name in ("node", "draw", "risk_left")
            )
            yield {
                "node": node,
                "draw": draw,
                "cell": cells[is_done].view(np.int64),
                "risk_left": risk_left,
            }
            rows, cells = rows[~is_done], cells[~is_done]
