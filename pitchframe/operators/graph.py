"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed every few iterations to keep query plans short and make recovery from
executor loss cheap. Callers pass edges already aggregated per node pair, and each iteration partially
aggregates a node's messages before the shuffle, so a high-degree node's edges never end up in a single task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.iteration import iterate_with_checkpoints
from pitchframe.operators.joins import (
    lookup_join,
    lookup_aggregates,
    union_all,
    anti_join,
)
from pitchframe.sources.scratch import materialize

_STEPS_BY_ID = 2


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from directed edges (``source``, ``target``, ``weight``).

    A score is the sum of incoming contributions plus a uniform base score that accounts for teleportation
    and dangling nodes. The base is modelled as a virtual node with a null id, so each iteration is a single
    join and sum, with no global aggregate that all tasks would have to wait for.
    """
    node_count = max(nodes.count(), 1)
    edges = materialize(edges)
    share = damping * F.col("weight") / F.col("outgoing")
    links = lookup_aggregates(
        edges, edges, ["source"], outgoing=F.sum("weight")
    ).withColumn("share", share)
    dangling_nodes = anti_join(
        nodes, ["node"], edges.select("source").distinct(), ["source"]
    )
    to_base = dangling_nodes.select(
        F.col("node").alias("source"), F.lit(damping / node_count).alias("share")
    )
    transitions = union_all([links.select("source", "target", "share"), to_base])

    # Each node also propagates its base score. The zero-weight transition keeps the base row in every iteration.
    base = nodes.sparkSession.sql("SELECT CAST(NULL AS bigint) AS target, 0D AS share")
    from_base = (
        union_all([transitions, base])
        .groupBy("target")
        .agg(F.sum("share").alias("share"))
    )
    transitions = materialize(union_all([transitions, from_base]))

    def propagate_scores(scores: DataFrame) -> DataFrame:
        teleport = F.when(F.isnull("target"), (1 - damping) / node_count).otherwise(0.0)
        contributions = transitions.join(scores, F.expr("source <=> node")).groupBy(
            "target"
        )
        return contributions.agg(F.expr("sum(share * amount)") + teleport).toDF(
            "node", "amount"
        )

    initial_scores = materialize(
        base.select("target", F.lit(1 / node_count)).toDF("node", "amount")
    )
    scores = iterate_with_checkpoints(
        initial_scores, propagate_scores, iterations, write_every=5
    )
    base_score = scores.filter("node IS NULL").agg(F.sum("amount")).scalar()
    score = F.coalesce("amount", F.lit(0.0)) + base_score
    return nodes.join(scores, "node", "left").select("node", score.alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` from undirected edges (``source``, ``target``).

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours. This
    shrinks any graph by a constant factor on average, so even a long chain converges quickly (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The first iterations compare raw ids
    instead, which collapses a star centred on its lowest id in one pass, whereas hashing only halves it.
    """
    contractions = []
    for iteration in count():
        canonical_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(canonical_edges.filter("source <> target").distinct())
        if edges.isEmpty():
            break
        rank_expr = (
            "{}" if iteration < _STEPS_BY_ID else f"xxhash64({iteration}, {{}})"
        ).format
        leader_expr = (
            f"if({rank_expr('source')} < {rank_expr('target')}, source, target)"
        )
        candidates = edges.selectExpr(
            "explode(array(source, target)) AS node", f"{leader_expr} AS leader"
        )
        leaders = candidates.groupBy("node").agg(
            F.expr(f"min_by(leader, {rank_expr('leader')}) AS component")
        )
        contractions.append(materialize(leaders))
        edges = _relabel(
            _relabel(edges, "source", contractions[-1]), "target", contractions[-1]
        )

    labels = None
    for mapping in [
        *reversed(contractions),
        nodes.selectExpr("node", "node AS component"),
    ]:
        labels = mapping if labels is None else _relabel(mapping, "component", labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    df = lookup_join(df, [column], labels, ["node"], label="component")
    return df.withColumn(column, F.coalesce("label", column)).drop("label")
