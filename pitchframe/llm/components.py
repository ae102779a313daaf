"""Cluster linked groups of exact duplicates into near-duplicate components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.graph import connected_components
from pitchframe.operators.joins import lookup_aggregates
from pitchframe.sources.scratch import materialize


def with_components(duplicate_groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` and a ``component_id``, the component's minimum ``first_id``.

    ``edges`` connect a ``source`` node to a ``target`` node. Convergence is fastest when they form stars centred
    on their lowest nodes. The result is materialized so that a join with the group members can split partitions
    skewed by a very large group.
    """
    labelled = materialize(
        duplicate_groups.join(
            connected_components(duplicate_groups.select("node"), edges), "node"
        )
    )
    return materialize(
        lookup_aggregates(
            labelled, labelled, ["component"], component_id=F.min("first_id")
        )
    )
