"""Mix sources to target weights using pivotal dependent rounding.

See Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998.
A source's target implies a fractional copy count for each of its documents. Fractions are adjusted in pairs
until one is 0 or 1, preserving each document's expected copy count and the source's total word count.
Each group of documents leaves one residual fraction, and the residuals are combined in a tree reduction.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import find_run_offsets
from pitchframe.llm.columns import word_count
from pitchframe.llm.tasks import map_groups
from pitchframe.operators.joins import union_all
from pitchframe.operators.ordered import with_running_totals
from pitchframe.sources.scratch import materialize

_STATE_SCHEMA = """doc_id bigint, source string, size bigint, source_size bigint, target double,
    node bigint, nodes bigint, copies bigint, fraction double"""


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("last")).distinct()
    )
    ranked = with_running_totals(sources, [], ["last", "source"], rank=F.lit(1))
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample, given ``doc_id``, ``source`` and ``text``.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weight``. Each ``target`` is
    capped at ``max_copies`` times its ``source_size``, and the excess is redistributed by weight. A source's
    ``taken`` words (``size`` times ``copies``) differ from its target by less than one of its documents. A task holds
    at most roughly ``fan_in`` documents of a source at once, and the plan is deterministic for a given seed.

    Null sources and ids are treated as regular keys. Rows with the same id and source are merged into one document
    by summing their sizes. Documents without words and sources without a positive weight get no copies. Long texts
    are never truncated, and ties in size are broken by id when pairing documents. Other columns are ignored, and
    empty input returns an empty plan.
    """
    if fan_in < 2:
        raise ValueError("A reduction tree needs a fan-in of at least 2.")
    keys = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
    ]
    doc_sizes = docs.select(*keys, word_count("text").alias("size"))
    doc_sizes = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )

    leaf_count = F.ceil(F.count("*") / fan_in)
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), leaf_count.alias("nodes")
    )
    weights = weights.groupBy(keys[1]).agg(
        F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sources = materialize(_join_on_source(sources, weights).fillna({"weight": 0.0}))
    sources = _with_targets(sources, total_share, max_copies)

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    leaf_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("nodes"))
    initial_state = {
        "node": leaf_id,
        "copies": F.floor(sampling_rate),
        "fraction": sampling_rate - F.floor(sampling_rate),
    }
    rounded = _round_in_tree(
        _join_on_source(doc_sizes, sources).withColumns(initial_state), seed, fan_in
    )
    return rounded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its document's ``copies`` in the plan, preserving all columns."""
    sampled = (
        plan.filter("copies > 0").select("doc_id", "source", "copies").alias("plan")
    )
    join_condition = F.expr(
        "docs.doc_id <=> plan.doc_id AND CAST(docs.source AS string) <=> plan.source"
    )
    replicated_rows = F.array_repeat(
        F.struct("docs.*"), F.col("plan.copies").cast("int")
    )
    return (
        docs.alias("docs")
        .join(sampled, join_condition)
        .select(F.inline(replicated_rows))
    )


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    return df.join(
        source_lookup.withColumnRenamed("source", "key"),
        F.expr("source <=> key"),
        "left",
    ).drop("key")


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size").cast("double") * max_copies
    weighted_sources = sources.filter("weight > 0")
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, next_level = -1.0, 0.0
    while level < next_level:
        level = next_level
        is_capped = cap <= F.col("weight") * level
        totals = weighted_sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        )
        capped_words, uncapped_weight = totals.first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
    target = F.when(
        F.col("weight") > 0, F.least(cap, F.col("weight") * level)
    ).otherwise(0.0)
    return sources.withColumn("target", target).drop("weight")


def _round_in_tree(pending: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round every ``fraction`` by tree reduction. Initially ``node`` is a row's leaf and ``nodes`` its source's leaf count."""
    rounded_dfs = []
    for height in count():
        draw = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(height), "doc_id", "source"), 11
            )
            / 2**53
        )
        pending = pending.withColumns(
            {"group": F.xxhash64("source", "node"), "draw": draw}
        )
        # Sort by descending size so that the final, unpaired draw tends to apply to a short document.
        state = materialize(
            map_groups(
                pending,
                "group",
                _round_groups,
                _STATE_SCHEMA,
                order=[F.desc("size"), "doc_id"],
            )
        )
        rounded_dfs.append(state.filter("fraction = 0"))
        parent_columns = {
            "node": F.floor(F.col("node") / fan_in),
            "nodes": F.ceil(F.col("nodes") / fan_in),
        }
        pending = state.filter("fraction > 0").withColumns(parent_columns)
        if pending.isEmpty():
            return union_all(rounded_dfs)


def _round_groups(table: pa.Table) -> Iterator[dict]:
    sizes, fractions, draws, node_counts = (
        table[name].to_pylist() for name in ("size", "fraction", "draw", "nodes")
    )
    group_offsets = find_run_offsets(table["group"].to_numpy())
    for start, end in zip(group_offsets, group_offsets[1:]):
        pending_rows = [row for row in range(start, end) if fractions[row] > 0]
        if not pending_rows:
            continue
        pivot = pending_rows[0]
        for row in pending_rows[1:]:
            fractions[pivot], fractions[row] = pivotal_step(
                fractions[pivot], sizes[pivot], fractions[row], sizes[row], draws[row]
            )
            if fractions[pivot] in (0, 1):
                pivot = row
        if node_counts[start] == 1:
            fractions[pivot] = float(draws[pending_rows[0]] < fractions[pivot])

    extra_copies, residuals = np.divmod(fractions, 1)
    copies = table["copies"].to_numpy() + extra_copies.astype(np.int64)
    yield {
        **dict(zip(table.column_names, table.columns)),
        "copies": copies,
        "fraction": residuals,
    }


def pivotal_step(
    first: float, first_size: int, second: float, second_size: int, draw: float
) -> tuple[float, float]:
    """Round one of two fractions to 0 or 1, preserving their size-weighted sum and both expected values."""
    total_words = first * first_size + second * second_size
    lower = max(0.0, total_words - second_size)
    upper = min(total_words, first_size)
    if draw * (upper - lower) < first * first_size - lower:
        return upper / first_size, min(1.0, (total_words - upper) / second_size)
    return min(1.0, lower / first_size), min(total_words, second_size) / second_size
