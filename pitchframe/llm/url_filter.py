"""Filter URLs by rules and host link-graph reputation, using only built-in Spark functions.

Trust propagates from trusted hosts along links (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004),
and distrust propagates from blocked hosts back to those that link to them (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Both are personalised PageRank, computed together in one table.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.columns import null_to_empty
from pitchframe.operators.joins import lookup_aggregates, union_all
from pitchframe.sources.scratch import materialize

_STEPS_PER_CONVERGENCE_CHECK = 5
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and thresholds for blocking a host.

    Scores are in units of one seed: a blocked host with no outgoing links has a distrust of 1 regardless of graph
    size, and the only host that links to it gets ``damping``. A host is blocked if its distrust is at least
    ``block_from`` and, with each score normalised by its seed total, at least ``margin`` times its trust. This
    cancels any imbalance between trust and distrust seeds when both reach the whole graph.

    Propagation stops once the remaining relative error of both scores is within ``tolerance``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    block_from: float = 0.5
    margin: float = 4.0

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "Reputation settles only with a damping below 1 and a tolerance above 0."
            )


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` hosts of the absolute hyperlinks in the ``html`` of each ``url``."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    links = pages.select("url", F.explode(targets).alias("target"))
    return links.select(
        extract_host("url").alias("source"),
        _ascii_lower(F.col("target")).alias("target"),
    )


def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return an allow or block ``verdict`` for each ``page_id`` and ``url``, given ``links`` between hosts.

    The longest matching ``rule`` applies, with ties going to block rules. If none matches, the verdict is based on the
    ``trust`` and ``distrust`` of the ``host``, seeded with the fractions of its pages that the rules allow and block.
    Pass large host lists as ``seeds`` (``host``, ``trust``, ``distrust``), which are added to the rule-based seeds.

    A URL that is null or lacks ``://`` has an empty host and ``path``, is excluded from the graph and is
    allowed. URLs are matched without truncation. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    path = F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2)
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), path.alias("path")
    )
    urls = materialize(
        urls.withColumn("ruling", _match_rule(rules)).select(*urls.columns, "ruling.*")
    )

    def verdict_rate(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    all_seeds = urls.groupBy("host").agg(
        verdict_rate("allow").alias("trust"), verdict_rate("block").alias("distrust")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("host", "trust", "distrust"))
    scored = urls.join(
        _classify_hosts(links, all_seeds, propagation), "host", "left"
    ).fillna(0, ["trust", "distrust"])
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked"), "block").otherwise("allow")
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds, rounded to nine decimals.

    A host's score is its seed plus ``damping`` times an equal share of each neighbour's score. Links are
    deduplicated per source and target; self-links and null or empty hosts are dropped. Each iteration
    pre-aggregates a host's messages before the shuffle, so high-degree hosts don't cause task skew.
    """
    edges = (
        links.select("source", "target")
        .filter("source <> target AND source <> '' AND target <> ''")
        .distinct()
    )
    edges = materialize(
        edges.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (good, host, next)"
        )
    )
    transitions = lookup_aggregates(
        edges, edges, ["good", "host"], share=propagation.damping / F.count("*")
    )
    transitions = materialize(transitions)
    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (good, score)",
    )
    seed_scores = materialize(seed_scores.filter("score > 0 AND host <> ''"))

    def propagate(scores: DataFrame) -> DataFrame:
        messages = transitions.join(scores, ["good", "host"]).selectExpr(
            "next AS host", "good", "share * score AS score"
        )
        # Grouping by a struct of both keys forces a shuffle in the next join, where Spark can split skewed partitions.
        grouped = messages.unionByName(seed_scores).groupBy(
            F.struct("host", "good").alias("key")
        )
        return grouped.agg(F.sum("score").alias("score")).select("key.*", "score")

    scores = (
        seed_scores
        if transitions.isEmpty()
        else _iterate_until_converged(seed_scores, propagate, propagation)
    )
    totals = [
        F.round(
            F.sum(F.when(F.col("good") == is_trust, F.col("score")).otherwise(0.0)), 9
        )
        for is_trust in (True, False)
    ]
    return scores.groupBy("host").agg(*totals).toDF("host", "trust", "distrust")


def _iterate_until_converged(
    scores: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    propagation: PropagationConfig,
) -> DataFrame:
    """Run rounds of steps until the last round's L1 residual bounds the error within the tolerance.

    The error soon decays at a constant ratio, so after every second round the scores are extrapolated by the
    sum of that geometric series (Kamvar et al., "Extrapolation Methods for Accelerating PageRank Computations",
    2003). Extrapolation is disabled once it slows convergence, as it can on graphs with short cycles.
    """
    decay, prev_residuals, can_extrapolate = (
        propagation.damping**_STEPS_PER_CONVERGENCE_CHECK,
        {},
        True,
    )
    for round_number in count(1):
        updated = reduce(
            lambda state, _: step(state), range(_STEPS_PER_CONVERGENCE_CHECK), scores
        )
        grouped = union_all(
            [updated, scores.withColumnRenamed("score", "before")]
        ).groupBy("host", "good")
        deltas = materialize(
            grouped.agg(
                F.sum("score").alias("score"),
                F.expr("sum(nvl(score, -before)) AS gain"),
            )
        )
        totals = (
            deltas.groupBy("good").agg(F.sum(F.abs("gain")), F.sum("score")).take(2)
        )
        scores, residuals = deltas.drop("gain"), {
            is_trust: residual for is_trust, residual, _ in totals
        }
        unconverged = [
            is_trust
            for is_trust, residual, mass in totals
            if residual * decay / (1 - decay) > propagation.tolerance * mass
        ]
        if not unconverged:
            return scores
        if round_number % 2:
            can_extrapolate &= all(
                residuals[is_trust] <= decay * prev_residuals.get(is_trust, math.inf)
                for is_trust in unconverged
            )
        elif can_extrapolate:
            ratios = {
                is_trust: min(residuals[is_trust] / prev_residuals[is_trust], decay)
                for is_trust in unconverged
            }
            factor = F.coalesce(
                *(
                    F.when(F.col("good") == is_trust, r / (1 - r))
                    for is_trust, r in ratios.items()
                ),
                F.lit(0),
            )
            extrapolated = F.greatest(F.col("score") + factor * F.col("gain"), F.lit(0))
            scores = deltas.select("host", "good", extrapolated.alias("score"))
        prev_residuals = residuals


def _classify_hosts(
    links: DataFrame, seeds: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Return each host's reputation and ``blocked`` flag. Links cannot override a block from the host's own seed."""
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("trust", "distrust")]
    seeds = materialize(seeds.filter("host <> ''").groupBy("host").agg(*sums))
    total_trust, total_distrust = seeds.agg(*sums).first()
    trust = F.col("trust")
    distrust = F.col("distrust")
    seed_verdicts = seeds.select(
        "host",
        ((distrust >= propagation.block_from) & (distrust > trust)).alias("blocked"),
    )
    meets_margin = distrust * total_trust >= propagation.margin * total_distrust * trust
    is_blocked = F.col("blocked") | (
        (distrust >= propagation.block_from) & meets_margin
    )
    hosts = compute_host_reputation(links, seeds, propagation).join(
        seed_verdicts, "host", "left"
    )
    return materialize(hosts.withColumn("blocked", is_blocked))


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the highest-priority rule matching the row's ``host`` and ``path``, or null."""
    host, cases = F.col("host"), []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(F.when(is_match, result))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
