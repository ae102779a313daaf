"""Quality filtering by similarity to trusted documents, using only built-in Spark functions.

See Xie et al., "Data Selection for Language Models via Importance Resampling", 2023. Unigrams and bigrams
are hashed into buckets, and separate multinomials are fitted to the trusted documents and the raw corpus. A
text's score is the mean log-likelihood ratio of its n-grams. Fitting pre-aggregates bucket counts before the
shuffle, and scoring requires no shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.columns import WORD_PATTERN, bind, null_to_empty, words
from pitchframe.operators.joins import (
    flag_matched,
    lookup_aggregates,
    aggregate_for_skew_join,
)
from pitchframe.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000

# Characters that are common in markup and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Ratios and weights are fixed-point integers, so sums don't depend on aggregation order.
_UNITS_PER_NAT = 1000
_FULL_WEIGHT = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of trusted to raw probability for each hash bucket, in thousandths of a nat."""

    log_ratios: tuple[int, ...]


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds for a text's word count, percentage of repeated words and model score.

    In a mostly high-quality corpus, good texts score about 0, so the default ``min_score`` is below that.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.15


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 8.0,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted_ids``.

    Duplicates share the weight of one document, so a good text is not rejected for being heavily duplicated.
    Each bucket gets ``smoothing`` trusted pseudocounts and a proportional number of raw ones, so sparse buckets
    have a log ratio near 0. Without any trusted text, all log ratios are 0. Trusted ids are deduplicated, and a
    null id is never trusted. Only the per-bucket counts are collected to the driver.
    """
    keyed_docs = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row")
    )
    row_weights = materialize(
        _weight_trusted_and_duplicate_rows(keyed_docs, trusted_ids)
    )
    weighted_docs = keyed_docs.join(
        (
            F.broadcast(row_weights)
            if row_weights.count() <= MAX_BROADCAST_ROWS
            else row_weights
        ),
        "row",
        "left",
    )
    ngrams = bind(
        _hash_words(words("text")),
        lambda unigrams: F.concat(unigrams, _double_ngram_hashes(unigrams, 1)),
    )
    weighted_docs = weighted_docs.fillna({"weight": _FULL_WEIGHT}).select(
        "trusted", "weight", ngrams.alias("ngrams")
    )
    # With a plain explode, Spark would recompute the n-grams just to filter out texts that have none.
    exploded = weighted_docs.select(
        "trusted", "weight", F.explode_outer("ngrams").alias("ngram")
    )
    agg_exprs = (
        F.expr(f"sum({weight})") / _FULL_WEIGHT
        for weight in ("if(trusted, weight, 0)", "weight")
    )
    bucket_counts = exploded.groupBy(F.pmod("ngram", F.lit(buckets))).agg(*agg_exprs)
    counts = sorted(row for row in bucket_counts.collect() if row[0] is not None)

    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, trusted, raw in counts:
        log_ratios[bucket] = round(
            _UNITS_PER_NAT
            * math.log((trusted + smoothing) / (raw * trusted_fraction + smoothing))
        )
    return QualityModel(tuple(log_ratios))


def assess_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics for its full ``text`` and a ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words covered by duplicate 8-grams, compared by 64-bit
    hash). ``base_failed`` flags text that is too short or too repetitive, regardless of its ``score``.

    Null or empty text has zero metrics and score, and counts as too short. The score threshold is inclusive.
    Duplicate rows and rows with null ids each produce an output row. Other columns are ignored, and empty input
    returns an empty result.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_assess_text(null_to_empty("text"), model, rules)))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.filter(
        _assess_text(null_to_empty("text"), model, rules)["kept"].eqNullSafe(True)
    )


def _weight_trusted_and_duplicate_rows(
    docs: DataFrame, trusted_ids: DataFrame
) -> DataFrame:
    """Return the ``trusted`` flag and ``weight`` for each trusted or duplicated ``row``.

    Texts count as duplicates if they share the same minimum 4-gram hash (MinHash), as most near-duplicates do.
    """
    fourgrams = bind(
        bind(
            _hash_words(words("text")),
            lambda unigrams: _double_ngram_hashes(unigrams, 1),
        ),
        lambda bigrams: _double_ngram_hashes(bigrams, 2),
    )
    minhash = F.coalesce(F.array_min(fourgrams), F.xxhash64("text")).alias("family")
    docs = materialize(docs.select("doc_id", "row", minhash))
    docs = lookup_aggregates(
        docs, docs, ["family"], weight=F.ceil(_FULL_WEIGHT / F.count("*"))
    )
    docs = flag_matched(
        docs,
        ["doc_id"],
        aggregate_for_skew_join(trusted_ids, ["doc_id"]),
        ["doc_id"],
        "trusted",
    )
    trusted_or_duplicate = docs.filter(
        F.col("trusted") | (F.col("weight") < _FULL_WEIGHT)
    )
    return trusted_or_duplicate.groupBy("row").agg(
        F.max("trusted").alias("trusted"), F.min("weight").alias("weight")
    )


def _assess_text(text: Column, model: QualityModel, rules: QualityRules) -> Column:
    def compute_metrics(tokens: Column, unigrams: Column, bigrams: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                lines,
                lambda text_lines: F.size(text_lines)
                - F.size(F.array_distinct(text_lines)),
            ),
            "n_repeat_words": bind(
                bind(
                    _double_ngram_hashes(bigrams, 2),
                    lambda fourgrams: _double_ngram_hashes(fourgrams, 4),
                ),
                _count_repeated_words,
            ),
        }
        score = _mean_log_ratio(F.concat(unigrams, bigrams), model)
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items()),
            score.alias("score"),
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        passes_filter = ~base_failed & (metrics["score"] >= rules.min_score)
        assessment = (
            metrics.dropFields("score")
            .withField("base_failed", base_failed)
            .withField("kept", passes_filter)
        )
        return assessment.withField("score", metrics["score"])

    def compute_metrics_from_tokens(tokens: Column) -> Column:
        return bind(
            _hash_words(tokens),
            lambda unigrams: bind(
                _double_ngram_hashes(unigrams, 1),
                lambda bigrams: compute_metrics(tokens, unigrams, bigrams),
            ),
        )

    return bind(bind(words(text), compute_metrics_from_tokens), apply_rules)


def _hash_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.xxhash64(word))


def _double_ngram_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of n-grams of length ``width`` into hashes of n-grams twice as long."""
    count = F.greatest(F.size(hashes) - width, F.lit(0))
    return F.zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, width + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )


def _count_repeated_words(runs: Column) -> Column:
    """Count the words covered by duplicate 8-grams. ``runs`` holds the 8-gram hash at each position."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(start - F.get(starts, index - 1), F.lit(8)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        runs,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    has_duplicates = F.size(F.array_distinct(runs)) < F.size(runs)
    return F.when(
        has_duplicates,
        bind(
            bind(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _mean_log_ratio(ngrams: Column, model: QualityModel) -> Column:
    # Use one string literal, which the optimiser constant-folds into an array, to avoid an expression per bucket.
    log_ratios = F.split(F.lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<int>"
    )
    buckets = F.lit(len(model.log_ratios))
    total = F.aggregate(
        ngrams,
        F.lit(0).cast("bigint"),
        lambda acc, ngram: acc + log_ratios[F.pmod(ngram, buckets)],
    )
    return total / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT
