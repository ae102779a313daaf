"""Derive word-level toxicity labels from document labels, for corpora without span annotations.

A *cue* is a word or word prefix that is much more frequent in toxic documents than in clean ones, by a
statistically significant margin. Rare words in a toxic document with a few duplicates also pass that test. To
filter them out, each toxic document splits one vote among its cues in proportion to their evidence, and only
cues whose average share reaches ``MIN_VOTE_SHARE`` are kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import find_run_offsets
from pitchframe.llm.columns import to_valid_utf8
from pitchframe.llm.tasks import map_text_blocks
from pitchframe.llm.word_features import SPANS_TYPE, Words
from pitchframe.operators.joins import union_all
from pitchframe.sources.scratch import materialize

STEM_LENGTHS = (4, 6)
MIN_RATE_RATIO = 20
MIN_EVIDENCE_NATS = 6.0
MIN_VOTE_SHARE = 0.02

_BLOCK_BYTES = 1 << 20


def mark_toxic_words(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 20_000
) -> DataFrame:
    """Return the ``text`` and ``toxic`` flag of labelled documents, with ``spans`` covering the cues in toxic ones.

    Samples the ``max_per_class`` lowest-hashing ``doc_id`` values per class and uses all their cues. Null labels
    and ids are skipped, and identical texts are deduplicated. A document with conflicting labels counts as toxic.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = union_all(
        doc_labels.filter(cond).orderBy(*sort_keys).limit(max_per_class)
        for cond in ("toxic", "NOT toxic")
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = materialize(
        sample.groupBy(to_valid_utf8("text").alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
    )

    candidates = _find_candidate_cues(sample).toArrow().sort_by("cue")
    vote_fn = partial(
        _vote_for_cues,
        cues=candidates["cue"].to_numpy(),
        evidence=candidates["evidence"].to_numpy(),
    )
    votes = map_text_blocks(
        sample.filter("toxic"), vote_fn, "cue bigint, share double", _BLOCK_BYTES
    )
    selected_cues = (
        votes.groupBy("cue")
        .agg(F.avg("share").alias("share"))
        .filter(F.col("share") >= MIN_VOTE_SHARE)
    )
    mark_fn = partial(_mark_block, lexicon=selected_cues.toArrow()["cue"].to_numpy())
    return map_text_blocks(
        sample, mark_fn, f"text string, toxic boolean, spans {SPANS_TYPE}", _BLOCK_BYTES
    )


def _find_candidate_cues(sample: DataFrame) -> DataFrame:
    """Return each candidate ``cue`` and its ``evidence``: the log-likelihood ratio against equal rates per class."""
    class_bytes = dict(
        sample.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    expected = (class_bytes.get(True, 0) + 1) / (sum(class_bytes.values()) + 2)
    counts = map_text_blocks(
        sample, _count_cues, "cue bigint, toxic bigint, clean bigint", _BLOCK_BYTES
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    observed = toxic / (toxic + clean)
    evidence = toxic * F.log(observed / expected) + F.zeroifnull(
        clean * F.log((1 - observed) / (1 - expected))
    )
    is_candidate = (toxic * (1 - expected) >= MIN_RATE_RATIO * expected * clean) & (
        evidence >= MIN_EVIDENCE_NATS
    )
    return (
        counts.groupBy("cue")
        .agg(F.when(is_candidate, evidence).alias("evidence"))
        .dropna()
    )


def _extract_cues(words: Words) -> np.ndarray:
    """Return cue hashes with one row per cue type and one column per word. The lowest bit is always 0."""
    return (
        np.stack(
            [words.hashes(), *(words.prefix_hashes(length) for length in STEM_LENGTHS)]
        ).view(np.int64)
        & ~1
    )


def _extract_distinct_word_cues(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the cues and document index of each word, deduplicated within each document."""
    words = Words(block["text"])
    cues = _extract_cues(words)
    dedup_keys = cues[0] ^ words.owners
    order = np.argsort(dedup_keys)
    distinct_indices = order[find_run_offsets(dedup_keys[order])[:-1]]
    return cues[:, distinct_indices], words.owners[distinct_indices]


def _count_cues(block: pa.Table) -> Iterator[dict]:
    cues, doc_indices = _extract_distinct_word_cues(block)
    labelled_cues = np.sort((cues | block["toxic"].to_numpy()[doc_indices]).ravel())
    offsets = find_run_offsets(labelled_cues & ~1)
    toxic_counts = np.add.reduceat(labelled_cues & 1, offsets[:-1])
    yield {
        "cue": labelled_cues[offsets[:-1]] & ~1,
        "toxic": toxic_counts,
        "clean": np.diff(offsets) - toxic_counts,
    }


def _vote_for_cues(
    block: pa.Table, cues: np.ndarray, evidence: np.ndarray
) -> Iterator[dict]:
    """Yield each word's highest-evidence candidate cue and its share of the document's vote."""
    word_cues, doc_indices = _extract_distinct_word_cues(block)
    is_candidate = np.isin(word_cues, cues)
    weights = np.zeros(word_cues.shape)
    weights[is_candidate] = evidence[np.searchsorted(cues, word_cues[is_candidate])]
    word_indices = np.flatnonzero(is_candidate.any(axis=0))
    best = (weights[:, word_indices].argmax(axis=0), word_indices)
    doc_indices = doc_indices[word_indices]
    yield {
        "cue": word_cues[best],
        "share": weights[best] / np.bincount(doc_indices, weights[best])[doc_indices],
    }


def _mark_block(block: pa.Table, lexicon: np.ndarray) -> Iterator[dict]:
    words = Words(block["text"])
    tags = (
        np.isin(_extract_cues(words), lexicon).any(axis=0)
        & block["toxic"].to_numpy()[words.owners]
    )
    yield {
        "text": block["text"],
        "toxic": block["toxic"],
        "spans": words.to_spans(tags),
    }
