"""Detect toxic spans with a linear-chain conditional random field (CRF).

The tagger is trained on texts with annotated toxic spans; ``toxic_cues`` derives these annotations from
document labels. It is fitted on a bounded sample of short windows and has a fixed size. Inference runs on
full texts within their partitions, without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import lengths_to_offsets, mix64, segment_ids_and_positions
from pitchframe.llm.columns import to_valid_utf8
from pitchframe.llm.crf import ChainModel, fit_chain
from pitchframe.llm.optimise import fit_logistic, sigmoid
from pitchframe.llm.tasks import (
    map_partitions,
    map_text_blocks,
    ship_package,
    iter_text_blocks,
)
from pitchframe.llm.word_features import SPANS_TYPE, Words, chunk_at_word_boundaries
from pitchframe.sources.scratch import materialize

FEATURE_BITS = 22
THRESHOLD = 0.5

_BLOCK_BYTES = 1 << 19
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WINDOW_RADIUS = 4
_ITERATIONS = 60
_MIN_PREDICTION_ERROR = 0.05
_CALIBRATION_PENALTY = 0.05
# Treat marginals below this as 0 so they don't accumulate and inflate the scores of long texts.
_MIN_CANDIDATE_MARGINAL = 0.05

WordSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tagger:
    """A word-level CRF and the calibration coefficients that map a text's marginals to its score."""

    chain: ChainModel
    calibration: np.ndarray


def train_tagger(
    annotated: DataFrame,
    max_windows: int = 6_000,
    max_documents: int = 40_000,
    penalty: float = 0.5,
) -> Tagger:
    """Train a tagger on rows of ``text``, toxic ``spans`` (``start``, ``end``) and a ``toxic`` label.

    The CRF is fitted on windows of up to nine words: at most ``max_windows`` each around toxic words, clean words
    and hard examples that an initial model mispredicts. The score is then calibrated on at most
    ``max_documents``. Sampling is hash-based, so the same rows always produce the same tagger. If no word is
    annotated as toxic, the tagger never predicts toxicity.
    """
    columns = (
        to_valid_utf8("text").alias("text"),
        F.col("spans").cast(SPANS_TYPE),
        F.col("toxic").eqNullSafe(True).alias("toxic"),
    )
    annotated = materialize(annotated.select(*columns))
    toxic_windows = _sample_windows(
        annotated.filter(F.size("spans") > 0),
        lambda features, is_first, tags: tags,
        max_windows,
    )
    if not len(toxic_windows):
        all_clean_model = ChainModel(
            np.zeros(1 << FEATURE_BITS, dtype=np.float32),
            np.array([[0, -np.inf], [0, -np.inf]]),
        )
        return Tagger(all_clean_model, np.array([-np.inf, 0, 0]))
    clean_windows = _sample_windows(
        annotated, lambda features, is_first, tags: ~tags, max_windows
    )
    initial_model = _fit_crf([toxic_windows, clean_windows], penalty)

    def is_hard_example(
        features: np.ndarray, is_first: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        return (
            np.abs(initial_model.marginals(features, is_first) - tags)
            > _MIN_PREDICTION_ERROR
        )

    model = _fit_crf(
        [
            toxic_windows,
            clean_windows,
            _sample_windows(annotated, is_hard_example, max_windows),
        ],
        penalty,
    )
    return Tagger(model, _calibrate(annotated, model, max_documents))


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id``, a toxicity ``score`` from 0 to 1 and the toxic ``spans`` in its full ``text``.

    The score increases with the expected number of distinct toxic words and their density. Spans are runs of words
    whose marginal is at least ``THRESHOLD``, as code point offsets from ``start`` to ``end`` (exclusive). Null texts
    and texts without words get the lowest score. Long texts are tagged in chunks, with the same result. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _tag_text_column(docs, tagger).alias("tagged")).select(
        "doc_id", "tagged.*"
    )


def drop_toxic(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_tag_text_column(docs, tagger)["score"] < threshold)


def _tag_text_column(docs: DataFrame, tagger: Tagger) -> Column:
    ship_package(docs.sparkSession)
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(f"struct<score: double, spans: {SPANS_TYPE}>")
    def tag(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.concat_arrays(
            [
                tagged
                for block in blocks
                for tagged in _tag_block(block["text"], tagger_bc.value)
            ]
        )

    return tag(to_valid_utf8("text"))


def _tag_block(texts: pa.ChunkedArray, tagger: Tagger) -> Iterator[pa.StructArray]:
    """Tag a block of texts. Only the last text can exceed the block size and need chunking."""
    is_oversized = pc.binary_length(texts[-1]).as_py() > _BLOCK_BYTES
    if len(texts) > is_oversized:
        yield _tag_batch(Words(texts[: len(texts) - is_oversized]), tagger)
    if is_oversized:
        yield _tag_in_chunks(texts[-1].as_py(), tagger, _BLOCK_BYTES)


def _tag_batch(words: Words, tagger: Tagger) -> pa.StructArray:
    marginals = tagger.chain.marginals(_extract_features(words), words.first)
    return _build_results(
        _summarise(words, marginals), words.to_spans(marginals >= THRESHOLD), tagger
    )


def _tag_in_chunks(text: str, tagger: Tagger, chunk_chars: int) -> pa.StructArray:
    """Tag one text in chunks, holding only the evidence and marginals in memory for the full text."""

    def get_words(chunk: slice) -> Words:
        return Words(pa.array([text[chunk]]))

    hashed = (
        (chunk, get_words(chunk).hashes())
        for chunk in chunk_at_word_boundaries(text, chunk_chars)
    )
    edges = [
        (None, 0, 0),
        *((chunk, hashes[0], hashes[-1]) for chunk, hashes in hashed if len(hashes)),
        (None, 0, 0),
    ]
    chunks = [
        (chunk, before, after)
        for (*_, before), (chunk, *_), (_, after, _) in zip(edges, edges[1:], edges[2:])
    ]
    evidence = [
        tagger.chain.evidence(_extract_features(get_words(chunk), *context))
        for chunk, *context in chunks
    ]

    spans = []
    candidate_hashes = [np.zeros(0, np.uint64)]
    candidate_marginals = [np.zeros(0)]
    in_span = False
    for (chunk, *_), marginals in zip(
        chunks, tagger.chain.marginals_in_chunks(evidence)
    ):
        words, tags, is_candidate = (
            get_words(chunk),
            marginals >= THRESHOLD,
            marginals > _MIN_CANDIDATE_MARGINAL,
        )
        chunk_spans = [
            {key: chunk.start + offset for key, offset in span.items()}
            for span in words.to_spans(tags)[0].as_py()
        ]
        if in_span and tags[0]:
            chunk_spans[0]["start"] = spans.pop()["start"]
        spans += chunk_spans
        candidate_hashes.append(words.hashes()[is_candidate])
        candidate_marginals.append(marginals[is_candidate])
        in_span = tags[-1]
    candidate_hashes = np.concatenate(candidate_hashes)
    word_counts = np.array([sum(map(len, evidence))])
    summary = _summarise_candidates(
        np.zeros(len(candidate_hashes), np.int64),
        candidate_hashes,
        np.concatenate(candidate_marginals),
        word_counts,
    )
    return _build_results(summary, pa.array([spans], _ARROW_SPANS_TYPE), tagger)


def _build_results(
    summaries: np.ndarray, spans: pa.ListArray, tagger: Tagger
) -> pa.StructArray:
    scores = sigmoid((summaries * tagger.calibration).sum(axis=1))
    return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def _summarise(words: Words, marginals: np.ndarray) -> np.ndarray:
    is_candidate = marginals > _MIN_CANDIDATE_MARGINAL
    word_counts = np.bincount(words.owners, minlength=words.text_count)
    return _summarise_candidates(
        words.owners[is_candidate],
        words.hashes()[is_candidate],
        marginals[is_candidate],
        word_counts,
    )


def _summarise_candidates(
    text_indices: np.ndarray,
    hashes: np.ndarray,
    marginals: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return per-text features: an intercept and log1p of expected distinct toxic words, in total and per 100 words."""
    _, inverse, counts = np.unique(
        hashes.view(np.int64) ^ text_indices, return_inverse=True, return_counts=True
    )
    expected = np.bincount(text_indices, marginals / counts[inverse], len(word_counts))
    per_hundred = 100 * expected / (word_counts + 1)
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(expected), np.log1p(per_hundred)]
    )


def _calibrate(
    annotated: DataFrame, model: ChainModel, max_documents: int
) -> np.ndarray:
    def summarise_block(block: pa.Table) -> Iterator[dict]:
        words = Words(block["text"])
        summaries = _summarise(
            words, model.marginals(_extract_features(words), words.first)
        )
        yield {
            "rank": block["rank"],
            "toxic": block["toxic"],
            "summary": summaries.tolist(),
        }

    ranked = annotated.select(
        "text", "toxic", F.xxhash64("text", "toxic").alias("rank")
    )
    summaries = map_text_blocks(
        ranked,
        summarise_block,
        "rank bigint, toxic boolean, summary array<double>",
        _BLOCK_BYTES,
    )
    sample = summaries.orderBy("rank").limit(max_documents).toArrow()
    return fit_logistic(
        np.array(sample["summary"].to_pylist()),
        sample["toxic"].to_numpy(),
        _CALIBRATION_PENALTY,
    )


def _extract_features(
    words: Words, prev_word_hash: int = 0, next_word_hash: int = 0
) -> np.ndarray:
    """Hash each word, its neighbours, prefixes and suffix into features. For a chunk, pass the adjacent word hashes."""
    hashes = words.hashes()
    before = np.where(words.first, np.uint64(prev_word_hash), np.roll(hashes, 1))
    after = np.where(
        np.roll(words.first, -1), np.uint64(next_word_hash), np.roll(hashes, -1)
    )
    affixes = [
        *(words.prefix_hashes(length) for length in (3, 4, 5, 6)),
        words.suffix_hashes(4),
    ]
    return (
        np.stack([hashes, mix64(before + 1), mix64(after + 2), *affixes])
        >> (64 - FEATURE_BITS)
    ).view(np.int64)


def _sample_windows(
    annotated: DataFrame, selector: WordSelector, limit: int
) -> pa.Table:
    """Sample the ``limit`` lowest-hashing windows centred on words that match ``selector``."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sample = []
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            sample = [
                pa.concat_tables([*sample, _extract_windows(block, selector, limit)])
                .sort_by("rank")
                .slice(0, limit)
            ]
        yield from (dict(zip(table.column_names, table.columns)) for table in sample)

    windows = map_partitions(
        annotated,
        sample_partition,
        "rank bigint, features array<int>, tags array<boolean>",
    )
    return windows.orderBy("rank").limit(limit).toArrow()


def _extract_windows(block: pa.Table, selector: WordSelector, limit: int) -> pa.Table:
    words = Words(block["text"])
    features = _extract_features(words)
    tags = words.to_tags(block["spans"])
    lengths = np.bincount(words.owners, minlength=words.text_count)
    positions = segment_ids_and_positions(lengths)[1]
    text_hashes = np.zeros(words.text_count, dtype=np.uint64)
    np.add.at(
        text_hashes, words.owners, mix64(words.hashes() + positions.astype(np.uint64))
    )
    ranks = mix64(text_hashes[words.owners] + positions.astype(np.uint64)).view(
        np.int64
    )

    centres = np.flatnonzero(selector(features, words.first, tags))
    centres = centres[np.argsort(ranks[centres])[:limit]]
    left_sizes = np.minimum(positions[centres], _WINDOW_RADIUS)
    sizes = left_sizes + np.minimum(
        lengths[words.owners[centres]] - positions[centres], _WINDOW_RADIUS + 1
    )
    window_ids, window_positions = segment_ids_and_positions(sizes)
    word_indices = (centres - left_sizes)[window_ids] + window_positions
    offsets = lengths_to_offsets(sizes).astype(np.int32)
    flat_features = features[:, word_indices].T.ravel().astype(np.int32)
    return pa.table(
        {
            "rank": ranks[centres],
            "features": pa.ListArray.from_arrays(
                offsets * len(features), flat_features
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags[word_indices]),
        }
    )


def _fit_crf(samples: list[pa.Table], penalty: float) -> ChainModel:
    windows = pa.concat_tables(samples)
    tags = pc.list_flatten(windows["tags"]).to_numpy()
    features = np.ascontiguousarray(
        pc.list_flatten(windows["features"]).to_numpy().reshape(len(tags), -1).T
    )
    is_first = (
        segment_ids_and_positions(pc.list_value_length(windows["tags"]).to_numpy())[1]
        == 0
    )
    return fit_chain(features, is_first, tags, 1 << FEATURE_BITS, penalty, _ITERATIONS)
