"""Stupid-backoff scoring as a join between exploded n-grams and hash-partitioned count tables.

See Brants et al., "Large Language Models in Machine Translation", 2007. The plan is relational:

1. Batch documents into blocks of a few megabytes.
2. Explode each block into n-grams, pre-aggregate their counts and hash-partition them into shards.
3. Aggregate each shard's part of the count table and join it to the n-grams routed to that shard.
4. Apply backoff to each block's joined counts and sum the scores per document.

Pre-aggregation means an n-gram is shuffled once per block, regardless of its frequency. The shard count scales with
the corpus, so each task holds a bounded part of a table without any pruning. ``count_tables`` keeps the
shuffle between blocks and shards proportional to the corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import (
    mix64,
    segment_ids_and_positions,
    pack_runs,
    unpack_runs,
)
from pitchframe.llm.columns import to_valid_utf8
from pitchframe.llm.count_tables import (
    RUN_SCHEMA,
    CountTables,
    count_from_other_senders,
    reshard_stored_counts,
    merge_count_tables,
)
from pitchframe.llm.tasks import map_each_group, map_partitions, map_text_blocks
from pitchframe.operators.joins import union_all
from pitchframe.sources.scratch import materialize

# N-grams are joined on their hashes. Keys have this many bits beyond the bit length of the corpus word count,
# which keeps the collision rate below one in a million lookups for up to trillions of words.
SPARE_KEY_BITS = 20
MIN_KEY_BITS, MAX_KEY_BITS = 48, 62

BLOCK_BYTES = 8 << 20
SHARD_NGRAMS = 2_000_000
MAX_FAN_OUT = 4_096

_BLOCKS = "n_words bigint, doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, codes binary"
_SCORES = "doc_id bigint, n_words bigint, n_unseen bigint, log_score double"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    max_fan_out: int = MAX_FAN_OUT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Score the full ``text`` of each ``doc_id`` against n-grams from ``corpus``, precomputed ``counts``, or both.

    If neither is given, scoring is leave-one-out, since a text would otherwise match all of its own n-grams.
    Text is lowercased and split on ASCII whitespace. A word's score is the count of the longest observed
    n-gram ending at that word divided by the count of its context, multiplied by ``backoff`` for each longer
    n-gram that fits in the document. The unigram score is (count + 1) / (total words + 1).

    Returns ``doc_id``, ``n_words``, ``n_unseen`` (out-of-vocabulary words), ``log_score`` (the sum of natural logs)
    and ``perplexity``. Null or empty text has a score of 0 and a null perplexity. Duplicate rows and rows with null
    ids each produce an output row and contribute to each other's counts. Other columns are ignored, and empty
    input returns an empty result.

    A task needs about 25 bytes of memory per byte of a block, or 80 per n-gram of a shard. Tables with more than
    ``max_fan_out`` shards are shuffled through intermediate relays, which does not affect the scores.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    stored_words = 0 if counts is None else _get_corpus_word_count(counts, order)
    inputs = [(docs, True, corpus is None and counts is None), (corpus, False, True)]
    blocks = union_all(
        _build_blocks(df, block_bytes, *flags)
        for df, *flags in inputs
        if df is not None
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))

    word_totals = blocks.agg(
        F.sum("n_words"), F.sum(F.when(F.col("counted"), F.col("n_words")))
    ).first()
    total_words, corpus_words = ((total or 0) + stored_words for total in word_totals)
    key_bits = min(
        MAX_KEY_BITS, max(MIN_KEY_BITS, total_words.bit_length() + SPARE_KEY_BITS)
    )
    tables = CountTables.plan(total_words // shard_ngrams + 1, max_fan_out, key_bits)

    ngrams = map_partitions(
        blocks.drop("doc_ids"),
        partial(_explode_ngrams, order=order, tables=tables),
        RUN_SCHEMA,
    )
    if counts is not None:
        ngrams = ngrams.union(
            reshard_stored_counts(
                counts.filter(F.col("length") <= order), MAX_KEY_BITS, tables
            )
        )
    joined_counts = count_from_other_senders(ngrams, tables).withColumnRenamed(
        "sender", "block"
    )
    blocks_and_counts = union_all([blocks.filter("scored"), joined_counts])
    score_fn = partial(
        _score_block,
        order=order,
        key_bits=key_bits,
        corpus_words=corpus_words,
        backoff=backoff,
    )
    scores = map_each_group(
        blocks_and_counts,
        "block",
        score_fn,
        _SCORES,
        order=[F.asc_nulls_first("receiver")],
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Build n-gram count tables from each full ``text``, to persist and pass to ``score_documents`` as ``counts``.

    Each row holds ``size`` distinct n-grams of one ``length`` and their total ``occurrences``. A union of results
    is equivalent to counting the combined corpus, so new documents can be counted incrementally. Null and empty
    texts are skipped, duplicate rows are all counted, and other columns are ignored. A corpus with no words
    returns an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    blocks = _build_blocks(corpus, block_bytes, scored=False, counted=True).drop(
        "doc_ids"
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    tables = CountTables.plan(
        total_words // shard_ngrams + 1, max_fan_out, MAX_KEY_BITS
    )
    ngrams = map_partitions(
        blocks, partial(_explode_ngrams, order=order, tables=tables), RUN_SCHEMA
    )
    return merge_count_tables(ngrams, tables).withColumn("max_length", F.lit(order))


def _get_corpus_word_count(counts: DataFrame, order: int) -> int:
    total_words, max_length = counts.selectExpr(
        "sum(if(length = 1, occurrences, 0))", "min(max_length)"
    ).first()
    if total_words and max_length < order:
        raise ValueError(
            f"Counts of up to {max_length} words can't give scores of order {order}."
        )
    return total_words or 0


def _build_blocks(
    docs: DataFrame, block_bytes: int, scored: bool, counted: bool
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    )
    blocks = map_text_blocks(texts, _encode_block, _BLOCKS, block_bytes)
    return blocks.withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})


def _encode_block(docs: pa.Table) -> Iterator[dict]:
    """Dictionary-encode the documents into a single row, with the vocabulary sorted by descending frequency."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(docs["text"].combine_chunks()))
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_lengths = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(docs)
    )
    words = tokens.flatten().filter(is_word).dictionary_encode()
    by_frequency = np.argsort(-np.bincount(words.indices.to_numpy()))
    yield {
        "n_words": [len(words)],
        "doc_ids": [docs["doc_id"].to_pylist()],
        "lengths": [doc_lengths],
        "vocabulary": [
            zstandard.compress(
                " ".join(words.dictionary.take(by_frequency).to_numpy(False)).encode()
            )
        ],
        "codes": pack_runs(
            np.argsort(by_frequency)[words.indices.to_numpy()],
            np.array([0, len(words)]),
        ),
    }


def _iter_ngram_keys(
    block: dict, positions: np.ndarray, order: int, key_bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length, a mask of the words that end an n-gram of that length, and the n-gram hash keys."""
    vocabulary = zstandard.decompress(block["vocabulary"]).split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[unpack_runs([block["codes"]])]
    ngram_hashes = np.zeros_like(word_hashes)
    for length in range(1, order + 1):
        ngram_hashes = mix64(np.roll(ngram_hashes, 1) + word_hashes)
        is_ngram_end = positions >= length - 1
        yield length, is_ngram_end, (
            ngram_hashes[is_ngram_end] >> (64 - key_bits)
        ).view(np.int64)


def _explode_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, tables: CountTables
) -> Iterator[dict]:
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        positions = segment_ids_and_positions(np.array(block["lengths"]))[1]
        for length, _, keys in _iter_ngram_keys(
            block, positions, order, tables.key_bits
        ):
            keys, counts = np.unique(keys, return_counts=True)
            yield tables.runs(
                block["block"], length, keys, counts * block["counted"], block["scored"]
            )


def _score_block(
    rows: pa.Table, order: int, key_bits: int, corpus_words: int, backoff: float
) -> Iterator[dict]:
    """Score a block. ``rows`` must hold the block row first, followed by its joined counts in key order."""
    block = rows.slice(0, 1).to_pylist()[0]
    joined_counts = unpack_runs(rows["counts"].slice(1).to_numpy())
    doc_lengths = np.array(block["lengths"])
    doc_indices, positions = segment_ids_and_positions(doc_lengths)

    for length, is_ngram_end, keys in _iter_ngram_keys(
        block, positions, order, key_bits
    ):
        _, ngram_indices, local_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        external_counts = joined_counts[: len(local_counts)]
        joined_counts = joined_counts[len(local_counts) :]
        counts = np.zeros(len(positions), dtype=np.int64)
        counts[is_ngram_end] = external_counts[ngram_indices]
        if block["counted"]:
            counts[is_ngram_end] += local_counts[ngram_indices] - _occurrence_counts(
                doc_indices[is_ngram_end] * len(local_counts) + ngram_indices
            )

        if length == 1:
            unseen_counts = np.bincount(
                doc_indices[counts == 0], minlength=len(doc_lengths)
            )
            scores = np.log(
                (counts + 1)
                / (corpus_words - doc_lengths * block["counted"] + 1)[doc_indices]
            )
        else:
            # An n-gram cannot outnumber its prefix or suffix. Capping the count also limits hash collision errors.
            context_counts = np.roll(lower_order_counts, 1)
            counts = np.minimum(counts, np.minimum(context_counts, lower_order_counts))
            seen = np.flatnonzero(counts)
            scores[is_ngram_end] += math.log(backoff)
            scores[seen] = np.log(counts[seen] / context_counts[seen])
        lower_order_counts = counts

    doc_scores = np.bincount(doc_indices, weights=scores, minlength=len(doc_lengths))
    yield {
        "doc_id": block["doc_ids"],
        "n_words": doc_lengths,
        "n_unseen": unseen_counts,
        "log_score": doc_scores,
    }


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
