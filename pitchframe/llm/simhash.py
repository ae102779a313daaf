"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

Identical fingerprints are deduplicated first. Any two fingerprints within the radius match on at least one of
radius + 1 disjoint bit sets, so candidates are bucketed by those bits (Manku et al., "Detecting Near-Duplicates
for Web Crawling", 2007). Oversized buckets are split the same way on their remaining bits, with no loss of
recall. Tasks emit a spanning forest of their matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import (
    split_by_weight,
    union_trees,
    segment_ids_and_positions,
    find_run_offsets,
)
from pitchframe.llm.columns import null_to_empty
from pitchframe.llm.components import with_components
from pitchframe.llm.tasks import map_groups, map_text_blocks
from pitchframe.operators.joins import first_per_key, union_all
from pitchframe.sources.scratch import materialize

SHINGLE_SEED = 42
MAX_BUCKET = 4096

_ALL_LANES = ~np.uint64(0)
_BLOCK_BYTES = 8 << 20
_SHINGLES_AT_ONCE = 65_535
_COMPARISONS_AT_ONCE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` of the full ``text`` and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is the lowest id
    in the connected component. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows and null ids are preserved; ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, radius, max_bucket).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep one full row per near-duplicate cluster, choosing the lowest id (nulls last)."""
    clustered = _assign_components(docs, shingle_words, radius, max_bucket)
    # Non-null join keys let the join reuse the shuffle from row deduplication.
    join_keys = ["id", "row_hash"]
    non_null_id = F.zeroifnull(F.col("doc_id").cast("bigint")).alias("id")
    keys_to_keep = first_per_key(
        clustered, ["component"], F.asc_nulls_last("doc_id"), "row_hash"
    ).select(non_null_id, "row_hash")
    keyed_rows = docs.select(
        non_null_id,
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.struct("*").alias("row"),
    )
    deduplicated = first_per_key(
        keyed_rows, join_keys, F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    return deduplicated.join(keys_to_keep, join_keys, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams, including duplicates, with ASCII letters lowercased. A text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), dtype="<u8")
    ):
        bit_counts += _unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1, bitorder="little"),
        "little",
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``, in bounded batches.

    Bit plane ``b`` holds bit ``b`` of every fingerprint, packed in blocks of 64 per machine word, so a single
    operation compares one bit of a fingerprint against a whole block.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    planes = np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")

    query_rows = np.flatnonzero(np.arange(len(fingerprints)) + 1 < ends)
    block_counts = (ends[query_rows] - 1) // 64 - (query_rows + 1) // 64 + 1
    batch_offsets = split_by_weight(block_counts, _COMPARISONS_AT_ONCE)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        segment_ids, positions = segment_ids_and_positions(block_counts[start:end])
        rows = query_rows[start:end][segment_ids]
        blocks = (rows + 1) // 64 + positions
        lanes = _lane_mask_from(rows + 1 - 64 * blocks) & ~_lane_mask_from(
            ends[rows] - 64 * blocks
        )
        matched, lanes = _filter_lanes_by_distance(
            radius, planes, fingerprints[rows], blocks, lanes
        )
        hits, hit_lanes = np.nonzero(_unpack_bits(lanes))
        yield rows[matched[hits]], 64 * blocks[matched[hits]] + hit_lanes


def _filter_lanes_by_distance(
    radius: int,
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the given lanes of its block and return the matching query indices and lane masks.

    The 64 distances per comparison accumulate in vertical counters, one word per counter bit. The counters are
    initialised so that they overflow exactly when the distance exceeds ``radius``.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES if initial_count >> i & 1 else 0, "u8")
        for i in range(width)
    ]
    candidates = np.arange(len(queries))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[b][blocks] ^ ((queries >> b & 1) * _ALL_LANES)
            for b in (bit, bit + 1)
        )
        # Use a carry-save adder to process two bit planes at once.
        partial_sum = counter_bits[0] ^ first_diff
        counter_bits[0], carry = partial_sum ^ second_diff, (
            counter_bits[0] & first_diff
        ) | (partial_sum & second_diff)
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            candidates, queries, blocks, lanes = (
                candidates[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counter_bits = [words[active] for words in counter_bits]
    return candidates, lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64,
        _ALL_LANES << np.clip(first_lane, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError(
            "Shingles need a word, and the radius must lie between 0 and 31."
        )

    def fingerprint_block(block: pa.Table) -> Iterator[dict]:
        fingerprints = np.array(
            [fingerprint(text, shingle_words) for text in block["text"].to_pylist()],
            dtype=np.uint64,
        )
        yield {
            "doc_id": block["doc_id"],
            "row_hash": block["row_hash"],
            "fingerprint": fingerprints.view(np.int64),
        }

    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        row_hash,
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = "doc_id bigint, row_hash bigint, fingerprint bigint"
    fingerprinted = materialize(
        map_text_blocks(texts, fingerprint_block, schema, _BLOCK_BYTES)
    )
    nodes = materialize(
        fingerprinted.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )

    # A bucket of 2 ** radius fingerprints may have too few free bits to be split further.
    buckets = _build_bounded_buckets(
        nodes.select("node"), radius, max(max_bucket, 2**radius)
    )
    find_edges = partial(_find_spanning_links, radius=radius)
    edges = map_groups(
        buckets, "bucket", find_edges, "source bigint, target bigint", order=["node"]
    )
    return fingerprinted.join(
        with_components(nodes, edges), F.col("fingerprint") == F.col("node")
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign each ``node`` to buckets of at most ``max_bucket`` rows so that any two within ``radius`` share one."""
    finished, pending, masks = (
        [],
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
    )
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(masks), F.lit([_refine_mask(mask, radius + 1) for mask in masks])
        )
        entries = pending.select(
            "node",
            F.explode(
                refined_masks.cast("map<long, array<long>>")[F.col("mask")]
            ).alias("mask"),
        )
        entries = entries.withColumn(
            "bucket", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
        )
        oversized = materialize(
            entries.groupBy("bucket", "mask")
            .count()
            .filter(F.col("count") > max_bucket)
        )
        # There are at most (radius + 1) ** depth masks to collect, and each split leaves fewer free bits.
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(entries.join(oversized, "bucket", "left_semi"))
            entries = entries.join(oversized, "bucket", "left_anti")
        finished.append(entries.select("bucket", "node"))
    return union_all(finished)


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    """Return ``mask`` extended by each of ``num_parts`` disjoint sets of its free bits, as signed 64-bit integers."""
    free_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & value
    ]
    return [mask + sum(free_bits[part::num_parts]) for part in range(num_parts)]


def _find_spanning_links(buckets: pa.Table, radius: int) -> Iterator[dict]:
    nodes = buckets["node"].to_numpy()
    offsets = find_run_offsets(buckets["bucket"].to_numpy())
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        nodes.view(np.uint64), np.repeat(offsets[1:], np.diff(offsets)), radius
    ):
        roots = union_trees(roots, left, right)
    is_child = roots != np.arange(len(nodes))
    yield {"source": nodes[is_child], "target": nodes[roots[is_child]]}
