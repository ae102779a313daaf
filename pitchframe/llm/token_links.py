"""Vocabulary-level and per-text token alignment statistics, computed from aligned text segments.

A *link* is a pair of an A token and a B token whose byte spans overlap in the same text. Link counts map one
vocabulary onto the other, as required for cross-tokenizer model distillation.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import lengths_to_offsets
from pitchframe.llm.fragments import A_ENDS, B_ENDS, BOTH_END
from pitchframe.llm.tasks import map_partitions, map_text_blocks, iter_text_blocks
from pitchframe.operators.joins import lookup_aggregates
from pitchframe.sources.scratch import materialize

MAX_BROADCAST_PAIRS = 2_000_000

_BLOCK_STEPS = 1 << 18
_ID_BITS = 32
_SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
# Token id prefixes, in order: within one side of a group, at the start of a group, at the start of its B side.
_SEPARATORS = ",;|"


def count_links(segments: DataFrame) -> DataFrame:
    """Count ``links`` per (``a_id``, ``b_id``) and flag each B id's most frequent pair as ``is_best``, including ties.

    Counts are pre-aggregated per block, so a frequent pair is shuffled once per task. Empty input produces
    empty output.
    """

    def count_block_links(block: pa.Table) -> Iterator[dict]:
        pairs, link_counts = pc.value_counts(_pack_linked_pairs(block)).flatten()
        yield {**_unpack_pairs(pairs.to_numpy()), "links": link_counts}

    counts = map_text_blocks(
        _select_token_columns(segments),
        count_block_links,
        "a_id int, b_id int, links bigint",
        _BLOCK_STEPS,
        "steps",
    )
    counts = materialize(
        counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    )
    counts = lookup_aggregates(counts, counts, ["b_id"], most=F.max("links"))
    return materialize(
        counts.selectExpr("a_id", "b_id", "links", "links = most AS is_best")
    )


def summarise_texts(
    segments: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each text's ``doc_id``, its token, group and link counts, and its link frequency statistics.

    ``n_best`` is the number of links flagged ``is_best`` in ``counts``, and ``count_sum`` sums the corpus counts of
    all the text's links; pairs missing from ``counts`` contribute 0. ``groups_sha256`` hashes the groups serialised
    as ``a1,a2|b1;a3|b2,b3``, and is empty for a text without tokens. ``counts`` is broadcast if it has at most
    ``max_broadcast_pairs`` rows. Otherwise it is joined with each segment's distinct pairs, with the same result.
    """
    if counts.count() <= max_broadcast_pairs:
        support = _support_by_broadcast(segments, counts)
    else:
        support = _support_by_join(segments, counts)
    sum_cols = ("n_best", "count_sum")
    support = support.groupBy("text_key").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    texts = _select_token_columns(segments, "doc_id", "text_key", "end")
    sorted_segments = (
        texts.filter("NOT is_whole")
        .repartition("text_key")
        .sortWithinPartitions("text_key", "end")
    )
    schema = f"doc_id bigint, text_key bigint, {', '.join(f'{name} bigint' for name in _SIZE_FIELDS)}, groups_sha256 string"
    digests = map_partitions(
        texts.filter("is_whole").union(sorted_segments), _digest_texts, schema
    )
    return (
        digests.join(support, "text_key", "left")
        .fillna(0, sum_cols)
        .select("doc_id", *_SIZE_FIELDS, *sum_cols, "groups_sha256")
    )


def _support_by_broadcast(segments: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.selectExpr(
        f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair", "links", "is_best"
    ).toArrow()
    lookup = partial(
        _lookup_support,
        shared=segments.sparkSession.sparkContext.broadcast(table.sort_by("pair")),
    )
    schema = "text_key bigint, n_best bigint, count_sum bigint"
    return map_text_blocks(
        _select_token_columns(segments, "text_key"),
        lookup,
        schema,
        _BLOCK_STEPS,
        "steps",
    )


def _lookup_support(block: pa.Table, shared: Broadcast) -> Iterator[dict]:
    known_pairs, link_counts, is_best = (
        column.to_numpy() for column in shared.value.columns
    )
    if not len(known_pairs):
        return
    pairs = pa.array(_pack_linked_pairs(block)).dictionary_encode()
    offsets = _step_offsets(block)
    distinct_pairs = pairs.dictionary.to_numpy()
    indices = pairs.indices.to_numpy()
    rows = np.minimum(
        np.searchsorted(known_pairs, distinct_pairs), len(known_pairs) - 1
    )

    def sum_per_segment(values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(
                (values[rows] * (known_pairs[rows] == distinct_pairs)).take(indices)
            )[offsets]
        )

    yield {
        "text_key": block["text_key"],
        "n_best": sum_per_segment(is_best),
        "count_sum": sum_per_segment(link_counts),
    }


def _support_by_join(segments: DataFrame, counts: DataFrame) -> DataFrame:
    def count_pairs_per_text(block: pa.Table) -> Iterator[dict]:
        keys = np.repeat(block["text_key"].to_numpy(), np.diff(_step_offsets(block)))
        links = pa.table({"text_key": keys, "pair": _pack_linked_pairs(block)})
        pair_counts = links.group_by(["text_key", "pair"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield {
            "text_key": pair_counts["text_key"],
            **_unpack_pairs(pair_counts["pair"].to_numpy()),
            "times": pair_counts["count_all"],
        }

    schema = "text_key bigint, a_id int, b_id int, times bigint"
    pairs = map_text_blocks(
        _select_token_columns(segments, "text_key"),
        count_pairs_per_text,
        schema,
        _BLOCK_STEPS,
        "steps",
    )
    joined = pairs.join(counts, ["a_id", "b_id"])
    return joined.selectExpr(
        "text_key", "if(is_best, times, 0) AS n_best", "times * links AS count_sum"
    )


def _digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Emit one row per text, hashing its segments incrementally. Segments must be contiguous and in order."""

    def iter_digests() -> Iterator[tuple]:
        serialised = (
            row
            for block in iter_text_blocks(batches, _BLOCK_STEPS, "steps")
            for row in _serialise_groups(block)
        )
        for key, segments in groupby(serialised, itemgetter(0)):
            digest, totals = hashlib.sha256(), [0] * len(_SIZE_FIELDS)
            for _, sizes, groups in segments:
                digest.update(groups if any(totals) else groups[1:])
                totals = [total + size for total, size in zip(totals, sizes)]
            yield *key, *totals, digest.hexdigest() if any(totals) else ""

    for rows in batched(iter_digests(), 10_000):
        yield dict(
            zip(
                ("doc_id", "text_key", *_SIZE_FIELDS, "groups_sha256"),
                map(list, zip(*rows)),
            )
        )


def _serialise_groups(block: pa.Table) -> Iterator[tuple[tuple, list[int], memoryview]]:
    """Return each segment's ``(doc_id, text_key)``, size fields and serialised groups with a leading separator."""
    steps = _steps(block)
    step_offsets = _step_offsets(block)
    a_ids, b_ids = (
        pc.list_flatten(block[side]).to_numpy() for side in ("a_ids", "b_ids")
    )
    a_group_ends, b_group_ends = (
        1 + np.flatnonzero(steps.compress(steps & side > 0) == BOTH_END)
        for side in (A_ENDS, B_ENDS)
    )
    codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int32)
    sides = (a_ids, a_group_ends, np.append(0, b_group_ends)[:-1]), (
        b_ids,
        b_group_ends,
        a_group_ends,
    )
    for separator, (ids, group_ends, other_side_offsets) in enumerate(sides, start=1):
        sizes = np.diff(group_ends, prepend=0)
        codes[np.arange(len(ids)) + np.repeat(other_side_offsets, sizes)] = ids * len(
            _SEPARATORS
        )
        codes[group_ends - sizes + other_side_offsets] += separator

    id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length()).take(codes)
    n_a, n_b = (
        pc.list_value_length(block[side]).to_numpy() for side in ("a_ids", "b_ids")
    )
    n_groups = np.diff(
        np.searchsorted(a_group_ends, lengths_to_offsets(n_a), side="right")
    )
    _, offsets, data = id_strings.buffers()
    segment_offsets = np.frombuffer(offsets, np.int32, len(codes) + 1)[
        lengths_to_offsets(n_a + n_b)
    ].tolist()
    return zip(
        zip(block["doc_id"].to_pylist(), block["text_key"].to_pylist()),
        np.column_stack([n_a, n_b, n_groups, np.diff(step_offsets)]).tolist(),
        (memoryview(data)[start:end] for start, end in pairwise(segment_offsets)),
    )


@lru_cache(maxsize=32)
def _build_id_strings(code_bits: int) -> pa.StringArray:
    ids = range(2**code_bits // len(_SEPARATORS) + 1)
    return pa.array(
        [f"{separator}{token_id}" for token_id in ids for separator in _SEPARATORS]
    )


def _select_token_columns(segments: DataFrame, *extra_cols: str) -> DataFrame:
    return segments.select(*extra_cols, "a_ids", "b_ids", "steps")


def _steps(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block["steps"].to_pylist()), np.uint8)


def _step_offsets(block: pa.Table) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(block["steps"]).to_numpy())


def _pack_linked_pairs(block: pa.Table) -> np.ndarray:
    """Pack the A and B token ids at each alignment step into a single int64."""
    steps = _steps(block)

    def get_ids_per_step(column: str, end_flag: int) -> np.ndarray:
        return (
            pc.list_flatten(block[column])
            .to_numpy()
            .take(lengths_to_offsets(steps & end_flag > 0)[:-1])
        )

    return get_ids_per_step("a_ids", A_ENDS).astype(
        np.int64
    ) << _ID_BITS | get_ids_per_step("b_ids", B_ENDS)


def _unpack_pairs(pairs: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "a_id": (pairs >> _ID_BITS).astype(np.int32),
        "b_id": pairs.astype(np.int32),
    }
