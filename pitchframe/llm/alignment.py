"""Token alignment between two tokenizers over a corpus, using a tree reduction of fragments.

Each text is split into byte ranges. Each range is extended to word boundaries and encoded independently, producing
a fragment: an open prefix, closed alignment groups and an open suffix. Closed groups are final once materialized.
Only prefixes and suffixes enter the tree reduction, where merging adjacent fragments closes the groups between them.
A task therefore holds the tokens of only a few ranges, regardless of text length. A text that fits in one range has
no open prefix or suffix and is never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.columns import null_to_empty
from pitchframe.llm.fragments import TEXT_START, Fragment, Stretch
from pitchframe.llm.tasks import map_partitions, map_text_blocks
from pitchframe.llm.tokenizer_pair import TokenizerPair
from pitchframe.operators.joins import union_all
from pitchframe.sources.scratch import materialize

_SEGMENT_SCHEMA = "doc_id bigint, text_key bigint, end bigint, a_ids array<int>, b_ids array<int>, steps binary"
_PART_SCHEMA = f"{_SEGMENT_SCHEMA}, place bigint, part string"
_RANGE_SCHEMA = "doc_id bigint, text_key bigint, place bigint, origin bigint, start bigint, stop bigint, text binary"

_BLOCK_BYTES = 2 << 20
_BATCH_ROWS = 64


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    range_bytes: int = 1 << 16,
    fan_in: int = 64,
) -> DataFrame:
    """Align the tokens of each row's full ``text``, prefixed with a space, and return materialized segments.

    A segment holds complete alignment groups as ``a_ids``, ``b_ids`` and ``steps`` (see ``fragments``). It also has
    the ``doc_id``, a ``text_key`` unique to the input row, and an ``end`` byte offset that orders the segments
    within a text. ``is_whole`` flags the single segment of a text shorter than ``range_bytes``.
    ``fan_in`` is the number of adjacent fragments merged at each node of the reduction tree.

    A text yields one empty segment if it is null, empty or invalid UTF-8, or fails to round-trip through either
    tokenizer. Words longer than a range are encoded without splitting. Duplicate rows and rows with null IDs are
    treated as separate texts. Other columns are ignored, and empty input produces empty output.
    """
    if range_bytes < 1 or fan_in < 2:
        raise ValueError("A range needs a byte, and a node two children.")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    text = (
        null_to_empty(F.when(F.is_valid_utf8("text"), F.col("text")))
        .cast("binary")
        .alias("text")
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text)
    is_short = F.length("text") < range_bytes
    row_id = F.monotonically_increasing_id()

    short_texts = texts.filter(is_short).withColumn("text_key", row_id)
    aligned = materialize(
        map_text_blocks(
            short_texts,
            partial(_align_whole_texts, shared=shared),
            _SEGMENT_SCHEMA,
            _BLOCK_BYTES,
        )
    )
    segments = [aligned.withColumn("is_whole", F.lit(True))]

    long_texts = texts.filter(~is_short).withColumn("text_key", -1 - row_id)
    split_fn = partial(_split_into_ranges, shared=shared, range_bytes=range_bytes)
    ranges = materialize(
        map_text_blocks(long_texts, split_fn, _RANGE_SCHEMA, _BLOCK_BYTES)
    )
    if (max_position := ranges.agg(F.max("place")).first()[0]) is not None:
        shuffled = ranges.repartition("text_key", "place")
        leaves = materialize(
            map_text_blocks(
                shuffled,
                partial(_align_ranges, shared=shared),
                _PART_SCHEMA,
                _BLOCK_BYTES,
            )
        )
        segments.append(
            _tree_reduce(leaves, max_position, fan_in).withColumn(
                "is_whole", F.lit(False)
            )
        )
    return union_all(segments)


def _tree_reduce(leaves: DataFrame, max_position: int, fan_in: int) -> DataFrame:
    """Merge fragments level by level into closed groups. A text with an unalignable range yields one empty segment."""
    levels = [leaves]
    while max_position:
        open_parts = (
            levels[-1]
            .filter("part IN ('prefix', 'suffix')")
            .withColumn("node", F.expr(f"place DIV {fan_in}"))
        )
        open_parts = open_parts.repartition("text_key", "node").sortWithinPartitions(
            "text_key", "place", "part"
        )
        levels.append(
            materialize(
                map_partitions(open_parts, _merge_adjacent_fragments, _PART_SCHEMA)
            )
        )
        max_position //= fan_in
    unaligned = materialize(
        leaves.filter("part = 'unfit'").drop("place", "part").distinct()
    )
    closed = union_all(levels).filter("part = 'closed'").drop("place", "part")
    return unaligned.unionByName(
        closed.join(unaligned.select("text_key"), "text_key", "left_anti")
    )


def _align_whole_texts(docs: pa.Table, shared: Broadcast) -> Iterator[dict]:
    """Align single-range texts. Both token sequences start and end at the same offsets, so every group is closed."""
    texts = docs["text"].to_pylist()
    encoded = shared.value.encode([b" " + text for text in texts])
    token_boundaries = np.flatnonzero(encoded.marks > 0)
    offsets = np.searchsorted(token_boundaries, encoded.text_bounds).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(encoded.marks[token_boundaries]),
    ]
    columns = {
        "doc_id": docs["doc_id"],
        "text_key": docs["text_key"],
        "end": pa.array(np.diff(encoded.text_bounds)),
        "a_ids": encoded.a_ids,
        "b_ids": encoded.b_ids,
        "steps": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
    }
    has_text = np.fromiter(map(bool, texts), bool)
    yield (
        columns
        if has_text.all()
        else {name: column.filter(has_text) for name, column in columns.items()}
    )
    yield from _to_column_batches(
        row | vars(Stretch())
        for row in docs.drop_columns("text").filter(~has_text).to_pylist()
    )


def _split_into_ranges(
    docs: pa.Table, shared: Broadcast, range_bytes: int
) -> Iterator[dict]:
    """Split texts into byte ranges from ``start`` to ``stop``.

    Each range's ``text`` is extended to word boundaries and begins at byte offset ``origin``.
    """

    def iter_ranges(doc: dict) -> Iterator[dict]:
        text = b" " + doc["text"]
        words = shared.value.word_starts(text)
        bounds = np.append(np.arange(0, len(text), range_bytes), len(text))
        before = words[np.searchsorted(words, bounds, side="right") - 1]
        after = words[np.searchsorted(words, bounds)]
        # Don't split inside an oversized word, or it would be re-encoded for every range it spans.
        split_points = np.column_stack([before, bounds, after])[
            after - before <= range_bytes
        ].tolist()
        for position, ((origin, start, _), (_, stop, limit)) in enumerate(
            pairwise(split_points)
        ):
            yield doc | {
                "place": position,
                "origin": origin,
                "start": start,
                "stop": stop,
                "text": text[origin:limit],
            }

    return _to_column_batches(
        row for doc in docs.to_pylist() for row in iter_ranges(doc)
    )


def _align_ranges(ranges: pa.Table, shared: Broadcast) -> Iterator[dict]:
    encoded = shared.value.encode(ranges["text"].to_pylist())
    for index, row in enumerate(ranges.drop_columns("text").to_pylist()):
        parts = [("unfit", Stretch())]
        if encoded.fits[index]:
            token_ids = (
                side[index].values.to_numpy() for side in (encoded.a_ids, encoded.b_ids)
            )
            marks = encoded.marks[slice(*encoded.text_bounds[index : index + 2])]
            fragment = Fragment.of_range(
                *token_ids, marks, row["origin"], range(row["start"], row["stop"])
            )
            parts = _split_fragment(fragment if row["start"] else TEXT_START + fragment)
        yield from _to_column_batches(
            _parts_to_rows(row["doc_id"], row["text_key"], row["place"], parts)
        )


def _merge_adjacent_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def row_to_fragment(row: dict) -> Fragment:
        segment = Stretch(
            row["end"], tuple(row["a_ids"]), tuple(row["b_ids"]), row["steps"]
        )
        return Fragment(**{row["part"]: segment})

    nodes = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("doc_id", "text_key", "node"),
    )
    merged = (
        (key, sum(map(row_to_fragment, open_parts), Fragment()))
        for key, open_parts in nodes
    )
    return _to_column_batches(
        row
        for key, fragment in merged
        for row in _parts_to_rows(*key, _split_fragment(fragment))
    )


def _split_fragment(fragment: Fragment) -> list[tuple[str, Stretch]]:
    parts = [
        ("prefix", fragment.prefix),
        *(("closed", segment) for segment in fragment.closed),
    ]
    return parts if fragment.suffix is None else [*parts, ("suffix", fragment.suffix)]


def _parts_to_rows(
    doc_id: int | None, text_key: int, position: int, parts: list[tuple[str, Stretch]]
) -> Iterator[dict]:
    for part, segment in parts:
        yield {
            "doc_id": doc_id,
            "text_key": text_key,
            **vars(segment),
            "place": position,
            "part": part,
        }


def _to_column_batches(rows: Iterable[dict]) -> Iterator[dict]:
    for batch in batched(rows, _BATCH_ROWS):
        yield {name: [row[name] for row in batch] for name in batch[0]}
