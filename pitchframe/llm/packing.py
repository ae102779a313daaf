"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Documents are hash-partitioned into
shards of a few megabytes, regardless of source, and each shard is tokenised and packed independently. A shard
fills over a thousand sequences, so sharding adds almost no padding, and token ids are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.tasks import map_each_group
from pitchframe.llm.tokenizing import TOKEN_DTYPE, Encoder, salt_and_measure_texts

_SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``window`` tokens, one row per sequence.

    ``ids`` holds ``n_tokens`` little-endian uint32 token ids, padded to ``window`` unless ``n_tokens`` is a
    power of two. ``pieces`` lists the document chunks in order, each with its ``length``, its ``start`` in the
    document and its ``offset`` in the sequence. Only documents longer than the window are split, into full
    windows and a remainder. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just the EOS token. Every row is packed, including duplicates and null ids.
    Ties in piece length are broken by ``doc_id``. With unique ids, the result is independent of input
    partitioning. Other columns are ignored, and empty input returns an empty result.
    """
    texts, total_bytes = salt_and_measure_texts(docs)
    shard = F.pmod(F.xxhash64("doc_id", "salt"), F.lit(total_bytes // shard_bytes + 1))
    sharded_texts = texts.select(shard.alias("shard"), "doc_id", "text")
    pack_fn = partial(_pack_shard, encoder=encoder, window=window, pad_id=pad_id)
    return map_each_group(
        sharded_texts, "shard", pack_fn, _SEQUENCE_SCHEMA, order=["doc_id", "text"]
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their checksum ``ids_crc32``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    first_byte = F.col("offset") * TOKEN_DTYPE.itemsize + 1
    byte_count = F.col("length") * TOKEN_DTYPE.itemsize
    pieces = pieces.withColumn(
        "ids", F.substring("ids", first_byte.cast("int"), byte_count.cast("int"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that fits it, and return the item indices per bin."""
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(window)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index, capacity = open_bins.take_tightest(lengths[item]) or (
            len(bins),
            window,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if capacity > lengths[item]:
            open_bins.add(bin_index, capacity - lengths[item])
    return bins


class _CapacitySegmentTree:
    """A segment tree over remaining bin capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}

    def add(self, bin_index: int, capacity: int) -> None:
        self._with_room.setdefault(capacity, []).append(bin_index)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its index and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._first_leaf
        bin_index = self._with_room[capacity].pop()
        self._update(capacity)
        return bin_index, capacity

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _pack_shard(
    shard: pa.Table, encoder: Encoder, window: int, pad_id: int
) -> Iterator[dict]:
    pieces, piece_tokens = [], []
    for doc_id, token_ids in zip(
        shard["doc_id"].to_pylist(), encoder.encode(shard["text"])
    ):
        for start in range(0, len(token_ids), window):
            piece_tokens.append(token_ids[start : start + window])
            pieces.append(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "length": len(piece_tokens[-1]),
                    "doc_tokens": len(token_ids),
                }
            )

    base_sequence_id = shard["shard"][0].as_py() << 32
    sequences = {"sequence_id": [], "n_tokens": [], "ids": [], "pieces": []}
    for bin_index, piece_indices in enumerate(
        best_fit_decreasing([piece["length"] for piece in pieces], window)
    ):
        token_ids = np.full(window, pad_id, dtype=TOKEN_DTYPE)
        n_tokens = 0
        for piece_index in piece_indices:
            pieces[piece_index]["offset"] = n_tokens
            token_ids[n_tokens : n_tokens + len(piece_tokens[piece_index])] = (
                piece_tokens[piece_index]
            )
            n_tokens += len(piece_tokens[piece_index])
        sequences["sequence_id"].append(base_sequence_id + bin_index)
        sequences["n_tokens"].append(n_tokens)
        sequences["ids"].append(
            (token_ids[:n_tokens] if n_tokens.bit_count() == 1 else token_ids).tobytes()
        )
        sequences["pieces"].append(
            [pieces[piece_index] for piece_index in piece_indices]
        )
    yield sequences
