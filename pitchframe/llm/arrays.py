"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import zstandard

_MIN_COMPRESSED_RUN_LENGTH = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> np.ndarray:
    """Return the offsets of consecutive segments whose total weight exceeds ``limit`` by less than one item."""
    return find_run_offsets(lengths_to_offsets(weights)[:-1] // limit)


def segment_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the edges ``(left[i], right[i])`` and return each node's root, the lowest node in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialise each run of non-negative integers, with a one-byte header that identifies the encoding.

    Short runs are stored uncompressed. Long runs are split into byte planes, least significant first,
    and each plane is entropy-coded separately.
    """
    values = values.astype("<i8", copy=False)
    compressor = zstandard.ZstdCompressor(level=1)
    runs = []
    for start, end in pairwise(offsets.tolist()):
        run = values[start:end]
        if len(run) < _MIN_COMPRESSED_RUN_LENGTH:
            runs.append(b"\0" + run.tobytes())
            continue
        planes = (
            run.view(np.uint8).reshape(-1, 8).T[: int(run.max()).bit_length() // 8 + 1]
        )
        frame = compressor.compressobj(planes.size)
        blocks = [
            frame.compress(plane.tobytes())
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        runs.append(b"".join([bytes([len(planes)]), *blocks, frame.flush()]))
    return runs


def unpack_runs(runs: Iterable[bytes]) -> np.ndarray:
    """Deserialise the output of ``pack_runs`` into one concatenated integer array."""
    decompressor = zstandard.ZstdDecompressor()

    def decompress_run(run: bytes) -> np.ndarray:
        planes = np.frombuffer(decompressor.decompress(run[1:]), np.uint8).reshape(
            run[0], -1
        )
        values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values

    return np.frombuffer(
        b"".join(decompress_run(run) if run[0] else run[1:] for run in runs), "<i8"
    )
