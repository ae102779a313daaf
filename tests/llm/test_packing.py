import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import jobs
from pitchframe.llm.packing import best_fit_decreasing, list_pieces, pack_documents
from pitchframe.llm.tokenizing import Encoder
from pitchframe.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    expected_token_ids,
    tokenizer_path,
)
from tests.support import read_table, collect_rows, collect_column

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def expected_pieces(rows: list[tuple], window: int) -> Counter:
    pieces = Counter()
    for row, ids in zip(rows, expected_token_ids([row[1] for row in rows], end_id=1)):
        for start in range(0, len(ids), window):
            piece = np.array(ids[start : start + window], dtype="<u4")
            pieces[row[0], start, len(piece), zlib.crc32(piece), len(ids)] += 1
    return pieces


def pack(docs, **options):
    return materialize(
        pack_documents(docs, Encoder.from_file(tokenizer_path(), end_id=1), **options)
    )


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    window, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= window), default=None
        )
        bin_loads.append(
            length
            + (0 if best_load is None else bin_loads.pop(bin_loads.index(best_load)))
        )
    packed = best_fit_decreasing(lengths, window)
    assert sorted(item for items in packed for item in items) == list(
        range(len(lengths))
    )
    assert sorted(sum(lengths[item] for item in items) for items in packed) == sorted(
        bin_loads
    )


def test_packs_each_token_exactly_once_including_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, rng.randrange(200))) for doc_id in range(200)
    ] + make_edge_case_documents()
    sequences = pack(documents(spark, rows), window=100, pad_id=5, shard_bytes=50_000)
    assert Counter(
        collect_rows(list_pieces(sequences), *PIECE_COLUMNS)
    ) == expected_pieces(rows, 100)
    assert len(set(collect_column(sequences, "sequence_id"))) == sequences.count()
    for _, n_tokens, ids, pieces in collect_rows(sequences):
        assert np.cumsum([0, *(p["length"] for p in pieces)]).tolist() == [
            *(p["offset"] for p in pieces),
            n_tokens,
        ]
        padding = 0 if n_tokens in (1, 2, 4, 8, 16, 32, 64) else 100 - n_tokens
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [5] * padding


def test_result_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [(doc_id, prose(rng, rng.randrange(5))) for doc_id in range(300)]
    )
    first, second = (
        pack(docs.repartition(n_partitions), window=32, shard_bytes=5_000)
        for n_partitions in (1, 7)
    )
    assert sorted(collect_rows(first)) == sorted(collect_rows(second))


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces = list_pieces(
        pack(documents(spark, [(1, "again")] * 1_000), window=16, shard_bytes=7_000)
    )
    per_shard = Counter(
        sequence_id >> 32 for sequence_id in collect_column(pieces, "sequence_id")
    )
    assert per_shard.total() == 1_000 and max(per_shard.values()) < 150


def test_empty_input(spark):
    assert list_pieces(pack(documents(spark, []))).isEmpty()


def test_job_packs_sample_data_with_little_padding(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(data_root / "sf0.01", "documents")
    ]
    pieces = materialize(jobs.packed_pieces(spark, str(data_root / "sf0.01")))
    assert Counter(collect_rows(pieces, *PIECE_COLUMNS)) == expected_pieces(rows, 2048)
    assert sum(collect_column(pieces, "length")) > 0.99 * 2048 * len(
        set(collect_column(pieces, "sequence_id"))
    )
