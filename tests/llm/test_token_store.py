import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pitchframe.llm import jobs
from pitchframe.llm.token_store import (
    Layout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from pitchframe.llm.tokenizing import Encoder
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    expected_token_ids,
    tokenizer_path,
)
from tests.support import assert_same_rows, read_table, collect_rows


def write(spark, rows, path, layout=Layout()) -> str:
    write_tokens(
        documents(spark, rows),
        Encoder.from_file(tokenizer_path(), end_id=2),
        str(path),
        layout,
    )
    return str(path)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_through_sorted_indexed_files(spark, tmp_path, encoding, stored_as):
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, rng.randrange(150)))
        for doc_id in rng.sample(range(-50, 950), 1_000)
    ] + make_edge_case_documents()
    path = write(
        spark,
        rows,
        tmp_path,
        Layout(encoding, 200_000, row_group_bytes=4_000, page_bytes=1_000, page_rows=4),
    )

    stored = collect_rows(read_tokens(spark, path).orderBy("start"))
    expected = zip(
        (row[0] for row in rows), expected_token_ids([row[1] for row in rows], end_id=2)
    )
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in stored], expected)
    assert [row[0] for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [start + size for _, start, size, _ in stored] == list(
        accumulate(len(ids) for *_, ids in stored)
    )

    files = [
        pq.ParquetFile(file)
        for file in sorted((tmp_path / "documents").glob("part-*.parquet"))
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == [row[0] for row in stored]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert 1 < len(files) < len(row_groups)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert sum(
        stored_as in group.column(4).encodings for group in row_groups
    ) > 0.9 * len(row_groups)

    token_stream = list(chain.from_iterable(ids for *_, ids in stored))
    for start, end in [
        (0, 3),
        (40_000, 90_000),
        (len(token_stream) - 1, len(token_stream) + 9),
        (len(token_stream), len(token_stream) + 1),
    ]:
        slices = collect_rows(
            read_token_range(spark, path, start, end).orderBy("start")
        )
        assert (
            list(chain.from_iterable(ids for *_, ids in slices))
            == token_stream[start:end]
        )


def test_read_applies_predicate_pushdown_and_column_pruning(spark, tmp_path):
    lengths = (
        read_tokens(spark, write(spark, [(1, "a b"), (2, None)], tmp_path))
        .filter("doc_id = 2")
        .drop("ids")
    )
    assert collect_rows(lengths) == [(2, 3, 1)]
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,2)" in plan and "ids#" not in plan


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    assert read_tokens(spark, write(spark, [], tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark, [(1, "a")], tmp_path)


def test_job_returns_offsets_and_checksums(spark, data_root):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table(data_root / "sf0.001", "documents")
    )
    token_arrays = [
        np.array(ids, dtype="<u4")
        for ids in expected_token_ids([text for _, text in rows], end_id=2)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, token_arrays)
    ]
    assert (
        sorted(collect_rows(jobs.token_files(spark, str(data_root / "sf0.001"))))
        == expected
    )
