"""Token id storage in Parquet list columns, with column pruning and predicate pushdown.

A store is a directory with two tables. ``documents`` has one file per shard and one row per document, sorted
by ``doc_id`` across files. ``shards`` holds each shard's global token offset; it is written last, so its
presence marks the store as complete. Reading only document ids and lengths skips the token column, and range
queries on documents or positions use row group statistics and page indexes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.arrays import lengths_to_offsets
from pitchframe.llm.tasks import map_partitions, iter_text_blocks
from pitchframe.llm.tokenizing import Encoder, salt_and_measure_texts
from pitchframe.operators.ordered import with_running_totals

_DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_end bigint"
_BLOCK_BYTES = 12 << 20


@dataclass(frozen=True)
class Layout:
    """Sharding and Parquet settings. ``shard_bytes`` measures input text; the other sizes measure encoded data."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 256 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        # Parquet v2 delta-encodes integer columns when dictionary encoding is disabled.
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": "true",
                "delta": "false",
            }[self.encoding],
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def write_tokens(
    docs: DataFrame, encoder: Encoder, path: str, layout: Layout = Layout()
) -> None:
    """Tokenize the ``text`` of every ``doc_id`` and write a new store at ``path``.

    A null or empty text encodes to just the end token, and long texts are not split across rows. Every input
    row is stored. Null ids sort first, and rows with the same id are ordered by text hash. Other columns are
    ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    texts, total_bytes = salt_and_measure_texts(docs)
    # Spread even a small corpus across the cluster, as long as each shard can fill a row group.
    min_shards = min(
        spark.sparkContext.defaultParallelism * 4, total_bytes // layout.row_group_bytes
    )
    shard_count = max(total_bytes // layout.shard_bytes + 1, min_shards)

    sort_keys = ["doc_id", F.xxhash64("text"), "salt"]
    sorted_texts = texts.repartitionByRange(
        shard_count, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts = sorted_texts.select(
        "doc_id", "text", F.spark_partition_id().alias("shard")
    )
    encoded = map_partitions(
        sorted_texts, partial(_encode_shard, encoder=encoder), _DOCUMENT_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shards = with_running_totals(shard_sizes, [], ["shard"], shard_end=F.col("size"))
    shards.selectExpr(
        "shard", "shard_end - size AS shard_start", "shard_end"
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Column selections and filters on ``doc_id`` are pushed down to the Parquet scan.
    """
    start = F.col("shard_start") + F.col("start_in_shard")
    docs_with_offsets = _read_documents(spark, path).join(
        _read_shards(spark, path), "shard"
    )
    return docs_with_offsets.select("doc_id", start.alias("start"), "n_tokens", "ids")


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global positions ``[start, end)`` as rows of ``doc_id``, ``start`` and ``ids``."""
    shards = _read_shards(spark, path).filter(
        (F.col("shard_start") < end) & (F.col("shard_end") > start)
    )
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    docs_with_offsets = (
        _read_documents(spark, path)
        .filter(F.col("shard").between(first_shard, last_shard))
        .join(shards, "shard")
    )

    doc_start = F.col("shard_start") + F.col("start_in_shard")
    slice_start = F.greatest(doc_start, F.lit(start))
    slice_end = F.least(doc_start + F.col("n_tokens"), F.lit(end))
    overlapping = docs_with_offsets.filter(slice_start < slice_end)
    # Literal bounds on a stored column are pushed down, so the reader can skip other documents' pages.
    min_doc_id, max_doc_id = overlapping.agg(F.min("doc_id"), F.max("doc_id")).first()
    overlapping = overlapping.filter(
        F.col("doc_id").between(min_doc_id, max_doc_id) | F.isnull("doc_id")
    )
    ids = F.slice(
        "ids",
        (slice_start - doc_start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return overlapping.select("doc_id", slice_start.alias("start"), ids.alias("ids"))


def create_small_batch_session(
    spark: SparkSession, batch_rows: int = 256
) -> SparkSession:
    """Create a session on the same SparkContext with small Parquet reader and Arrow batch sizes.

    Spark's default batches of thousands of rows take tens of megabytes when each row is a whole document.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", batch_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    return session


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[dict]:
    tokens_written = 0
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        ids = encoder.encode(block["text"])
        offsets = lengths_to_offsets(np.array([len(doc_tokens) for doc_tokens in ids]))
        yield {
            "doc_id": block["doc_id"],
            "shard": block["shard"],
            "start_in_shard": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.concatenate(ids).view(np.int32)
            ),
        }
        tokens_written += offsets[-1]
