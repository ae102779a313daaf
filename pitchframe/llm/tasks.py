"""Helpers for applying Python functions to bounded-size Arrow tables inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchframe.llm.arrays import split_by_weight, find_run_offsets
from pitchframe.sources.files import FileSystem
from pitchframe.sources.scratch import new_run_path

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

TableFunction = Callable[[pa.Table], Iterable[Mapping[str, Any]]]

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping[str, Any]]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of ``schema`` column names to values."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_text_blocks(
    df: DataFrame,
    func: TableFunction,
    schema: str,
    block_bytes: int,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to blocks of rows that hold about ``block_bytes`` in ``column``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for block in iter_text_blocks(batches, block_bytes, column):
            yield from func(block)

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: TableFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Repartition by the integer column ``key`` and apply ``func`` to sorted tables of complete groups.

    Small groups are batched into a single call. Callers are responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for table in _rebatch_by_group(batches, key):
            yield from func(table)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key, *order), process_partition, schema
    )


def map_each_group(
    df: DataFrame,
    key: str,
    func: TableFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Like ``map_groups``, but call ``func`` once per group."""

    def process_groups(table: pa.Table) -> Iterator[Mapping[str, Any]]:
        offsets = find_run_offsets(table[key].to_numpy())
        for start, end in zip(offsets, offsets[1:]):
            yield from func(table.slice(start, end - start))

    return map_groups(df, key, process_groups, schema, order)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.Table]:
    """Yield the rows in order, as tables whose ``column`` size exceeds ``block_bytes`` by less than one row."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        offsets = split_by_weight(
            pc.binary_length(table[column]).to_numpy() + ROW_BYTES, block_bytes
        )
        blocks = [
            table.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        ]
        remainder = blocks.pop().to_batches() if blocks else []
        yield from blocks
    if remainder:
        yield pa.Table.from_batches(remainder)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_run_path(spark, 'library')}.zip"
        FileSystem(spark, path).create_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)
