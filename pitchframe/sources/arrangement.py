"""Bucketing and sorting that reduce I/O for lookups, joins and updates, using native Spark and Parquet features.

A table is *bucketed* by the first column in its layout's ``lookups``, with a folder per bucket. A lookup by that id
reads one bucket, in which a Bloom filter skips row groups; a join on it doesn't shuffle the table; and an update
rewrites only the affected buckets. Each file is *sorted* by the last lookup column, so that row groups can be skipped
using min/max statistics. Tables with name lookups are sorted by a stored ``name_key`` instead.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.name_keys import NAME_KEY, name_key_sql
from pitchframe.schema import STORED_LAYOUTS, Layout
from pitchframe.sources.files import build_glob, on_same_file_system

MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
ROW_GROUPS_PER_BUCKET = 16
MIN_ROWS_PER_ROW_GROUP = 64

_BUCKET_COLUMN = "bucket"


class BucketSpec(NamedTuple):
    """A table's bucket count and number of rows per Parquet row group."""

    buckets: int
    group_rows: int

    def write(self, df: DataFrame, layout: Layout, folder: str) -> None:
        """Write one file per non-empty bucket, each in its own folder."""
        bucket_key = layout.lookups[0]
        sort_key = NAME_KEY if layout.names else layout.lookups[-1]
        if layout.names:
            df = df.withColumn(NAME_KEY, F.expr(name_key_sql(layout.names)))
        options = {
            "parquet.block.row.count.limit": self.group_rows,
            f"parquet.bloom.filter.enabled#{bucket_key}": bucket_key != sort_key,
            f"parquet.bloom.filter.expected.ndv#{bucket_key}": self.group_rows,
        }
        writer = (
            df.withColumn(_BUCKET_COLUMN, self._bucket(layout))
            .repartition(_BUCKET_COLUMN)
            .write.options(**options)
        )
        writer = (
            writer.partitionBy(_BUCKET_COLUMN)
            .bucketBy(self.buckets, bucket_key)
            .sortBy(*dict.fromkeys([sort_key, *layout.key]))
        )
        with _temporary_catalog_table(df.sparkSession) as table:
            writer.saveAsTable(table, format="parquet", path=folder)

    def read(
        self, spark: SparkSession, layout: Layout, folders: Sequence[str]
    ) -> DataFrame:
        """Read bucket folders, including any name key. The result is bucketed if they share a file system."""
        schema_ddl = f"{layout.ddl}, {NAME_KEY} string" if layout.names else layout.ddl
        if not on_same_file_system(folders):
            return spark.read.schema(schema_ddl).parquet(*folders)
        with _temporary_catalog_table(spark) as table:
            bucket_clause = (
                f"CLUSTERED BY ({layout.lookups[0]}) INTO {self.buckets} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_clause} LOCATION ?",
                [build_glob(folders)],
            )
            return spark.table(table)

    def folders_of(
        self, df: DataFrame, layout: Layout, folders: Sequence[str]
    ) -> list[str]:
        """Return the subset of bucket ``folders`` that the rows of ``df`` hash to."""
        affected_buckets = {
            f"{_BUCKET_COLUMN}={row[0]}"
            for row in df.select(self._bucket(layout)).distinct().take(self.buckets)
        }
        return [
            folder
            for folder in folders
            if folder.rpartition("/")[2] in affected_buckets
        ]

    def _bucket(self, layout: Layout) -> Column:
        return F.pmod(F.hash(layout.lookups[0]), F.lit(self.buckets))


def plan_bucket_specs(
    row_counts: Mapping[str, int], bucket_rows: int
) -> dict[str, BucketSpec]:
    """Choose a power-of-two bucket count per table, shared by tables that are joined on the same bucket key."""

    def build_spec(name: str) -> BucketSpec:
        max_rows = max(
            count
            for other, count in row_counts.items()
            if STORED_LAYOUTS[other].lookups[0] == STORED_LAYOUTS[name].lookups[0]
        )
        num_buckets = min(
            max(2 ** ((max_rows - 1) // bucket_rows).bit_length(), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        return BucketSpec(
            num_buckets,
            max(
                math.ceil(row_counts[name] / num_buckets / ROW_GROUPS_PER_BUCKET),
                MIN_ROWS_PER_ROW_GROUP,
            ),
        )

    return {name: build_spec(name) for name in row_counts}


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    """
    table = f"pitchframe_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
