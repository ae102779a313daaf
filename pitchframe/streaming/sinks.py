"""Streaming sinks that write micro-batches to a database with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitchframe.operators.joins import aggregate_for_skew_join, anti_join
from pitchframe.schema import Tables
from pitchframe.sources.database import Database
from pitchframe.sources.scratch import scratch_scope

BATCHES_PER_REWRITE = 32

BatchHandler = Callable[[Database, DataFrame], tuple[Tables, Tables]]
"""Takes the current database and a micro-batch, and returns the tables to replace and the rows to append."""


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, designed for small upserts in each batch.

    Rewriting the table in every batch would cost the same no matter how few rows changed. Instead, changed rows
    accumulate in ``<name>_recent``, which overrides the base table and is periodically compacted into it. A row
    that fails the ``present`` predicate acts as a tombstone and deletes its key.
    """

    name: str
    key: tuple[str, ...]
    ddl: str
    present: str = "true"

    def read(self, database: Database) -> DataFrame:
        """Return the current rows, merging recent changes over the base table."""
        if self.name not in database:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in StructType.fromDDL(self.ddl)
            )
            return database.spark.range(0).select(*null_cols)
        return self._overridden(database[self.name], database[self._recent]).filter(
            self.present
        )

    def rows_for(self, database: Database, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        return self.read(database).join(
            aggregate_for_skew_join(keys, self.key), list(self.key), "left_semi"
        )

    def upsert(self, database: Database, updates_df: DataFrame) -> Tables:
        """Return the replacement tables needed to upsert ``updates_df`` by key."""
        if self.name in database and database.version.number % BATCHES_PER_REWRITE:
            return {self._recent: self._overridden(database[self._recent], updates_df)}
        compacted_df = self._overridden(self.read(database), updates_df).filter(
            self.present
        )
        return {self.name: compacted_df, self._recent: compacted_df.limit(0)}

    @property
    def _recent(self) -> str:
        return f"{self.name}_recent"

    def _overridden(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return anti_join(base_df, self.key, updates_df, self.key).union(
            updates_df.select(*base_df.columns)
        )


def start_publishing(
    stream_df: DataFrame,
    database_dir: str,
    stream_name: str,
    batch_handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a new version of the database in ``database_dir`` for each micro-batch that changes a table.

    The batch ID is committed atomically with the tables, so a batch that Spark replays after a restart is
    skipped. ``every`` is the trigger interval, for example ``"1 minute"``. If it is omitted, the query
    processes all available input and stops.
    """
    spark = stream_df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        database = Database.open_or_create(spark, database_dir)
        if batch_id <= database.version.progress.get(stream_name, -1):
            return
        with scratch_scope(spark):
            # Tiered compaction limits write amplification: each appended row is rewritten only a few times.
            tier_size = 1
            while (database.version.number + 1) % (
                tier_size * BATCHES_PER_REWRITE
            ) == 0:
                tier_size *= BATCHES_PER_REWRITE
            if any(table_changes := batch_handler(database, batch_df)):
                database.publish(
                    *table_changes, progress={stream_name: batch_id}, gather=tier_size
                )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{database_dir}/checkpoints/{stream_name}")
