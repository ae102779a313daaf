"""File-based streaming sources for tables and CSV deliveries."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pitchframe.operators.edits import added, removed
from pitchframe.operators.joins import union_all
from pitchframe.schema import CSV_LINES, Layout
from pitchframe.sources.database import VERSION_FILE_GLOB, Database
from pitchframe.sources.delivery import (
    TEXT_FILE_OPTIONS,
    find_lines_table,
    find_unrecognized_files,
    with_file_metadata,
)
from pitchframe.sources.files import FileSystem, build_glob

VERSIONS_PER_BATCH = 64


class TableReplacedError(RuntimeError):
    """Raised when a stream's source table has been replaced rather than appended to."""


def stream_table(
    spark: SparkSession,
    database_dir: str,
    layout: Layout,
    files_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream a table from the database in ``database_dir`` as its files arrive, using the declared schema.

    The stream covers only the table's current directories, so later inserts are picked up on restart.
    These directories are recorded in ``target``, the destination database. Raises ``TableReplacedError``
    on restart if a recorded directory is no longer part of the table.
    """
    paths = Database.open(spark, database_dir).paths(layout.name)
    if target:
        _record_source_paths(
            FileSystem(spark, target),
            f"{target}/checkpoints/sources/{layout.name}",
            paths,
        )
    return _read_table_stream(spark, database_dir, layout, paths, files_per_batch)


@dataclass(frozen=True)
class ChangeStream:
    """A change data capture stream: a table snapshot and all later changes by any job, as batches of signed rows.

    ``events`` is the union of two file streams: the rows of the snapshot at version ``since``, and the number of
    each version published after it. A version file appears only once its change is committed, so partial writes
    from an interrupted job are never visible.
    """

    events: DataFrame
    folder: str
    layout: Layout
    since: int
    first_paths: list[str]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database_dir: str,
        layout: Layout,
        target: str,
        files_per_batch: int | None = None,
    ) -> "ChangeStream":
        """Open a change stream on a table of the database in ``database_dir``.

        The starting version is checkpointed in ``target``, the destination database.
        """
        database = Database.open(spark, database_dir)
        fs = FileSystem(spark, target)
        checkpoint_path = f"{target}/checkpoints/sources/{layout.name}.json"
        if not fs.exists(checkpoint_path):
            fs.create_text(
                checkpoint_path,
                json.dumps(
                    [
                        database.folder,
                        database.version.number,
                        database.paths(layout.name),
                    ]
                ),
            )
        database_dir, start_version, paths = json.loads(fs.read_text(checkpoint_path))
        if database_dir != database.folder:
            raise TableReplacedError(
                f"{target} follows {database_dir}, not {database.folder}. Start anew in another folder."
            )

        snapshot_df = _read_table_stream(
            spark, database_dir, layout, paths, files_per_batch
        )
        version_source = _create_stream_reader(
            spark, min(files_per_batch or VERSIONS_PER_BATCH, VERSIONS_PER_BATCH)
        )
        version_source = version_source.text(
            f"{build_glob([f'{database_dir}/versions'])}/{VERSION_FILE_GLOB}",
            wholetext=True,
        )
        versions_df = version_source.selectExpr(
            "bigint(get_json_object(value, '$.number')) AS version"
        )
        return cls(
            union_all(
                [
                    added(snapshot_df, layout),
                    versions_df.filter(f"version > {start_version}"),
                ]
            ),
            database_dir,
            layout,
            start_version,
            paths,
        )

    def signed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Resolve a batch of events into signed rows representing inserts and retractions."""
        versions = [
            row.version
            for row in batch_df.select("version").dropna().take(VERSIONS_PER_BATCH)
        ]
        edit_dfs = (
            edit_df
            for version in versions
            for edit_df in self._edits(batch_df.sparkSession, version)
        )
        return union_all(
            [batch_df.filter("version IS NULL").drop("version"), *edit_dfs]
        )

    def _edits(self, spark: SparkSession, version: int) -> Iterator[DataFrame]:
        """Yield the version's recorded edit, or else the signed rows of any directories it removed or added."""
        table_name = self.layout.name
        database = Database.open(spark, self.folder, version)
        if table_name in database.version.edits:
            yield database.latest_edit(table_name)
            return
        is_first = version == self.since + 1
        previous_paths = set(
            self.first_paths
            if is_first
            else Database.open(spark, self.folder, version - 1).paths(table_name)
        )
        rewritten_paths = database.version.rewritten.get(table_name)
        if rewritten_paths and previous_paths == set(
            map(database.absolute, rewritten_paths)
        ):
            return
        current_paths = set(database.paths(table_name))
        for apply_sign, paths in (
            (removed, previous_paths - current_paths),
            (added, current_paths - previous_paths),
        ):
            if paths:
                yield apply_sign(
                    database.rows_in(table_name, sorted(paths)), self.layout
                )


def stream_delivery(
    spark: SparkSession,
    delivery_dir: str,
    feed: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed's lines from CSV files or from the directory's ``csv_lines`` table.

    Lines read from CSV files do not have a ``line_id`` yet.
    """
    if find_lines_table(spark, delivery_dir):
        lines_df = stream_table(spark, delivery_dir, CSV_LINES, files_per_batch)
        return lines_df.filter(lines_df["feed"] == feed)
    find_unrecognized_files(spark, delivery_dir, [feed])
    return with_file_metadata(
        _create_stream_reader(spark, files_per_batch)
        .options(**TEXT_FILE_OPTIONS)
        .text(delivery_dir),
        [feed],
    )


def _record_source_paths(fs: FileSystem, checkpoint_dir: str, paths: list[str]) -> None:
    checkpoint_files = fs.names(checkpoint_dir, "[0-9]*.json")
    recorded_paths = (
        json.loads(fs.read_text(f"{checkpoint_dir}/{checkpoint_files[-1]}"))
        if checkpoint_files
        else []
    )
    if missing_paths := set(recorded_paths) - set(paths):
        raise TableReplacedError(
            f"{min(missing_paths)} was replaced since this stream read it. Start anew in another folder."
        )
    if recorded_paths != paths:
        fs.create_text(
            f"{checkpoint_dir}/{len(checkpoint_files):09d}.json", json.dumps(paths)
        )


def _read_table_stream(
    spark: SparkSession,
    database_dir: str,
    layout: Layout,
    paths: list[str],
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the Parquet files under ``paths``.

    An empty table has no paths after a layout rewrite, so it falls back to a glob that matches nothing.
    """
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(layout.ddl)
        .parquet(build_glob(paths or [f"{database_dir}/data/none"]))
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
