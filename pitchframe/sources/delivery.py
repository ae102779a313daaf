"""Read CSV deliveries: files from multiple feeds, each file with its own header.

A delivery is loaded as a table of lines (``line_id``, ``feed``, ``file_name``, ``line_text``) rather
than through ``spark.read.csv``, which applies one column order to all files and does not preserve line
order. Uncompressed and bzip2 files of any size are still split across tasks. A file with a non-splittable
codec is decompressed by a single task, and its lines are repartitioned afterwards.
"""

import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.csv import parse_header, strip_carriage_return, split_fields
from pitchframe.operators.joins import constant_rows, first_per_key
from pitchframe.operators.ordered import with_running_totals
from pitchframe.schema import CSV_LINES, FEED_LAYOUTS
from pitchframe.session import run_concurrently
from pitchframe.sources.files import FileSystem
from pitchframe.sources.scratch import materialize

_COMPRESSIONS = ("gz", "bz2", "deflate")
TEXT_FILE_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*.[cC][sS]{{[vV],[vV].{{{','.join(_COMPRESSIONS)}}}}}",
    "recursiveFileLookup": "true",
}

_CSV_FILE_PATTERN = re.compile(rf"\.(?i:csv)(\.({'|'.join(_COMPRESSIONS)}))?$")
_DATABASE_FILE_PATTERN = re.compile(r"\.parquet$|(^|/)(versions|checkpoints)/")
# The feed name is the lowercased file name without separators, part number or extensions. Spaces are URL-encoded.
_SEPARATOR_PATTERN = r"(%20|[ ._+(-])"
_FEED_NAME_STRIP_PATTERN = rf"(\.csv\b|{_SEPARATOR_PATTERN}part(?![a-z])|[0-9]).*|\.[^.]*$|{_SEPARATOR_PATTERN}"

_FILE_KEY_COLUMNS = ["feed", "file_name"]
_MIN_LINES_TO_REPARTITION = 20_000


class StrayFilesWarning(UserWarning):
    """A delivery contains files whose names match no known feed."""


@dataclass(frozen=True)
class Delivery:
    """The lines of the selected feeds, plus one row per file with its ``header_id``, ``names`` and ``record_count``.

    ``bunched`` holds the feeds with many lines in too few partitions. In ``bunched`` and ``line_counts``, ``None``
    represents all feeds combined. ``strays`` lists the files in the folder that match no known feed.
    """

    feeds: tuple[str, ...]
    lines: DataFrame
    headers: DataFrame
    bunched: frozenset[str | None]
    line_counts: Mapping[str | None, int]
    strays: tuple[str, ...] = ()

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        feeds: Sequence[str] = tuple(FEED_LAYOUTS),
    ) -> "Delivery":
        """Read the CSV files in a folder, or its ``csv_lines`` table if it has one.

        Files are matched to feeds by name, ignoring case, separators and an optional part number:
        ``marketvalue.csv`` and ``Market Value_0007.csv.gz`` both hold valuations. Delivery order is the sort
        order of the file paths. See ``find_unrecognized_files`` for how other files are handled.
        """
        if lines_path := find_lines_table(spark, folder):
            return cls.of_lines(
                spark.read.schema(CSV_LINES.ddl).parquet(lines_path), feeds
            )
        unrecognized = find_unrecognized_files(spark, folder, feeds)
        text_df = spark.read.options(**TEXT_FILE_OPTIONS).text(folder)
        return replace(
            cls.of_lines(
                assign_line_ids(with_file_metadata(text_df, feeds), spark), feeds
            ),
            strays=unrecognized,
        )

    @classmethod
    def of_lines(
        cls, lines: DataFrame, feeds: Sequence[str] = tuple(FEED_LAYOUTS)
    ) -> "Delivery":
        """Build a delivery of the given feeds from a table of lines. A file's lowest ``line_id`` is its header."""
        if unknown_feeds := set(feeds) - set(FEED_LAYOUTS):
            raise ValueError(
                f"Unknown feeds {sorted(unknown_feeds)}; choose from {', '.join(FEED_LAYOUTS)}"
            )
        lines = lines.filter(F.col("feed").isin(*feeds))
        file_parts = lines.groupBy(
            *_FILE_KEY_COLUMNS, F.spark_partition_id().alias("task")
        )
        non_empty_count = F.count_if(~F.col("line_text").isin("", "\r"))
        file_parts = materialize(
            file_parts.agg(
                F.min("line_id").alias("first_id"), non_empty_count.alias("lines")
            )
        )
        jobs = (
            partial(_read_headers, lines, file_parts),
            partial(_compute_feed_stats, file_parts),
        )
        headers, feed_stats = run_concurrently(lines.sparkSession, *jobs)
        return cls(tuple(feeds), lines, headers, *feed_stats)

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    def of_feed(self, feed: str) -> "Delivery":
        is_feed = F.col("feed") == feed
        return replace(
            self,
            feeds=(feed,),
            lines=self.lines.filter(is_feed),
            headers=self.headers.filter(is_feed),
        )

    def parsed_by_feed(self) -> "Delivery":
        """Return a copy with the parsed lines materialized and partitioned by feed, to allow partition pruning."""
        return replace(
            self, lines=materialize(self._split_lines(), partition_by=["feed"])
        )

    def with_columns(self, names: Sequence[str]) -> "Delivery":
        """Override every file's header with these column names. Fields with undeclared names are dropped."""
        return replace(
            self, headers=self.headers.withColumn("names", F.lit(list(names)))
        )

    def feed_names(self) -> DataFrame:
        """Return one row per expected feed, whether or not it was delivered."""
        return constant_rows(self.spark, [[feed] for feed in self.feeds], "feed")

    def records(self, **file_columns: Column) -> DataFrame:
        """Return one row per non-empty data line with its parsed ``fields``, which are null for malformed records.

        A record is malformed if it has invalid quoting, invalid UTF-8 or more fields than its header.
        ``file_columns`` are additional columns, computed once per file from its ``feed`` and ``names``.
        """
        files = self.headers.withColumns(
            {"width": F.size("names"), **file_columns}
        ).drop("names", "record_count")
        records = (
            self._split_lines()
            .join(files, _FILE_KEY_COLUMNS)
            .filter("line_id <> header_id")
        )
        return records.withColumn(
            "fields", F.expr("CASE WHEN size(fields) <= width THEN fields END")
        ).drop("width")

    def _split_lines(self) -> DataFrame:
        if "fields" in self.lines.columns:
            return self.lines
        lines = self.lines.withColumn(
            "content", strip_carriage_return("line_text")
        ).filter("content <> ''")
        if (self.feeds[0] if len(self.feeds) == 1 else None) in self.bunched:
            # Repartition first, since parsing a line costs far more than shuffling it.
            lines = lines.repartition(
                self.spark.sparkContext.defaultParallelism, "line_id"
            )
        parsed_columns = {
            "fields": split_fields("content"),
            "line_text": F.make_valid_utf8("line_text"),
        }
        return lines.withColumns(parsed_columns).drop("content")


def read_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``feed``, ``file_name`` and header ``names`` of every non-empty file, even if its feed is unknown.

    Only the first split of each CSV file is read. The result is materialized so that Spark does not push a filter on
    ``names`` down to every line.
    """
    if lines_path := find_lines_table(spark, folder):
        lines = spark.read.schema(CSV_LINES.ddl).parquet(lines_path)
        header_ids = materialize(
            lines.groupBy(*_FILE_KEY_COLUMNS).agg(F.min("line_id").alias("line_id"))
        )
        headers = lines.join(header_ids, "line_id", "left_semi")
    else:
        first_splits = with_file_metadata(
            spark.read.options(**TEXT_FILE_OPTIONS).text(folder)
        ).filter("split_start = 0")
        headers = first_per_key(
            first_splits.withColumn("read_order", F.monotonically_increasing_id()),
            _FILE_KEY_COLUMNS,
            "read_order",
        )
    headers = headers.withColumn("content", strip_carriage_return("line_text"))
    return materialize(
        headers.select(*_FILE_KEY_COLUMNS, parse_header("content").alias("names"))
    )


def find_unrecognized_files(
    spark: SparkSession, folder: str, feeds: Sequence[str]
) -> tuple[str, ...]:
    """Return the files in a folder whose names match no known feed, and warn if there are any.

    Raises ``ValueError`` if a file matches one of ``feeds`` but has an unsupported format.
    """
    folder_name = FileSystem(spark, folder).absolute(folder).rpartition("/")[2]
    input_files = (
        spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    )
    paths = sorted(
        path
        for path in input_files
        if not _DATABASE_FILE_PATTERN.search(path.rpartition(f"/{folder_name}/")[2])
    )
    feed_by_path = {
        path: re.sub(_FEED_NAME_STRIP_PATTERN, "", path.rpartition("/")[2].lower())
        for path in paths
    }
    if unsupported := [
        path
        for path in paths
        if feed_by_path[path] in feeds and not _CSV_FILE_PATTERN.search(path)
    ]:
        raise ValueError(
            f"Can't read {format_paths(unsupported)}. Deliver .csv files, plain or as {format_paths(_COMPRESSIONS)}."
        )
    unrecognized = tuple(
        path for path in paths if feed_by_path[path] not in FEED_LAYOUTS
    )
    if unrecognized:
        warnings.warn(
            f"Not read, since no feed has such a name: {format_paths(unrecognized)}",
            StrayFilesWarning,
            stacklevel=2,
        )
    return unrecognized


def format_paths(paths: Sequence[str], limit: int = 10) -> str:
    return ", ".join(paths[:limit]) + f" and {len(paths) - limit} more" * (
        len(paths) > limit
    )


def find_lines_table(spark: SparkSession, folder: str) -> str | None:
    path = f"{folder}/{CSV_LINES.name}.parquet"
    return path if FileSystem(spark, folder).exists(path) else None


def with_file_metadata(
    text_df: DataFrame, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Add the feed, file path and split offset to each line of a text source, optionally filtering by ``feeds``."""
    lines = text_df.select(
        F.regexp_replace(
            F.lower("_metadata.file_name"), _FEED_NAME_STRIP_PATTERN, ""
        ).alias("feed"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    return lines if feeds is None else lines.filter(F.col("feed").isin(*feeds))


def assign_line_ids(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Assign a consecutive ``line_id`` in file order to lines straight from a file scan, without sorting them.

    A task reads each split sequentially, so only the splits need to be sorted.
    """
    scanned = materialize(
        lines.withColumn("read_order", F.monotonically_increasing_id()), spark
    )
    split_keys = ["file_name", "split_start"]
    split_stats = scanned.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    split_stats = with_running_totals(
        split_stats, [], split_keys, lines_so_far=F.col("lines")
    )
    offsets = materialize(
        split_stats.select(*split_keys, F.expr("lines_so_far - last_read AS shift"))
    )
    numbered = scanned.join(offsets, split_keys).withColumn(
        "line_id", F.expr("read_order + shift")
    )
    return numbered.select(*CSV_LINES.columns)


def _read_headers(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Look up the header lines by ID to avoid sorting or aggregating rows that carry the line text."""
    file_stats = parts.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.min("first_id").alias("line_id"), F.sum("lines").alias("lines")
    )
    headers = file_stats.join(lines.drop(*_FILE_KEY_COLUMNS), "line_id").withColumn(
        "content", strip_carriage_return("line_text")
    )
    columns = F.col("line_id").alias("header_id"), parse_header("content").alias(
        "names"
    )
    return materialize(
        headers.select(
            *_FILE_KEY_COLUMNS,
            *columns,
            F.expr("lines - int(content <> '') AS record_count"),
        )
    )


def _compute_feed_stats(
    parts: DataFrame,
) -> tuple[frozenset[str | None], dict[str | None, int]]:
    """Return the feeds that need repartitioning and the non-empty line count of each delivered feed."""
    parallelism = parts.sparkSession.sparkContext.defaultParallelism
    stats = (
        parts.rollup("feed")
        .agg(F.approx_count_distinct("task"), F.sum("lines"))
        .take(len(FEED_LAYOUTS) + 1)
    )
    underpartitioned = (
        feed
        for feed, num_tasks, num_lines in stats
        if 2 * num_tasks <= parallelism
        and num_lines > num_tasks * _MIN_LINES_TO_REPARTITION
    )
    return frozenset(underpartitioned), {
        feed: num_lines for feed, _, num_lines in stats
    }
