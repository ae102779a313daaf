"""Entry points that incrementally update a live table in ``out_dir`` from the files in ``data_dir``.

Each job processes the files added since its last run, at most ``files_per_batch`` per micro-batch, and returns
the table. Without ``out_dir``, it does a dry run from the beginning. To run a query continuously, start it from
``live_tables`` instead. The standings and latest valuations handle inserts, updates and deletes in their source tables.
The request log and deliveries are append-only; if one is rewritten, its job fails rather than double-count rows.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans.changes.jobs import delete_matches, update_matches
from pitchframe.schema import MARKET_VALUES, MATCH_PERFORMANCES, MATCHES, REQUESTS
from pitchframe.sources.database import Database
from pitchframe.streaming import live_tables
from pitchframe.streaming.readers import ChangeStream, stream_delivery, stream_table


def stream_league_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the standings of all leagues from new, corrected and deleted matches."""
    target_dir = Database.open_or_create(spark, out_dir).folder
    matches = ChangeStream.open(spark, data_dir, MATCHES, target_dir, files_per_batch)
    live_tables.start_standings_stream(matches, target_dir).awaitTermination()
    return live_tables.STANDINGS.read(Database.open_or_create(spark, target_dir))


def stream_match_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the requested match updates, then the deletes, while a single streaming query maintains the standings.

    The changed matches are committed to ``out_dir``, and the standings to its ``live`` subdirectory.
    """
    database = Database.open(spark, data_dir).continued_in(out_dir)
    if not database.version.number:
        database = database.publish()
    live_dir = f"{database.folder}/live"
    matches = ChangeStream.open(
        spark, database.folder, MATCHES, live_dir, files_per_batch
    )
    query = live_tables.start_standings_stream(
        matches, live_dir, every="200 milliseconds"
    )
    try:
        update_matches(spark, data_dir, database.folder)
        delete_matches(spark, data_dir, database.folder)
        live_tables.process_available_files(query)
    finally:
        query.stop()
    return live_tables.STANDINGS.read(Database.open_or_create(spark, live_dir))


def stream_latest_valuations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each player's latest value and value change from new, reassigned and deleted valuations of any date."""
    target_dir = Database.open_or_create(spark, out_dir).folder
    valuations = ChangeStream.open(
        spark, data_dir, MARKET_VALUES, target_dir, files_per_batch
    )
    live_tables.start_latest_valuations_stream(
        valuations, target_dir
    ).awaitTermination()
    return live_tables.latest_valuations(Database.open_or_create(spark, target_dir))


def stream_current_clubs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update players' clubs from new transfer requests, quarantining invalid requests."""
    target_dir = Database.open_or_create(spark, out_dir).folder
    requests = stream_table(
        spark, data_dir, REQUESTS, files_per_batch, target=target_dir
    )
    live_tables.start_current_clubs_stream(
        requests, Database.open(spark, data_dir), target_dir
    ).awaitTermination()
    return live_tables.CURRENT_CLUBS.read(Database.open_or_create(spark, target_dir))


def stream_load_match_performances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new match performance files, quarantining invalid records."""
    target_dir = Database.open_or_create(spark, out_dir).folder
    lines = stream_delivery(
        spark, data_dir, live_tables.PERFORMANCE_FEED, files_per_batch
    )
    live_tables.start_match_performances_stream(lines, target_dir).awaitTermination()
    performances = live_tables.LOADED_PERFORMANCES.read(
        Database.open_or_create(spark, target_dir)
    )
    return performances.select(*MATCH_PERFORMANCES.columns)
