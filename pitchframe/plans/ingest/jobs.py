"""Entry points that audit or load the delivery in ``data_dir``.

The directory contains either CSV files or a ``csv_lines`` table of their lines. Results are published to
the database in ``out_dir``; if it is omitted, the job is a dry run against a temporary database.
"""

import warnings
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.plans.ingest import audit, identify, load, records
from pitchframe.plans.quality.integrity import country_codes
from pitchframe.schema import COUNTRIES, RAW_PLAYERS, FEED_LAYOUTS, POSITIONS
from pitchframe.session import map_concurrently, run_concurrently
from pitchframe.sources.database import Database
from pitchframe.sources.delivery import Delivery, read_file_headers


def reload_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically overwrite all tables from a delivery and return reconciliation counts for each feed.

    Also writes ``load_rejects`` and ``load_orphans``. A missing feed produces an empty table, unless the
    directory also contains files that match no feed, in which case the load is aborted. It is also aborted
    if a file's header matches another feed better than its own.
    """
    delivery = Delivery.open(spark, data_dir)
    load.validate_feed_file_names(delivery, delivery.feeds)
    identify.refuse_misnamed_files(delivery.headers, delivery.feeds)
    loaded = load.load_feeds(delivery)
    database = Database.open_or_create(spark, out_dir)
    published = load.publish_load(database, loaded, load_orphans=load.count_orphans)
    return load.reconcile_record_counts(delivery, published)


def load_table(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    out_dir: str | None = None,
    columns: str | None = None,
) -> DataFrame:
    """Overwrite one feed's table and return it. Records that fail to load go to ``load_rejects``.

    For files with incorrect headers, ``columns`` is a comma-separated list of names applied by position.
    Loading players also loads any delivered positions if the database has no positions table yet.
    """
    database = Database.open_or_create(spark, out_dir)
    optional_feeds = (
        ["position"] if feed == "player" and POSITIONS.name not in database else []
    )
    return _load_into(database, data_dir, feed, columns, optional_feeds)[
        FEED_LAYOUTS[feed].name
    ]


def load_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load players. A preferred foot outside the allowed values is set to null."""
    return load_table(spark, data_dir, "player", out_dir)


def load_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load clubs. The set and order of columns may vary between files."""
    return load_table(spark, data_dir, "club", out_dir)


def load_coaches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load coaches, keeping the first one loaded for each club."""
    return load_table(spark, data_dir, "coach", out_dir)


def load_leagues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load league seasons, deduplicated by name and season, ignoring case and accents."""
    return load_table(spark, data_dir, "league", out_dir)


def load_stadiums(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load stadiums with their addresses."""
    return load_table(spark, data_dir, "stadium", out_dir)


def load_market_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valuations with dates formatted like ``Mar 4, 2019``, keeping the first per player and day."""
    return load_table(spark, data_dir, "marketvalue", out_dir)


def load_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load matches between two different teams, deduplicated by team pair and date, and derive their results."""
    return load_table(spark, data_dir, "match", out_dir)


def load_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load transfers, rejecting negative fees. They are historical, so the destination may be the current club."""
    return load_table(spark, data_dir, "transfer", out_dir)


def load_season_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load season statistics, rejecting negative counts. A count column missing from a file defaults to 0."""
    return load_table(spark, data_dir, "seasonperformance", out_dir)


def load_match_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load players' minutes and ratings, keeping the first per match and player."""
    return load_table(spark, data_dir, "matchperformance", out_dir)


def link_player_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load players, then positions, and return players left-joined to positions on ``position_id``."""
    database = Database.open_or_create(spark, out_dir)
    for feed in ("player", "position"):
        database = _load_into(database, data_dir, feed)
    players = database[RAW_PLAYERS.name].join(
        database[POSITIONS.name], "position_id", "left"
    )
    return players.select("player_id", "first_name", "last_name", *POSITIONS.columns)


def check_country_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load any delivered countries, then look up every country code of the stored clubs, coaches and players.

    If countries are neither stored nor delivered, every code is flagged as ``dangling`` and no table is added.
    """
    database = Database.open(spark, data_dir).continued_in(out_dir)
    _check_all_headers(spark, data_dir, ["country"])
    delivery = Delivery.open(spark, data_dir, ["country"])
    if "country" in delivery.line_counts:
        database = load.publish_load(database, load.load_feeds(delivery))
    if COUNTRIES.name in database:
        return country_codes(database)
    load.validate_feed_file_names(delivery, ["country"])
    warnings.warn(f"No countries are stored or delivered in {data_dir}", stacklevel=2)
    return country_codes(
        {**database, COUNTRIES.name: load.load_feed(delivery, "country").rows}
    )


def identify_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file's header against the feed it is named after, and report the best match among other feeds."""
    return identify.identify_files(read_file_headers(spark, data_dir))


def load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records that fail to parse to ``quarantine``, with the invalid column and the reason."""
    rejects = records.find_invalid_records(Delivery.open(spark, data_dir))
    return Database.open_or_create(spark, out_dir).publish({"quarantine": rejects})[
        "quarantine"
    ]


def load_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows that loading the delivery would produce, per foreign key."""
    loaded = load.load_feeds(Delivery.open(spark, data_dir))
    return load.count_orphans(
        {FEED_LAYOUTS[feed].name: result.rows for feed, result in loaded.items()}
    )


def csv_scan_raw(
    spark: SparkSession, data_dir: str, feed: str = "stadium"
) -> DataFrame:
    """Read a feed as string columns, converting null markers to null."""
    return records.scan_raw(Delivery.open(spark, data_dir, [feed]), feed)


def audit_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each feed's audit status. Writes ``audit_summary`` and the underlying ``audit_issues``."""
    summary, issues = audit.audit_feeds(Delivery.open(spark, data_dir))
    reports = {"audit_summary": summary, "audit_issues": issues}
    return Database.open_or_create(spark, out_dir).publish(reports)["audit_summary"]


def audit_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the failures of every check. The published ``audit_issues`` table also includes samples."""
    issues = audit.find_issues(Delivery.open(spark, data_dir))
    published = Database.open_or_create(spark, out_dir).publish(
        {"audit_issues": issues}
    )
    return published["audit_issues"].drop("samples")


def audit_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first values that fail each null, type, enum and length check."""
    return audit.sample_bad_values(Delivery.open(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record whose primary or unique key occurs more than once."""
    return audit.find_duplicate_keys(Delivery.open(spark, data_dir))


def _load_into(
    database: Database,
    data_dir: str,
    feed: str,
    columns: str | None = None,
    optional_feeds: Sequence[str] = (),
) -> Database:
    spark = database.spark
    feeds = [feed, *optional_feeds]

    def read_feeds() -> dict[str, load.LoadedFeed]:
        delivery = Delivery.open(spark, data_dir, feeds)
        load.validate_feed_file_names(delivery, [feed])
        sources = {
            name: delivery for name in optional_feeds if name in delivery.line_counts
        }
        sources[feed] = (
            delivery.with_columns(columns.split(",")) if columns else delivery
        )
        return dict(
            zip(
                sources,
                map_concurrently(
                    spark, lambda name: load.load_feed(sources[name], name), sources
                ),
            )
        )

    check_headers = partial(
        _check_all_headers,
        spark,
        data_dir,
        feeds,
        by_position=[feed] if columns else [],
    )
    _, loaded = run_concurrently(spark, check_headers, read_feeds)
    return load.publish_load(database, loaded)


def _check_all_headers(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str],
    by_position: Sequence[str] = (),
) -> None:
    """Check headers across all feeds, since a file for one of ``feeds`` may be misnamed as any other feed."""
    identify.refuse_misnamed_files(
        read_file_headers(spark, folder).filter(~F.col("feed").isin(*by_position)),
        feeds,
    )
