"""Load feeds into tables.

A record is *rejected* if it fails to parse or violates a business rule, and *skipped* if it duplicates a key
of a previously loaded record. Foreign keys are not enforced during a load, because clubs and coaches
reference each other and feeds arrive in any order. Orphans are counted afterwards.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import match_results
from pitchframe.functions.rules import business_rule_violation
from pitchframe.functions.text import collate_key
from pitchframe.operators.first_come import skipped_rows
from pitchframe.operators.joins import (
    constant_rows,
    flag_matched,
    lookup_join,
    union_all,
)
from pitchframe.plans.ingest.records import REJECT_COLUMNS, parse_records
from pitchframe.plans.quality.integrity import key_usage
from pitchframe.schema import (
    RAW_PLAYERS,
    FEED_BY_TABLE,
    FEED_LAYOUTS,
    MATCHES,
    PLAYERS,
    POSITIONS,
    STORED_LAYOUTS,
    ForeignKey,
    Tables,
)
from pitchframe.session import get_bucket_rows, map_concurrently
from pitchframe.sources.arrangement import BucketSpec, plan_bucket_specs
from pitchframe.sources.database import Database
from pitchframe.sources.delivery import Delivery, format_paths
from pitchframe.sources.scratch import materialize

DUPLICATE_KEY_REASON = "duplicate_key"
REJECTS_TABLE = "load_rejects"

_MAX_DIRECT_READ_FEEDS = 2
_POSITION_COLUMNS = ("position_name", "position_category")


@dataclass(frozen=True)
class LoadedFeed:
    """A feed's output ``rows``, all its input ``records`` with any reject reason, and the ``skipped`` duplicates."""

    rows: DataFrame
    records: DataFrame
    skipped: DataFrame
    line_count: int


def load_feed(delivery: Delivery, feed: str) -> LoadedFeed:
    """Parse, validate and deduplicate one feed. Match results are always derived, overriding those in the file."""
    layout = FEED_LAYOUTS[feed]
    records = parse_records(delivery, feed).withColumn(
        "reason", F.coalesce("reason", business_rule_violation(layout))
    )
    if layout.name == MATCHES.name:
        records = records.withColumns(match_results())
    records = materialize(records)

    valid_records = records.filter("reason IS NULL")
    dedup_keys = [
        collate_key(layout, key)
        for key in (layout.key, layout.unique, layout.exclusive)
        if key
    ]
    skipped = skipped_rows(valid_records, "line_id", dedup_keys)
    rows = valid_records.join(skipped, "line_id", "left_anti").select(
        *STORED_LAYOUTS.get(layout.name, layout).columns
    )
    return LoadedFeed(
        rows,
        records.select(*REJECT_COLUMNS),
        skipped,
        delivery.line_counts.get(feed, 0),
    )


def set_aside(*feeds: LoadedFeed) -> DataFrame:
    """Return a delivery's rejected and skipped records. Line ids are unique across feeds, so one join is enough."""
    records = union_all(feed.records for feed in feeds)
    skipped = union_all(feed.skipped for feed in feeds)
    flagged = flag_matched(records, ["line_id"], skipped, ["line_id"], "skipped")
    reason = F.when(F.col("skipped"), DUPLICATE_KEY_REASON).otherwise(F.col("reason"))
    return (
        flagged.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(*REJECT_COLUMNS)
    )


def load_feeds(delivery: Delivery) -> dict[str, LoadedFeed]:
    """Load all feeds of the delivery concurrently."""
    delivery = (
        delivery.parsed_by_feed()
        if len(delivery.feeds) > _MAX_DIRECT_READ_FEEDS
        else delivery
    )
    loaded = map_concurrently(
        delivery.spark, lambda feed: load_feed(delivery, feed), delivery.feeds
    )
    return dict(zip(delivery.feeds, loaded))


def validate_feed_file_names(delivery: Delivery, feeds: Sequence[str]) -> None:
    """Raise ``ValueError`` if a feed is missing and the delivery has files that match no feed.

    This avoids truncating the table of a feed whose file may just be misnamed.
    """
    if delivery.strays and (missing_feeds := set(feeds) - set(delivery.line_counts)):
        raise ValueError(
            f"No file for {format_paths(sorted(missing_feeds))}, but files of no feed: {format_paths(delivery.strays)}"
        )


def publish_load(
    database: Database,
    loaded: Mapping[str, LoadedFeed],
    **reports: Callable[[Tables], DataFrame],
) -> Database:
    """Atomically overwrite the loaded feeds' tables, their rows in ``load_rejects`` and any derived reports.

    Each file is sorted by key to enable data skipping for lookups by id. A table that is larger than one bucket,
    or is already bucketed, is bucketed according to its new size.
    """
    tables = {
        FEED_LAYOUTS[feed]
        .name: loaded[feed]
        .rows.sortWithinPartitions(*FEED_LAYOUTS[feed].key)
        for feed in loaded
    }
    if RAW_PLAYERS.name in tables:
        tables[PLAYERS.name] = _denormalize_player_positions(ChainMap(tables, database))
    elif POSITIONS.name in tables and RAW_PLAYERS.name in database:
        tables[PLAYERS.name] = _refresh_player_positions(
            database, tables[POSITIONS.name]
        )
    rejects = [set_aside(*loaded.values())]
    if REJECTS_TABLE in database:
        rejects.append(database[REJECTS_TABLE].filter(~F.col("feed").isin(*loaded)))
    tables[REJECTS_TABLE] = union_all(rejects)
    return database.publish(
        tables, derive=reports, arrange=_plan_load_arrangements(database, loaded)
    )


def _plan_load_arrangements(
    database: Database, loaded: Mapping[str, LoadedFeed]
) -> dict[str, BucketSpec]:
    bucket_rows = get_bucket_rows(database.spark)
    line_counts = {
        n: loaded[FEED_BY_TABLE[n]].line_count
        for n in STORED_LAYOUTS
        if STORED_LAYOUTS[n].lookups and FEED_BY_TABLE[n] in loaded
    }
    tables_to_bucket = {
        name: count
        for name, count in line_counts.items()
        if count > bucket_rows or name in database.version.arrangements
    }
    return plan_bucket_specs(tables_to_bucket, bucket_rows)


def _denormalize_player_positions(tables: Tables) -> DataFrame:
    """Add position name and category to the raw players. Without a positions table, keep any stored values."""
    players = tables[RAW_PLAYERS.name]
    lookup_table, join_key = (
        (POSITIONS.name, "position_id")
        if POSITIONS.name in tables
        else (PLAYERS.name, "player_id")
    )
    if lookup_table in tables:
        players = lookup_join(
            players,
            [join_key],
            tables[lookup_table],
            [join_key],
            **{name: name for name in _POSITION_COLUMNS},
        )
    else:
        players = players.withColumns(
            dict.fromkeys(_POSITION_COLUMNS, F.lit(None).cast("string"))
        )
    return players.select(*PLAYERS.columns)


def _refresh_player_positions(database: Database, positions: DataFrame) -> DataFrame:
    """Refresh the denormalized position columns from the raw ``position_id``, preserving any later corrections."""
    position_struct = F.struct(*_POSITION_COLUMNS)
    join_keys = ["position_id"]
    raw_players = database[RAW_PLAYERS.name].select("player_id", *join_keys)
    players = database[PLAYERS.name].join(raw_players, "player_id", "left")
    players = lookup_join(
        players,
        join_keys,
        database.get(POSITIONS.name, positions.limit(0)),
        join_keys,
        old=position_struct,
    )
    players = lookup_join(players, join_keys, positions, join_keys, new=position_struct)
    is_unmodified = " AND ".join(f"{name} <=> old.{name}" for name in _POSITION_COLUMNS)
    players = players.withColumns(
        {
            name: F.expr(f"if({is_unmodified}, new.{name}, {name})")
            for name in _POSITION_COLUMNS
        }
    )
    return players.select(*PLAYERS.columns)


def reconcile_record_counts(delivery: Delivery, published: Tables) -> DataFrame:
    """Return the delivered, rejected, skipped and loaded record counts for each feed.

    The delivered count comes from the source and the others from the published tables, so a dropped or
    duplicated record shows up as a mismatch.
    """
    outcomes = union_all(
        [
            delivery.feed_names(),
            delivery.headers.select("feed", "record_count"),
            published[REJECTS_TABLE].select(
                "feed",
                F.when(F.col("reason") == DUPLICATE_KEY_REASON, "skipped")
                .otherwise("rejected")
                .alias("fate"),
            ),
            *(
                published[FEED_LAYOUTS[feed].name].select(
                    F.lit(feed).alias("feed"), F.lit("loaded").alias("fate")
                )
                for feed in delivery.feeds
            ),
        ]
    )
    counts = (
        F.count_if(F.col("fate") == outcome).alias(f"{outcome}_count")
        for outcome in ("rejected", "skipped", "loaded")
    )
    return (
        outcomes.groupBy("feed")
        .agg(F.expr("nvl(sum(record_count), 0) AS record_count"), *counts)
        .orderBy("feed")
    )


def count_orphans(loaded: Tables) -> DataFrame:
    """Count checked rows, orphan rows and missing parent keys for each foreign key between the feed tables."""
    tables = {
        feed: loaded[layout.name]
        for feed, layout in FEED_LAYOUTS.items()
        if layout.name in loaded
    }
    layouts = {feed: replace(FEED_LAYOUTS[feed], name=feed) for feed in tables}
    foreign_keys = [
        ForeignKey(child, field, layouts[FEED_BY_TABLE[field.parent]])
        for child in layouts.values()
        for field in child.fields
        if FEED_BY_TABLE.get(field.parent) in tables
    ]
    usage_dfs = [
        key_usage(tables, [fk for fk in foreign_keys if fk.field.kind is kind]).drop(
            "value"
        )
        for kind in dict.fromkeys(fk.field.kind for fk in foreign_keys)
    ]
    fk_names = [(fk.child.name, fk.field.name, fk.parent.name) for fk in foreign_keys]
    placeholder_rows = constant_rows(
        usage_dfs[0].sparkSession, fk_names, "table_name", "column_name", "parent"
    )
    return (
        union_all([*usage_dfs, placeholder_rows])
        .groupBy(
            F.col("table_name").alias("feed"),
            "column_name",
            F.col("parent").alias("parent_feed"),
        )
        .agg(
            F.expr("sum(coalesce(row_count, 0)) AS checked_count"),
            F.expr("sum(if(NOT has_parent, row_count, 0)) AS orphan_count"),
            F.expr("count_if(NOT has_parent) AS missing_keys"),
        )
    )
