"""Tables maintained incrementally by streaming queries.

Each table depends only on the set of rows received so far. Late data is therefore always accepted, no
watermarks are used, and the result is independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.football import points
from pitchframe.functions.rules import any_of
from pitchframe.operators.edits import SIGN_COLUMN
from pitchframe.operators.joins import (
    first_per_key,
    filter_by_ids,
    lookup_join,
    aggregate_for_skew_join,
    union_all,
)
from pitchframe.operators.ordered import with_previous_value
from pitchframe.plans.analytics.competitions import unpivot_league_matches
from pitchframe.plans.changes import transfers
from pitchframe.plans.ingest.records import REJECT_COLUMNS, parse_records
from pitchframe.schema import (
    CSV_LINES,
    FEED_BY_TABLE,
    MARKET_VALUES,
    MATCH_PERFORMANCES,
    Tables,
)
from pitchframe.sources.database import Database
from pitchframe.sources.delivery import Delivery, assign_line_ids
from pitchframe.sources.scratch import materialize
from pitchframe.streaming.readers import ChangeStream
from pitchframe.streaming.sinks import UpsertTable, start_publishing

STANDINGS = UpsertTable(
    "live_standings",
    ("league_id", "club_id"),
    "league_id bigint, club_id bigint, played bigint, points bigint, goal_difference bigint,"
    " last_match_date date",
    present="played > 0",
)
LATEST_VALUATIONS = UpsertTable(
    "latest_valuations",
    ("player_id",),
    "player_id bigint, latest_date date, latest_value decimal(15,2), previous_value decimal(15,2),"
    " value_change decimal(16,2), valuation_count bigint, previous_date date, withdrawn_early boolean",
    present="valuation_count > 0 OR withdrawn_early",
)
CURRENT_CLUBS = UpsertTable(
    "current_clubs",
    ("player_id",),
    "player_id bigint, club_id bigint, last_request_id bigint, move_count bigint",
)
LOADED_PERFORMANCES = UpsertTable(
    "loaded_match_performances",
    MATCH_PERFORMANCES.key,
    f"{MATCH_PERFORMANCES.ddl}, file_order string, line_id bigint",
)
PERFORMANCE_FEED = FEED_BY_TABLE[MATCH_PERFORMANCES.name]

STANDINGS_BY_DAY = "standing_days"
SIGNED_VALUATIONS = "signed_valuations"
VALID_REQUESTS = "valid_transfer_requests"
INVALID_REQUESTS = "invalid_transfer_requests"
REQUEST_HIGH_WATERMARK = "highest_transfer_request"
REJECTED_PERFORMANCES = "rejected_match_performances"
RETAINED_LINES = "kept_match_performance_lines"


def start_standings_stream(
    matches: ChangeStream, database_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each club's points per league as matches are inserted, updated and deleted.

    A retracted match contributes negative values, so running totals suffice for everything except the last match
    date, which can move backwards. Daily totals are stored for that purpose, and each batch re-aggregates them
    only for the affected clubs.
    """
    key_cols = list(STANDINGS.key)
    metric_cols = ("played", "points", "goal_difference")
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]

    def process_batch(database: Database, batch_df: DataFrame) -> tuple[Tables, Tables]:
        signed_metrics = (
            F.col(SIGN_COLUMN) * metric
            for metric in (1, points(), F.expr("scored - conceded"))
        )
        club_matches_df = unpivot_league_matches(
            matches.signed_rows(batch_df), SIGN_COLUMN
        ).withColumns(dict(zip(metric_cols, signed_metrics)))
        daily_df = (
            club_matches_df.groupBy(*key_cols, "match_date")
            .agg(*sum_exprs)
            .filter(any_of(F.col(name) != 0 for name in metric_cols))
        )
        history_df = daily_df = materialize(daily_df, database.spark)
        if daily_df.isEmpty():
            return {}, {}
        if STANDINGS_BY_DAY in database:
            stored_df = filter_by_ids(
                database[STANDINGS_BY_DAY],
                daily_df.select("league_id").distinct(),
                "league_id",
            )
            history_df = daily_df.unionByName(
                stored_df.join(
                    aggregate_for_skew_join(daily_df, key_cols), key_cols, "left_semi"
                )
            )
        last_match_date = F.expr(
            "max(if(played > 0, match_date, NULL)) AS last_match_date"
        )
        totals_df = (
            history_df.groupBy(*key_cols, "match_date")
            .agg(*sum_exprs)
            .groupBy(*key_cols)
            .agg(last_match_date, *sum_exprs)
        )
        return STANDINGS.upsert(database, materialize(totals_df)), {
            STANDINGS_BY_DAY: daily_df.sortWithinPartitions(*key_cols)
        }

    return start_publishing(
        matches.events, database_dir, STANDINGS_BY_DAY, process_batch, every
    )


def start_latest_valuations_stream(
    valuations: ChangeStream, database_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each player's latest two valuations and valuation count across inserts, updates and deletes.

    An insert only needs to be merged with the player's current row. After a retraction, any older valuation may
    become one of the latest two, so the full changelog is also stored. It is read only for players with a
    retraction in this batch, or with an earlier retraction whose matching insert has not arrived yet.
    """

    def process_batch(database: Database, batch_df: DataFrame) -> tuple[Tables, Tables]:
        changes_df = materialize(
            _net_valuations(valuations.signed_rows(batch_df)), database.spark
        )
        if changes_df.isEmpty():
            return {}, {}
        state_df = materialize(LATEST_VALUATIONS.rows_for(database, changes_df))
        recompute_ids_df = union_all(
            [
                changes_df.filter(F.col(SIGN_COLUMN) < 0),
                state_df.filter("withdrawn_early"),
            ]
        ).select("player_id")
        unpivot_expr = """stack(2, latest_date, latest_value, valuation_count, previous_date, previous_value, 0L)
                      AS (market_value_date, market_value, valuation_count)"""
        summary_df = _get_latest_two_valuations(
            union_all(
                [
                    _expand_active_valuations(changes_df),
                    state_df.selectExpr("player_id", unpivot_expr),
                ]
            )
        )
        summary_df = summary_df.withColumn("withdrawn_early", F.lit(False))
        if not recompute_ids_df.isEmpty():
            recompute_ids_df = materialize(recompute_ids_df.distinct())
            history_df = changes_df.unionByName(
                database.get(SIGNED_VALUATIONS, changes_df.limit(0))
            )
            summary_df = summary_df.join(
                recompute_ids_df, "player_id", "left_anti"
            ).unionByName(_recompute_latest_valuations(recompute_ids_df, history_df))
        appends = {SIGNED_VALUATIONS: changes_df.sortWithinPartitions("player_id")}
        return LATEST_VALUATIONS.upsert(database, materialize(summary_df)), appends

    return start_publishing(
        valuations.events, database_dir, LATEST_VALUATIONS.name, process_batch, every
    )


def latest_valuations(database: Database) -> DataFrame:
    """Return the current summary for each player with at least one valuation."""
    return (
        LATEST_VALUATIONS.read(database)
        .filter("valuation_count > 0")
        .drop("previous_date", "withdrawn_early")
    )


def start_current_clubs_stream(
    requests_df: DataFrame, tables: Tables, database_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each player's current club and move count from transfer requests that may be late or duplicated.

    In-order requests are merged into the player's current row. A late request can turn a subsequent no-op into
    an actual move, so all valid requests are also stored. They are read only for players with a late request.
    """

    def process_batch(database: Database, batch_df: DataFrame) -> tuple[Tables, Tables]:
        reject_reason = F.expr(
            "coalesce(fault, CASE WHEN orphan OR stranded THEN 'unknown_parent' END) AS reason"
        )
        deduplicated_df = materialize(batch_df.distinct(), database.spark)
        checked_df = materialize(
            transfers.checked_transfers(tables, deduplicated_df).select(
                *batch_df.columns, reject_reason
            )
        )
        valid_df = checked_df.filter("reason IS NULL").drop("reason")
        invalid_df = checked_df.filter("reason IS NOT NULL")

        min_request_id = checked_df.agg(F.min("request_id")).first()[0]
        high_watermark = (
            database[REQUEST_HIGH_WATERMARK].first()[0]
            if REQUEST_HIGH_WATERMARK in database
            else None
        )
        state_df = materialize(CURRENT_CLUBS.rows_for(database, valid_df))
        history_df = valid_df
        if (
            None not in (min_request_id, high_watermark)
            and min_request_id <= high_watermark
        ):
            late_players_df = aggregate_for_skew_join(
                valid_df.join(state_df, "player_id").filter(
                    "request_id <= last_request_id"
                ),
                ["player_id"],
            )
            stored_valid_df = materialize(
                filter_by_ids(database[VALID_REQUESTS], late_players_df, "player_id")
            )
            stored_invalid_df = database[INVALID_REQUESTS].filter(
                F.col("request_id") >= min_request_id
            )
            state_df = state_df.join(late_players_df, "player_id", "left_anti")
            valid_df = valid_df.join(stored_valid_df, "request_id", "left_anti")
            invalid_df = invalid_df.join(stored_invalid_df, "request_id", "left_anti")
            history_df = valid_df.unionByName(stored_valid_df)

        high_watermark_df = union_all(
            [checked_df, database.get(REQUEST_HIGH_WATERMARK, checked_df)]
        ).agg(F.max("request_id").alias("request_id"))
        replacements = CURRENT_CLUBS.upsert(
            database,
            materialize(
                _compute_current_clubs(history_df, state_df, tables["players"])
            ),
        )
        appends = {
            VALID_REQUESTS: valid_df.sortWithinPartitions("player_id"),
            INVALID_REQUESTS: invalid_df,
        }
        return {**replacements, REQUEST_HIGH_WATERMARK: high_watermark_df}, appends

    transfers_df = requests_df.filter(F.col("kind") == transfers.KIND).select(
        "request_id", *transfers.REQUESTED_COLUMNS
    )
    return start_publishing(
        transfers_df, database_dir, CURRENT_CLUBS.name, process_batch, every=every
    )


def start_match_performances_stream(
    lines_df: DataFrame, database_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest match performance CSV files incrementally, producing the same result as a batch load.

    Each row records its source line, so an earlier line that arrives late still replaces it. When the source is
    a table of lines, a file can span several batches, so each file's header is retained. While that header lacks
    the key columns it may not be the real header, so the file's other lines are retained as well.
    """

    def process_batch(database: Database, batch_df: DataFrame) -> tuple[Tables, Tables]:
        # Line IDs for CSV files are assigned per batch, so ordering across batches uses the file path first.
        has_line_ids = "line_id" in batch_df.columns
        batch_df = (
            materialize(batch_df, database.spark)
            if has_line_ids
            else assign_line_ids(batch_df, database.spark)
        )
        retained_df = _read_retained_lines_for_batch(database, batch_df)
        delivery = Delivery.of_lines(
            batch_df if retained_df is None else batch_df.unionByName(retained_df),
            [PERFORMANCE_FEED],
        )
        records_df = parse_records(delivery, PERFORMANCE_FEED)
        records_df = materialize(
            records_df.withColumn(
                "file_order", F.lit("") if has_line_ids else F.col("file_name")
            )
        )

        valid_df = records_df.filter("reason IS NULL")
        candidates_df = union_all(
            [valid_df, LOADED_PERFORMANCES.rows_for(database, valid_df)]
        )
        deduplicated_df = first_per_key(
            candidates_df, LOADED_PERFORMANCES.key, "file_order", "line_id"
        )
        replacements = LOADED_PERFORMANCES.upsert(database, deduplicated_df)
        line_tables = {
            REJECTED_PERFORMANCES: records_df.filter("reason IS NOT NULL").select(
                *REJECT_COLUMNS
            )
        }
        if has_line_ids:
            line_tables[RETAINED_LINES] = _select_lines_to_retain(delivery)
        if retained_df is None:
            return replacements, line_tables
        merged_line_tables = {
            name: database[name]
            .join(retained_df, "line_id", "left_anti")
            .unionByName(df)
            for name, df in line_tables.items()
        }
        return {**replacements, **merged_line_tables}, {}

    return start_publishing(
        lines_df, database_dir, LOADED_PERFORMANCES.name, process_batch, every=every
    )


def process_available_files(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available files."""
    # The first call may return based on a file listing that started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _select_lines_to_retain(delivery: Delivery) -> DataFrame:
    has_key_cols = (
        F.size(F.array_except(F.lit(list(MATCH_PERFORMANCES.key)), "names")) == 0
    )
    lines_df = delivery.lines.join(
        delivery.headers.withColumn("is_header", has_key_cols), ["feed", "file_name"]
    )
    return lines_df.filter("line_id = header_id OR NOT is_header").select(
        *CSV_LINES.columns, "is_header"
    )


def _read_retained_lines_for_batch(
    database: Database, batch_df: DataFrame
) -> DataFrame | None:
    """Return the retained lines for the files in this batch, or ``None`` if there are none.

    Raises ``ValueError`` if a file's first line in the batch precedes and differs from the header already used.
    """
    if RETAINED_LINES not in database:
        return None
    first_lines_df = first_per_key(batch_df, ["file_name"], "line_id").select(
        "file_name", F.struct("*").alias("first")
    )
    retained_df = materialize(
        database[RETAINED_LINES].join(first_lines_df, "file_name")
    )
    if retained_df.isEmpty():
        return None
    if conflict := retained_df.filter(
        "is_header AND first.line_id < line_id AND first.line_text <> line_text"
    ).first():
        raise ValueError(
            f"{conflict.file_name} was read by the header in line {conflict.line_id}, but starts earlier."
        )
    return retained_df.select(*CSV_LINES.columns)


def _compute_current_clubs(
    requests_df: DataFrame, state_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Apply the requests to each player's row in ``state_df``, falling back to their club in ``players_df``."""
    moves_df = with_previous_value(
        requests_df, ["player_id"], ["request_id"], "came_from", F.col("new_club_id")
    )
    summary_df = moves_df.groupBy("player_id").agg(
        F.min_by("new_club_id", "request_id").alias("first_club"),
        F.max_by("new_club_id", "request_id").alias("club_id"),
        F.max("request_id").alias("last_request_id"),
        F.expr("count_if(new_club_id <> came_from) AS later_moves"),
    )
    summary_df = lookup_join(
        summary_df, ["player_id"], players_df, ["player_id"], stored_club="club_id"
    )
    summary_df = lookup_join(
        summary_df,
        ["player_id"],
        state_df,
        ["player_id"],
        known_club="club_id",
        known_moves="move_count",
    )
    move_count_expr = "nvl(known_moves, 0) + int(NOT first_club <=> nvl(known_club, stored_club)) + later_moves"
    return summary_df.selectExpr(
        "player_id", "club_id", "last_request_id", f"{move_count_expr} AS move_count"
    )


def _net_valuations(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*MARKET_VALUES.columns)
        .agg(F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN))
        .filter(F.col(SIGN_COLUMN) != 0)
    )


def _expand_active_valuations(net_df: DataFrame) -> DataFrame:
    """Repeat each valuation by its net count (inserts minus retractions), dropping non-positive counts."""
    return net_df.select(
        *MARKET_VALUES.columns,
        F.explode(F.array_repeat(F.lit(1), F.col(SIGN_COLUMN))).alias(
            "valuation_count"
        ),
    )


def _recompute_latest_valuations(
    players_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Recompute the given players' summaries from the changelog, including players with no valuations left."""
    net_df = _net_valuations(filter_by_ids(history_df, players_df, "player_id"))
    early_retractions_df = net_df.groupBy("player_id").agg(
        (F.min(SIGN_COLUMN) < 0).alias("withdrawn_early")
    )
    summary_df = players_df.join(
        _get_latest_two_valuations(_expand_active_valuations(net_df)),
        "player_id",
        "left",
    ).join(early_retractions_df, "player_id", "left")
    return summary_df.fillna({"valuation_count": 0, "withdrawn_early": False})


def _get_latest_two_valuations(valuations_df: DataFrame) -> DataFrame:
    """Return each player's latest two valuations, the change between them and the total valuation count.

    Each task shuffles only its local top two rows and a partial count per player.
    """
    latest_first_window = Window.partitionBy("player_id").orderBy(
        F.desc("market_value_date")
    )
    latest_two_df = valuations_df.withColumn(
        "place", F.row_number().over(latest_first_window)
    ).filter("place <= 2")
    pivot_exprs = (
        F.expr(f"max(if(place = {rank}, {column}, NULL)) AS {prefix}_{suffix}")
        for rank, prefix in enumerate(["latest", "previous"], start=1)
        for suffix, column in [("date", "market_value_date"), ("value", "market_value")]
    )
    counts_df = valuations_df.groupBy("player_id").agg(
        F.sum("valuation_count").alias("valuation_count")
    )
    summary_df = (
        latest_two_df.groupBy("player_id")
        .agg(*pivot_exprs)
        .join(counts_df, "player_id")
    )
    return summary_df.withColumn(
        "value_change", F.col("latest_value") - F.col("previous_value")
    )
