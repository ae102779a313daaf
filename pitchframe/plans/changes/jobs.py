"""Entry points that apply the ``admin_requests`` in ``data_dir`` to its tables.

Each job publishes one new version of the database in ``out_dir``, which may be ``data_dir`` itself.
Requests already processed in ``out_dir`` are skipped, so a job can be rerun after an interruption
or when the log has grown. Without ``out_dir`` the job is a dry run in a temporary database.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.operators.edits import edit_from_tracked, track_changes
from pitchframe.operators.joins import union_all
from pitchframe.plans.changes import (
    deletes,
    inserts,
    merges,
    rekeys,
    repairs,
    replay,
    transfers,
    updates,
)
from pitchframe.plans.changes.change import (
    OUTCOMES_TABLE,
    Change,
    commit,
    get_request_kind,
    filter_by_kind,
    get_pending_requests,
)
from pitchframe.schema import FOLLOWUPS, MATCHES, REQUESTS, STORED_LAYOUTS, Layout
from pitchframe.session import map_concurrently
from pitchframe.sources.database import Database
from pitchframe.sources.scratch import materialize


def apply_admin_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_per_step: int = 100_000_000,
) -> DataFrame:
    """Replay requests of all kinds in log order and return the outcome of each.

    A new row gets the id 10^15 + its request id, which later requests can use to reference it. A long log is
    committed in batches of about ``requests_per_step``, and a rerun resumes after the last committed batch.
    """
    return _replay_logs(spark, data_dir, out_dir, [REQUESTS], requests_per_step)


def apply_admin_followups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_per_step: int = 100_000_000,
) -> DataFrame:
    """Replay the log together with ``admin_followups``, whose requests depend on rows created by earlier ones."""
    return _replay_logs(
        spark, data_dir, out_dir, [REQUESTS, FOLLOWUPS], requests_per_step
    )


def record_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each requested transfer from the player's club at that point, and update the player's club."""

    def build_change(database: Database, requests: DataFrame) -> Change:
        first_id = database.next_id("transfers")
        return transfers.record_transfers(
            database, requests, first_id, database.version.reserved_ids
        )

    _, outcomes = _apply_requests(
        spark, data_dir, out_dir, [transfers.KIND], build_change
    )
    return outcomes.select(
        "request_id",
        "player_id",
        "old_club_id",
        "new_club_id",
        "status",
        "final_club_id",
        "transfer_id",
    )


def backfill_match_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing match results from the scores. Intended to run daily.

    Nothing is written on days with no missing results.
    """
    database = Database.open(spark, data_dir).continued_in(out_dir)
    matches = updates.backfill_match_results(
        track_changes(database[MATCHES.name], MATCHES)
    )
    if not database.version.number or not matches.filter("backfilled").isEmpty():
        database.publish(
            edit={
                MATCHES.name: edit_from_tracked(matches.filter("backfilled"), MATCHES)
            }
        )
    return matches.drop("old_row")


def insert_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert players. First and last name are required, and the club, if given, must exist."""
    return _run_insert(spark, data_dir, out_dir, "players")


def insert_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert clubs. The league, stadium and coach, if given, must exist."""
    return _run_insert(spark, data_dir, out_dir, "clubs")


def insert_leagues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert league seasons, rejecting duplicates by case- and accent-insensitive comparison."""
    return _run_insert(spark, data_dir, out_dir, "leagues")


def insert_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert matches with no league. The clubs must differ, and (home club, away club, date) must be unique."""
    return _run_insert(spark, data_dir, out_dir, "club_matches", ignored=["league_id"])


def insert_coaches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert coaches. The club, if given, must not already have a coach."""
    return _run_insert(spark, data_dir, out_dir, "coaches")


def insert_market_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert market values for existing players, at most one per player and date."""
    return _run_insert(spark, data_dir, out_dir, "market_values")


def insert_match_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert minutes played and ratings for existing players and matches."""
    return _run_insert(spark, data_dir, out_dir, "match_performances")


def insert_season_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert season statistics, rejecting rows with negative counters."""
    return _run_insert(spark, data_dir, out_dir, "season_performances")


def update_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update players. A club change is treated as a correction and does not record a transfer."""
    return _update(spark, data_dir, out_dir, "players")


def update_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update clubs' names, countries, leagues, stadiums and coaches."""
    return _update(spark, data_dir, out_dir, "clubs")


def update_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update scores and reschedule matches to non-conflicting dates.

    Results are derived from the scores, and the league is left unchanged.
    """
    return _update(spark, data_dir, out_dir, "club_matches")


def update_coaches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update coaches. A coach can only be assigned to a club that has no other coach."""
    return _update(spark, data_dir, out_dir, "coaches")


def update_season_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the four counters of existing season statistics."""
    return _update(spark, data_dir, out_dir, "season_performances")


def merge_season_performances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the season statistics in request order."""
    name = "season_performances"

    def build_change(database: Database, requests: DataFrame) -> Change:
        return merges.merge_rows(database, name, requests)

    kinds = [get_request_kind(action, name) for action in merges.ACTIONS]
    database, outcomes = _apply_requests(spark, data_dir, out_dir, kinds, build_change)
    return updates.with_last_request(database[name], name, outcomes)


def delete_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete players with no history, and report the dependent records that block the other deletes."""
    outcomes = _delete(spark, data_dir, out_dir, "players")
    return outcomes.filter("is_first").selectExpr(
        "player_id",
        "status",
        "season_performances_blocking AS season_count",
        "match_performances_blocking AS match_count",
        "market_values_blocking AS value_count",
        "transfers_blocking AS transfer_count",
        "message",
    )


def delete_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete clubs with no matches or incoming transfers, setting their players' and coaches' club to null."""
    outcomes = _delete(spark, data_dir, out_dir, "clubs")
    return outcomes.filter("is_first").select(
        "club_id", "status", "players_cleared", "coaches_cleared", "transfers_cleared"
    )


def delete_leagues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete league seasons with no matches, cascading to their statistics. Their clubs are retained."""
    outcomes = _delete(spark, data_dir, out_dir, "leagues")
    return outcomes.filter("is_first").selectExpr(
        "league_id",
        "status",
        "season_performances_removed AS season_rows_removed",
        "clubs_cleared",
    )


def delete_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete matches, cascading to their match performances."""
    outcomes = _delete(spark, data_dir, out_dir, "club_matches")
    return outcomes.filter("is_first").selectExpr(
        "match_id", "status", "match_performances_removed AS performances_removed"
    )


def delete_fact_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete transfers, market values, match performances and season statistics by key.

    Deleting a transfer does not revert the player's club.
    """
    names = deletes.PLAYER_HISTORY

    def build_change(database: Database, requests: DataFrame) -> Change:
        def delete_from(name: str) -> Change:
            return deletes.delete_rows(
                database, name, filter_by_kind(requests, name, "delete")
            )

        return Change.together(map_concurrently(spark, delete_from, names))

    database, outcomes = _apply_requests(
        spark,
        data_dir,
        out_dir,
        [get_request_kind("delete", name) for name in names],
        build_change,
    )
    return union_all(
        filter_by_kind(outcomes, name, "delete").select(
            "request_id",
            "kind",
            "status",
            database[name].agg(F.count("*")).scalar().alias("rows_left"),
        )
        for name in names
    )


def rekey_clubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Change club ids and cascade the change to every referencing row."""

    def build_change(database: Database, requests: DataFrame) -> Change:
        return rekeys.rekey_rows(database, "clubs", requests)

    _, outcomes = _apply_requests(
        spark, data_dir, out_dir, [get_request_kind("rekey", "clubs")], build_change
    )
    return outcomes.selectExpr(
        "request_id",
        "club_id",
        "new_club_id",
        "status",
        "players_rows AS player_rows",
        "coaches_rows AS coach_rows",
        "club_matches_rows AS match_rows",
        "transfers_rows AS transfer_rows",
    )


def repair_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set dangling optional foreign keys to null, and quarantine rows whose required parent is missing."""
    database = Database.open(spark, data_dir).continued_in(out_dir)
    repair = repairs.repair_references(database)
    repair.publish(database)
    return repair.report


def merge_duplicate_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate players by merging each person's history under one id and deleting the other ids."""
    database = Database.open(spark, data_dir).continued_in(out_dir)
    repair = repairs.merge_players(database)
    repair.publish(database)
    return repair.report


def _replay_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    logs: Sequence[Layout],
    requests_per_step: int,
) -> DataFrame:
    source = Database.open(spark, data_dir)
    database = source.continued_in(out_dir)
    requests = materialize(
        get_pending_requests(
            database, union_all(source[log.name] for log in logs), replay.KINDS
        )
    )
    return replay.replay_in_steps(database, requests, requests_per_step)[OUTCOMES_TABLE]


def _apply_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kinds: Sequence[str],
    judge: Callable[[Database, DataFrame], Change],
) -> tuple[Database, DataFrame]:
    """Evaluate the pending requests of the given kinds with ``judge`` and commit the resulting change.

    Returns the new database version and the outcomes.
    """
    source = Database.open(spark, data_dir)
    database = source.continued_in(out_dir)
    requests = materialize(get_pending_requests(database, source[REQUESTS.name], kinds))
    change = judge(database, requests)
    return commit(database, requests, change), change.outcomes


def _run_insert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Apply a table's pending insert requests and return the outcomes.

    For tables with generated ids, only inserted rows have their values populated. For other tables, every
    outcome contains the requested values.
    """
    layout = STORED_LAYOUTS[name]

    def build_change(database: Database, requests: DataFrame) -> Change:
        first_id = database.next_id(name) if layout.generated_id else None
        return inserts.insert_rows(
            database,
            name,
            requests.drop(*ignored),
            first_id,
            database.version.reserved_ids,
        )

    _, outcomes = _apply_requests(
        spark, data_dir, out_dir, [get_request_kind("insert", name)], build_change
    )
    if layout.generated_id:
        outcomes = outcomes.withColumns(
            {c: F.expr(f"if(status = 'inserted', {c}, NULL)") for c in layout.columns}
        )
    return outcomes.drop("kind")


def _update(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    def build_change(database: Database, requests: DataFrame) -> Change:
        return updates.update_rows(database, name, requests)

    database, outcomes = _apply_requests(
        spark, data_dir, out_dir, [get_request_kind("update", name)], build_change
    )
    return updates.with_last_request(database[name], name, outcomes)


def _delete(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    def build_change(database: Database, requests: DataFrame) -> Change:
        return deletes.delete_rows(database, name, requests)

    return _apply_requests(
        spark, data_dir, out_dir, [get_request_kind("delete", name)], build_change
    )[1]
