"""Consistency checks for stored rows that are individually valid but conflict with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.text import collate_name
from pitchframe.operators.joins import aggregate_for_skew_join, union_all
from pitchframe.operators.ordered import with_previous_value
from pitchframe.schema import TRANSFERS, Tables


def find_broken_transfer_chains(tables: Tables) -> DataFrame:
    """Return transfers that are inconsistent with the player's transfer history.

    ``problem`` is ``gap`` if a transfer's origin club differs from the previous transfer's destination, and
    ``not_current`` if the latest transfer's destination differs from the player's current club.
    """
    transfers = tables["transfers"]
    order_by = ["transfer_date", "transfer_id"]
    with_previous_club = with_previous_value(
        transfers, ["player_id"], order_by, "came_to", F.col("new_club_id")
    )
    latest_transfers = transfers.groupBy("player_id").agg(
        F.max(F.struct(*order_by, "new_club_id")).alias("move")
    )
    latest_transfers = latest_transfers.select("player_id", "move.*").join(
        tables["players"], "player_id"
    )

    def find_mismatches(
        df: DataFrame, problem: str, expected_column: str, actual_column: str
    ) -> DataFrame:
        return df.filter(
            F.isnotnull(expected_column)
            & ~F.col(expected_column).eqNullSafe(F.col(actual_column))
        ).select(
            "transfer_id",
            F.lit(problem).alias("problem"),
            "player_id",
            F.col(expected_column).alias("expected_club_id"),
            F.col(actual_column).alias("found_club_id"),
        )

    return union_all(
        [
            find_mismatches(with_previous_club, "gap", "came_to", "old_club_id"),
            find_mismatches(latest_transfers, "not_current", "new_club_id", "club_id"),
        ]
    )


def duplicate_players(tables: Tables) -> DataFrame:
    """Return players with the same date of birth and full name, ignoring case, accents and surrounding spaces."""
    dedup_key = ["dob", "first_name", "last_name"]
    players = tables["players"].filter(F.isnotnull("dob"))
    players = players.withColumns(
        {name: collate_name(F.trim(name)) for name in dedup_key[1:]}
    )
    groups = aggregate_for_skew_join(
        players, dedup_key, first_player_id=F.min("player_id"), group_size=F.count("*")
    )
    duplicates = players.join(groups.filter("group_size > 1"), dedup_key)
    return duplicates.select("player_id", "first_player_id", "group_size")


def duplicate_transfers(tables: Tables) -> DataFrame:
    """Return transfers that are identical in every column except ``transfer_id``."""
    dedup_key = F.struct(*(name for name in TRANSFERS.columns if name != "transfer_id"))
    transfers = tables["transfers"].select("transfer_id", dedup_key.alias("move"))
    groups = aggregate_for_skew_join(
        transfers,
        ["move"],
        first_transfer_id=F.min("transfer_id"),
        group_size=F.count("*"),
    )
    return transfers.join(groups.filter("group_size > 1"), "move").drop("move")


def find_inconsistent_coach_assignments(tables: Tables) -> DataFrame:
    """Return club-coach pairs where both rows exist but only one references the other.

    ``named_by`` is the side that holds the reference. Updates modify one table at a time, so the two can diverge.
    """
    clubs, coaches = (
        tables[name].select("club_id", "coach_id") for name in ("clubs", "coaches")
    )

    def find_one_way_refs(
        source: str, source_df: DataFrame, target: str, target_df: DataFrame
    ) -> DataFrame:
        source_key = f"{source}_id"
        target_key = f"{target}_id"
        pairs = source_df.join(
            target_df.withColumnRenamed(source_key, "answer"), target_key
        )
        return pairs.filter(f"NOT answer <=> {source_key}").select(
            "club_id", "coach_id", F.lit(source).alias("named_by")
        )

    return find_one_way_refs("club", clubs, "coach", coaches).union(
        find_one_way_refs("coach", coaches, "club", clubs)
    )


def reconcile_season_totals(tables: Tables) -> DataFrame:
    """Reconcile each player's match count and minutes per league with the reported season totals.

    Match coverage is incomplete, so lower totals (``partial``) are expected, while ``exceeds`` is an error.
    """
    join_keys = ["player_id", "league_id"]
    match_leagues = tables["club_matches"].select("match_id", "league_id").dropna()
    match_totals = (
        tables["match_performances"].join(match_leagues, "match_id").groupBy(*join_keys)
    )
    match_totals = match_totals.agg(
        F.count("*").alias("match_count"),
        F.sum(F.coalesce("play_time", F.lit(0))).alias("match_minutes"),
    )
    season_totals = tables["season_performances"].withColumn("reported", F.lit(True))
    status = F.expr("""
        CASE WHEN reported IS NULL THEN 'no_season_row'
             WHEN appearance_count IS NULL OR play_time IS NULL THEN 'unknown'
             WHEN match_count > appearance_count OR match_minutes > play_time THEN 'exceeds'
             WHEN match_count = appearance_count AND match_minutes = play_time THEN 'equal'
             ELSE 'partial' END""")
    return match_totals.join(season_totals, join_keys, "left").select(
        *join_keys,
        "match_count",
        "match_minutes",
        "appearance_count",
        "play_time",
        status.alias("status"),
    )
