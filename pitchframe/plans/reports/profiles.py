"""Reports on players, coaches and stadiums that are looked up by name.

Name matching is case- and accent-insensitive, and a lookup returns every match.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import age
from pitchframe.functions.text import blank_to_null, collate_name, contains_sql
from pitchframe.operators.joins import (
    build_id_filter,
    aggregate_for_skew_join,
    union_all,
)
from pitchframe.plans.reports.league_reports import with_club_name
from pitchframe.plans.reports.names import named
from pitchframe.schema import Tables
from pitchframe.sources.scratch import materialize

NAME_COLUMNS = ("first_name", "last_name")
BIO_COLUMNS = ("dob", "place_of_birth", "height_cm", "preferred_foot")
STATS_COLUMNS = (
    "league_name",
    "season_name",
    "appearance_count",
    "goal_count",
    "assist_count",
    "play_time",
)
TRANSFER_COLUMNS = ("from_club", "to_club", "transfer_date", "transfer_fee")

# Notes that explain why a lookup fell back to the player's biography.
NO_STATS_NOTE = "Player found but has no season performance data."
NO_TRANSFERS_NOTE = "Player found but has no transfer data."


def player_bio(tables: Tables, first_name: str, last_name: str) -> DataFrame:
    """Return birth details, height and preferred foot for every player with the given name."""
    players = named(tables, "players", first_name=first_name, last_name=last_name)
    return players.select("player_id", *NAME_COLUMNS, *BIO_COLUMNS)


def player_stats(tables: Tables, first_name: str, last_name: str) -> DataFrame:
    """Return a player's statistics per league season, in descending lexicographic order of season name."""
    seasons = _join_leagues(
        _get_player_history(tables, "season_performances", first_name, last_name),
        tables,
    )
    return seasons.orderBy(F.desc("season_name"), "player_id", "league_id").select(
        *NAME_COLUMNS, *STATS_COLUMNS
    )


def player_market_value(tables: Tables, first_name: str, last_name: str) -> DataFrame:
    """Return a player's market values, newest first."""
    return (
        _get_player_history(tables, "market_values", first_name, last_name)
        .orderBy(F.desc("market_value_date"), "player_id")
        .select(*NAME_COLUMNS, "market_value_date", "market_value")
    )


def player_transfers(tables: Tables, first_name: str, last_name: str) -> DataFrame:
    """Return a player's transfers whose destination exists in ``clubs``, newest first."""
    transfers = _with_club_names(
        _get_player_history(tables, "transfers", first_name, last_name), tables
    )
    return transfers.orderBy(F.desc("transfer_date"), "transfer_id").select(
        *NAME_COLUMNS, *TRANSFER_COLUMNS
    )


def player_stats_or_bio(tables: Tables, names: DataFrame) -> DataFrame:
    """Return season statistics for each name, falling back to biographies if no matching player has any."""
    return _get_history_or_bio(
        tables,
        names,
        "season_performances",
        _join_leagues,
        STATS_COLUMNS,
        NO_STATS_NOTE,
    )


def player_transfers_or_bio(tables: Tables, names: DataFrame) -> DataFrame:
    """Return transfers for each name, falling back to biographies if no matching player has any."""
    return _get_history_or_bio(
        tables,
        names,
        "transfers",
        _with_club_names,
        TRANSFER_COLUMNS,
        NO_TRANSFERS_NOTE,
    )


def coach_stats(
    tables: Tables, first_name: str, last_name: str, as_of: date | None = None
) -> DataFrame:
    """Return a coach's profile with their age and current club, if any."""
    coaches = named(tables, "coaches", first_name=first_name, last_name=last_name)
    return with_club_name(coaches, tables, name="current_club").select(
        "coach_id",
        *NAME_COLUMNS,
        "dob",
        age("dob", as_of).alias("age"),
        "nationality",
        "current_club",
    )


def stadium_stats(tables: Tables, search: str) -> DataFrame:
    """Return stadiums whose name contains ``search``, with one row per home club or a single row if there is none.

    ``search`` supports LIKE wildcards: ``_`` matches one character and ``%`` matches zero or more.
    """
    stadiums = tables["stadiums"].withColumn("search", F.lit(search).cast("string"))
    home_clubs = tables["clubs"].select(
        "stadium_id", F.col("club_name").alias("home_club")
    )
    return (
        stadiums.filter(contains_sql("stadium_name", "search"))
        .select(
            "stadium_id", "stadium_name", "capacity", "city", "country", "phone_number"
        )
        .transform(_join_home_clubs, home_clubs)
    )


def _join_home_clubs(stadiums: DataFrame, tenants: DataFrame) -> DataFrame:
    """Left join home clubs as an inner join plus an anti join, since only an inner join can split right-side skew."""
    unmatched = stadiums.join(
        tenants.select("stadium_id").distinct(), "stadium_id", "left_anti"
    )
    return union_all([stadiums.join(tenants, "stadium_id"), unmatched])


def _get_player_history(
    tables: Tables, table: str, first_name: str, last_name: str
) -> DataFrame:
    players = player_bio(tables, first_name, last_name)
    id_filter = build_id_filter(players, "player_id")
    history = tables[table] if id_filter is None else tables[table].filter(id_filter)
    return history.join(players, "player_id")


def _join_leagues(seasons: DataFrame, tables: Tables) -> DataFrame:
    return seasons.join(tables["leagues"], "league_id")


def _with_club_names(transfers: DataFrame, tables: Tables) -> DataFrame:
    with_destination = with_club_name(
        transfers, tables, "new_club_id", "to_club"
    ).filter("to_club IS NOT NULL")
    return with_club_name(with_destination, tables, "old_club_id", "from_club")


def _get_history_or_bio(
    tables: Tables,
    names: DataFrame,
    table: str,
    enrich: Callable[[DataFrame, Tables], DataFrame],
    columns: tuple[str, ...],
    note: str,
) -> DataFrame:
    join_keys = [f"{part}_key" for part in NAME_COLUMNS]
    search_names = names.select(
        *(
            collate_name(blank_to_null(part)).alias(f"{part}_key")
            for part in NAME_COLUMNS
        )
    )
    players = tables["players"].select(
        "player_id",
        *NAME_COLUMNS,
        *BIO_COLUMNS,
        *(collate_name(part).alias(f"{part}_key") for part in NAME_COLUMNS),
    )
    matched = materialize(
        players.join(
            aggregate_for_skew_join(search_names, join_keys), join_keys, "left_semi"
        )
    )

    history = enrich(tables[table].join(matched, "player_id"), tables)
    history = materialize(history.select("player_id", *NAME_COLUMNS, *columns))
    with_history = matched.join(
        history.select("player_id").distinct(), "player_id", "left_semi"
    )
    biographies = matched.join(
        aggregate_for_skew_join(with_history, join_keys), join_keys, "left_anti"
    ).drop(*join_keys)
    return union_all([history, biographies.withColumn("note", F.lit(note))])
