"""Entry points that run a report on the database in ``data_dir``.

Batch lookup requests are read from its ``admin_requests`` table. The default arguments are example values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.plans.reports import (
    leaderboards,
    league_reports,
    lookups,
    profiles,
    sql_functions,
)
from pitchframe.sources.database import Database

LEAGUE = "merovane open cup"
SEASON = "25/26"
PREVIOUS_SEASON = "24/25"
PLAYER_FIRST, PLAYER_LAST = "TEODRIN", "valkoric"
COACH_FIRST, COACH_LAST = "brennok", "ulvaresh"
NEW_YEAR = date(2026, 1, 1)


def players_in_league(
    spark: SparkSession,
    data_dir: str,
    league: str = LEAGUE,
    season: str = SEASON,
    as_of: date = NEW_YEAR,
) -> DataFrame:
    """List the players in a league season, with age, position and current club."""
    return league_reports.players_in_league(
        Database.open(spark, data_dir), league, season, as_of
    )


def top_scorers(
    spark: SparkSession,
    data_dir: str,
    league: str = LEAGUE,
    season: str = SEASON,
    limit: int = 10,
) -> DataFrame:
    """Rank the players in a league season by goals."""
    return league_reports.top_scorers(
        Database.open(spark, data_dir), league, season, limit
    )


def teams_in_league(
    spark: SparkSession, data_dir: str, league: str = LEAGUE, season: str = SEASON
) -> DataFrame:
    """List the current clubs of the players in a league season."""
    return league_reports.teams_in_league(
        Database.open(spark, data_dir), league, season
    )


def match_results(
    spark: SparkSession, data_dir: str, league: str = LEAGUE, season: str = SEASON
) -> DataFrame:
    """List the matches in a league season with team names, scores and results."""
    return league_reports.match_results(Database.open(spark, data_dir), league, season)


def player_bio(
    spark: SparkSession,
    data_dir: str,
    first_name: str = PLAYER_FIRST,
    last_name: str = PLAYER_LAST,
) -> DataFrame:
    """Return the birth details, height and preferred foot of every player with the given name."""
    return profiles.player_bio(Database.open(spark, data_dir), first_name, last_name)


def player_stats(
    spark: SparkSession,
    data_dir: str,
    first_name: str = PLAYER_FIRST,
    last_name: str = PLAYER_LAST,
) -> DataFrame:
    """Return a player's appearances, goals, assists and minutes per season."""
    return profiles.player_stats(Database.open(spark, data_dir), first_name, last_name)


def player_market_value(
    spark: SparkSession,
    data_dir: str,
    first_name: str = PLAYER_FIRST,
    last_name: str = PLAYER_LAST,
) -> DataFrame:
    """Return a player's valuations, newest first."""
    return profiles.player_market_value(
        Database.open(spark, data_dir), first_name, last_name
    )


def player_transfers(
    spark: SparkSession,
    data_dir: str,
    first_name: str = PLAYER_FIRST,
    last_name: str = PLAYER_LAST,
) -> DataFrame:
    """Return a player's transfers with the names of both clubs, newest first."""
    return profiles.player_transfers(
        Database.open(spark, data_dir), first_name, last_name
    )


def coach_stats(
    spark: SparkSession,
    data_dir: str,
    first_name: str = COACH_FIRST,
    last_name: str = COACH_LAST,
    as_of: date = NEW_YEAR,
) -> DataFrame:
    """Return a coach's profile, age and club."""
    return profiles.coach_stats(
        Database.open(spark, data_dir), first_name, last_name, as_of
    )


def stadium_stats(
    spark: SparkSession, data_dir: str, search: str = "vel_u%park"
) -> DataFrame:
    """Find stadiums by partial name match, with their home clubs."""
    return profiles.stadium_stats(Database.open(spark, data_dir), search)


def player_stats_or_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season statistics for all ``view_player`` lookups, falling back to the player's biography."""
    database = Database.open(spark, data_dir)
    return profiles.player_stats_or_bio(
        database, _get_lookup_requests(database, "view_player")
    )


def player_transfers_or_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers for all ``view_player`` lookups, falling back to the player's biography."""
    database = Database.open(spark, data_dir)
    return profiles.player_transfers_or_bio(
        database, _get_lookup_requests(database, "view_player")
    )


def reports_from_sql(
    spark: SparkSession,
    data_dir: str,
    league: str = LEAGUE,
    season: str = PREVIOUS_SEASON,
    limit: int = 10,
    player_first_name: str = PLAYER_FIRST,
    player_last_name: str = PLAYER_LAST,
    coach_first_name: str = COACH_FIRST,
    coach_last_name: str = COACH_LAST,
    search: str = "arena",
) -> DataFrame:
    """Register the nine reports as SQL functions, run each one and return its row count."""
    sql_functions.register_sql_functions(spark, Database.open(spark, data_dir))
    player_name = (player_first_name, player_last_name)
    args_by_report = {
        "players_in_league": (league, season),
        "teams_in_league": (league, season),
        "match_results": (league, season),
        "top_scorers": (league, season, limit),
        "player_stats": player_name,
        "player_market_value": player_name,
        "player_transfers": player_name,
        "coach_stats": (coach_first_name, coach_last_name),
        "stadium_stats": (search,),
    }
    return sql_functions.count_report_rows(spark, args_by_report)


def read_players(
    spark: SparkSession,
    data_dir: str,
    player_id: int | None = None,
    as_of: date = date(2026, 2, 28),
) -> DataFrame:
    """List all players, or only ``player_id`` if given, with their age on ``as_of``."""
    return lookups.read_players(Database.open(spark, data_dir), player_id, as_of)


def read_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the clubs requested by ``read_club`` lookups."""
    return _fetch_requested_rows(spark, data_dir, "clubs", "read_club", "club_id")


def read_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the league seasons requested by ``read_league`` lookups."""
    return _fetch_requested_rows(spark, data_dir, "leagues", "read_league", "league_id")


def read_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the coaches requested by ``read_coach`` lookups."""
    return _fetch_requested_rows(spark, data_dir, "coaches", "read_coach", "coach_id")


def read_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all club, league and coach lookups in a single DataFrame."""
    database = Database.open(spark, data_dir)
    kinds = {"clubs": "read_club", "leagues": "read_league", "coaches": "read_coach"}
    return lookups.read_dimension_rows(
        database,
        {table: _get_lookup_requests(database, kinds[table]) for table in kinds},
    )


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the matches requested by ``read_match`` lookups, without the ``league_id`` column."""
    return _fetch_requested_rows(
        spark, data_dir, "club_matches", "read_match", "match_id"
    ).drop("league_id")


def read_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch valuations for the players requested by ``read_market_value`` lookups, oldest first."""
    valuations = _fetch_requested_rows(
        spark, data_dir, "market_values", "read_market_value", "player_id"
    )
    return valuations.orderBy("market_value_date", "player_id")


def read_match_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch performances for ``read_match_performance`` lookups, filtered by match, player or both."""
    return _fetch_requested_rows(
        spark,
        data_dir,
        "match_performances",
        "read_match_performance",
        "match_id",
        "player_id",
    )


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch transfers for the players requested by ``read_transfer`` lookups."""
    return _fetch_requested_rows(
        spark, data_dir, "transfers", "read_transfer", "player_id"
    )


def list_players(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """List the first ``limit`` player names, sorted by last name."""
    players = lookups.build_pick_list(Database.open(spark, data_dir), "players", limit)
    return players.select("first_name", "last_name")


def list_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all coach names, sorted by last name."""
    return lookups.build_pick_list(Database.open(spark, data_dir), "coaches").select(
        "first_name", "last_name"
    )


def list_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stadium names in alphabetical order, with their cities."""
    return lookups.build_pick_list(Database.open(spark, data_dir), "stadiums").select(
        "stadium_name", "city"
    )


def list_names(spark: SparkSession, data_dir: str, player_limit: int = 20) -> DataFrame:
    """Build the numbered pick lists of players, coaches and stadiums."""
    return lookups.list_names(Database.open(spark, data_dir), player_limit)


def league_player_counts(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank league seasons by player count."""
    return leaderboards.league_player_counts(Database.open(spark, data_dir), limit)


def league_season_row_counts(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank league seasons by ``season_performances`` row count (one row per player per league season)."""
    return leaderboards.league_player_counts(Database.open(spark, data_dir), limit)


def league_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all league seasons by match count."""
    return leaderboards.league_match_counts(Database.open(spark, data_dir))


def players_by_valuation_count(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """List the names of the players with the most valuations."""
    return leaderboards.players_by_valuation_count(
        Database.open(spark, data_dir), limit
    )


def players_by_transfer_count(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank players by transfer count."""
    return leaderboards.players_by_transfer_count(Database.open(spark, data_dir), limit)


def top_scorers_all_leagues(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the top scorers within each league season."""
    return leaderboards.top_scorers_all_leagues(Database.open(spark, data_dir), limit)


def _get_lookup_requests(database: Database, kind: str) -> DataFrame:
    return database["admin_requests"].filter(F.col("kind") == kind)


def _fetch_requested_rows(
    spark: SparkSession, data_dir: str, table: str, kind: str, *ids: str
) -> DataFrame:
    database = Database.open(spark, data_dir)
    return lookups.filter_by_lookups(
        database[table], _get_lookup_requests(database, kind), ids
    )
