"""Reports on a single league season, matched by league name and season name ignoring case and accents.

Players are always shown with their current club, even in reports on past seasons.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import age
from pitchframe.functions.text import collate_name
from pitchframe.operators.joins import filter_by_ids, lookup_join
from pitchframe.plans.reports.names import named
from pitchframe.schema import Tables


def with_club_name(
    df: DataFrame,
    tables: Tables,
    club_id_column: str = "club_id",
    name: str = "club_name",
) -> DataFrame:
    """Add the club name for ``club_id_column`` as column ``name``; null if the id is null or has no match."""
    return lookup_join(
        df, [club_id_column], tables["clubs"], ["club_id"], **{name: "club_name"}
    )


def players_in_league(
    tables: Tables, league_name: str, season_name: str, as_of: date | None = None
) -> DataFrame:
    """Return all players with statistics in the league season, sorted by club and last name."""
    players = with_club_name(
        _get_league_players(tables, league_name, season_name), tables
    )
    return players.select(
        "player_id",
        "first_name",
        "last_name",
        age("dob", as_of).alias("age"),
        "position_name",
        "position_category",
        "preferred_foot",
        "club_name",
    ).orderBy(collate_name("club_name"), collate_name("last_name"), "player_id")


def top_scorers(
    tables: Tables, league_name: str, season_name: str, limit: int
) -> DataFrame:
    """Return the players with the most goals in the league season. Ties go to the lower id."""
    season_stats = _get_league_rows(
        tables, "season_performances", league_name, season_name
    )
    order_by = [F.desc("goal_count"), "player_id", "league_id"]
    top_players = (
        season_stats.join(tables["players"], "player_id")
        .orderBy(*order_by)
        .limit(limit)
    )
    return (
        with_club_name(top_players, tables)
        .orderBy(*order_by)
        .limit(limit)
        .select(
            "first_name",
            "last_name",
            "club_name",
            "goal_count",
            "assist_count",
            "appearance_count",
        )
    )


def teams_in_league(tables: Tables, league_name: str, season_name: str) -> DataFrame:
    """Return the current clubs of the league season's players, sorted by club name."""
    club_ids = (
        _get_league_players(tables, league_name, season_name)
        .select("club_id")
        .distinct()
    )
    return (
        tables["clubs"]
        .join(club_ids, "club_id", "left_semi")
        .select("club_id", "club_name", "country_abbr")
        .orderBy(collate_name("club_name"), "club_id")
    )


def match_results(tables: Tables, league_name: str, season_name: str) -> DataFrame:
    """Return the league season's played and unplayed matches where both clubs exist, sorted by date."""
    matches = _get_league_rows(tables, "club_matches", league_name, season_name)
    matches = with_club_name(matches, tables, "home_team_id", "home_team")
    matches = with_club_name(matches, tables, "away_team_id", "away_team")
    return (
        matches.filter("home_team IS NOT NULL AND away_team IS NOT NULL")
        .select(
            "match_id",
            "match_date",
            "home_team",
            "home_score",
            "away_team",
            "away_score",
            "home_result",
            "away_result",
        )
        .orderBy("match_date", "match_id")
    )


def _get_league_rows(
    tables: Tables, table: str, league_name: str, season_name: str
) -> DataFrame:
    leagues = named(tables, "leagues", league_name=league_name, season_name=season_name)
    return filter_by_ids(tables[table], leagues, "league_id")


def _get_league_players(
    tables: Tables, league_name: str, season_name: str
) -> DataFrame:
    season_stats = _get_league_rows(
        tables, "season_performances", league_name, season_name
    )
    return tables["players"].join(season_stats, "player_id", "left_semi")
