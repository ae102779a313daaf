"""DuckDB reference queries that define the expected output of each report job with its default arguments."""


def normalize_text_sql(expr: str) -> str:
    """Build a SQL expression that lowercases ``expr`` and strips its accents."""
    return f"lower(strip_accents({expr}))"


def _age_sql(as_of_yyyymmdd: int) -> str:
    return f"CAST(({as_of_yyyymmdd} - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000 AS INTEGER) AS age"


def _league_id_sql(season: str = "25/26") -> str:
    return f"""(SELECT league_id FROM leagues
                WHERE {normalize_text_sql("league_name")} = 'merovane open cup' AND {normalize_text_sql("season_name")} = '{season}')"""


def _players_in_league_sql(league_subquery: str) -> str:
    return f"""
        SELECT player_id, first_name, last_name, {_age_sql(20260101)},
               position_name, position_category, preferred_foot, club_name
        FROM players LEFT JOIN clubs USING (club_id)
        WHERE player_id IN (SELECT player_id FROM season_performances WHERE league_id IN {league_subquery})"""


def _top_scorers_sql(league_subquery: str) -> str:
    return f"""
        SELECT first_name, last_name, club_name, goal_count, assist_count, appearance_count
        FROM season_performances s JOIN players USING (player_id) LEFT JOIN clubs USING (club_id)
        WHERE s.league_id IN {league_subquery}
        ORDER BY goal_count DESC NULLS LAST, player_id, s.league_id LIMIT 10"""


def _teams_in_league_sql(league_subquery: str) -> str:
    return f"""
        SELECT DISTINCT club_id, club_name, clubs.country_abbr
        FROM clubs JOIN players USING (club_id) JOIN season_performances s USING (player_id)
        WHERE s.league_id IN {league_subquery}"""


def _match_results_sql(league_subquery: str) -> str:
    return f"""
        SELECT match_id, match_date, h.club_name AS home_team, home_score,
               a.club_name AS away_team, away_score, home_result, away_result
        FROM club_matches m, clubs h, clubs a
        WHERE h.club_id = home_team_id AND a.club_id = away_team_id AND m.league_id IN {league_subquery}"""


def _stadium_stats_sql(search: str) -> str:
    return f"""
        SELECT stadium_id, stadium_name, capacity, city, country, phone_number, club_name AS home_club
        FROM stadiums LEFT JOIN clubs USING (stadium_id)
        WHERE {normalize_text_sql("stadium_name")} LIKE '%{search}%'"""


def _history_or_bio_sql(history_query: str, history_label: str) -> str:
    return f"""
        WITH found AS (
            SELECT *, [{normalize_text_sql("first_name")}, {normalize_text_sql("last_name")}] AS name FROM players
            WHERE name IN (
                SELECT [{normalize_text_sql("trim(r.first_name, ' ')")}, {normalize_text_sql("trim(r.last_name, ' ')")}]
                FROM admin_requests r
                WHERE kind = 'view_player' AND trim(r.first_name, ' ') <> '' AND trim(r.last_name, ' ') <> '')
        ), history AS (
            SELECT player_id, first_name, last_name, h.* EXCLUDE (player_id), name
            FROM found JOIN ({history_query}) h USING (player_id)
        )
        SELECT * EXCLUDE (name) FROM history
        UNION ALL BY NAME
        SELECT player_id, first_name, last_name, dob, place_of_birth, height_cm, preferred_foot,
               'Player found but has no {history_label} data.' AS note
        FROM found ANTI JOIN history USING (name)"""


def _requested_rows_sql(table: str, kind: str, *id_columns: str) -> str:
    match_condition = " AND ".join(
        f"(r.{name} IS NULL OR r.{name} = t.{name})" for name in id_columns
    )
    return f"""
        SELECT * FROM {table} t
        WHERE EXISTS (SELECT 1 FROM admin_requests r WHERE kind = '{kind}' AND {match_condition})"""


def _largest_leagues_sql(count_expr: str, limit: int) -> str:
    return f"""
        SELECT league_name, season_name, {count_expr} AS player_count
        FROM leagues JOIN season_performances USING (league_id)
        GROUP BY league_id, league_name, season_name ORDER BY player_count DESC, league_id LIMIT {limit}"""


def _sort_key_sql(expr: str) -> str:
    """Build a sort key that orders punctuation in names before digits, following Unicode collation order."""
    punctuation = """ _-,;:!?.'"()/&#%+"""
    control_chars_sql = " || ".join(
        f"chr({code + 1})" for code in range(len(punctuation))
    )
    return (
        f"translate({normalize_text_sql(expr)}, $${punctuation}$$, {control_chars_sql})"
    )


def _numbered_list_sql(
    table: str, key: str, sort_column: str, detail_column: str
) -> str:
    return f"""
        SELECT '{table}' AS list_name,
               row_number() OVER (ORDER BY {_sort_key_sql(sort_column)}, {key}) AS list_position,
               {sort_column} AS sort_name, {detail_column} AS detail
        FROM {table}"""


_PLAYER_NAME_FILTER = f"{normalize_text_sql('first_name')} = 'teodrin' AND {normalize_text_sql('last_name')} = 'valkoric'"
_SEASON_HISTORY = """
    SELECT player_id, league_name, season_name, appearance_count, goal_count, assist_count, play_time
    FROM season_performances JOIN leagues USING (league_id)"""
_TRANSFER_HISTORY = """
    SELECT player_id, (SELECT club_name FROM clubs o WHERE o.club_id = old_club_id) AS from_club,
           club_name AS to_club, transfer_date, transfer_fee
    FROM transfers JOIN clubs ON club_id = new_club_id"""


def _player_history_sql(history_query: str) -> str:
    return f"""
        SELECT first_name, last_name, h.* EXCLUDE (player_id)
        FROM players JOIN ({history_query}) h USING (player_id) WHERE {_PLAYER_NAME_FILTER}"""


PLAYERS_IN_LEAGUE = _players_in_league_sql(_league_id_sql())
TOP_SCORERS = _top_scorers_sql(_league_id_sql())
TEAMS_IN_LEAGUE = _teams_in_league_sql(_league_id_sql())
MATCH_RESULTS = _match_results_sql(_league_id_sql())
STADIUM_STATS = _stadium_stats_sql("vel_u%park")
PLAYER_STATS = _player_history_sql(_SEASON_HISTORY)
PLAYER_MARKET_VALUE = _player_history_sql("FROM market_values")
PLAYER_TRANSFERS = _player_history_sql(_TRANSFER_HISTORY)
PLAYER_STATS_OR_BIO = _history_or_bio_sql(_SEASON_HISTORY, "season performance")
PLAYER_TRANSFERS_OR_BIO = _history_or_bio_sql(_TRANSFER_HISTORY, "transfer")

PLAYER_BIO = f"""
    SELECT player_id, first_name, last_name, dob, place_of_birth, height_cm, preferred_foot
    FROM players WHERE {_PLAYER_NAME_FILTER}"""

COACH_STATS = f"""
    SELECT coaches.coach_id, first_name, last_name, dob, {_age_sql(20260101)},
           nationality, club_name AS current_club
    FROM coaches LEFT JOIN clubs USING (club_id)
    WHERE {normalize_text_sql("first_name")} = 'brennok' AND {normalize_text_sql("last_name")} = 'ulvaresh'"""

REPORTS_FROM_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "players_in_league": _players_in_league_sql(_league_id_sql("24/25")),
        "teams_in_league": _teams_in_league_sql(_league_id_sql("24/25")),
        "match_results": _match_results_sql(_league_id_sql("24/25")),
        "top_scorers": _top_scorers_sql(_league_id_sql("24/25")),
        "player_stats": PLAYER_STATS,
        "player_market_value": PLAYER_MARKET_VALUE,
        "player_transfers": PLAYER_TRANSFERS,
        "coach_stats": COACH_STATS,
        "stadium_stats": _stadium_stats_sql("arena"),
    }.items()
)

READ_PLAYERS = f"""
    SELECT player_id, first_name, last_name, dob, {_age_sql(20260228)}, place_of_birth, height_cm,
           preferred_foot, position_name, position_category, country_abbr, club_id
    FROM players"""

READ_CLUBS = _requested_rows_sql("clubs", "read_club", "club_id")
READ_LEAGUES = _requested_rows_sql("leagues", "read_league", "league_id")
READ_COACHES = _requested_rows_sql("coaches", "read_coach", "coach_id")
READ_MATCHES = f"SELECT * EXCLUDE (league_id) FROM ({_requested_rows_sql('club_matches', 'read_match', 'match_id')})"
READ_MARKET_VALUES = _requested_rows_sql(
    "market_values", "read_market_value", "player_id"
)
READ_MATCH_PERFORMANCES = _requested_rows_sql(
    "match_performances", "read_match_performance", "match_id", "player_id"
)
READ_TRANSFERS = _requested_rows_sql("transfers", "read_transfer", "player_id")

READ_DIMENSION_ROWS = f"""
    SELECT 'clubs' AS table_name, club_id AS row_id, * FROM ({READ_CLUBS})
    UNION ALL BY NAME SELECT 'leagues' AS table_name, league_id AS row_id, * FROM ({READ_LEAGUES})
    UNION ALL BY NAME SELECT 'coaches' AS table_name, coach_id AS row_id, * FROM ({READ_COACHES})"""

LIST_PLAYERS = f"""
    SELECT first_name, last_name FROM players ORDER BY {_sort_key_sql("last_name")}, player_id LIMIT 20"""
LIST_COACHES = f"SELECT first_name, last_name FROM coaches ORDER BY {_sort_key_sql('last_name')}, coach_id"
LIST_STADIUMS = f"""
    SELECT stadium_name, city FROM stadiums ORDER BY {_sort_key_sql("stadium_name")}, stadium_id"""

LIST_NAMES = f"""
    {_numbered_list_sql("players", "player_id", "last_name", "first_name")} QUALIFY list_position <= 20
    UNION ALL {_numbered_list_sql("coaches", "coach_id", "last_name", "first_name")}
    UNION ALL {_numbered_list_sql("stadiums", "stadium_id", "stadium_name", "city")}"""

LEAGUE_PLAYER_COUNTS = _largest_leagues_sql("count(DISTINCT player_id)", 20)
LEAGUE_SEASON_ROW_COUNTS = _largest_leagues_sql("count(*)", 10)

LEAGUE_MATCH_COUNTS = """
    SELECT league_name, season_name, count(*) AS match_count
    FROM leagues JOIN club_matches USING (league_id)
    GROUP BY league_id, league_name, season_name ORDER BY match_count DESC, league_id"""

PLAYERS_BY_VALUATION_COUNT = """
    SELECT first_name, last_name FROM players JOIN market_values USING (player_id)
    GROUP BY player_id, first_name, last_name ORDER BY count(*) DESC, player_id LIMIT 20"""

PLAYERS_BY_TRANSFER_COUNT = """
    SELECT first_name, last_name, count(*) AS transfer_count FROM players JOIN transfers USING (player_id)
    GROUP BY player_id, first_name, last_name ORDER BY transfer_count DESC, player_id LIMIT 20"""

TOP_SCORERS_ALL_LEAGUES = """
    SELECT s.league_id,
           CAST(row_number() OVER (PARTITION BY s.league_id ORDER BY goal_count DESC NULLS LAST, player_id)
                AS INTEGER) AS scorer_rank,
           player_id, first_name, last_name, club_name, goal_count, assist_count, appearance_count
    FROM season_performances s JOIN leagues l ON l.league_id = s.league_id
    JOIN players USING (player_id) LEFT JOIN clubs USING (club_id)
    QUALIFY scorer_rank <= 10"""
