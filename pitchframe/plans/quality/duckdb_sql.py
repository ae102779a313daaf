"""DuckDB reference queries that define the expected output of each data quality check."""

_REFERENCING_COLUMNS = {
    "leagues.league_id": "clubs.league_id club_matches.league_id season_performances.league_id",
    "stadiums.stadium_id": "clubs.stadium_id",
    "coaches.coach_id": "clubs.coach_id",
    "clubs.club_id": """coaches.club_id players.club_id club_matches.home_team_id club_matches.away_team_id
                        transfers.old_club_id transfers.new_club_id""",
    "players.player_id": """market_values.player_id transfers.player_id season_performances.player_id
                            match_performances.player_id""",
    "club_matches.match_id": "match_performances.match_id",
}
_FOREIGN_KEYS = [
    (*child.split("."), *parent.split("."))
    for parent, children in _REFERENCING_COLUMNS.items()
    for child in children.split()
]

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in sorted(
        {table for child, _, parent, _ in _FOREIGN_KEYS for table in (child, parent)}
    )
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name,
               {column} AS missing_id, count(*) AS row_count
        FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})
        GROUP BY ALL""" for child, column, parent, key in _FOREIGN_KEYS
)

CHECK_STORED_RULES = """
    SELECT 'club_matches' AS table_name, match_id::VARCHAR AS row_key, 'same_team' AS rule_name
    FROM club_matches WHERE home_team_id = away_team_id
    UNION ALL
    SELECT 'club_matches', match_id::VARCHAR, 'wrong_result'
    FROM (SELECT *, 2 + coalesce(sign(home_score::BIGINT - away_score), 0) AS outcome FROM club_matches)
    WHERE home_result <> ['Loss', 'Draw', 'Win'][outcome] OR away_result <> ['Win', 'Draw', 'Loss'][outcome]
    UNION ALL
    SELECT 'transfers', transfer_id::VARCHAR, 'negative_fee' FROM transfers WHERE transfer_fee < 0
    UNION ALL
    SELECT 'coaches', coach_id::VARCHAR, 'shared_club' FROM coaches c
    WHERE EXISTS (SELECT 1 FROM coaches o WHERE o.club_id = c.club_id AND o.coach_id <> c.coach_id)
    UNION ALL
    SELECT 'season_performances', player_id || ',' || league_id, 'negative_' || CASE
        WHEN goal_count < 0 THEN 'goal_count' WHEN assist_count < 0 THEN 'assist_count'
        WHEN appearance_count < 0 THEN 'appearance_count' ELSE 'play_time' END
    FROM season_performances WHERE least(goal_count, assist_count, appearance_count, play_time) < 0"""

CHECK_TRANSFER_CHAINS = """
    WITH chained AS (
        SELECT *, lag(new_club_id) OVER moves AS came_to, lead(transfer_id) OVER moves IS NULL AS is_last
        FROM transfers WINDOW moves AS (PARTITION BY player_id ORDER BY transfer_date, transfer_id)
    )
    SELECT transfer_id, 'gap' AS problem, player_id, came_to AS expected_club_id, old_club_id AS found_club_id
    FROM chained WHERE came_to IS NOT NULL AND came_to IS DISTINCT FROM old_club_id
    UNION ALL
    SELECT transfer_id, 'not_current', player_id, new_club_id, club_id
    FROM chained JOIN players USING (player_id) WHERE is_last AND new_club_id IS DISTINCT FROM club_id"""

DUPLICATE_PLAYERS = """
    SELECT player_id, min(player_id) OVER person AS first_player_id, count(*) OVER person AS group_size
    FROM players WHERE dob IS NOT NULL
    WINDOW person AS (
        PARTITION BY dob, lower(strip_accents(trim(first_name, ' '))), lower(strip_accents(trim(last_name, ' '))))
    QUALIFY group_size > 1"""

DUPLICATE_TRANSFERS = """
    SELECT transfer_id, min(transfer_id) OVER move AS first_transfer_id, count(*) OVER move AS group_size
    FROM transfers
    WINDOW move AS (PARTITION BY player_id, old_club_id, new_club_id, transfer_date, transfer_fee)
    QUALIFY group_size > 1"""

CHECK_COACH_ASSIGNMENTS = """
    SELECT cl.club_id, co.coach_id, if(cl.coach_id = co.coach_id, 'club', 'coach') AS named_by
    FROM clubs cl JOIN coaches co
    ON coalesce(cl.coach_id = co.coach_id, false) <> coalesce(cl.club_id = co.club_id, false)"""

RECONCILE_SEASON_TOTALS = """
    SELECT player_id, league_id, match_count, match_minutes, appearance_count, play_time, CASE
        WHEN s.player_id IS NULL THEN 'no_season_row'
        WHEN appearance_count IS NULL OR play_time IS NULL THEN 'unknown'
        WHEN (match_count, match_minutes) = (appearance_count, play_time) THEN 'equal'
        WHEN match_count <= appearance_count AND match_minutes <= play_time THEN 'partial'
        ELSE 'exceeds' END AS status
    FROM (
        SELECT player_id, league_id, count(*) AS match_count,
               coalesce(sum(play_time), 0)::BIGINT AS match_minutes
        FROM match_performances JOIN club_matches USING (match_id) WHERE league_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN season_performances s USING (player_id, league_id)"""

_RESERVED_ID_RANGE = "BETWEEN 500000000000000 AND 4999999999999999"
ID_RANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER ({key} {_RESERVED_ID_RANGE}) AS replay_rows,
               count(*) - replay_rows AS other_rows, max({key}) AS highest_id,
               if(highest_id + 1 {_RESERVED_ID_RANGE}, 5000000000000000, coalesce(highest_id + 1, 1)) AS next_batch_id
        FROM {table}"""
    for table, key in {
        "leagues": "league_id",
        "stadiums": "stadium_id",
        "clubs": "club_id",
        "coaches": "coach_id",
        "players": "player_id",
        "club_matches": "match_id",
        "transfers": "transfer_id",
    }.items()
)
