"""DuckDB SQL for the expected result of each change job when run against unmodified tables.

Where order matters, a recursive CTE processes the requests for each key sequentially.
"""

from pitchframe.plans.quality.duckdb_sql import DUPLICATE_PLAYERS
from pitchframe.schema import STORED_LAYOUTS

_TEXT_COLUMNS = """first_name last_name place_of_birth preferred_foot position_name position_category
                   country_abbr nationality club_name league_name season_name""".split()
_TRIMMED_COLUMNS = ", ".join(
    f"nullif(trim({name}, ' '), '') AS {name}" for name in _TEXT_COLUMNS
)


def _requests_sql(*kinds: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(foot, preferred_foot) AS preferred_foot),
               ['Loss', 'Draw', 'Win'][outcome] AS home_result, ['Win', 'Draw', 'Loss'][outcome] AS away_result
        FROM (
            SELECT DISTINCT * REPLACE ({_TRIMMED_COLUMNS}),
                   [f FOR f IN ['Left', 'Right', 'Both'] IF lower(f) = lower(trim(preferred_foot, ' '))][1] AS foot,
                   2 + coalesce(sign(home_score::BIGINT - away_score), 0) AS outcome
            FROM admin_requests WHERE kind IN {list(kinds)})
    )"""


def _missing_reference_sql(column: str, table: str, key: str | None = None) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT s.{key or column} FROM {table} s))"


def _new_id_sql(table: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table}) + 1 + request_id - min(request_id) OVER ()"


_PLAYER_COLUMNS = """first_name last_name dob place_of_birth height_cm preferred_foot position_name
                     position_category country_abbr club_id"""
_CLUB_COLUMNS = "club_name country_abbr league_id stadium_id coach_id"
_COACH_COLUMNS = "first_name last_name dob nationality club_id"
_MATCH_COLUMNS = (
    "home_team_id away_team_id match_date home_score away_score home_result away_result"
)
_COUNTER_COLUMNS = "appearance_count, goal_count, assist_count, play_time"

_PLAYER_VALIDATION = f"""CASE
    WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_value'
    WHEN greatest(len(first_name), len(last_name), len(position_name), len(position_category)) > 50
         OR len(place_of_birth) > 100 OR len(country_abbr) > 3 THEN 'too_long'
    WHEN preferred_foot NOT IN ('Left', 'Right', 'Both') THEN 'bad_choice'
    WHEN {_missing_reference_sql("club_id", "clubs")} THEN 'unknown_parent' END"""
_CLUB_VALIDATION = f"""CASE
    WHEN club_name IS NULL OR country_abbr IS NULL THEN 'missing_value'
    WHEN len(club_name) > 100 OR len(country_abbr) > 3 THEN 'too_long'
    WHEN {_missing_reference_sql("league_id", "leagues")} OR {_missing_reference_sql("stadium_id", "stadiums")}
         OR {_missing_reference_sql("coach_id", "coaches")} THEN 'unknown_parent' END"""
_COACH_VALIDATION = f"""CASE
    WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_value'
    WHEN len(first_name) > 50 OR len(last_name) > 50 OR len(nationality) > 3 THEN 'too_long'
    WHEN {_missing_reference_sql("club_id", "clubs")} THEN if(
        kind = 'insert_coach' AND club_id IN (SELECT c.club_id FROM coaches c),
        'club_has_coach', 'unknown_parent') END"""
_LEAGUE_VALIDATION = """CASE
    WHEN league_name IS NULL OR season_name IS NULL THEN 'missing_value'
    WHEN len(league_name) > 100 OR len(season_name) > 50 THEN 'too_long' END"""
_MATCH_VALIDATION = f"""CASE
    WHEN home_team_id IS NULL OR away_team_id IS NULL OR match_date IS NULL THEN 'missing_value'
    WHEN home_team_id = away_team_id THEN 'same_team'
    WHEN {_missing_reference_sql("home_team_id", "clubs", "club_id")} OR {_missing_reference_sql("away_team_id", "clubs", "club_id")}
    THEN 'unknown_parent' END"""
_MARKET_VALUE_VALIDATION = f"""CASE
    WHEN player_id IS NULL OR market_value_date IS NULL OR market_value IS NULL THEN 'missing_value'
    WHEN {_missing_reference_sql("player_id", "players")} THEN 'unknown_parent' END"""
_PERFORMANCE_VALIDATION = f"""CASE
    WHEN match_id IS NULL OR player_id IS NULL THEN 'missing_value'
    WHEN {_missing_reference_sql("match_id", "club_matches")} OR {_missing_reference_sql("player_id", "players")}
    THEN 'unknown_parent' END"""
_SEASON_VALIDATION = f"""CASE
    WHEN player_id IS NULL OR league_id IS NULL THEN 'missing_value'
    WHEN goal_count < 0 THEN 'negative_goal_count' WHEN assist_count < 0 THEN 'negative_assist_count'
    WHEN appearance_count < 0 THEN 'negative_appearance_count' WHEN play_time < 0 THEN 'negative_play_time'
    WHEN kind LIKE 'insert%' AND ({_missing_reference_sql("player_id", "players")} OR {_missing_reference_sql("league_id", "leagues")})
    THEN 'unknown_parent' END"""


def _insert_sql(
    kind: str,
    table: str,
    validation: str,
    columns: str,
    key="NULL",
    new_id="",
    conflict_status="duplicate_key",
) -> str:
    select_exprs = columns.split()
    if new_id:
        values = {
            new_id: _new_id_sql(table, new_id),
            **{name: name for name in select_exprs},
        }
        select_exprs = [
            f"if(status = 'inserted', {value}, NULL) AS {name}"
            for name, value in values.items()
        ]
    return f"""
        WITH checked AS (SELECT *, {validation} AS fault, {key} AS key FROM {_requests_sql(kind)})
        SELECT request_id, status, {", ".join(select_exprs)} FROM (
            SELECT *, CASE
                WHEN fault IS NOT NULL THEN fault
                WHEN key IN (SELECT {key} FROM {table}) OR EXISTS (
                    FROM checked e WHERE e.key = r.key AND e.fault IS NULL AND e.request_id < r.request_id
                ) THEN '{conflict_status}' ELSE 'inserted' END AS status
            FROM checked r)"""


def _update_sql(
    kind: str,
    table: str,
    key: str,
    validation: str,
    columns: str,
    unique_key="NULL",
    kept="",
) -> str:
    values = ", ".join(
        f"if(request_id IS NULL, t.{name}, r.{name}) AS {name}"
        for name in columns.split()
    )
    return f"""
        WITH held AS (SELECT [{key}] AS id, {unique_key} AS slot FROM {table}
        ), eligible AS (
            SELECT *, [{key}] AS id, {unique_key} AS slot FROM {_requests_sql(kind)} SEMI JOIN {table} USING ({key})
            WHERE ({validation}) IS NULL
        ), accepted AS (
            FROM eligible r WHERE slot IS NULL OR coalesce(
                (SELECT bool_and(h.id = r.id) FROM held h WHERE h.slot = r.slot),
                (SELECT arg_min(e.id, e.request_id) FROM eligible e WHERE e.slot = r.slot) = id)
            QUALIFY request_id = max(request_id) OVER (PARTITION BY id)
        )
        SELECT {key}, {kept} {values}, request_id AS last_request_id
        FROM {table} t LEFT JOIN accepted r USING ({key})"""


_MATCH_UNIQUE_KEY = "(home_team_id, away_team_id, match_date)"

INSERT_PLAYERS = _insert_sql(
    "insert_player", "players", _PLAYER_VALIDATION, _PLAYER_COLUMNS, new_id="player_id"
)
INSERT_CLUBS = _insert_sql(
    "insert_club", "clubs", _CLUB_VALIDATION, _CLUB_COLUMNS, new_id="club_id"
)
INSERT_COACHES = _insert_sql(
    "insert_coach",
    "coaches",
    _COACH_VALIDATION,
    _COACH_COLUMNS,
    "club_id",
    "coach_id",
    "club_has_coach",
)
INSERT_LEAGUES = _insert_sql(
    "insert_league",
    "leagues",
    _LEAGUE_VALIDATION,
    "league_name season_name",
    "(lower(strip_accents(league_name)), lower(strip_accents(season_name)))",
    "league_id",
)
INSERT_MATCHES = f"""
    SELECT * REPLACE (NULL::BIGINT AS league_id) FROM (
    {_insert_sql("insert_match", "club_matches", _MATCH_VALIDATION, f"league_id {_MATCH_COLUMNS}", _MATCH_UNIQUE_KEY, "match_id")})"""
INSERT_MARKET_VALUES = _insert_sql(
    "insert_market_value",
    "market_values",
    _MARKET_VALUE_VALIDATION,
    "player_id market_value_date market_value",
    "(player_id, market_value_date)",
)
INSERT_MATCH_PERFORMANCES = _insert_sql(
    "insert_match_performance",
    "match_performances",
    _PERFORMANCE_VALIDATION,
    "match_id player_id play_time performance_rating",
    "(match_id, player_id)",
)
INSERT_SEASON_PERFORMANCES = _insert_sql(
    "insert_season_performance",
    "season_performances",
    _SEASON_VALIDATION,
    f"player_id league_id {_COUNTER_COLUMNS.replace(',', '')}",
    "(player_id, league_id)",
)

UPDATE_PLAYERS = _update_sql(
    "update_player", "players", "player_id", _PLAYER_VALIDATION, _PLAYER_COLUMNS
)
UPDATE_CLUBS = _update_sql(
    "update_club", "clubs", "club_id", _CLUB_VALIDATION, _CLUB_COLUMNS
)
UPDATE_COACHES = _update_sql(
    "update_coach", "coaches", "coach_id", _COACH_VALIDATION, _COACH_COLUMNS, "club_id"
)
UPDATE_MATCHES = _update_sql(
    "update_match",
    "club_matches",
    "match_id",
    _MATCH_VALIDATION,
    _MATCH_COLUMNS,
    _MATCH_UNIQUE_KEY,
    kept="t.league_id,",
)
UPDATE_SEASON_PERFORMANCES = _update_sql(
    "update_season_performance",
    "season_performances",
    "player_id, league_id",
    _SEASON_VALIDATION,
    _COUNTER_COLUMNS.replace(",", ""),
)

_SEASON_REQUESTS = _requests_sql(
    *(f"{action}_season_performance" for action in ("insert", "update", "delete"))
)
MERGE_SEASON_PERFORMANCES = f"""
    WITH RECURSIVE turns AS (
        SELECT *, row_number() OVER (PARTITION BY player_id, league_id ORDER BY request_id) AS turn
        FROM {_SEASON_REQUESTS} WHERE kind LIKE 'delete%' OR ({_SEASON_VALIDATION}) IS NULL
    ), state AS (
        SELECT player_id, league_id, 0::BIGINT AS turn, NULL::BIGINT AS last_request_id,
               if(s.player_id IS NULL, NULL, [{_COUNTER_COLUMNS}]) AS counters
        FROM season_performances s FULL JOIN (SELECT DISTINCT player_id, league_id FROM turns)
        USING (player_id, league_id)
        UNION ALL
        SELECT player_id, league_id, turn, if(applies, request_id, last_request_id),
               CASE WHEN NOT applies THEN counters WHEN kind NOT LIKE 'delete%' THEN [{_COUNTER_COLUMNS}] END
        FROM (
            SELECT t.*, last_request_id, counters, (kind LIKE 'insert%') = (counters IS NULL) AS applies
            FROM state s JOIN turns t
            ON t.player_id = s.player_id AND t.league_id = s.league_id AND t.turn = s.turn + 1)
    )
    SELECT player_id, league_id, counters[1] AS appearance_count, counters[2] AS goal_count,
           counters[3] AS assist_count, counters[4] AS play_time, last_request_id
    FROM state QUALIFY turn = max(turn) OVER (PARTITION BY player_id, league_id) AND counters IS NOT NULL"""

RECORD_TRANSFERS = f"""
    WITH RECURSIVE turns AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY request_id) AS turn,
               {_new_id_sql("transfers", "transfer_id")} AS next_id,
               {_missing_reference_sql("player_id", "players")} OR {_missing_reference_sql("new_club_id", "clubs", "club_id")} AS orphan
        FROM {_requests_sql("record_transfer")}
    ), state AS (
        SELECT player_id, 0::BIGINT AS turn, NULL::BIGINT AS old_club_id, '' AS status, club_id
        FROM (SELECT DISTINCT player_id FROM turns) LEFT JOIN players USING (player_id)
        UNION ALL
        SELECT player_id, turn, at_club, verdict, if(verdict = 'recorded', new_club_id, at_club) FROM (
            SELECT t.*, s.club_id AS at_club, CASE
                WHEN t.player_id IS NULL OR new_club_id IS NULL OR transfer_date IS NULL THEN 'missing_value'
                WHEN new_club_id = s.club_id THEN 'same_club' WHEN transfer_fee < 0 THEN 'negative_fee'
                WHEN orphan OR s.club_id IS NOT NULL AND c.club_id IS NULL THEN 'unknown_parent'
                ELSE 'recorded' END AS verdict
            FROM state s JOIN turns t ON t.player_id IS NOT DISTINCT FROM s.player_id AND t.turn = s.turn + 1
            LEFT JOIN clubs c ON c.club_id = s.club_id)
    )
    SELECT request_id, t.player_id, old_club_id, new_club_id, status,
           first_value(s.club_id) OVER (PARTITION BY t.player_id ORDER BY t.turn DESC) AS final_club_id,
           if(status = 'recorded', next_id, NULL) AS transfer_id
    FROM turns t JOIN state s ON t.player_id IS NOT DISTINCT FROM s.player_id AND t.turn = s.turn"""


def _delete_sql(
    kind: str, table: str, key: str, blocked_condition: str, **counts: str
) -> str:
    return f"""
        SELECT {key}, status, {", ".join(f"{count} AS {name}" for name, count in counts.items())} FROM (
            SELECT id AS {key}, id, CASE WHEN id NOT IN (SELECT {key} FROM {table}) THEN 'not_found'
                                         WHEN {blocked_condition} THEN 'blocked' ELSE 'deleted' END AS status
            FROM (SELECT DISTINCT {key} AS id FROM admin_requests WHERE kind = '{kind}' AND id IS NOT NULL))"""


def _rows(table: str, *columns: str) -> str:
    return f"(SELECT count(*) FROM {table} c WHERE id IN ({', '.join(f'c.{name}' for name in columns)}))"


def _count_if_status_sql(status: str, count: str) -> str:
    return f"if(status = '{status}', {count}, 0)"


_PLAYER_HISTORY_COUNTS = {
    "season_count": _rows("season_performances", "player_id"),
    "match_count": _rows("match_performances", "player_id"),
    "value_count": _rows("market_values", "player_id"),
    "transfer_count": _rows("transfers", "player_id"),
}
_PLAYER_DELETES = _delete_sql(
    "delete_player",
    "players",
    "player_id",
    " + ".join(_PLAYER_HISTORY_COUNTS.values()) + " > 0",
    **{
        name: _count_if_status_sql("blocked", count)
        for name, count in _PLAYER_HISTORY_COUNTS.items()
    },
)
DELETE_PLAYERS = f"""
    SELECT d.*, if(status = 'blocked', format(
        'Cannot delete player_id {{}} ({{}} {{}}). Dependent records found: {{}} season performance(s), '
        || '{{}} match performance(s), {{}} market value(s), {{}} transfer(s). '
        || 'Delete or reassign these records first.',
        player_id, first_name, last_name, {", ".join(_PLAYER_HISTORY_COUNTS)}), NULL) AS message
    FROM ({_PLAYER_DELETES}) d LEFT JOIN players USING (player_id)"""

DELETE_CLUBS = _delete_sql(
    "delete_club",
    "clubs",
    "club_id",
    f"{_rows('club_matches', 'home_team_id', 'away_team_id')} + {_rows('transfers', 'new_club_id')} > 0",
    players_cleared=_count_if_status_sql("deleted", _rows("players", "club_id")),
    coaches_cleared=_count_if_status_sql("deleted", _rows("coaches", "club_id")),
    transfers_cleared=_count_if_status_sql(
        "deleted", _rows("transfers", "old_club_id")
    ),
)
DELETE_LEAGUES = _delete_sql(
    "delete_league",
    "leagues",
    "league_id",
    f"{_rows('club_matches', 'league_id')} > 0",
    season_rows_removed=_count_if_status_sql(
        "deleted", _rows("season_performances", "league_id")
    ),
    clubs_cleared=_count_if_status_sql("deleted", _rows("clubs", "league_id")),
)
DELETE_MATCHES = _delete_sql(
    "delete_match",
    "club_matches",
    "match_id",
    "false",
    performances_removed=_count_if_status_sql(
        "deleted", _rows("match_performances", "match_id")
    ),
)

DELETE_FACT_ROWS = " UNION ALL ".join(
    f"""SELECT request_id, kind, CASE
            WHEN {" OR ".join(f"r.{name} IS NULL" for name in key)} THEN 'missing_value'
            WHEN t.{key[0]} IS NOT NULL AND request_id = min(request_id) OVER (PARTITION BY {", ".join(key)})
            THEN 'deleted' ELSE 'not_found' END AS status,
            (SELECT count(*) FROM {entity}s ANTI JOIN {_requests_sql(f"delete_{entity}")} USING ({", ".join(key)}))
            AS rows_left
        FROM {_requests_sql(f"delete_{entity}")} r LEFT JOIN {entity}s t USING ({", ".join(key)})"""
    for entity, key in {
        "transfer": ["transfer_id"],
        "market_value": ["player_id", "market_value_date"],
        "match_performance": ["match_id", "player_id"],
        "season_performance": ["player_id", "league_id"],
    }.items()
)

REKEY_CLUBS = f"""
    WITH checked AS (
        SELECT request_id, club_id AS id, new_club_id, CASE
            WHEN club_id IS NULL OR new_club_id IS NULL THEN 'missing_value'
            WHEN {_missing_reference_sql("club_id", "clubs")} THEN 'not_found'
            WHEN new_club_id IN (SELECT c.club_id FROM clubs c) THEN 'duplicate_key' END AS fault
        FROM {_requests_sql("rekey_club")}
    ), judged AS (
        SELECT *, coalesce(fault, if(EXISTS (
            FROM checked e WHERE e.fault IS NULL AND e.request_id < r.request_id
            AND (e.id = r.id OR e.new_club_id = r.new_club_id)), 'conflict', 'rekeyed')) AS status
        FROM checked r
    )
    SELECT request_id, id AS club_id, new_club_id, status,
           {_count_if_status_sql("rekeyed", _rows("players", "club_id"))} AS player_rows,
           {_count_if_status_sql("rekeyed", _rows("coaches", "club_id"))} AS coach_rows,
           {_count_if_status_sql("rekeyed", _rows("club_matches", "home_team_id", "away_team_id"))} AS match_rows,
           {_count_if_status_sql("rekeyed", _rows("transfers", "old_club_id", "new_club_id"))} AS transfer_rows
    FROM judged"""

BACKFILL_MATCH_RESULTS = """
    SELECT * EXCLUDE (outcome) REPLACE (
        if(backfilled, ['Loss', 'Draw', 'Win'][outcome], home_result) AS home_result,
        if(backfilled, ['Win', 'Draw', 'Loss'][outcome], away_result) AS away_result)
    FROM (
        SELECT *, home_result IS NULL OR away_result IS NULL AS backfilled,
               2 + coalesce(sign(home_score::BIGINT - away_score), 0) AS outcome
        FROM club_matches)"""


def _foreign_key_repairs_sql(table: str) -> str:
    both_clubs_exist = "home_team_id IN (SELECT club_id FROM clubs) AND away_team_id IN (SELECT club_id FROM clubs)"
    dangling = {
        field: f"""{field.name} IS NOT NULL AND {field.name} NOT IN (
            SELECT {STORED_LAYOUTS[field.parent].key[0]} FROM {field.parent}
            WHERE {both_clubs_exist if field.parent == "club_matches" else "true"})"""
        for field in STORED_LAYOUTS[table].fields
        if field.parent and field.name.endswith("_id")
    }
    should_remove = " OR ".join(
        [
            "false",
            *(condition for field, condition in dangling.items() if field.required),
        ]
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, concat_ws(',', {", ".join(STORED_LAYOUTS[table].key)}) AS row_key,
                   '{field.name}' AS column_name, {field.name} AS missing_id,
                   if({should_remove}, 'removed', 'cleared') AS action
            FROM {table} WHERE {condition}"""
        for field, condition in dangling.items()
    )


REPAIR_FOREIGN_KEYS = " UNION ALL ".join(
    filter(None, map(_foreign_key_repairs_sql, STORED_LAYOUTS))
)

MERGE_DUPLICATE_PLAYERS = f"""
    WITH people AS ({DUPLICATE_PLAYERS}), history AS (
        SELECT 'value' AS what, player_id, market_value_date::VARCHAR AS rest_of_key FROM market_values
        UNION ALL SELECT 'transfer', player_id, transfer_id::VARCHAR FROM transfers
        UNION ALL SELECT 'season', player_id, league_id::VARCHAR FROM season_performances
        UNION ALL SELECT 'performance', player_id, match_id::VARCHAR FROM match_performances
    ), fates AS (
        SELECT player_id, if(player_id = min(player_id) OVER same_key, what, 'clash') AS fate
        FROM history JOIN people USING (player_id) WINDOW same_key AS (PARTITION BY first_player_id, what, rest_of_key)
    )
    SELECT player_id, first_player_id AS kept_player_id, count(*) FILTER (fate = 'value') AS values_moved,
           count(*) FILTER (fate = 'transfer') AS transfers_moved, count(*) FILTER (fate = 'season') AS seasons_moved,
           count(*) FILTER (fate = 'performance') AS performances_moved,
           count(*) FILTER (fate = 'clash') AS rows_set_aside
    FROM people LEFT JOIN fates USING (player_id) WHERE player_id <> first_player_id GROUP BY ALL"""
