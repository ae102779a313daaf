"""DuckDB SQL for the expected contents of each live table once its stream has processed all input."""

from pitchframe.plans.analytics.duckdb_sql import LEAGUE_SIDES
from pitchframe.plans.changes.duckdb_sql import UPDATE_MATCHES
from pitchframe.plans.ingest.duckdb_sql import LOAD_MATCH_PERFORMANCES

STREAM_LEAGUE_STANDINGS = f"""
    SELECT league_id, club_id, count(*) AS played,
           3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points,
           sum(scored - conceded)::BIGINT AS goal_difference, max(match_date) AS last_match_date
    FROM {LEAGUE_SIDES} GROUP BY ALL"""

STREAM_MATCH_CORRECTIONS = f"""
    WITH corrected AS (
        FROM ({UPDATE_MATCHES}) ANTI JOIN (FROM admin_requests WHERE kind = 'delete_match') USING (match_id)
    ) FROM (WITH club_matches AS (FROM corrected) {STREAM_LEAGUE_STANDINGS})"""

STREAM_LATEST_VALUATIONS = """
    SELECT player_id, max(market_value_date) AS latest_date,
           list(market_value ORDER BY market_value_date DESC)[1] AS latest_value,
           list(market_value ORDER BY market_value_date DESC)[2] AS previous_value,
           latest_value - previous_value AS value_change, count(*) AS valuation_count
    FROM market_values GROUP BY player_id"""

STREAM_CURRENT_CLUBS = """
    SELECT player_id, arg_max(new_club_id, request_id) AS club_id, max(request_id) AS last_request_id,
           count(*) FILTER (new_club_id IS DISTINCT FROM club_before) AS move_count
    FROM (
        SELECT *, lag(new_club_id, 1, club_id) OVER (PARTITION BY player_id ORDER BY request_id) AS club_before
        FROM (
            SELECT DISTINCT request_id, player_id, new_club_id FROM admin_requests
            WHERE kind = 'record_transfer' AND transfer_date IS NOT NULL AND coalesce(transfer_fee, 0) >= 0
        ) JOIN players USING (player_id)
        WHERE new_club_id IN (SELECT c.club_id FROM clubs c)
          AND (club_id IS NULL OR club_id IN (SELECT c.club_id FROM clubs c))
    ) GROUP BY player_id"""

STREAM_LOAD_MATCH_PERFORMANCES = LOAD_MATCH_PERFORMANCES
