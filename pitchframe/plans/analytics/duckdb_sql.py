"""DuckDB reference queries for the analytics jobs with exact results, using each job's default arguments."""

_MATCH_SIDES = """(
    FROM (
        SELECT league_id, match_date, home_team_id AS club_id, away_team_id AS opponent_id,
               home_score::BIGINT AS scored, away_score::BIGINT AS conceded FROM club_matches
        UNION ALL
        SELECT league_id, match_date, away_team_id, home_team_id, away_score, home_score FROM club_matches
    ) WHERE scored IS NOT NULL AND conceded IS NOT NULL AND club_id <> opponent_id)"""

_TRANSFER_EDGES = """(
    SELECT old_club_id AS source, new_club_id AS target FROM transfers
    WHERE source <> target AND old_club_id IN (SELECT club_id FROM clubs)
      AND new_club_id IN (SELECT club_id FROM clubs))"""

LEAGUE_SIDES = f"(FROM {_MATCH_SIDES} WHERE league_id IS NOT NULL)"

MARKET_VALUE_SERIES = """
    SELECT player_id, market_value_date, market_value, point_index, point_index / (n - 1) AS x,
           if(low = high, 0, (market_value - low)::DOUBLE / (high - low)::DOUBLE) AS y,
           point_index % greatest(1, n // 8) = 0 AS labelled
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY player_id ORDER BY market_value_date) - 1)::INTEGER
                  AS point_index
        FROM market_values
    ) JOIN (
        SELECT player_id, count(*) AS n, min(market_value) AS low, max(market_value) AS high
        FROM market_values GROUP BY player_id HAVING n >= 2
    ) USING (player_id)"""

MARKET_VALUE_SCALE = """
    SELECT player_id, level_index, min_value, max_value,
           (min_value + (max_value - min_value)::DECIMAL(30, 2) * level_index * 0.2)::DECIMAL(18, 3) AS level_value,
           CASE WHEN level_value >= 1000000 THEN round(level_value::DECIMAL(28, 3) * 0.000001, 1) || 'M'
                WHEN level_value >= 1000 THEN round(level_value::DECIMAL(28, 3) * 0.001) || 'K'
                ELSE if(level_value < 0, '-', '') || round(abs(level_value)) END AS level_label
    FROM (
        SELECT player_id, min(market_value) AS min_value, unnest([0, 1, 2, 3, 4, 5]) AS level_index,
               (max(market_value) + if(max(market_value) = min_value, 1, 0))::DECIMAL(16, 2) AS max_value
        FROM market_values GROUP BY player_id HAVING count(*) >= 2)"""

CLUB_SQUAD_VALUES = """
    SELECT club_id, club_name, count(player_id) AS squad_size, count(market_value) AS valued_players,
           coalesce(sum(market_value), 0)::DECIMAL(25, 2) AS total_value,
           first(player_id ORDER BY market_value DESC, player_id) FILTER (market_value IS NOT NULL)
           AS top_player_id,
           max(market_value) AS top_value
    FROM clubs LEFT JOIN players USING (club_id) LEFT JOIN (
        SELECT DISTINCT ON (player_id) * FROM market_values
        WHERE market_value_date <= DATE '2025-07-01' ORDER BY market_value_date DESC
    ) USING (player_id)
    GROUP BY club_id, club_name"""

TRANSFER_FEE_VS_VALUE = """
    SELECT transfer_id, t.player_id, transfer_date, transfer_fee, market_value_date, market_value,
           transfer_fee - market_value AS premium
    FROM transfers t ASOF LEFT JOIN market_values v
    ON t.player_id = v.player_id AND transfer_date >= market_value_date"""

LEAGUE_STANDINGS = f"""
    SELECT *, rank() OVER (
        PARTITION BY league_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    )::INTEGER AS table_rank
    FROM (
        SELECT s.league_id, club_id, club_name, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
               count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
               sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
               3 * won + drawn AS points
        FROM {LEAGUE_SIDES} s LEFT JOIN clubs USING (club_id) GROUP BY s.league_id, club_id, club_name)"""

CLUB_STRENGTH_RATINGS = f"""
    WITH RECURSIVE sides AS (
        FROM {_MATCH_SIDES} SEMI JOIN clubs USING (club_id) WHERE opponent_id IN (SELECT club_id FROM clubs)
    ), ratings AS (
        SELECT 0 AS step, club_id, 0::BIGINT AS played, 1::DOUBLE AS strength FROM clubs
        UNION ALL
        SELECT own.step + 1, own.club_id, count(scored),
               (count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) / 2 + 1)
               / (2 / (own.strength + 1) + coalesce(sum(1 / (own.strength + other.strength)), 0))
        FROM ratings own LEFT JOIN sides s ON s.club_id = own.club_id
        LEFT JOIN ratings other ON other.club_id = opponent_id
        WHERE own.step < 20 GROUP BY own.step, own.club_id, own.strength
    )
    SELECT club_id, played, strength FROM ratings WHERE step = 20"""

CLUB_TRANSFER_BALANCE = """
    WITH moves AS (SELECT DISTINCT * EXCLUDE (transfer_id) FROM transfers), sides AS (
        SELECT new_club_id AS club_id, true AS arrives, * FROM moves
        UNION ALL SELECT old_club_id, false, * FROM moves
    )
    SELECT *, sum(received - spent) OVER (PARTITION BY club_id ORDER BY transfer_year)::DECIMAL(25, 2)
              AS running_balance
    FROM (
        SELECT club_id, year(transfer_date)::INTEGER AS transfer_year,
               count(*) FILTER (arrives) AS arrivals, count(*) FILTER (NOT arrives) AS departures,
               coalesce(sum(transfer_fee) FILTER (arrives), 0)::DECIMAL(25, 2) AS spent,
               coalesce(sum(transfer_fee) FILTER (NOT arrives), 0)::DECIMAL(25, 2) AS received
        FROM sides SEMI JOIN clubs USING (club_id) GROUP BY ALL)"""

CLUB_TRANSFER_RANK = f"""
    WITH RECURSIVE links AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS outgoing FROM {_TRANSFER_EDGES}
    ), nodes AS (
        SELECT club_id, count(*) OVER () AS n, club_id NOT IN (SELECT source FROM links) AS dead_end FROM clubs
    ), scores AS (
        SELECT 0 AS step, club_id, 1 / n AS score FROM nodes
        UNION ALL
        SELECT step + 1, club_id,
               0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
        FROM scores JOIN nodes USING (club_id) LEFT JOIN (
            SELECT target AS club_id, sum(score / outgoing) AS received
            FROM links JOIN scores ON club_id = source GROUP BY target
        ) USING (club_id) WHERE step < 20
    )
    SELECT club_id, score FROM scores WHERE step = 20"""

CLUB_TRADING_GROUPS = f"""
    WITH RECURSIVE links AS (FROM {_TRANSFER_EDGES} UNION SELECT target, source FROM {_TRANSFER_EDGES}
    ), lowest (club_id, group_id) USING KEY (club_id) AS (
        SELECT club_id, club_id FROM clubs
        UNION ALL
        SELECT target, min(l.group_id) FROM lowest l JOIN links ON source = l.club_id
        JOIN recurring.lowest known ON known.club_id = target WHERE l.group_id < known.group_id GROUP BY target
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest"""

PLAYER_CAREER_TOTALS = """
    SELECT p.player_id, count(league_id) AS season_rows,
           coalesce(sum(appearance_count), 0)::BIGINT AS appearances,
           coalesce(sum(goal_count), 0)::BIGINT AS goals, coalesce(sum(assist_count), 0)::BIGINT AS assists,
           coalesce(sum(play_time), 0)::BIGINT AS minutes_played,
           if(minutes_played > 0, 90 * goals / minutes_played, NULL) AS goals_per_90,
           (SELECT avg(performance_rating) FROM match_performances WHERE player_id = p.player_id) AS mean_rating,
           (SELECT max(market_value) FROM market_values WHERE player_id = p.player_id) AS peak_value,
           (SELECT count(*) FROM transfers WHERE player_id = p.player_id) AS transfer_count
    FROM players p LEFT JOIN season_performances s ON s.player_id = p.player_id GROUP BY p.player_id"""

PLAYER_CLUB_SPELLS = """
    WITH spells AS (
        SELECT player_id, transfer_date AS from_date,
               lead(transfer_date) OVER (PARTITION BY player_id ORDER BY transfer_date) AS to_date,
               new_club_id AS club_id
        FROM (SELECT DISTINCT ON (player_id, transfer_date) * FROM transfers ORDER BY transfer_id DESC)
    )
    SELECT s.*, count(match_id) AS match_count, coalesce(sum(play_time), 0)::BIGINT AS minutes_played
    FROM spells s LEFT JOIN (FROM match_performances JOIN club_matches USING (match_id)) m
    ON m.player_id = s.player_id AND match_date >= from_date AND match_date < coalesce(to_date, 'infinity')
    GROUP BY ALL"""

PLAYER_FORM = """
    SELECT player_id, match_id, match_date,
           avg(performance_rating) OVER (in_order ROWS 4 PRECEDING) AS form_rating,
           (match_date - lag(match_date) OVER in_order)::INTEGER AS rest_days,
           sum(coalesce(play_time, 0)) OVER (
               PARTITION BY player_id ORDER BY match_date RANGE INTERVAL 27 DAYS PRECEDING
           )::BIGINT AS minutes_28_days
    FROM match_performances JOIN club_matches USING (match_id)
    WINDOW in_order AS (PARTITION BY player_id ORDER BY match_date, match_id)"""
