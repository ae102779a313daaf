"""DuckDB SQL equivalents of the audit and load jobs, over the ``csv_lines`` table."""

from pitchframe.schema import FEED_BY_TABLE, FEED_LAYOUTS, STORED_LAYOUTS, FieldKind

_FEED_NAMES = f"(SELECT unnest({list(FEED_LAYOUTS)}) AS feed)"

_DECLARED_COLUMNS = ",\n".join(
    f"('{feed}', {ordinal}, '{f.name}', '{f.kind}', '{f.sql_type}', {f.required}, {f.max_length or 'NULL'},"
    f" {list(f.choices)}::VARCHAR[], {f.default is not None}, '{FEED_BY_TABLE.get(f.parent, '')}')"
    for feed, layout in FEED_LAYOUTS.items()
    for ordinal, f in enumerate(layout.fields)
)
_DECLARED_KEYS = ",\n".join(
    f"('{feed}', '{check_name}', {list(key)})"
    for feed, layout in FEED_LAYOUTS.items()
    for check_name, key in [
        ("primary_key", layout.key),
        ("unique_key", layout.unique),
        ("rule", layout.exclusive),
    ]
    if key
)


def _lines_and_headers_sql(predicate: str) -> str:
    return rf"""lines AS (
        SELECT *, regexp_replace(line_text, '\r$', '') AS content,
               line_id = min(line_id) OVER (PARTITION BY feed, file_name) AS is_header,
               CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                   if(part LIKE '"%', replace(part[2:-3], '""', '"'), part[:-2])
                   FOR part IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),')
               ] END AS fields
        FROM csv_lines WHERE {predicate}
    ), headers AS (
        SELECT feed, file_name,
               if(content = '' OR fields IS NULL, [], [lower(trim(f, ' ')) FOR f IN fields]) AS names
        FROM lines WHERE is_header
    )"""


# ``cells`` has one row per well-formed record and declared column: ``raw`` is untrimmed, ``text`` is trimmed.
_CELLS_CTE = rf"""
    WITH RECURSIVE declared (
        feed, place, column_name, kind, sql_type, required, max_length, choices, zero_default, parent_feed
    ) AS (VALUES {_DECLARED_COLUMNS}
    ), declared_keys (feed, check_name, key_columns) AS (VALUES {_DECLARED_KEYS}
    ), {_lines_and_headers_sql(f"feed IN {_FEED_NAMES}")}, records AS (
        SELECT *, fields IS NULL OR len(fields) > len(names) AS broken
        FROM lines JOIN headers USING (feed, file_name) WHERE NOT is_header AND content <> ''
    ), cells AS (
        SELECT line_id, declared.*, list_contains(names, column_name) AS present,
               fields[list_position(names, column_name)] AS field,
               ['', 'NULL', 'null', 'None', 'none', 'NA', 'N/A'] AS null_words,
               if(field IN null_words, NULL, field) AS raw, trim(field, ' ') AS trimmed,
               CASE WHEN zero_default AND NOT present THEN '0'
                    WHEN trimmed NOT IN null_words THEN trimmed END AS text,
               CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN text END AS number,
               coalesce(TRY_CAST(number AS DECIMAL(38, 18)) % 1 = 0, number IS NOT NULL) AS is_whole,
               CASE WHEN regexp_full_match(text, '\d{{4}}-\d\d?-\d\d?') THEN '%Y-%m-%d'
                    WHEN regexp_full_match(text, '[A-Za-z]{{3}} \d\d?, \d{{4}}') THEN '%b %d, %Y'
                    WHEN regexp_full_match(text, '\d{{4}}/\d\d?/\d\d?|\d\d?/\d\d?/\d{{4}}') THEN '/' END AS style,
               CASE WHEN style IS NOT NULL AND text NOT LIKE '%0000%' THEN
                   try_strptime(text, ['%Y-%m-%d', '%b %d, %Y', '%m/%d/%Y', '%Y/%m/%d'])::DATE END AS day
        FROM records JOIN declared USING (feed) WHERE NOT broken
    )"""

_AUDITED_CTE = f"""{_CELLS_CTE}, failures AS (
        SELECT feed, column_name, line_id, raw AS bad_value, CASE
            WHEN raw IS NULL THEN if(required, 'not_null', NULL)
            WHEN kind = 'integer' AND NOT is_whole THEN 'int'
            WHEN kind = 'decimal' AND number IS NULL THEN 'decimal'
            WHEN kind IN ('date', 'worded_date') AND day IS NULL THEN 'date'
            WHEN kind = 'bool' AND lower(trimmed) NOT IN ('0', '1', 'true', 'false') THEN 'bool'
            WHEN kind = 'choice' AND raw NOT IN choices THEN 'enum'
            WHEN length(raw) > max_length THEN 'max_length' END AS check_name
        FROM cells WHERE present AND check_name IS NOT NULL
    ), raw_keys AS (
        SELECT feed, check_name, key_columns, line_id, list(raw ORDER BY place) AS key
        FROM cells JOIN declared_keys USING (feed)
        WHERE column_name IN key_columns AND check_name <> 'rule' GROUP BY ALL HAVING bool_and(present)
    ), duplicates AS (
        SELECT *, min(line_id) OVER same AS first_line_id, count(*) OVER same AS group_size
        FROM raw_keys WINDOW same AS (PARTITION BY feed, check_name, key) QUALIFY group_size > 1
    ), header_faults AS (
        SELECT feed, 'missing_columns' AS check_name, column_name
        FROM headers JOIN declared USING (feed) WHERE NOT list_contains(names, column_name)
        UNION
        SELECT feed, 'extra_columns', column_name
        FROM (SELECT feed, unnest(names) AS column_name FROM headers)
        ANTI JOIN declared USING (feed, column_name)
    ), issues AS (
        SELECT feed, check_name, column_name, count(*) AS bad_count FROM failures GROUP BY ALL
        UNION ALL
        SELECT feed, check_name, array_to_string(key_columns, ','), count(*) FROM duplicates GROUP BY ALL
        UNION ALL
        SELECT feed, check_name, string_agg(column_name, ',' ORDER BY column_name), count(*)
        FROM header_faults GROUP BY ALL
    )"""

AUDIT_ISSUES = f"{_AUDITED_CTE} SELECT * FROM issues"

AUDIT_DUPLICATE_KEYS = f"""{_AUDITED_CTE}
    SELECT feed, check_name, line_id, first_line_id, group_size FROM duplicates"""

AUDIT_BAD_VALUES = f"""{_AUDITED_CTE}
    SELECT * FROM (
        SELECT feed, column_name, check_name, line_id, bad_value,
               count(*) OVER (PARTITION BY feed, column_name, check_name) AS bad_count
        FROM failures
        QUALIFY check_name <> 'enum' OR line_id = min(line_id) OVER (PARTITION BY feed, column_name, bad_value)
    ) QUALIFY row_number() OVER (PARTITION BY feed, column_name, check_name ORDER BY line_id)
              <= if(check_name = 'max_length', 3, 5)"""

AUDIT_SUMMARY = f"""{_AUDITED_CTE}, verdicts AS (
        SELECT feed, (SELECT count(*) FROM headers WHERE feed = f.feed) AS file_count,
               (SELECT count(*) FROM records WHERE feed = f.feed) AS all_records,
               (SELECT count(*) FROM issues WHERE feed = f.feed) AS all_issues,
               CASE WHEN feed NOT IN (SELECT feed FROM headers) THEN 'MISSING FILE'
                    WHEN feed IN (SELECT feed FROM records WHERE broken) THEN 'READ ERROR' END AS unread
        FROM {_FEED_NAMES} f
    )
    SELECT feed, coalesce(unread, if(all_issues > 0, 'FAIL', 'PASS')) AS status, file_count,
           if(unread IS NULL, all_records, NULL) AS record_count,
           if(unread IS NULL, all_issues, 1)::INTEGER AS issue_count,
           (count(*) FILTER (unread IS NULL AND all_issues = 0) OVER ())::INTEGER AS feeds_passed
    FROM verdicts"""

_NUMBER_CASTS = " ".join(
    f"WHEN '{sql_type}' THEN TRY_CAST(TRY_CAST(number AS DECIMAL(38, 18)) AS {sql_type})::VARCHAR"
    for sql_type in sorted(
        {
            f.sql_type
            for layout in FEED_LAYOUTS.values()
            for f in layout.fields
            if f.kind in (FieldKind.INTEGER, FieldKind.DECIMAL)
        }
    )
)

_TYPED_CTE = f"""{_CELLS_CTE}, typed AS (
        SELECT *, CASE
            WHEN kind = 'decimal' OR kind = 'integer' AND is_whole THEN CASE sql_type {_NUMBER_CASTS} END
            WHEN kind = 'date' AND style = '%Y-%m-%d' THEN day::VARCHAR
            WHEN kind = 'worded_date' AND style = '%b %d, %Y' THEN day::VARCHAR
            WHEN kind = 'bool' AND lower(text) IN ('0', '1', 'true', 'false') THEN lower(text)
            WHEN kind = 'choice' THEN [c FOR c IN choices IF lower(c) = lower(text)][1]
            WHEN length(text) <= max_length THEN text END AS value
        FROM cells
    ), faults AS (
        SELECT line_id, column_name, CASE
            WHEN text IS NULL THEN 'missing_value' WHEN kind = 'text' THEN 'too_long'
            ELSE 'bad_' || replace(kind, 'worded_', '') END AS reason
        FROM typed WHERE value IS NULL AND kind <> 'choice' AND (required OR text IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY place) = 1
    )"""

LOAD_REJECTS = f"""{_TYPED_CTE}
    SELECT line_id, feed, file_name, column_name, coalesce(reason, 'broken') AS reason, line_text
    FROM records LEFT JOIN faults USING (line_id) WHERE broken OR faults.reason IS NOT NULL"""

# For feeds with two keys, ``walk`` iterates over records with key conflicts in order, tracking the keys in use.
_LOADED_CTE = f"""{_TYPED_CTE}, valid AS (
        SELECT feed, line_id, map(list(column_name), list(value)) AS v
        FROM typed ANTI JOIN faults USING (line_id) GROUP BY ALL
        HAVING (v['home_team_id'] = v['away_team_id'] OR v['transfer_fee'] LIKE '-%'
                OR feed = 'seasonperformance' AND bool_or(sql_type = 'int' AND value LIKE '-%')) IS NOT TRUE
    ), typed_keys AS (
        SELECT feed, line_id,
               check_name || to_json(list(lower(strip_accents(value)) ORDER BY place))::VARCHAR AS key
        FROM typed SEMI JOIN valid USING (line_id) JOIN declared_keys USING (feed)
        WHERE column_name IN key_columns GROUP BY feed, line_id, check_name HAVING count(value) = count(*)
    ), two_keyed AS (SELECT feed FROM declared_keys GROUP BY feed HAVING count(*) > 1
    ), contested AS (
        SELECT feed, line_id, list(key) AS keys, row_number() OVER (PARTITION BY feed ORDER BY line_id) AS turn
        FROM (FROM typed_keys QUALIFY count(*) OVER (PARTITION BY feed, key) > 1)
        SEMI JOIN two_keyed USING (feed) GROUP BY feed, line_id
    ), walk AS (
        SELECT feed, turn, line_id, false AS skipped, keys AS in_use FROM contested WHERE turn = 1
        UNION ALL
        SELECT c.feed, c.turn, c.line_id, list_has_any(in_use, keys),
               if(list_has_any(in_use, keys), in_use, in_use || keys)
        FROM walk w JOIN contested c ON c.feed = w.feed AND c.turn = w.turn + 1
    ), loaded AS (
        SELECT * FROM valid WHERE line_id NOT IN (
            SELECT line_id FROM walk WHERE skipped
            UNION ALL
            SELECT line_id FROM typed_keys ANTI JOIN two_keyed USING (feed)
            QUALIFY line_id > min(line_id) OVER (PARTITION BY feed, key))
    )"""


def _loaded_table_sql(feed: str) -> str:
    layout = STORED_LAYOUTS.get(FEED_LAYOUTS[feed].name, FEED_LAYOUTS[feed])
    columns = ", ".join(
        f"v['{f.name}']::{f.sql_type} AS {f.name}" for f in layout.fields
    )
    return f"{_LOADED_CTE} SELECT {columns} FROM loaded WHERE feed = '{feed}'"


LOAD_PLAYERS = _loaded_table_sql("player")
LOAD_CLUBS = _loaded_table_sql("club")
LOAD_COACHES = _loaded_table_sql("coach")
LOAD_LEAGUES = _loaded_table_sql("league")
LOAD_STADIUMS = _loaded_table_sql("stadium")
LOAD_MARKET_VALUES = _loaded_table_sql("marketvalue")
LOAD_TRANSFERS = _loaded_table_sql("transfer")
LOAD_SEASON_PERFORMANCES = _loaded_table_sql("seasonperformance")
LOAD_MATCH_PERFORMANCES = _loaded_table_sql("matchperformance")

LOAD_MATCHES = f"""
    SELECT * REPLACE (
        ['Loss', 'Draw', 'Win'][2 + coalesce(sign(home_score::BIGINT - away_score), 0)] AS home_result,
        ['Win', 'Draw', 'Loss'][2 + coalesce(sign(home_score::BIGINT - away_score), 0)] AS away_result)
    FROM ({_loaded_table_sql("match")})"""

RELOAD_DATASET = f"""{_LOADED_CTE}
    SELECT f.feed, count(r.line_id) AS record_count, count(r.line_id) - count(v.line_id) AS rejected_count,
           count(v.line_id) - count(l.line_id) AS skipped_count, count(l.line_id) AS loaded_count
    FROM {_FEED_NAMES} f LEFT JOIN records r ON r.feed = f.feed
    LEFT JOIN valid v ON v.line_id = r.line_id LEFT JOIN loaded l ON l.line_id = r.line_id
    GROUP BY f.feed"""

LOAD_ORPHANS = f"""{_LOADED_CTE}, held AS (
        SELECT feed, column_name, lower(strip_accents(value)) AS value
        FROM typed SEMI JOIN loaded USING (line_id) WHERE value IS NOT NULL
    ), parents AS (
        SELECT feed, value FROM held JOIN declared_keys USING (feed)
        WHERE check_name = 'primary_key' AND key_columns = [column_name]
    )
    SELECT d.feed, d.column_name, parent_feed, count(h.value) AS checked_count,
           count(h.value) - count(p.value) AS orphan_count,
           count(DISTINCT h.value) - count(DISTINCT p.value) AS missing_keys
    FROM declared d LEFT JOIN held h ON h.feed = d.feed AND h.column_name = d.column_name
    LEFT JOIN parents p ON p.feed = parent_feed AND p.value = h.value
    WHERE parent_feed <> '' GROUP BY ALL"""

_RAW_STADIUM_COLUMNS = ", ".join(
    f"max(raw) FILTER (column_name = '{name}') AS {name}"
    for name in FEED_LAYOUTS["stadium"].columns
)
CSV_SCAN_RAW = f"{_CELLS_CTE} SELECT line_id, {_RAW_STADIUM_COLUMNS} FROM cells WHERE feed = 'stadium' GROUP BY 1"

LINK_PLAYER_POSITIONS = f"""
    SELECT player_id, first_name, last_name, position_id, position_name, position_category
    FROM ({LOAD_PLAYERS}) p LEFT JOIN ({_loaded_table_sql("position")}) q USING (position_id)"""

CHECK_COUNTRY_KEYS = f"""
    SELECT table_name, column_name, code AS country_abbr, count(*) AS row_count, country_name,
           country_name IS NULL AS dangling
    FROM (
        SELECT 'clubs' AS table_name, 'country_abbr' AS column_name, country_abbr AS code FROM clubs
        UNION ALL SELECT 'coaches', 'nationality', nationality FROM coaches
        UNION ALL SELECT 'players', 'country_abbr', country_abbr FROM players
    ) codes LEFT JOIN ({_loaded_table_sql("country")}) c
    ON lower(strip_accents(code)) = lower(strip_accents(c.country_abbr))
    WHERE code IS NOT NULL GROUP BY table_name, column_name, code, country_name"""

IDENTIFY_CSV_FILES = f"""
    WITH {_lines_and_headers_sql("true")}, layouts (layout, declared) AS (
        VALUES {", ".join(f"('{feed}', {layout.columns})" for feed, layout in FEED_LAYOUTS.items())}
    ), fits AS (
        SELECT feed, file_name, layout,
               len([name FOR name IN declared IF name IN names]) / len(list_distinct(names || declared)) AS fit
        FROM headers, layouts
    )
    SELECT feed, file_name, own_fit, if(other_fit > 0, best, NULL) AS other_feed, other_fit,
           CASE WHEN own_fit IS NULL THEN 'stray' WHEN other_fit > own_fit THEN 'misnamed'
                WHEN own_fit = 0 THEN 'unrecognized' ELSE 'ok' END AS status
    FROM (
        SELECT feed, file_name, max(fit) FILTER (layout = feed) AS own_fit,
               max(fit) FILTER (layout <> feed) AS other_fit,
               first(layout ORDER BY fit DESC, layout) FILTER (layout <> feed) AS best
        FROM fits GROUP BY feed, file_name)"""
