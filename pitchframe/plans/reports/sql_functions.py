"""Reports exposed as SQL table functions::

    register_sql_functions(spark, Database.open(spark, folder))
    spark.sql("SELECT * FROM top_scorers(:league, '25/26', 10)", {"league": "King's Cup"})

Spark inlines the functions into the calling query and optimises the combined plan. A plain ``SELECT`` preserves
a report's order; a query that joins or groups it needs its own ``ORDER BY``. A report first resolves the name
to ids, which are pushed down to the scans of the large tables at run time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.football import age_sql
from pitchframe.functions.name_keys import NAME_KEY, name_prefilter_sql
from pitchframe.functions.text import NAME_COLLATION, contains_sql
from pitchframe.operators.joins import union_all
from pitchframe.plans.reports.leaderboards import RANKING_BUCKETS
from pitchframe.plans.reports.names import with_optional_name_key
from pitchframe.schema import STORED_LAYOUTS, USERS, Tables

_LEAGUE_PARAMS = "league STRING, season STRING"
_PERSON_PARAMS = "given_name STRING, family_name STRING"
_AS_OF_PARAM = "as_of DATE DEFAULT current_date()"

# Table name -> SQL parameters that hold the name parts, in the same order as the layout's ``names``.
_NAME_PARAMS_BY_TABLE = {
    "leagues": ("league", "season"),
    **dict.fromkeys(("players", "coaches"), ("family_name", "given_name")),
}
_MAX_POINT_LOOKUPS = 3


def _prefilter_by_ids_sql(table: str, key: str, num_point_lookups: int = 0) -> str:
    """Build a join to the ``named`` CTE, prefiltered by point lookups for the lowest ids and a range for the rest.

    Spark evaluates a scalar subquery first and pushes its value down to the Parquet scan. Subqueries with the
    same plan would be merged into one whose fields aren't pushed down, so each uses a different ``LIMIT``.
    """

    def max_id_sql(relation: str) -> str:
        return f"(SELECT nvl(max({key}), 0) FROM {relation})"

    *point_ids, lower_bound = (
        max_id_sql(f"(SELECT {key} FROM named ORDER BY {key} LIMIT {n + 1})")
        for n in range(num_point_lookups + 1)
    )
    predicates = [
        *(f"{key} = {point_id}" for point_id in point_ids),
        f"{key} >= {lower_bound} AND {key} <= {max_id_sql('named')}",
    ]
    return f"(SELECT * FROM {table} WHERE {' OR '.join(predicates)}) JOIN named USING ({key})"


_LEAGUE_SEASON = _prefilter_by_ids_sql("season_performances", "league_id")
_LEAGUE_PLAYERS = f"players p SEMI JOIN (SELECT player_id FROM {_LEAGUE_SEASON}) s ON s.player_id = p.player_id"

# Report name -> (parameters, source table of the ``named`` CTE, query). Scorers are ranked within hash buckets
# first, so that a large league is never sorted in a single task. Stadiums use an inner join plus an anti join, so
# that Spark can split a skewed join key.
REPORTS = {
    "players_in_league": (
        f"{_LEAGUE_PARAMS}, {_AS_OF_PARAM}",
        "leagues",
        f"""SELECT player_id, first_name, last_name, age_in_years(dob, as_of) AS age,
                   position_name, position_category, preferred_foot, club_name
            FROM {_LEAGUE_PLAYERS} LEFT JOIN clubs c ON c.club_id = p.club_id
            ORDER BY club_name COLLATE {NAME_COLLATION}, last_name COLLATE {NAME_COLLATION}, player_id""",
    ),
    "teams_in_league": (
        _LEAGUE_PARAMS,
        "leagues",
        f"""SELECT club_id, club_name, country_abbr
            FROM clubs SEMI JOIN (SELECT DISTINCT club_id FROM {_LEAGUE_PLAYERS}) USING (club_id)
            ORDER BY club_name COLLATE {NAME_COLLATION}, club_id""",
    ),
    "top_scorers": (
        f"{_LEAGUE_PARAMS}, row_limit INT",
        "leagues",
        f"""SELECT first_name, last_name, club_name, goal_count, assist_count, appearance_count
            FROM (
                SELECT first_name, last_name, club_id, goal_count, assist_count, appearance_count,
                       row_number() OVER (ORDER BY goal_count DESC, player_id, league_id) AS place
                FROM (
                    SELECT *, row_number() OVER (PARTITION BY pmod(hash(player_id), {RANKING_BUCKETS})
                                                 ORDER BY goal_count DESC, player_id, league_id) AS place_in_heat
                    FROM {_LEAGUE_SEASON} JOIN players USING (player_id)
                ) WHERE place_in_heat <= row_limit
            ) LEFT JOIN clubs USING (club_id)
            WHERE place <= row_limit ORDER BY place""",
    ),
    "match_results": (
        _LEAGUE_PARAMS,
        "leagues",
        f"""SELECT match_id, match_date, home.club_name AS home_team, home_score,
                   away.club_name AS away_team, away_score, home_result, away_result
            FROM {_prefilter_by_ids_sql("club_matches", "league_id")}
            JOIN clubs home ON home.club_id = home_team_id
            JOIN clubs away ON away.club_id = away_team_id
            ORDER BY match_date, match_id""",
    ),
    "player_stats": (
        _PERSON_PARAMS,
        "players",
        f"""SELECT first_name, last_name, league_name, season_name,
                   appearance_count, goal_count, assist_count, play_time
            FROM {_prefilter_by_ids_sql("season_performances", "player_id", _MAX_POINT_LOOKUPS)} JOIN leagues USING (league_id)
            ORDER BY season_name DESC, player_id, league_id""",
    ),
    "player_market_value": (
        _PERSON_PARAMS,
        "players",
        f"""SELECT first_name, last_name, market_value_date, market_value
            FROM {_prefilter_by_ids_sql("market_values", "player_id", _MAX_POINT_LOOKUPS)}
            ORDER BY market_value_date DESC, player_id""",
    ),
    "player_transfers": (
        _PERSON_PARAMS,
        "players",
        f"""SELECT first_name, last_name, seller.club_name AS from_club, buyer.club_name AS to_club,
                   transfer_date, transfer_fee
            FROM {_prefilter_by_ids_sql("transfers", "player_id", _MAX_POINT_LOOKUPS)}
            JOIN clubs buyer ON buyer.club_id = new_club_id
            LEFT JOIN clubs seller ON seller.club_id = old_club_id
            ORDER BY transfer_date DESC, transfer_id""",
    ),
    "coach_stats": (
        f"{_PERSON_PARAMS}, {_AS_OF_PARAM}",
        "coaches",
        """SELECT named.coach_id, first_name, last_name, dob, age_in_years(dob, as_of) AS age,
                  nationality, club_name AS current_club
           FROM named LEFT JOIN clubs USING (club_id)""",
    ),
    "stadium_stats": (
        "search STRING",
        None,
        f"""SELECT stadium_id, stadium_name, capacity, city, country, phone_number, club_name AS home_club
            FROM (
                SELECT stadiums.*, club_name FROM stadiums JOIN clubs ON clubs.stadium_id = stadiums.stadium_id
                UNION ALL
                SELECT *, NULL FROM stadiums ANTI JOIN (SELECT DISTINCT stadium_id FROM clubs) USING (stadium_id)
            ) WHERE {contains_sql("stadium_name", "search")}""",
    ),
}


def register_sql_functions(spark: SparkSession, tables: Tables) -> None:
    """Register a temporary view per football table, the nine report functions and ``age_in_years(dob)``."""
    for name in STORED_LAYOUTS:
        if name in tables and name != USERS.name:
            tables[name].createOrReplaceTempView(name)
    ddl_prefix = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{ddl_prefix} age_in_years(born DATE, {_AS_OF_PARAM}) RETURNS INT RETURN {age_sql('born', 'as_of')}"
    )
    ctes = {
        None: "",
        **{
            table: f"WITH named AS ({_name_lookup_sql(tables, table)})"
            for table in _NAME_PARAMS_BY_TABLE
        },
    }
    for name, (parameters, lookup_table, query) in REPORTS.items():
        spark.sql(
            f"{ddl_prefix} {name}({parameters}) RETURNS TABLE RETURN {ctes[lookup_table]} {query}"
        )


def call_report(spark: SparkSession, name: str, *arguments: object) -> DataFrame:
    """Call a registered report from SQL. Arguments are bound as parameters, never interpolated into the query."""
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {', '.join(REPORTS)}")
    params = {f"argument_{index}": value for index, value in enumerate(arguments)}
    return spark.sql(
        f"SELECT * FROM {name}({', '.join(f':{marker}' for marker in params)})",
        args=params,
    )


def count_report_rows(
    spark: SparkSession, args_by_report: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Count the rows that each registered report returns for the given arguments."""
    return union_all(
        call_report(spark, name, *arguments).select(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count")
        )
        for name, arguments in args_by_report.items()
    )


def _name_lookup_sql(tables: Tables, table: str) -> str:
    """Register a view with any stored name key and return SQL that filters it by a report's name parameters."""
    df = with_optional_name_key(tables, table)
    layout = STORED_LAYOUTS[table]
    df.createOrReplaceTempView(f"{table}_by_name")
    predicates = [
        f"{column} COLLATE {NAME_COLLATION} = {param}"
        for column, param in zip(layout.names, _NAME_PARAMS_BY_TABLE[table])
    ]
    if NAME_KEY in df.columns:
        predicates.append(name_prefilter_sql(_NAME_PARAMS_BY_TABLE[table]))
    return f"SELECT {', '.join(layout.columns)} FROM {table}_by_name WHERE {' AND '.join(predicates)}"
