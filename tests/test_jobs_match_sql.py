"""Tests that every job with a SQL equivalent returns the same rows as that query on the sample database."""

from pitchframe.session import MAX_GROUP_ROWS
from tests.support import JOBS_WITH_SQL, check_jobs_against_sql, plans_that_run

# Jobs that process each key's rows in order, and therefore split skewed keys that are too large for one task.
ORDERED_JOBS = [
    "check_transfer_chains",
    "league_standings",
    "list_names",
    "market_value_series",
    "merge_season_performances",
    "player_form",
    "record_transfers",
    "stream_current_clubs",
    "transfer_fee_vs_value",
]


def test_jobs_match_sql_and_avoid_expensive_operators(spark, data_root, subtests):
    with plans_that_run(spark) as plans:
        check_jobs_against_sql(subtests, spark, data_root / "sf0.001", JOBS_WITH_SQL)
    assert len(plans) > len(JOBS_WITH_SQL)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert not [plan for plan in plans if operator in plan]


def test_ordered_jobs_match_sql_when_keys_are_split(
    spark, data_root, subtests, configure
):
    configure(MAX_GROUP_ROWS, 2)
    check_jobs_against_sql(subtests, spark, data_root / "sf0.001", ORDERED_JOBS)
