"""Tests that small batches prune scans of bucketed tables and apply the same changes as on unbucketed tables."""

from datetime import date

import pytest

from pitchframe import Database
from pitchframe.operators import joins
from pitchframe.plans.changes.change import Change, commit
from pitchframe.plans.changes.inserts import insert_rows
from pitchframe.plans.changes.narrowing import prefilter_by_ids
from pitchframe.sources.arrangement import BucketSpec
from tests.support import (
    make_df,
    make_requests,
    collect_rows,
    scans_that_run,
    collect_column,
)

ROWS, DAY = 800, date(2026, 1, 1)
ALL_IDS = range(ROWS)
TABLES = {
    "leagues": [(n, f"Cup {n}", "25/26") for n in ALL_IDS],
    "clubs": [(n, f"Club {n}", "AAA") for n in ALL_IDS],
    "players": [
        {"player_id": n, "first_name": "Ana", "last_name": "Oak", "club_id": n}
        for n in range(ROWS + 1)
    ],
    "club_matches": [
        {"match_id": n, "home_team_id": n, "away_team_id": 0, "match_date": DAY}
        for n in ALL_IDS
    ],
    "transfers": [
        {
            "transfer_id": n,
            "player_id": 3 * n % ROWS,
            "new_club_id": n,
            "transfer_date": DAY,
        }
        for n in ALL_IDS
    ],
    "season_performances": [(n, 7 * n % ROWS, 1, 1, 1, 90) for n in ALL_IDS],
    "match_performances": [(n, 7 * n % ROWS, 90) for n in ALL_IDS],
}
SEASON = {"player_id": 3, "league_id": 21, "goal_count": 5}


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    empty_database = Database.open_or_create(
        spark, str(tmp_path_factory.mktemp("arranged"))
    )
    tables = {name: make_df(spark, name, rows) for name, rows in TABLES.items()}
    return empty_database.publish(
        tables, arrange=dict.fromkeys(tables, BucketSpec(buckets=8, group_rows=10))
    )


def collect_change_rows(change: Change) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(df)
        for name, df in {
            "outcomes": change.outcomes,
            **change.edit,
            **change.append,
        }.items()
    }


def max_rows_scanned(scans) -> int:
    return max(scan.rows for scan in scans)


def test_prefilter_prunes_buckets_when_ids_exceed_pushdown_limit(
    spark, database, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_PUSHED_IDS", 1)
    ids_df = make_df(
        spark, "match_performances", [(1, 1), (2, 2), (2, 2), (None, None)]
    )
    players_df = prefilter_by_ids(database, "players", "player_id", ids_df)
    assert players_df.columns == database["players"].columns
    assert {1, 2} <= set(player_ids := collect_column(players_df, "player_id")) and len(
        player_ids
    ) < ROWS / 3
    assert (
        prefilter_by_ids(database, "match_performances", "match_id", ids_df).count()
        == ROWS
    )


def test_prefilter_without_ids_returns_no_rows(spark, database):
    assert prefilter_by_ids(
        database,
        "players",
        "player_id",
        make_df(spark, "admin_requests", make_requests({})),
    ).isEmpty()


def test_next_id_scans_only_rows_appended_since_it_was_recorded(
    spark, database, tmp_path
):
    requests_df = make_df(
        spark, "admin_requests", make_requests({"first_name": "Bo", "last_name": "Elm"})
    )
    change = insert_rows(database, "players", requests_df, database.next_id("players"))
    updated_database = commit(database.continued_in(str(tmp_path)), requests_df, change)
    with scans_that_run(spark) as scans:
        next_id = updated_database.next_id("players")
    assert [next_id - 1] == collect_column(
        change.outcomes, "player_id"
    ) and max_rows_scanned(scans) == 1
