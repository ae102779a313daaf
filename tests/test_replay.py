"""Replaying a mixed request log must give the same result as applying its requests sequentially."""

import random
from datetime import date

import pytest

from pitchframe import Database
from pitchframe.plans.changes import jobs
from tests.one_by_one import SequentialReferenceModel
from tests.support import (
    FOOTBALL_TABLES,
    assert_same_rows,
    make_requests,
    read_table,
    collect_rows,
    collect_statuses,
    write_tables,
)

NEW_ID_BASE = 10**15
DAYS = [date(2026, 1, 1), date(2026, 1, 2)]


def assert_matches_reference(
    outcomes, actual_tables, tables: dict, log: list[dict]
) -> set[tuple[str, str]]:
    model = SequentialReferenceModel(tables)
    sorted_requests = sorted(log, key=lambda request: request["request_id"])
    expected = [
        (r["request_id"], r["kind"], model.apply(r, NEW_ID_BASE + r["request_id"]))
        for r in sorted_requests
    ]
    assert sorted(collect_rows(outcomes, "request_id", "kind", "status")) == expected
    for name in FOOTBALL_TABLES:
        assert_same_rows(collect_rows(actual_tables[name]), model.rows(name))
    return {(kind, status) for _, kind, status in expected}


def assert_replay_matches_reference(
    spark, folder, tables: dict, log: list[dict], **options
) -> set[tuple[str, str]]:
    folder = write_tables(folder, **tables, admin_requests=log)
    outcomes = jobs.apply_admin_requests(spark, folder, folder, **options)
    return assert_matches_reference(outcomes, Database.open(spark, folder), tables, log)


@pytest.mark.parametrize("requests_per_step", [4, 2])
def test_inserted_ids_can_be_referenced_and_rekeyed_club_adopts_orphan_rows(
    spark, tmp_path, requests_per_step
):
    names = {"first_name": "Ana", "last_name": "Oak"}
    players = [
        {"player_id": 0, "club_id": 1, **names},
        {"player_id": 1, "club_id": 9, **names},
    ]
    log = make_requests(
        {"kind": "insert_player", **names},
        {"kind": "rekey_club", "club_id": 1, "new_club_id": 9},
        {"kind": "delete_player", "player_id": NEW_ID_BASE + 1},
        {"kind": "rekey_club", "club_id": 9, "new_club_id": 5},
    )
    folder = write_tables(
        tmp_path, clubs=[(1, "Alder", "AAA")], players=players, admin_requests=log
    )

    outcomes = jobs.apply_admin_requests(spark, folder, folder, requests_per_step)

    database = Database.open(spark, folder)
    assert collect_statuses(outcomes) == ["inserted", "rekeyed", "deleted", "rekeyed"]
    assert sorted(collect_rows(database["players"], "player_id", "club_id")) == [
        (0, 5),
        (1, 5),
    ]
    assert database.next_id("players") == NEW_ID_BASE + 2
    unchanged_tables = set(FOOTBALL_TABLES) - {"players", "clubs"}
    assert all(
        database.version.paths[name] == [f"{name}.parquet"] for name in unchanged_tables
    )


def test_skewed_player_key_replays_in_slices_and_blocked_delete_reports_point_in_time_name(
    spark, tmp_path, tiny_groups
):
    rng = random.Random(3)
    tables = {
        "clubs": [{"club_id": 1}, {"club_id": 2}],
        "players": [{"player_id": 0, "first_name": "Ana", "last_name": "Oak"}],
    }
    transfers = [
        {
            "kind": "record_transfer",
            "new_club_id": rng.randrange(4),
            "transfer_date": DAYS[0],
        }
        for _ in range(40)
    ]
    renames = [
        {"kind": "update_player", "first_name": name, "last_name": "Elm"}
        for name in ("Bo", "Cy")
    ]
    delete = {"kind": "delete_player"}
    log = make_requests(
        *transfers[:20],
        delete,
        renames[0],
        *transfers[20:],
        delete,
        renames[1],
        player_id=0,
    )

    assert_replay_matches_reference(spark, tmp_path, tables, log)

    database = Database.open(spark, str(tmp_path))
    messages = dict(
        collect_rows(database["request_outcomes"].dropna(), "request_id", "message")
    )
    assert "(Ana Oak)" in messages[21] and "(Bo Elm)" in messages[43]
    assert (
        f"0 market value(s), {database['transfers'].count()} transfer(s)"
        in messages[43]
    )
    assert database.version.paths["transfers"][0] == "transfers.parquet"


def make_reschedule_chain(
    chained_ids: range, independent_ids: range
) -> tuple[dict, list[dict]]:
    """Build tables and requests that move each chained match to the date vacated by the previous one.

    The remaining matches are rescheduled independently.
    """

    def make_match(match_id: int, away_team_id: int, day: int) -> dict:
        return {
            "match_id": match_id,
            "home_team_id": 0,
            "away_team_id": away_team_id,
            "match_date": date(2026, 1, day),
        }

    tables = {
        "clubs": [{"club_id": club_id} for club_id in range(independent_ids.stop)],
        "club_matches": [
            *(make_match(n, 1, n + 1) for n in chained_ids),
            *(make_match(n, n, 1) for n in independent_ids),
        ],
    }
    log = make_requests(
        *(make_match(n, 1, n) for n in chained_ids),
        *(make_match(n, n, 2) for n in independent_ids),
        kind="update_match",
    )
    return tables, log


def test_validates_country_when_countries_table_exists_and_rerun_is_idempotent(
    spark, tmp_path
):
    log = make_requests(
        {"country_abbr": "áaa"},
        {"country_abbr": "BBB"},
        kind="insert_club",
        club_name="Alder",
    )
    folder = write_tables(tmp_path, countries=[("AAA", "Aland")], admin_requests=log)
    for _ in range(2):
        assert collect_statuses(jobs.apply_admin_requests(spark, folder, folder)) == [
            "inserted",
            "unknown_parent",
        ]
    assert collect_rows(Database.open(spark, folder)["clubs"], "club_id") == [
        (NEW_ID_BASE + 1,)
    ]
