import json
from datetime import date

import pytest

from pitchframe import Database
from pitchframe.plans.changes import jobs
from pitchframe.plans.changes.inserts import insert_rows
from pitchframe.plans.changes.rekeys import rekey_rows
from pitchframe.sources.files import FileSystem
from tests.support import (
    make_df,
    make_tables,
    make_requests,
    collect_rows,
    collect_statuses,
    collect_column,
    write_tables,
)

DAY = date(2026, 1, 1)
NAME = {"first_name": "Ana", "last_name": "Oak"}
ROWS = {
    "leagues": [(0, "Cup", "25/26"), (1, "Shield", "25/26")],
    "clubs": [
        (0, "Alder", "AAA", 1),
        (1, "Birch", "AAA", 0),
        (2, "Cedar", "AAA"),
        (3, "Daphne", "AAA"),
    ],
    "coaches": [
        {"coach_id": 0, **NAME, "club_id": 0},
        {"coach_id": 1, **NAME, "club_id": 2, "nationality": "bbb"},
    ],
    "players": [
        {"player_id": player_id, **NAME, "club_id": club_id}
        for player_id, club_id in enumerate([0, 2, 99])
    ],
    "club_matches": [(0, 0, 0, 1, DAY, 1, 0, None, "Win")],
    "transfers": [(0, 0, 2, 0, DAY)],
    "season_performances": [
        (0, 0, 1, 1, 1, 1),
        (0, 1, 2, 2, 2, 2),
        (55, 0, 3, 3, 3, 3),
    ],
    "match_performances": [(0, 0, 90)],
}


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark, **ROWS)


@pytest.fixture(scope="module")
def with_countries(spark):
    return make_tables(spark, **ROWS, countries=[("AAA", "Aland"), ("BBB", "Bland")])


@pytest.fixture
def requests(spark):
    return lambda *rows, **shared: make_df(
        spark, "admin_requests", make_requests(*rows, **shared)
    )


def test_insert_validates_and_normalizes_players_and_assigns_ids(tables, requests):
    batch = requests(
        {"first_name": "  "},
        {"last_name": "x" * 51, "preferred_foot": "neither"},
        {"preferred_foot": "neither", "club_id": 99},
        {"club_id": 99},
        {
            "first_name": " Bo ",
            "last_name": "𝔸" * 50,
            "preferred_foot": " LEFT",
            "club_id": 0,
        },
        {"country_abbr": ""},
        **NAME,
    )
    change = insert_rows(tables, "players", batch, first_id=10)
    assert collect_statuses(change.outcomes) == [
        "missing_value",
        "too_long",
        "bad_choice",
        "unknown_parent",
        *["inserted"] * 2,
    ]
    inserted = collect_rows(
        change.append["players"],
        "player_id",
        "first_name",
        "preferred_foot",
        "country_abbr",
    )
    assert sorted(inserted) == [(14, "Bo", "Left", None), (15, "Ana", None, None)]


def test_insert_defaults_omitted_counters_and_rejects_out_of_range_values(
    spark, tables
):
    rows = [(1, 1, 0, None), (2, 1, 1, 2**31)]
    batch = spark.createDataFrame(
        rows, "request_id long, player_id long, league_id long, goal_count long"
    )
    change = insert_rows(tables, "season_performances", batch)
    assert collect_statuses(change.outcomes) == ["inserted", "out_of_range"]
    assert collect_rows(change.append["season_performances"]) == [(1, 0, 0, None, 0, 0)]


def test_country_foreign_key_is_enforced_when_countries_table_exists(
    with_countries, requests
):
    batch = requests({"country_abbr": "aaa"}, {"country_abbr": "ZZZ"}, club_name="Elm")
    assert collect_statuses(
        insert_rows(with_countries, "clubs", batch, 10).outcomes
    ) == ["inserted", "unknown_parent"]


def test_club_rekey_cascades_to_referencing_tables(tables, requests):
    id_pairs = [(0, 10), (1, 10), (1, 11), (2, 0), (10, 12), (2, 13)]
    change = rekey_rows(
        tables,
        "clubs",
        requests(*({"club_id": old, "new_club_id": new} for old, new in id_pairs)),
    )
    assert collect_statuses(change.outcomes) == [
        "rekeyed",
        "conflict",
        "conflict",
        "duplicate_key",
        "not_found",
        "rekeyed",
    ]
    assert sorted(collect_column(change.applied_to(tables)["clubs"], "club_id")) == [
        1,
        3,
        10,
        13,
    ]
    assert sorted(collect_column(change.applied_to(tables)["players"], "club_id")) == [
        10,
        13,
        99,
    ]
    assert sorted(collect_column(change.applied_to(tables)["coaches"], "club_id")) == [
        10,
        13,
    ]
    assert collect_rows(
        change.applied_to(tables)["club_matches"], "home_team_id", "away_team_id"
    ) == [(10, 1)]
    assert collect_rows(
        change.applied_to(tables)["transfers"], "old_club_id", "new_club_id"
    ) == [(13, 10)]


def test_rekey_supports_country_codes(spark, with_countries):
    rows = [(1, "aaa", "LONG"), (2, "aaa", "bbb"), (3, "aaa", "CCC")]
    batch = spark.createDataFrame(
        rows, "request_id long, country_abbr string, new_country_abbr string"
    )
    change = rekey_rows(with_countries, "countries", batch)
    assert collect_statuses(change.outcomes) == ["too_long", "duplicate_key", "rekeyed"]
    assert (
        collect_column(change.applied_to(with_countries)["clubs"], "country_abbr")
        == ["CCC"] * 4
    )


def test_record_transfers_is_idempotent(spark, tmp_path, monkeypatch):
    transfer_requests = ({"new_club_id": club_id} for club_id in (1, 0, 3))
    request_log = make_requests(
        *transfer_requests, kind="record_transfer", player_id=0, transfer_date=DAY
    )
    folder = write_tables(tmp_path, **ROWS, admin_requests=request_log[:2] * 2)

    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create_text", interrupt_write)
        jobs.record_transfers(spark, folder, folder)
    assert Database.open(spark, folder)["transfers"].count() == 1

    assert (
        collect_statuses(jobs.record_transfers(spark, folder, folder))
        == ["recorded"] * 2
    )
    player_paths = Database.open(spark, folder).paths("players")
    assert jobs.record_transfers(spark, folder, folder).isEmpty()
    assert (
        collect_statuses(jobs.apply_admin_requests(spark, folder, folder))
        == ["recorded"] * 2
    )
    assert Database.open(spark, folder).paths("players") == player_paths
    write_tables(tmp_path, **ROWS, admin_requests=request_log)
    assert collect_column(
        jobs.record_transfers(spark, folder, folder), "request_id"
    ) == [3]
    transfers = Database.open(spark, folder)["transfers"].orderBy("transfer_id")
    assert collect_rows(transfers, "transfer_id", "new_club_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]


def test_deleted_ids_are_not_reused_and_rejected_requests_are_persisted(
    spark, tmp_path
):
    deletes = (
        {"kind": "delete_player", "player_id": player_id} for player_id in (0, 2, 8)
    )
    folder = write_tables(
        tmp_path / "in",
        **ROWS,
        admin_requests=make_requests(*deletes, {"kind": "insert_player", **NAME}),
    )
    out_dir = str(tmp_path / "out")

    jobs.delete_players(spark, folder, out_dir)
    assert collect_rows(Database.open(spark, out_dir)["affected_counts"]) == [
        ("delete_player", 3, 1, 1)
    ]
    jobs.insert_players(spark, folder, out_dir)

    database = Database.open(spark, out_dir)
    assert sorted(collect_column(database["players"], "player_id")) == [0, 1, 3]
    [(request, reason, message)] = collect_rows(
        database["refused_requests"], "request", "reason", "message"
    )
    assert (json.loads(request), reason) == (
        {"request_id": 1, "kind": "delete_player", "player_id": 0},
        "blocked",
    )
    assert (
        "0 (Ana Oak)" in message
        and "2 season performance(s), 1 match performance(s), 0 market" in message
    )


def test_repeated_backfill_is_a_noop(spark, tmp_path):
    folder = write_tables(tmp_path, **ROWS)
    for backfilled in (True, False):
        result = jobs.backfill_match_results(spark, folder, folder)
        assert collect_rows(result, "home_result", "away_result", "backfilled") == [
            ("Win", "Loss", backfilled)
        ]
    assert Database.open(spark, folder).version.number == 1
