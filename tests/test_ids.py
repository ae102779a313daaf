"""Tests that replays and batch inserts can write to the same tables without ID collisions."""

from datetime import date

from pitchframe import Database
from pitchframe.ids import NEW_ID_BASE, REPLAY_IDS, IdRange, generate_row_id
from pitchframe.plans.changes import jobs
from pitchframe.plans.quality.jobs import id_ranges
from tests.support import collect_rows, collect_column, write_tables


def player(request_id: int) -> dict:
    return {
        "request_id": request_id,
        "kind": "insert_player",
        "first_name": "Ana",
        "last_name": str(request_id),
    }


def move(request_id: int) -> dict:
    values = {
        "player_id": 0,
        "new_club_id": request_id,
        "transfer_date": date(2026, 1, 1),
    }
    return {"request_id": 100 + request_id, "kind": "record_transfer", **values}


def test_batch_ids_skip_reserved_range(spark):
    requests_df = spark.range(7, 12).toDF("request_id")

    def generate_ids(first_id: int) -> list[int]:
        return collect_column(
            requests_df.select(
                generate_row_id(requests_df, first_id, IdRange(10, 100)).alias("id")
            ),
            "id",
        )

    assert generate_ids(1) == [1, 2, 3, 4, 5] and generate_ids(8) == [
        8,
        9,
        100,
        101,
        102,
    ]
    assert (
        generate_ids(10)
        == generate_ids(99)
        == generate_ids(100)
        == [100, 101, 102, 103, 104]
        and generate_ids(500)[0] == 500
    )


def test_interleaved_replays_and_batches_with_late_requests_accept_all_valid_inserts(
    spark, tmp_path
):
    tables = {
        "players": [(0, "Bo", "Elm")],
        "clubs": [(club_id, "Alder", "AAA") for club_id in range(9)],
    }
    request_log = []
    replay_jobs = [jobs.apply_admin_requests]
    batch_jobs = [jobs.insert_players, jobs.record_transfers]
    for request_ids, jobs_to_run in [
        ([1], replay_jobs),
        ([3, 5], batch_jobs),
        ([2, 4, 7], replay_jobs),
        ([6], batch_jobs[:1]),
    ]:
        request_log += [
            make_request(request_id)
            for request_id in request_ids
            for make_request in (player, move)
        ]
        data_dir = write_tables(tmp_path, **tables, admin_requests=request_log)
        for job in jobs_to_run:
            job(spark, data_dir, data_dir)

    database = Database.open(spark, data_dir)
    assert set(collect_column(database["request_outcomes"], "status")) == {
        "inserted",
        "recorded",
    }
    player_ids = dict(collect_rows(database["players"], "last_name", "player_id"))
    assert [player_ids[name] - NEW_ID_BASE for name in "1247"] == [1, 2, 4, 7]
    assert [player_ids[name] - REPLAY_IDS.stop for name in "356"] == [0, 2, 3]
    id_usage_df = id_ranges(spark, data_dir).filter("replay_rows > 0")
    assert sorted(
        collect_rows(
            id_usage_df, "table_name", "replay_rows", "other_rows", "next_batch_id"
        )
    ) == [
        ("players", 4, 4, REPLAY_IDS.stop + 4),
        ("transfers", 4, 2, REPLAY_IDS.stop + 3),
    ]
