"""Tests that live standings retract the previous contribution of a corrected or deleted match."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from pitchframe import Database
from pitchframe.plans.changes import jobs as changes
from pitchframe.schema import MATCHES
from pitchframe.sources.arrangement import BucketSpec
from pitchframe.sources.files import FileSystem
from pitchframe.streaming import jobs, live_tables
from pitchframe.streaming.readers import ChangeStream
from tests.support import (
    make_df,
    make_requests,
    collect_rows,
    scans_that_run,
    write_tables,
)
from tests.test_streaming import append_part_file

CLUBS = [(club, "Alder", "AAA") for club in range(1, 6)]


def jan(day: int) -> date:
    return date(2026, 1, day)


def make_match_update(
    match_id: int, home_team_id: int, away_team_id: int, day: int, *scores: int
) -> dict:
    values = dict(
        zip(MATCHES.columns[2:], (home_team_id, away_team_id, jan(day), *scores))
    )
    return {"kind": "update_match", "match_id": match_id, **values}


def collect_standings(standings_df) -> dict:
    return {club_id: tuple(stats) for _, club_id, *stats in collect_rows(standings_df)}


def test_corrections_produce_expected_standings_and_are_idempotent(spark, tmp_path):
    matches = [
        (1, 0, 1, 2, jan(1), 2, 0),
        (2, 0, 1, 3, jan(9), 1, 1),
        (3, 0, 2, 1, jan(5)),
        (4, 0, 1, 4, jan(7), 0, 3),
    ]
    request_log = make_requests(
        make_match_update(3, 2, 1, 4, 1, 0),
        make_match_update(2, 1, 5, 2, 4, 1),
        make_match_update(1, 1, 1, 1, 9, 9),
        {"kind": "delete_match", "match_id": 4},
    )
    data_dir = write_tables(
        tmp_path / "in",
        clubs=CLUBS,
        club_matches=matches,
        admin_requests=request_log * 2,
    )
    for _ in range(2):
        standings_df = jobs.stream_match_corrections(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )
        assert collect_standings(standings_df) == {
            1: (3, 6, 4, jan(4)),
            2: (2, 3, -1, jan(4)),
            5: (1, 0, -3, jan(2)),
        }


def test_correction_scans_only_changed_rows_and_recovers_from_interruptions(
    spark, tmp_path, monkeypatch, configure
):
    matches = [
        (match_id, match_id % 2, 1, 2, jan(match_id), 1, 0) for match_id in range(1, 21)
    ]
    request_log = make_requests(make_match_update(20, 1, 2, 20))
    data_dir = write_tables(
        tmp_path, clubs=CLUBS, club_matches=matches, admin_requests=request_log
    )
    live_dir = str(tmp_path / "live")
    jobs.stream_league_standings(spark, data_dir, live_dir)
    original_create_text = FileSystem.create_text

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create_text", interrupt)
        changes.update_matches(spark, data_dir, data_dir)
    changes.update_matches(spark, data_dir, data_dir)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    with scans_that_run(spark) as scans, monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException
    ):
        patch.setattr(
            FileSystem,
            "create_text",
            lambda *args: interrupt(original_create_text(*args)),
        )
        jobs.stream_league_standings(spark, data_dir, live_dir)

    standings_df = jobs.stream_league_standings(spark, data_dir, live_dir).filter(
        "league_id = 0"
    )
    assert collect_standings(standings_df) == {
        1: (9, 27, 9, jan(18)),
        2: (9, 0, -9, jan(18)),
    }
    assert (
        0 < sum(scan.rows for scan in scans if "/club_matches" in scan.description) <= 2
    )


def test_retraction_can_arrive_before_original_match(spark, tmp_path):
    for match in [
        (1, 0, 1, 2, jan(1), 1, 0),
        (2, 0, 1, 2, jan(2), 0, 0),
        (3, 0, 1, 3, jan(3), 5, 0),
    ]:
        append_part_file(tmp_path, "club_matches", [match])
    live_dir = str(tmp_path / "live")
    match_stream = ChangeStream.open(spark, str(tmp_path), MATCHES, live_dir, 1)
    database = Database.open(spark, str(tmp_path))
    retractions_df = (
        database["club_matches"].filter("match_id > 1").selectExpr("*", "-1 AS sign")
    )
    database.publish(edit={"club_matches": retractions_df})
    live_tables.start_standings_stream(match_stream, live_dir).awaitTermination()
    assert collect_standings(
        live_tables.STANDINGS.read(Database.open(spark, live_dir))
    ) == {
        1: (1, 3, 1, jan(1)),
        2: (1, 0, -1, jan(1)),
    }


def test_running_stream_processes_appends_and_table_overwrite(spark, tmp_path):
    data_dir = write_tables(tmp_path, club_matches=[(1, 0, 1, 2, jan(1), 1, 0)])
    live_dir = str(tmp_path / "live")
    drawn_match = {
        "club_matches": make_df(spark, "club_matches", [(2, 0, 1, 3, jan(2), 1, 1)])
    }
    query = live_tables.start_standings_stream(
        ChangeStream.open(spark, data_dir, MATCHES, live_dir),
        live_dir,
        "100 milliseconds",
    )

    def publish_and_get_points(**publish_kwargs) -> dict:
        Database.open(spark, data_dir).publish(**publish_kwargs)
        live_tables.process_available_files(query)
        return dict(
            collect_rows(
                live_tables.STANDINGS.read(Database.open(spark, live_dir)),
                "club_id",
                "points",
            )
        )

    try:
        assert publish_and_get_points(append=drawn_match) == {1: 4, 2: 0, 3: 1}
        assert publish_and_get_points(
            replace=drawn_match, arrange={"club_matches": BucketSpec(2, 64)}
        ) == {1: 1, 3: 1}
    finally:
        query.stop()


@pytest.mark.parametrize("stored", [0, 3])
def test_stream_starts_on_empty_or_populated_bucketed_table(spark, tmp_path, stored):
    matches = [(match_id, 0, 1, 2, jan(match_id), 1, 0) for match_id in range(1, 5)]
    initial, appended = (
        {MATCHES.name: make_df(spark, MATCHES.name, rows)}
        for rows in (matches[:stored], matches[stored:])
    )
    database = Database.open_or_create(spark, str(tmp_path)).publish(
        initial, arrange={"club_matches": BucketSpec(2, 9)}
    )
    jobs.stream_league_standings(spark, str(tmp_path), str(tmp_path / "live"))
    database.publish(append=appended)
    standings_df = jobs.stream_league_standings(
        spark, str(tmp_path), str(tmp_path / "live")
    )
    assert collect_standings(standings_df) == {
        1: (4, 12, 4, jan(4)),
        2: (4, 0, -4, jan(4)),
    }
