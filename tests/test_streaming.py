"""Live tables converge to the same state regardless of arrival order, batching and restarts."""

import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchframe import Database
from pitchframe.plans.changes import jobs as changes
from pitchframe.plans.ingest.jobs import reload_dataset
from pitchframe.sources.files import FileSystem
from pitchframe.streaming import duckdb_sql, jobs, live_tables, sinks
from pitchframe.streaming.readers import TableReplacedError
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_requests,
    plans_that_run,
    read_table,
    collect_rows,
    run_sql,
    collect_column,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "stream_league_standings": "club_matches",
    "stream_latest_valuations": "market_values",
    "stream_current_clubs": "admin_requests",
    "stream_load_match_performances": "csv_lines",
}


def split_into_shuffled_batches(table: str, rows: list[dict]) -> list[list[dict]]:
    if table == "csv_lines":
        rows_by_file = defaultdict(list)
        for row in rows:
            rows_by_file[
                row["file_name"] if row["feed"] == "matchperformance" else "other"
            ].append(row)
        return [rows_by_file[name] for name in sorted(rows_by_file, reverse=True)]
    rows = rows * 2 if table == "admin_requests" else rows
    random.Random(0).shuffle(rows)
    return [rows[start::4] for start in range(4)]


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_late_files_and_restarts_do_not_affect_results(
    spark, data_root, tmp_path, monkeypatch, name
):
    source_dir = data_root / "sf0.001"
    table = SOURCE_TABLE_BY_JOB[name]
    landing_dir = tmp_path / "in" / f"{table}.parquet"
    landing_dir.mkdir(parents=True)
    for static_table in ("players", "clubs"):
        pq.write_table(
            pq.read_table(source_dir / f"{static_table}.parquet"),
            tmp_path / "in" / f"{static_table}.parquet",
        )
    batches = enumerate(
        split_into_shuffled_batches(table, read_table(source_dir, table))
    )
    monkeypatch.setattr(sinks, "BATCHES_PER_REWRITE", 2)

    def add_files_and_run(num_files: int):
        for _, (batch_index, rows) in zip(range(num_files), batches):
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"part-{batch_index}.parquet",
            )
        return getattr(jobs, name)(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    original_create_text = FileSystem.create_text

    def fail_before_publish(fs, path, text):
        if "/versions/" in path:
            raise InterruptedError
        original_create_text(fs, path, text)

    def fail_after_publish(fs, path, text):
        original_create_text(fs, path, text)
        if "/versions/" in path:
            raise InterruptedError

    for failing_create_text in (fail_before_publish, fail_after_publish):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(FileSystem, "create_text", failing_create_text)
            add_files_and_run(1)
    assert_matches_sql(
        add_files_and_run(2), source_dir, getattr(duckdb_sql, name.upper())
    )

    database = Database.open(spark, str(tmp_path / "out"))
    assert database.version.number == 4
    if table == "admin_requests":
        request_tables = (live_tables.VALID_REQUESTS, live_tables.INVALID_REQUESTS)
        stored_ids = [
            collect_column(database[request_table], "request_id")
            for request_table in request_tables
        ]
        _, expected_rows = run_sql(
            source_dir,
            "SELECT DISTINCT request_id FROM admin_requests WHERE kind = 'record_transfer'",
        )
        assert all(stored_ids) and sorted(stored_ids[0] + stored_ids[1]) == sorted(
            row[0] for row in expected_rows
        )


def test_late_csv_file_with_earlier_name_takes_precedence(spark, tmp_path):
    landing_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert jobs.stream_load_match_performances(
        spark, str(landing_dir), out_dir
    ).isEmpty()

    # The malformed ID is synthetic test data.
    (landing_dir / "matchperformance_2.csv").write_text(
        "match_id,player_id,play_time\n1,1,10\n2,2,20\n2,2,21\nx,1,1\n"
    )
    first_run_df = jobs.stream_load_match_performances(spark, str(landing_dir), out_dir)
    assert sorted(collect_rows(first_run_df)) == [(1, 1, 10, None), (2, 2, 20, None)]

    (landing_dir / "matchperformance_1.csv").write_text(
        "PLAYER_ID,MATCH_ID\r\n3,3\r\n4,4\r\n1.0,1\r\n"
    )
    second_run_df = jobs.stream_load_match_performances(
        spark, str(landing_dir), out_dir
    )
    assert sorted(collect_rows(second_run_df, "match_id", "play_time")) == [
        (1, 0),
        (2, 20),
        (3, 0),
        (4, 0),
    ]
    rejects_df = Database.open(spark, out_dir)[live_tables.REJECTED_PERFORMANCES]
    assert collect_rows(rejects_df, "reason", "line_text") == [("bad_integer", "x,1,1")]


def append_part_file(folder, table: str, rows: list) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def test_streams_reflect_published_inserts_and_table_overwrites(spark, tmp_path):
    (tmp_path / "marketvalue.csv").write_text(
        'player_id,market_value_date,market_value\n0,"Mar 4, 2019",2\n'
    )
    (tmp_path / "player.csv").write_text("player_id,first_name,last_name\n0,Ana,Oak\n")
    header = (
        "match_id,league_id,home_team_id,away_team_id,match_date,home_score,away_score"
    )
    (tmp_path / "match.csv").write_text(f"{header}\n1,0,1,2,2025-1-1,2,0\n")
    folder, day = str(tmp_path), date(2026, 1, 1)

    def run_streams() -> tuple[list, list]:
        standings = collect_rows(
            jobs.stream_league_standings(spark, folder, folder),
            "club_id",
            "played",
            "points",
        )
        return collect_rows(
            jobs.stream_latest_valuations(spark, folder, folder).drop("latest_date")
        ), sorted(standings)

    reload_dataset(spark, folder, folder)
    assert run_streams() == ([(0, 2, None, None, 1)], [(1, 1, 3), (2, 1, 0)])

    valuation = {
        "kind": "insert_market_value",
        "player_id": 0,
        "market_value_date": day,
        "market_value": 5,
    }
    append_part_file(tmp_path, "admin_requests", make_requests(valuation))
    changes.insert_market_values(spark, folder, folder)
    drawn_match_df = spark.createDataFrame(
        make_arrow_table("club_matches", [(2, 0, 2, 1, day, 1, 1)])
    )
    Database.open(spark, folder).publish(append={"club_matches": drawn_match_df})
    assert run_streams() == ([(0, 5, 2, 3, 2)], [(1, 2, 4), (2, 2, 1)])

    database = Database.open(spark, folder)
    database.publish(
        {"market_values": database["market_values"].filter("market_value = 2")}
    )
    assert run_streams() == ([(0, 2, None, None, 1)], [(1, 2, 4), (2, 2, 1)])


def test_overwritten_request_log_raises_table_replaced_error(spark, tmp_path):
    folder = write_tables(tmp_path / "in")
    live_dir = str(tmp_path / "live")
    jobs.stream_current_clubs(spark, folder, live_dir)
    database = Database.open(spark, folder)
    database.publish({"admin_requests": database["admin_requests"]})
    with pytest.raises(TableReplacedError, match="admin_requests"):
        jobs.stream_current_clubs(spark, folder, live_dir)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_file_split_across_batches_loses_no_records(spark, tmp_path, order):
    # The malformed ID is synthetic test data.
    raw_lines = [
        "player_id,match_id,play_time",
        "1,1,10",
        "2,2,20",
        "x,3,30",
        "4,4,40",
        "2,2,50",
    ]
    lines = [
        (line_id, "matchperformance", "one.csv", text)
        for line_id, text in enumerate(raw_lines)
    ]
    for batch_index in order:
        append_part_file(
            tmp_path / "in", "csv_lines", lines[2 * batch_index : 2 * batch_index + 2]
        )
        loaded_df = jobs.stream_load_match_performances(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert sorted(collect_column(loaded_df, "play_time")) == [10, 20, 40]
    rejects_df = Database.open(spark, str(tmp_path / "out"))[
        live_tables.REJECTED_PERFORMANCES
    ]
    assert collect_rows(rejects_df, "line_id", "reason") == [(3, "bad_integer")]


def test_batch_scans_history_only_for_late_transfer_requests(spark, tmp_path):
    append_part_file(tmp_path, "players", [(0, "Ana", "Oak")])
    append_part_file(tmp_path, "clubs", [(1, "Alder", "AAA"), (2, "Birch", "AAA")])

    def process_transfer(request_id: int, club_id: int) -> tuple[list, bool]:
        transfer = {
            "kind": "record_transfer",
            "player_id": 0,
            "new_club_id": club_id,
            "transfer_date": date(2026, 1, 1),
        }
        append_part_file(
            tmp_path, "admin_requests", [{"request_id": request_id, **transfer}]
        )
        with plans_that_run(spark) as plans:
            rows = collect_rows(
                jobs.stream_current_clubs(spark, str(tmp_path), str(tmp_path / "out"))
            )
        scans = [
            line
            for plan in plans
            for line in plan.splitlines()
            if line.startswith("Location")
        ]
        return rows, any(live_tables.VALID_REQUESTS in scan for scan in scans)

    assert process_transfer(10, club_id=1) == ([(0, 1, 10, 1)], False)
    assert process_transfer(30, club_id=1) == ([(0, 1, 30, 1)], False)
    assert process_transfer(20, club_id=2) == ([(0, 1, 30, 3)], True)
