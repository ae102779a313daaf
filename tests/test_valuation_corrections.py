"""The latest valuations fall back to older ones when a valuation is deleted or reassigned."""

from datetime import date

import pyarrow.parquet as pq

from pitchframe import Database
from pitchframe.operators.edits import removed
from pitchframe.plans.changes import jobs as changes
from pitchframe.schema import MARKET_VALUES
from pitchframe.streaming import duckdb_sql, jobs, live_tables, sinks
from pitchframe.streaming.readers import ChangeStream
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    scans_that_run,
    write_tables,
)
from tests.test_streaming import append_part_file


def make_valuation(player_id: int, day: int, value: int) -> tuple:
    return player_id, date(2026, 1, day), value


def delete_valuations(spark, folder: str, *valuations: tuple) -> None:
    edit = removed(make_df(spark, MARKET_VALUES.name, valuations), MARKET_VALUES)
    Database.open(spark, folder).publish(edit={MARKET_VALUES.name: edit})


def test_batch_scans_history_only_for_retractions(spark, tmp_path, configure):
    initial_valuations = [
        make_valuation(0, 1, 10),
        make_valuation(0, 2, 12),
        make_valuation(0, 3, 20),
        make_valuation(1, 1, 7),
        make_valuation(2, 1, 3),
    ]
    folder = write_tables(tmp_path / "in", market_values=initial_valuations)
    live_dir = str(tmp_path / "live")
    jobs.stream_latest_valuations(spark, folder, live_dir)
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def run_stream() -> tuple[list, bool]:
        with scans_that_run(spark) as scans:
            rows = sorted(
                collect_rows(
                    jobs.stream_latest_valuations(spark, folder, live_dir).drop(
                        "latest_date"
                    )
                )
            )
        return rows, any(
            live_tables.SIGNED_VALUATIONS in scan.description for scan in scans
        )

    Database.open(spark, folder).publish(
        append={
            "market_values": make_df(spark, "market_values", [make_valuation(0, 4, 25)])
        }
    )
    assert run_stream() == (
        [(0, 25, 20, 5, 4), (1, 7, None, None, 1), (2, 3, None, None, 1)],
        False,
    )
    delete_valuations(
        spark,
        folder,
        make_valuation(0, 4, 25),
        make_valuation(0, 3, 20),
        make_valuation(1, 1, 7),
    )
    assert run_stream() == ([(0, 12, 10, 2, 2), (2, 3, None, None, 1)], True)


def test_retraction_can_arrive_before_its_valuation(spark, tmp_path, monkeypatch):
    for batch in (
        [make_valuation(0, 1, 10)],
        [make_valuation(0, 2, 12)],
        [make_valuation(0, 3, 20), make_valuation(1, 1, 7)],
    ):
        append_part_file(tmp_path, MARKET_VALUES.name, batch)
    folder = str(tmp_path)
    live_dir = str(tmp_path / "live")
    change_stream = ChangeStream.open(
        spark, folder, MARKET_VALUES, live_dir, files_per_batch=1
    )
    delete_valuations(spark, folder, make_valuation(0, 3, 20), make_valuation(1, 1, 7))
    monkeypatch.setattr(sinks, "BATCHES_PER_REWRITE", 2)
    live_tables.start_latest_valuations_stream(
        change_stream, live_dir
    ).awaitTermination()
    assert collect_rows(
        live_tables.latest_valuations(Database.open(spark, live_dir))
    ) == [(*make_valuation(0, 2, 12), 10, 2, 2)]


def test_incremental_deletes_inserts_and_merges_match_full_recompute(
    spark, data_root, tmp_path
):
    source_dir = str(data_root / "sf0.001")
    live_dir = str(tmp_path / "live")
    folder = (
        Database.open(spark, source_dir)
        .continued_in(str(tmp_path / "db"))
        .publish()
        .folder
    )
    jobs.stream_latest_valuations(spark, folder, live_dir)
    for change_job in (
        changes.delete_fact_rows,
        changes.insert_market_values,
        changes.merge_duplicate_players,
    ):
        change_job(spark, source_dir, folder)
    pq.write_table(
        Database.open(spark, folder)[MARKET_VALUES.name].toArrow(),
        tmp_path / "market_values.parquet",
    )
    result_df = jobs.stream_latest_valuations(
        spark, folder, live_dir, files_per_batch=2
    )
    assert_matches_sql(result_df, tmp_path, duckdb_sql.STREAM_LATEST_VALUATIONS)
    assert (
        not Database.open(spark, live_dir)[live_tables.SIGNED_VALUATIONS]
        .filter("sign < 0")
        .isEmpty()
    )
