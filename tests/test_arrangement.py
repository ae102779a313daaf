"""Bucketed tables return the same results while reducing the data read or rewritten by lookups, joins and updates."""

import random
import re
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchframe import Database
from pitchframe.functions.name_keys import name_key_sql
from pitchframe.functions.text import collate_name
from pitchframe.plans.changes import jobs as changes
from pitchframe.plans.changes.inserts import insert_rows
from pitchframe.plans.ingest.jobs import load_players
from pitchframe.plans.reports import league_reports, lookups, profiles
from pitchframe.plans.reports.sql_functions import call_report, register_sql_functions
from pitchframe.plans.storage.jobs import organize_for_lookups
from pitchframe.session import BUCKET_ROWS
from pitchframe.sources.arrangement import (
    MAX_BUCKETS,
    MIN_BUCKETS,
    BucketSpec,
    plan_bucket_specs,
)
from tests.support import (
    FOOTBALL_TABLES,
    Scan,
    assert_same_rows,
    check_jobs_against_sql,
    make_df,
    make_requests,
    read_table,
    collect_rows,
    run_sql,
    scans_that_run,
    collect_column,
    write_tables,
)
from tests.test_ingest import write_delivery

LEAGUE = ("merovane open cup", "24/25")
PLAYER = ("TEODRIN", "valkoric")


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory) -> str:
    """Copy the sample database, bucket it in place and return its path."""
    tables = {
        name: read_table(data_root / "sf0.01", name)
        for name in (*FOOTBALL_TABLES, "admin_requests")
    }
    folder = write_tables(tmp_path_factory.mktemp("organised") / "a, b", **tables)
    organize_for_lookups(spark, folder, folder)
    return folder


@pytest.fixture(scope="module")
def database(spark, folder) -> Database:
    return Database.open(spark, folder)


@pytest.fixture(scope="module")
def changed(spark, folder, database, tmp_path_factory) -> Database:
    """Return the bucketed database after one update, one delete and one insert."""
    season_row, match_row = (
        read_table(folder, name)[0]
        for name in ("season_performances", "match_performances")
    )
    request_log = make_requests(
        {
            "kind": "update_season_performance",
            **season_row,
            "goal_count": 77,
            "assist_count": 0,
        },
        {"kind": "delete_match_performance", **match_row},
        {"kind": "insert_player", "first_name": "Téodrin", "last_name": "Valkorić"},
    )
    requests_dir = write_tables(
        tmp_path_factory.mktemp("requests"), admin_requests=request_log
    )
    out_dir = (
        database.continued_in(str(tmp_path_factory.mktemp("changed"))).publish().folder
    )
    for job in (
        changes.update_season_performances,
        changes.delete_fact_rows,
        changes.insert_players,
    ):
        job(spark, requests_dir, out_dir)
    return Database.open(spark, out_dir)


@pytest.fixture(scope="module")
def rare_name(folder) -> tuple[str, str]:
    """Return the name of a player with transfers and valuations. Unlike ``PLAYER``, it matches few rows."""
    from_clause = "players SEMI JOIN transfers USING (player_id) SEMI JOIN market_values USING (player_id)"
    return run_sql(
        folder,
        f"SELECT first_name, last_name FROM {from_clause} ORDER BY player_id DESC LIMIT 1",
    )[1][0]


@pytest.fixture(autouse=True)
def whole_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)


def filter_scans_by_table(scans: list[Scan], table_name: str) -> list[Scan]:
    return [scan for scan in scans if f"/{table_name}/bucket=" in scan.description]


def test_tables_sharing_a_join_key_get_the_same_bucket_count():
    row_counts = {
        "players": 10,
        "market_values": 33_000,
        "leagues": 0,
        "clubs": 16_000,
        "club_matches": 10**12,
    }
    bucket_counts = [
        spec.buckets
        for spec in plan_bucket_specs(row_counts, bucket_rows=1_000).values()
    ]
    assert bucket_counts == [64, 64, MIN_BUCKETS, 16, MAX_BUCKETS]


def test_jobs_match_reference_sql_on_bucketed_tables(spark, folder, subtests):
    names = """reports_from_sql top_scorers match_results player_stats coach_stats read_match_performances
               check_foreign_keys update_players update_matches record_transfers delete_players delete_leagues
               rekey_clubs insert_market_values merge_season_performances merge_duplicate_players"""
    check_jobs_against_sql(subtests, spark, folder, names.split())


def test_row_change_rewrites_only_its_bucket(database, changed):
    for name, expected_rewrites in {
        "season_performances": 1,
        "match_performances": 1,
        "players": 0,
    }.items():
        before = set(database.paths(name))
        after = set(changed.paths(name))
        assert (len(before - after), len(after - before)) == (expected_rewrites, 1)
    assert (
        len(
            list(
                Path(changed.folder.removeprefix("file:")).glob(
                    "data/*/*/bucket=*/*.parquet"
                )
            )
        )
        == 3
    )
    diff_df = changed["season_performances"].exceptAll(database["season_performances"])
    assert collect_column(diff_df, "goal_count") == [77]
    assert (
        database["match_performances"].count() - changed["match_performances"].count()
        == 1
    )


def test_lookups_by_either_id_skip_row_groups_after_changes(
    spark, folder, changed, rare_name
):
    [(match_id, player_id)] = run_sql(
        folder, "SELECT max(match_id), max(player_id) FROM match_performances"
    )[1]
    keys_df = make_df(
        spark, "match_performances", [(match_id, None), (None, player_id)]
    )
    with scans_that_run(spark) as scans:
        assert collect_rows(league_reports.top_scorers(changed, *LEAGUE, 3))
        assert collect_rows(profiles.player_transfers(changed, *rare_name))
        assert collect_rows(
            lookups.filter_by_lookups(
                changed["match_performances"], keys_df, ["match_id", "player_id"]
            )
        )
    for name in ("season_performances", "transfers", "match_performances"):
        assert (
            0
            < sum(scan.rows for scan in filter_scans_by_table(scans, name))
            < changed[name].count() / 4
        ), name


def test_name_filter_is_pushed_down_without_changing_results(spark, changed):
    with scans_that_run(spark) as scans:
        actual = collect_rows(profiles.player_bio(changed, *PLAYER))
    [scan] = scans
    assert re.search(
        r"PushedFilters: \[.*In\(name_key, \[,valkoric\|teodrin]", scan.description
    )
    assert scan.rows < changed["players"].count() / 4
    assert len(actual) > 1
    assert_same_rows(
        actual,
        collect_rows(profiles.player_bio({"players": changed["players"]}, *PLAYER)),
    )


@pytest.mark.parametrize(
    ("report", "arguments", "table"),
    [
        ("top_scorers", (*LEAGUE, 3), "season_performances"),
        ("players_in_league", LEAGUE, "season_performances"),
        ("teams_in_league", LEAGUE, "season_performances"),
        ("match_results", LEAGUE, "club_matches"),
        ("player_market_value", None, "market_values"),
    ],
)
def test_sql_reports_use_data_skipping(
    spark, changed, rare_name, report, arguments, table
):
    register_sql_functions(spark, changed)
    with scans_that_run(spark) as scans:
        assert collect_rows(call_report(spark, report, *arguments or rare_name))
    assert (
        0
        < sum(scan.rows for scan in filter_scans_by_table(scans, table))
        < changed[table].count() / 4
    )


def test_large_tables_are_bucketed_on_load_or_first_edit(spark, tmp_path, configure):
    configure(BUCKET_ROWS, 20)
    lines = [
        "player_id,first_name,last_name",
        *(f"{player_id},Ana,Oak" for player_id in range(300)),
    ]
    assert (
        load_players(
            spark, write_delivery(tmp_path / "in", player=lines), str(tmp_path / "out")
        ).count()
        == 300
    )
    assert Database.open(spark, str(tmp_path / "out")).version.arrangements == {
        "players": BucketSpec(16, 64)
    }

    matches = [
        (i, 0, 1, 2, date(2026, 1, 1), 1, 0, "Win" if i else None, "Loss")
        for i in range(100)
    ]
    folder = write_tables(tmp_path / "db", club_matches=matches)
    changes.backfill_match_results(spark, folder, folder)
    bucketed_db = Database.open(spark, folder)
    assert len(bucketed_db.paths("club_matches")) == MIN_BUCKETS
    assert set(collect_column(bucketed_db["club_matches"], "home_result")) == {"Win"}

    emptied_db = bucketed_db.publish(
        edit={"club_matches": bucketed_db["club_matches"].withColumn("sign", F.lit(-1))}
    )
    assert Database.open(spark, folder)["club_matches"].isEmpty()
    assert (
        bucketed_db.paths("club_matches")[0].rpartition("/")[0]
        in emptied_db.unused_folders()
    )


def test_names_equal_under_collation_have_no_conflicting_keys(spark):
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    letters = [
        *map(chr, range(0x20, 0x7F)),
        *map(chr, range(0x3B1, 0x3CA)),
        *map(chr, range(0x430, 0x460)),
    ]
    texts = [*characters, *map("".join, product(letters, repeat=2))]
    texts += [
        "".join(rng.choices("aAeEæÆǽsSßẞiIİıoøœlł·иИйЙσςΣ \u0301\u0306\u00ad", k=3))
        for _ in range(20_000)
    ]
    keyed_df = spark.createDataFrame(pa.table({"text": texts})).withColumn(
        "key", F.expr(name_key_sql(["text"]))
    )
    key_sets_df = (
        keyed_df.filter("key <> ''")
        .groupBy(collate_name("text"))
        .agg(F.collect_set("key").alias("keys"))
    )
    assert collect_column(key_sets_df.filter("size(keys) > 1"), "keys") == []
    examples = dict(collect_rows(keyed_df.filter(F.col("text").isin(*"ĆßØЙ東ａ"))))
    assert examples == {"Ć": "c", "ß": "ss", "Ø": "o", "Й": "и", "東": "東", "ａ": ""}


def test_name_lookup_handles_empty_keys_on_either_side(spark, tmp_path):
    names = ["Ana", "ÁNA", "Ａｎａ", "A\u00adna", "Anna"]
    tables = {
        "players": make_df(
            spark,
            "players",
            [(player_id, name, "Oak") for player_id, name in enumerate(names)],
        )
    }
    database = Database.open_or_create(spark, str(tmp_path)).publish(
        tables, arrange={"players": BucketSpec(2, 1)}
    )
    for first_name in ("ana", "ａna"):
        assert sorted(
            collect_column(
                profiles.player_bio(database, first_name, "oak"), "player_id"
            )
        ) == [0, 1, 2, 3]
