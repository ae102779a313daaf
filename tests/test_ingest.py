"""Tests for auditing and loading CSV files on disk. The corrupt lines and passwords are synthetic test data."""

import bz2
import gzip
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from pitchframe import Database
from pitchframe.plans.ingest import duckdb_sql, jobs
from pitchframe.plans.reports import jobs as reports
from pitchframe.schema import FEED_LAYOUTS, FieldKind
from pitchframe.sources.delivery import Delivery, StrayFilesWarning
from tests.support import (
    DELIVERY_JOBS,
    assert_matches_sql,
    check_jobs_against_sql,
    plans_that_run,
    read_table,
    collect_rows,
    collect_column,
    write_tables,
)


def write_delivery(delivery_dir, **files: list[str]) -> str:
    delivery_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (delivery_dir / f"{name}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(delivery_dir)


def set_aside(spark, out_dir) -> list[tuple]:
    return collect_rows(
        Database.open(spark, str(out_dir))["load_rejects"].orderBy("line_id"),
        "column_name",
        "reason",
    )


def test_line_order_is_preserved_across_splits_and_files(
    spark, tmp_path, configure, tiny_groups
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    first_lines = [f"{i},a\rb" for i in range(500)]
    second_lines = ["header\r", "", "last"]
    write_delivery(tmp_path, club_1=first_lines, notes=["not a feed"])
    (tmp_path / "club_2.CSV").write_bytes("\n".join(second_lines).encode())
    with pytest.warns(StrayFilesWarning, match="notes.csv"):
        lines_df = Delivery.open(spark, str(tmp_path)).lines
    assert sorted(collect_rows(lines_df, "line_id", "line_text")) == list(
        enumerate(first_lines + second_lines, start=1)
    )


def test_compressed_files_load_like_uncompressed_and_are_repartitioned(spark, tmp_path):
    header = "club_id,club_name,country_abbr\n"
    csv_body = "".join(f"{club_id},Oak,AAA\n" for club_id in range(30_000))
    (tmp_path / "club_1.csv.gz").write_bytes(
        gzip.compress(f"{header}{csv_body}".encode())
    )
    (tmp_path / "club_2.csv.bz2").write_bytes(
        bz2.compress(f"{header}0,Late,AAA\n-1,Elm,AAA\n{csv_body}".encode())
    )
    clubs_df = jobs.load_clubs(spark, str(tmp_path))
    assert sorted(collect_rows(clubs_df.groupBy("club_name").count())) == [
        ("Elm", 1),
        ("Oak", 30_000),
    ]
    partitions_df = (
        Delivery.open(spark, str(tmp_path), ["club"])
        .records()
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() >= min(4, spark.sparkContext.defaultParallelism // 2)


def test_feed_is_resolved_from_full_file_name(spark, tmp_path):
    write_delivery(
        tmp_path,
        match_performance=["a"],
        Market_Value_07=["a"],
        match_part2=["a"],
        matches=["a"],
    )
    with pytest.warns(StrayFilesWarning, match="matches.csv"):
        feeds = collect_column(Delivery.open(spark, str(tmp_path)).headers, "feed")
    assert sorted(feeds) == ["marketvalue", "match", "matchperformance"]


@pytest.mark.filterwarnings("ignore::pitchframe.sources.delivery.StrayFilesWarning")
@pytest.mark.parametrize(
    ("name", "error"),
    [
        ("club.csv.zip", ValueError),
        ("clubs.csv", ValueError),
        ("club.csv.gz", Py4JJavaError),
    ],
)
def test_invalid_file_fails_load_before_any_table_is_replaced(
    spark, tmp_path, name, error
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / name).write_text("club_id,club_name,country_abbr\n1,Elm,AAA\n")
    out_dir = write_tables(tmp_path / "out", clubs=[(0, "Oak", "AAA")])
    for job in (jobs.load_clubs, jobs.reload_dataset):
        with pytest.raises(error, match=name):
            job(spark, str(tmp_path / "in"), out_dir)
    assert Database.open(spark, out_dir).version.number == 0


def test_loading_feeds_separately_preserves_positions_and_rejects(spark, tmp_path):
    player_lines = [
        "player_id,first_name,last_name,position_id",
        "0,Ana,Oak,0",
        "1,Bo,Elm,7",
        "2,Cy,Fir,0",
        "x,Di,Yew,0",
    ]
    write_delivery(tmp_path / "in", position=["position_id,position_name", "0,Keeper"])
    delivery_dir = write_delivery(
        tmp_path / "in", player=player_lines, club=["club_id", "1"]
    )
    out_dir = str(tmp_path / "out")

    def read_positions() -> list:
        return collect_column(
            Database.open(spark, out_dir)["players"].orderBy("player_id"),
            "position_name",
        )

    for load_job in (jobs.load_players, jobs.load_clubs, jobs.load_players):
        load_job(spark, delivery_dir, out_dir)
    database = Database.open(spark, out_dir)
    assert read_positions() == ["Keeper", None, "Keeper"]
    assert sorted(collect_column(database["load_rejects"], "feed")) == [
        "club",
        "player",
    ]

    corrected_position = F.expr("if(player_id = 2, 'Sweeper', position_name)")
    database.publish(
        {"players": database["players"].withColumn("position_name", corrected_position)}
    )
    write_delivery(
        tmp_path / "in", position=["position_id,position_name", "0,Goalie", "7,Wing"]
    )
    jobs.load_table(spark, delivery_dir, "position", out_dir)
    assert read_positions() == ["Goalie", "Wing", "Sweeper"]

    linked_df = jobs.link_player_positions(
        spark, delivery_dir, out_dir := str(tmp_path / "other")
    )
    assert (
        collect_column(linked_df.orderBy("player_id"), "position_name")
        == read_positions()
        == ["Goalie", "Wing", "Goalie"]
    )


@pytest.mark.parametrize("job", [jobs.audit_summary, jobs.reload_dataset])
def test_lines_are_parsed_once_and_header_lookup_avoids_sort(spark, data_root, job):
    with plans_that_run(spark) as plans:
        job(spark, str(data_root / "sf0.001")).collect()
    count_plan, header_plan, _ = (plan for plan in plans if "csv_lines.parquet" in plan)
    assert "Sort" not in count_plan and "Sort" not in header_plan
    parse_plans = [plan for plan in plans if "regexp_extract_all" in plan]
    assert len(parse_plans) == 2


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        club_1=[
            "\ufeffclub_id,club_name,country_abbr,stadium_id",
            '0,"Oak, ""Old""",AAA,3.0',
            "1,Elm,AAA",
        ],
        club_2=[
            " COUNTRY_ABBR,Note,CLUB_NAME,club_id,club_name\r",
            "BBB,x, Yew ,2.0,ignored\r",
            "BBB,,Fir,0.0\r",
        ],
        club_3=[
            "club_id,club_name,country_abbr",
            "3.5,Ash,AAAA",
            "4,NA,AAAA",
            "5,Ash,AAAA",
            "6,Ash,AAA,extra",
        ],
        club_4=["", "7,Ash,AAA"],
    )
    assert sorted(
        collect_rows(jobs.load_clubs(spark, delivery_dir, str(tmp_path / "out")))
    ) == [
        (0, 'Oak, "Old"', "AAA", None, 3, None),
        (1, "Elm", "AAA", None, None, None),
        (2, "Yew", "BBB", None, None, None),
    ]
    assert set_aside(spark, tmp_path / "out") == [
        (None, "duplicate_key"),
        ("club_id", "bad_integer"),
        ("club_name", "missing_value"),
        ("country_abbr", "too_long"),
        (None, "broken"),
        (None, "broken"),
    ]


def test_columns_can_be_mapped_by_position(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path, position=["label,remark,number", "Keeper,dropped,4"]
    )
    result = jobs.load_table(
        spark, delivery_dir, "position", columns="position_name,,position_id"
    )
    assert collect_rows(result) == [(4, "Keeper", None)]


def test_missing_count_column_defaults_to_zero_and_blank_value_is_null(spark, tmp_path):
    lines = [
        "player_id,league_id,goal_count,play_time",
        "1,1,-1,90",
        "1,1,,90",
        "2,1,3",
    ]
    result = jobs.load_season_performances(
        spark, write_delivery(tmp_path, seasonperformance=lines)
    )
    assert sorted(collect_rows(result)) == [
        (1, 1, 0, None, 0, 90),
        (2, 1, 0, 3, 0, None),
    ]


def test_rejected_coach_row_does_not_cause_unique_key_conflicts(spark, tmp_path):
    lines = [
        "coach_id,first_name,last_name,club_id",
        *"1,A,A,10 2,B,B,10 2,C,C, 3,D,D, 3,E,E,11 4,F,F,11".split(),
    ]
    assert sorted(
        collect_column(
            jobs.load_coaches(spark, write_delivery(tmp_path, coach=lines)),
            "first_name",
        )
    ) == list("ACDF")


def test_reload_is_idempotent_and_output_supports_reports(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        country=["country_abbr,country_name", "AAA,Aland", "ááa,Other", "BBB,ALAND"],
        league=["league_id,season_name,league_name", "0,25/26,Cüp"],
        position=["position_id,position_name,position_category", "0,Keeper,goal"],
        player=[
            "player_id,first_name,last_name,dob,preferred_foot,position_id,country_abbr,club_id"
        ]
        + ["0,Ana,Oak,2000-2-29,LEFT,0,aaa,9"],
        marketvalue=[
            "player_id,market_value_date,market_value",
            '0,"mar 4, 2019",1.005',
        ],
        seasonperformance=["player_id,league_id", "0,0"],
        user=["is_admin,username,password", "TRUE,desk,made-up"],
    )
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        counts = {
            feed: tuple(rest)
            for feed, *rest in collect_rows(
                jobs.reload_dataset(spark, delivery_dir, out_dir)
            )
        }
        assert (len(counts), counts["country"], counts["club"]) == (
            13,
            (3, 0, 2, 1),
            (0, 0, 0, 0),
        )

    database = Database.open(spark, out_dir)
    assert collect_rows(database["market_values"]) == [
        (0, date(2019, 3, 4), Decimal("1.01"))
    ]
    assert database["load_orphans"].count() == 20
    assert collect_rows(database["load_orphans"].filter("orphan_count > 0")) == [
        ("player", "club_id", "club", 1, 1, 1)
    ]
    players_df = reports.players_in_league(spark, out_dir, "cup", "25/26")
    assert collect_rows(players_df) == [
        (0, "Ana", "Oak", 25, "Keeper", "goal", "Left", None)
    ]


def test_audit_reports_feed_statuses_and_issues(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        country=["country_abbr,country_name", "AAA,Aland", "aaa,aland"],
        position=["position_id,position_name,position_category"],
        user=["is_admin,username,desk", "yes,ann", "1,ann", "0,"],
        league=["league_id,season_name,league_name", '1,"25/26,Cup'],
    )
    (tmp_path / "in" / "stadium.csv").write_bytes(
        "stadium_id,stadium_name\n1,Élm Park".encode("latin-1")
    )
    summary = {
        feed: tuple(rest)
        for feed, *rest in collect_rows(
            jobs.audit_summary(spark, delivery_dir, str(tmp_path / "out"))
        )
    }
    assert summary["country"] == ("PASS", 1, 2, 0, 2)
    assert summary["position"] == ("PASS", 1, 0, 0, 2)
    assert summary["user"] == ("FAIL", 1, 3, 5, 2)
    assert summary["league"] == summary["stadium"] == ("READ ERROR", 1, None, 1, 2)
    assert summary["player"] == ("MISSING FILE", 0, None, 1, 2)

    issues_df = Database.open(spark, str(tmp_path / "out"))["audit_issues"].filter(
        "feed = 'user'"
    )
    assert sorted(
        collect_rows(
            issues_df, "check_name", "column_name", "bad_count", "samples.bad_value"
        )
    ) == [
        ("bool", "is_admin", 1, ["yes"]),
        ("extra_columns", "desk", 1, None),
        ("missing_columns", "password", 1, None),
        ("not_null", "username", 1, [None]),
        ("primary_key", "username", 2, ['["ann"]']),
    ]


def test_audit_of_empty_directory_reports_all_files_missing(spark, tmp_path):
    assert (
        collect_column(jobs.audit_summary(spark, str(tmp_path)), "status")
        == ["MISSING FILE"] * 13
    )


def test_loading_csv_files_matches_loading_csv_lines_table(spark, data_root, tmp_path):
    files = defaultdict(list)
    for line in sorted(
        read_table(data_root / "sf0.001", "csv_lines"), key=lambda line: line["line_id"]
    ):
        files[line["file_name"].removesuffix(".csv")].append(line["line_text"])
    result = jobs.reload_dataset(spark, write_delivery(tmp_path, **files))
    assert_matches_sql(result, data_root / "sf0.001", duckdb_sql.RELOAD_DATASET)


@pytest.fixture(scope="module")
def messy_delivery(tmp_path_factory) -> str:
    """Build interleaved files with names reused across feeds, shuffled headers and low-cardinality values."""
    rng = random.Random(5)
    valid_values = {
        FieldKind.INTEGER: ["0", "1", "1.0", " 2", "3", "+4", "5e0", "6", '"7"'],
        FieldKind.DECIMAL: ["1.005", "-0.004", "-0.005", "99.995", ".5"],
        FieldKind.DATE: ["2020-1-2", "2020-01-02", "2020-02-29"],
        FieldKind.WORDED_DATE: ['"Jan 2, 2020"', '" JAN 02, 2020"', '"Feb 29, 2020"'],
        FieldKind.BOOL: ["1", " False"],
        FieldKind.CHOICE: ["Left", "BOTH", " Win", "Draw"],
        FieldKind.TEXT: ["abc", "ÁBC", " x", "x", '"a,"""', "y", "z", "𝔸𝔸𝔸"],
    }
    dirty_values = [
        "",
        '""',
        " ",
        "NA",
        '"N/A"',
        " NA",
        "Null",
        "-1",
        "1.5",
        "3f",
        "1e30",
        "2/3/2020",
        "q" * 101,
        'a"b',
        ",",
    ]
    files = {}
    for feed, layout in FEED_LAYOUTS.items():
        for file_name in "abcd":
            fields = [
                field
                for field in rng.sample(layout.fields, len(layout.fields))
                if rng.random() < 0.93
            ]
            header = ",".join(
                rng.choice([f.name, f'" {f.name.upper()}"']) for f in fields
            )
            files[feed, file_name] = [
                header + rng.choice(["", "\r", ",", ",Note", f",{layout.key[0]}"])
            ] + [
                ",".join(
                    rng.choice(
                        valid_values[f.kind] if rng.random() < 0.92 else dirty_values
                    )
                    for f in fields
                )
                + rng.choice(["", "", "\r"])
                for _ in range(15)
            ]
    files |= {
        ("club", "e"): ["\r", "1"],
        ("coach", "e"): ['"coach_id', "1"],
        ("scouting", "a"): ["id", "1"],
    }
    file_keys = [file_key for file_key, lines in files.items() for _ in lines]
    rng.shuffle(file_keys)
    lines = [
        (3 * i - 100, *file_key, files[file_key].pop(0))
        for i, file_key in enumerate(file_keys)
    ]
    return write_tables(
        tmp_path_factory.mktemp("messy"), csv_lines=rng.sample(lines, len(lines))
    )


def test_delivery_jobs_match_sql_on_dirty_data(spark, messy_delivery, subtests):
    check_jobs_against_sql(subtests, spark, messy_delivery, DELIVERY_JOBS)
