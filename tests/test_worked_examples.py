"""Test jobs on small synthetic datasets against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from pitchframe import Database
from pitchframe.cli import JOBS
from tests.support import (
    assert_same_rows,
    make_requests,
    collect_rows,
    collect_statuses,
    collect_column,
    write_tables,
)

BIRTH_DATE = date(2000, 2, 29)


def jan(day: int) -> date:
    return date(2025, 1, day)


def club(club_id: int, name: str = "Alder", **links: int) -> dict:
    return {"club_id": club_id, "club_name": name, "country_abbr": "AAA", **links}


def player(
    player_id: int, first_name: str = "Ana", last_name: str = "Oak", **details: object
) -> dict:
    return {
        "player_id": player_id,
        "first_name": first_name,
        "last_name": last_name,
        **details,
    }


def csv_lines(**files: list[str]) -> list[tuple]:
    """Build csv_lines rows numbered from 1. Each file name is its feed name plus an optional digit suffix."""
    lines = [
        (name.rstrip("12"), name, text)
        for name, raw_lines in files.items()
        for text in raw_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a job on them."""

    def write_inputs(**tables):
        folder = write_tables(tmp_path / "in", **tables)
        return lambda job, **options: JOBS[job](spark, folder, **options)

    return write_inputs


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def test_standings_are_computed_from_scores_and_exact_ties_share_rank(given):
    valid_matches = [
        (1, 0, 1, 2, jan(1), 2, 0, "Loss", "Win"),
        (2, 0, 3, 4, jan(1), 2, 0),
        (3, 0, 5, 6, jan(1), 3, 1),
    ]
    excluded_matches = [
        (5, 0, 1, 3, jan(2), 9, None),
        (6, 0, 1, 1, jan(2), 9, 0),
        (7, None, 1, 3, jan(3), 9, 0),
    ]
    run = given(
        clubs=[club(1)],
        club_matches=[*valid_matches, (4, 0, 2, 4, jan(2), 0, 0), *excluded_matches],
    )
    assert sorted(collect_rows(run("league_standings"))) == [
        (0, 1, "Alder", 1, 1, 0, 0, 2, 0, 3, 2),
        (0, 2, None, 2, 0, 1, 1, 0, 2, 1, 4),
        (0, 3, None, 1, 1, 0, 0, 2, 0, 3, 2),
        (0, 4, None, 2, 0, 1, 1, 0, 2, 1, 4),
        (0, 5, None, 1, 1, 0, 0, 3, 1, 3, 1),
        (0, 6, None, 1, 0, 0, 1, 1, 3, 0, 6),
    ]


def test_strength_ratings_for_one_win_one_draw_and_no_matches(given):
    matches = [
        (1, None, 1, 2, jan(1), 1, 0),
        (2, 0, 3, 4, jan(1), 2, 2),
        (3, 0, 5, 9, jan(1), 1, 0),
    ]
    run = given(
        clubs=map(club, range(1, 6)),
        club_matches=[*matches, (4, 0, 5, 1, jan(1), None, 0)],
    )
    winner_rating = loser_rating = 1.0
    for _ in range(20):
        winner_rating, loser_rating = (
            wins / (2 / (rating + 1) + 1 / (winner_rating + loser_rating))
            for wins, rating in [(2, winner_rating), (1, loser_rating)]
        )
    expected = [
        (1, 1, winner_rating),
        (2, 1, loser_rating),
        (3, 1, 1.0),
        (4, 1, 1.0),
        (5, 0, 1.0),
    ]
    assert_same_rows(collect_rows(run("club_strength_ratings")), expected)


def test_transfer_balance_and_duplicate_transfers(given):
    transfers = [
        (1, 7, 2, 1, date(2023, 12, 31), Decimal(10)),
        (2, 7, 2, 1, date(2023, 12, 31), Decimal(10)),
    ]
    transfers += [
        (3, 7, 1, 9, jan(1), Decimal(-4)),
        (4, 8, None, 1, jan(1)),
        (5, 8, None, 1, jan(1)),
    ]
    run = given(
        clubs=[club(1), club(2), club(3)],
        transfers=[*transfers, (6, 8, 2, 2, jan(2), Decimal(3))],
    )
    assert sorted(collect_rows(run("club_transfer_balance"))) == [
        (1, 2023, 1, 0, 10, 0, -10),
        (1, 2025, 1, 1, 0, -4, -14),
        (2, 2023, 0, 1, 0, 10, 10),
        (2, 2025, 1, 1, 3, 3, 10),
    ]
    assert sorted(collect_rows(run("duplicate_transfers"))) == [
        (1, 1, 2),
        (2, 1, 2),
        (4, 4, 2),
        (5, 4, 2),
    ]


def test_squad_values_include_as_of_date_and_break_ties_by_lowest_id(given):
    valuations = [
        (1, date(2025, 7, 1), 5),
        (1, jan(1), 50),
        (2, date(1999, 1, 1), 5),
        (3, date(2025, 7, 2), 99),
    ]
    players = [player(n, club_id=1) for n in (1, 2, 3)]
    run = given(
        clubs=[club(1), club(2, "Birch")], players=players, market_values=valuations
    )
    squads = sorted(collect_rows(run("club_squad_values")))
    assert squads == [(1, "Alder", 3, 2, 10, 1, 5), (2, "Birch", 0, 0, 0, None, None)]


def test_career_totals_avoid_join_fanout(given):
    run = given(
        players=map(player, (0, 1, 2)),
        season_performances=[
            (0, 1, 3, 2, None, 100),
            (0, 2, None, -1, 4, 80),
            (1, 1, 1, 1, 1, 0),
            (9, 1, 1, 1, 1, 1),
        ],
        match_performances=[(1, 0, 90, 6), (2, 0, 90, 9), (3, 0, 90, None)],
        market_values=[(0, jan(1), 7), (0, jan(2), 3)],
        transfers=[(1, 0, None, 1, jan(1)), (2, 0, None, 1, jan(1))],
    )
    assert sorted(collect_rows(run("player_career_totals"))) == [
        (0, 2, 3, 1, 4, 180, 0.5, 7.5, 7, 2),
        (1, 1, 1, 1, 1, 0, None, None, None, 0),
        (2, 0, 0, 0, 0, 0, None, None, None, 0),
    ]
    counts = dict(collect_rows(run("table_row_counts")))
    assert (len(counts), counts["season_performances"], counts["clubs"]) == (10, 4, 0)


def test_match_on_transfer_date_belongs_to_new_spell(given):
    run = given(
        transfers=[
            (9, 0, None, 1, jan(5)),
            (2, 0, 1, 2, jan(10)),
            (3, 0, 2, 3, jan(10)),
            (4, 1, None, 1, jan(1)),
        ],
        club_matches=[(day, 0, 7, 8, jan(day)) for day in (4, 5, 9, 10)],
        match_performances=[
            (4, 0, 1),
            (5, 0, 20),
            (9, 0, None),
            (10, 0, 300),
            (99, 0, 4000),
        ],
    )
    expected = [
        (0, jan(5), jan(10), 1, 2, 20),
        (0, jan(10), None, 3, 1, 300),
        (1, jan(1), None, 1, 0, 0),
    ]
    assert sorted(collect_rows(run("player_club_spells"))) == expected


def test_form_uses_five_match_window_and_workload_uses_28_day_window(given):
    days = [1, 2, 28, 28, 29, 30]
    minutes = [1, 2, 4, 8, None, 16]
    ratings = [10, None, None, None, None, None]
    run = given(
        club_matches=[(n, 0, n, 9, jan(day)) for n, day in enumerate(days)],
        match_performances=[
            *((n, 0, *row) for n, row in enumerate(zip(minutes, ratings))),
            (99, 0, 90, 1),
        ]
        + [(0, 1, None, 4), (1, 1, None, 7)],
    )
    assert sorted(collect_rows(run("player_form").drop("match_date"))) == [
        (0, 0, 10.0, None, 1),
        (0, 1, 10.0, 1, 3),
        (0, 2, 10.0, 26, 15),
        (0, 3, 10.0, 0, 15),
        (0, 4, 10.0, 1, 14),
        (0, 5, None, 1, 28),
        (1, 0, 4.0, None, 0),
        (1, 1, 5.5, 1, 0),
    ]


def test_value_series_for_single_point_constant_and_sixteen_point_inputs(given):
    valuations = [
        (0, jan(1), 5),
        (1, jan(2), 5),
        (1, jan(1), 5),
        *((2, jan(n + 1), 40 - 2 * n) for n in range(16)),
    ]
    expected = [(1, jan(1), 5, 0, 0.0, 0.0, True), (1, jan(2), 5, 1, 1.0, 0.0, True)]
    expected += [
        (2, jan(n + 1), 40 - 2 * n, n, n / 15, pytest.approx(1 - n / 15), n % 2 == 0)
        for n in range(16)
    ]
    assert (
        sorted(collect_rows(given(market_values=valuations)("market_value_series")))
        == expected
    )


def test_detects_and_repairs_dangling_foreign_keys(spark, given, out_dir):
    run = given(
        leagues=[(0, "Cup", "25/26")],
        clubs=[club(0, league_id=0, stadium_id=7), club(1)],
        coaches=[(0, "Bo", "Elm")],
        players=[player(0, club_id=8), player(1, club_id=8)],
        club_matches=[(0, 0, 0, 1, jan(1)), (1, 5, 0, 8, jan(1))],
        match_performances=[(0, 0), (1, 0)],
        market_values=[(6, jan(2), 1)],
        transfers=[(0, 0, 8, 0, jan(1))],
    )
    assert sorted(collect_rows(run("check_foreign_keys"))) == [
        ("club_matches", "away_team_id", 8, 1),
        ("club_matches", "league_id", 5, 1),
        ("clubs", "stadium_id", 7, 1),
        ("market_values", "player_id", 6, 1),
        ("players", "club_id", 8, 2),
        ("transfers", "old_club_id", 8, 1),
    ]
    assert sorted(collect_rows(run("repair_foreign_keys", out_dir=out_dir))) == [
        ("club_matches", "1", "away_team_id", 8, "removed"),
        ("club_matches", "1", "league_id", 5, "removed"),
        ("clubs", "0", "stadium_id", 7, "cleared"),
        ("market_values", "6,2025-01-02", "player_id", 6, "removed"),
        ("match_performances", "1,0", "match_id", 1, "removed"),
        ("players", "0", "club_id", 8, "cleared"),
        ("players", "1", "club_id", 8, "cleared"),
        ("transfers", "0", "old_club_id", 8, "cleared"),
    ]
    assert JOBS["check_foreign_keys"](spark, out_dir).isEmpty()
    assert run("repair_foreign_keys", out_dir=out_dir).isEmpty()
    repaired_db = Database.open(spark, out_dir)
    assert repaired_db.version.number == 1 and repaired_db.paths("coaches")[0].endswith(
        "in/coaches.parquet"
    )
    assert collect_rows(repaired_db["transfers"]) == [(0, 0, None, 0, jan(1), None)]
    assert collect_rows(repaired_db["match_performances"]) == [(0, 0, None, None)]
    quarantined_rows = sorted(collect_rows(repaired_db["rows_set_aside"]))
    assert len(quarantined_rows) == 3 and quarantined_rows[2] == (
        "match_performances",
        "dangling match_id",
        '{"match_id":1,"player_id":0}',
    )


def test_reports_rule_violations(given):
    run = given(
        club_matches=[
            (1, 0, 1, 1, jan(1), 1, 0, "win"),
            (2, 0, 1, 2, jan(1), 1, None, "Draw"),
            (3, 0, 2, 1, jan(1)),
        ],
        transfers=[
            (n, 0, None, 1, jan(1), fee)
            for n, fee in enumerate([None, 0, Decimal("-0.01")])
        ],
        coaches=[
            (n, "Bo", "Elm", None, None, club_id)
            for n, club_id in enumerate([None, None, 1, 1, 2])
        ],
        season_performances=[(1, 2, -1, 0, -1, -1), (1, 3, 0, None, 0, 0)],
    )
    assert sorted(collect_rows(run("check_stored_rules"))) == [
        ("club_matches", "1", "same_team"),
        ("club_matches", "1", "wrong_result"),
        ("coaches", "2", "shared_club"),
        ("coaches", "3", "shared_club"),
        ("season_performances", "1,2", "negative_assist_count"),
        ("transfers", "2", "negative_fee"),
    ]


def test_transfer_chains_are_ordered_by_date_then_id(given):
    transfers = [
        (9, 0, None, 1, jan(1)),
        (2, 0, 1, 2, jan(2)),
        (3, 0, None, 3, jan(2)),
        (4, 1, 5, 6, jan(1)),
    ]
    run = given(
        players=[player(0), player(1, club_id=6)],
        transfers=[*transfers, (5, 7, 1, 2, jan(1))],
    )
    assert sorted(collect_rows(run("check_transfer_chains"))) == [
        (3, "gap", 0, 2, None),
        (3, "not_current", 0, 3, None),
    ]


def test_detects_one_sided_coach_assignments(given):
    coaches = [
        (n, "Bo", "Elm", None, None, club_id) for n, club_id in enumerate([0, 2, 9])
    ]
    run = given(
        clubs=[club(0, coach_id=0), club(1, coach_id=1), club(2, coach_id=9)],
        coaches=coaches,
    )
    actual = collect_rows(
        run("check_coach_assignments"), "club_id", "coach_id", "named_by"
    )
    assert sorted(actual) == [(1, 1, "club"), (2, 1, "coach")]


def test_detects_and_merges_duplicate_players(spark, given, out_dir):
    duplicates = [
        player(5, " ANA", "Óak ", dob=BIRTH_DATE),
        player(2, dob=BIRTH_DATE),
        player(7, "ana", "ÓAK", dob=BIRTH_DATE),
    ]
    run = given(
        players=[
            *duplicates,
            player(0),
            player(1),
            player(3, "A na", dob=BIRTH_DATE),
            player(4, dob=jan(1)),
        ],
        market_values=[
            (2, jan(1), 1),
            (5, jan(1), 2),
            (5, jan(2), 3),
            (7, jan(2), 4),
            (3, jan(1), 5),
        ],
        transfers=[(0, 7, None, 1, jan(1)), (1, 2, None, 1, jan(1))],
        season_performances=[(7, 0)],
    )
    assert sorted(collect_rows(run("duplicate_players"))) == [
        (2, 2, 3),
        (5, 2, 3),
        (7, 2, 3),
    ]
    report_df = run("merge_duplicate_players", out_dir=out_dir)
    assert sorted(collect_rows(report_df)) == [
        (5, 2, 1, 0, 0, 0, 1),
        (7, 2, 0, 1, 1, 0, 1),
    ]
    assert run("merge_duplicate_players", out_dir=out_dir).isEmpty()
    merged_db = Database.open(spark, out_dir)
    assert merged_db.version.number == 1 and sorted(
        collect_column(merged_db["players"], "player_id")
    ) == [0, 1, 2, 3, 4]
    assert sorted(collect_rows(merged_db["market_values"])) == [
        (2, jan(1), 1),
        (2, jan(2), 3),
        (3, jan(1), 5),
    ]
    assert sorted(
        collect_rows(merged_db["rows_set_aside"], "table_name", "reason")
    ) == [
        ("market_values", "same key as a row of player 2"),
        ("market_values", "same key as a row of player 5"),
        *[("players", "merged into player 2")] * 2,
    ]


def test_reconcile_season_totals(given):
    totals = [
        (1, 0, None, 0, 0, 0),
        (2, 0, 5, 0, 0, 89),
        (3, 0, 2, 0, 0, 90),
        (4, 0, 2, 0, 0, 91),
        (5, 0, 1, 0, 0, 1),
    ]
    run = given(
        club_matches=[
            (1, 0, 1, 2, jan(1)),
            (2, 0, 1, 2, jan(2)),
            (3, None, 1, 2, jan(3)),
        ],
        match_performances=[
            (m, n, minutes)
            for n in range(5)
            for m, minutes in [(1, 90), (2, None), (3, 5), (9, 5)]
        ],
        season_performances=totals,
    )
    actual = collect_rows(
        run("reconcile_season_totals").orderBy("player_id"),
        "match_count",
        "match_minutes",
        "status",
    )
    assert actual == [
        (2, 90, status)
        for status in ("no_season_row", "unknown", "exceeds", "equal", "partial")
    ]


def test_leaderboards_distinguish_players_with_same_name_and_break_ties_by_id(given):
    player_ids = [2, 2, 1, 0, 9, 9, 9]
    run = given(
        leagues=[
            (0, "Cup", "25/26"),
            (1, "Bowl", "25/26"),
            (2, "Arch", "25/26"),
            (3, "Empty", "25/26"),
        ],
        clubs=[club(1)],
        players=[
            player(0, club_id=1),
            player(1, "Bo", club_id=9),
            player(2),
            player(3, "Cy"),
        ],
        season_performances=[
            (0, 0),
            (0, 1, 1, None),
            (1, 1, 2, -1),
            (2, 1, 3, -1),
            (9, 1, 4, 50),
            (9, 2),
            (0, 9),
        ],
        club_matches=[
            (n, league_id, 1, 2, jan(n + 1))
            for n, league_id in enumerate([2, 2, 0, None, 9, 9, 9])
        ],
        market_values=[
            (player_id, jan(n + 1), 1) for n, player_id in enumerate(player_ids)
        ],
        transfers=[
            (n, player_id, None, 1, jan(1)) for n, player_id in enumerate(player_ids)
        ],
    )
    assert collect_rows(run("league_player_counts", limit=2)) == [
        ("Bowl", "25/26", 4),
        ("Cup", "25/26", 1),
    ]
    assert collect_column(run("league_season_row_counts"), "league_name") == [
        "Bowl",
        "Cup",
        "Arch",
    ]
    assert collect_rows(run("league_match_counts")) == [
        ("Arch", "25/26", 2),
        ("Cup", "25/26", 1),
    ]
    assert collect_rows(run("players_by_valuation_count")) == [
        ("Ana", "Oak"),
        ("Ana", "Oak"),
        ("Bo", "Oak"),
    ]
    assert collect_rows(run("players_by_transfer_count", limit=2)) == [
        ("Ana", "Oak", 2),
        ("Ana", "Oak", 1),
    ]
    expected_scorers = [
        (0, 1, 0, "Alder", None),
        (1, 1, 1, None, -1),
        (1, 2, 2, None, -1),
        (1, 3, 0, "Alder", None),
    ]
    for limit in (2, 2_000):
        result_df = run("top_scorers_all_leagues", limit=limit)
        actual = collect_rows(
            result_df,
            "league_id",
            "scorer_rank",
            "player_id",
            "club_name",
            "goal_count",
        )
        assert sorted(actual) == [row for row in expected_scorers if row[1] <= limit]


def test_pick_lists_sort_ignoring_case_and_accents(given):
    names = ["oak", "Élm", "ÓAK", " Yew", "elms", "1st"]
    run = given(
        players=[
            player(n, str(n), name) for n, name in enumerate([*names, *["Zed"] * 20])
        ],
        coaches=[(n, str(n), name) for n, name in enumerate(names)],
        stadiums=[(0, "Yard"), (1, "árena", None, None, None, "Ashby")],
    )
    expected_names = [
        ("3", " Yew"),
        ("5", "1st"),
        ("1", "Élm"),
        ("4", "elms"),
        ("0", "oak"),
        ("2", "ÓAK"),
    ]
    assert collect_rows(run("list_coaches")) == expected_names
    assert collect_rows(run("list_players")) == [
        *expected_names,
        *((str(n), "Zed") for n in range(6, 20)),
    ]
    assert collect_rows(run("list_stadiums")) == [("árena", "Ashby"), ("Yard", None)]
    entries = sorted(collect_rows(run("list_names")))
    assert entries[:6] == [
        ("coaches", position, name, detail)
        for position, (detail, name) in enumerate(expected_names, 1)
    ]
    assert entries[25] == ("players", 20, "Zed", "19")
    assert entries[26:] == [
        ("stadiums", 1, "árena", "Ashby"),
        ("stadiums", 2, "Yard", None),
    ]


def make_match_request(
    home_id: int | None, away_id: int, day: int, **extra_fields: object
) -> dict:
    return {
        "home_team_id": home_id,
        "away_team_id": away_id,
        "match_date": jan(day),
        **extra_fields,
    }


def test_insert_matches(spark, given, out_dir):
    match_specs = [(None, 1, 1), (9, 9, 1), (1, 9, 1), (1, 2, 1), (2, 1, 1), (2, 1, 1)]
    requests = (
        make_match_request(*spec, home_score=0, away_score=3, league_id=4)
        for spec in match_specs
    )
    log = make_requests(*requests, kind="insert_match")
    run = given(
        clubs=[club(1), club(2)],
        club_matches=[(70, 4, 1, 2, jan(1))],
        admin_requests=log + log[4:5],
    )
    outcomes = run("insert_matches", out_dir=out_dir)
    rejection_statuses = [
        "missing_value",
        "same_team",
        "unknown_parent",
        "duplicate_key",
    ]
    assert collect_statuses(outcomes) == [
        *rejection_statuses,
        "inserted",
        "duplicate_key",
    ]
    output_db = Database.open(spark, out_dir)
    _, (new_id, *new_values) = sorted(collect_rows(output_db["club_matches"]))
    assert new_id > 70 and new_values == [None, 2, 1, jan(1), 0, 3, "Loss", "Win"]
    assert collect_rows(outcomes.dropna(thresh=3)) == [
        (5, "inserted", new_id, *new_values)
    ]
    assert collect_rows(output_db["affected_counts"]) == [("insert_match", 6, 1, 5)]
    assert output_db["refused_requests"].count() == 5


def test_insert_coaches(spark, given, out_dir):
    requests = [
        {"last_name": "  "},
        {"nationality": "ABCD", "club_id": 1},
        {"club_id": 8},
        {"club_id": 9},
        {"club_id": 9},
    ]
    requests += [
        {"club_id": 1, "nationality": " ABC "},
        {"club_id": 1},
        {"first_name": "𝔸" * 50},
        {},
    ]
    log = make_requests(
        *requests, kind="insert_coach", first_name=" Cy ", last_name="Fir"
    )
    run = given(
        clubs=[club(1, coach_id=3)],
        coaches=[(3, "Bo", "Elm", None, None, 8)],
        admin_requests=log,
    )
    assert collect_statuses(run("insert_coaches", out_dir=out_dir)) == [
        *(
            "missing_value",
            "too_long",
            "club_has_coach",
            "unknown_parent",
            "unknown_parent",
        ),
        *("inserted", "club_has_coach", "inserted", "inserted"),
    ]
    coaches_df = Database.open(spark, out_dir)["coaches"]
    coaches = collect_rows(
        coaches_df.orderBy("coach_id"), "first_name", "nationality", "club_id"
    )
    assert coaches == [
        ("Bo", None, 8),
        ("Cy", "ABC", 1),
        ("𝔸" * 50, None, None),
        ("Cy", None, None),
    ]


def test_unique_key_stays_reserved_by_one_match_for_entire_update_batch(
    spark, given, out_dir
):
    log = make_requests(
        make_match_request(1, 2, 5, match_id=1, home_score=1, away_score=0),
        make_match_request(1, 2, 1, match_id=2),
        make_match_request(1, 2, 6, match_id=1, home_score=4),
        make_match_request(1, 2, 5, match_id=2),
        make_match_request(1, 9, 7, match_id=1),
        make_match_request(1, 2, 8, match_id=9),
        kind="update_match",
    )
    existing_matches = [
        (1, 4, 1, 2, jan(1), 0, 7, "Loss", "Win"),
        (2, 4, 1, 2, jan(2), 1, 0, None, "Win"),
    ]
    run = given(
        clubs=[club(1), club(2)], club_matches=existing_matches, admin_requests=log
    )
    updated_match = (1, 4, 1, 2, jan(6), 4, None, "Draw", "Draw")
    assert sorted(collect_rows(run("update_matches", out_dir=out_dir))) == [
        (*updated_match, 3),
        (*existing_matches[1], None),
    ]
    output_db = Database.open(spark, out_dir)
    assert sorted(collect_rows(output_db["club_matches"])) == [
        updated_match,
        existing_matches[1],
    ]
    assert collect_rows(output_db["affected_counts"]) == [("update_match", 6, 2, 3)]


def test_delete_fact_rows(spark, given, out_dir):
    log = make_requests(
        {"kind": "delete_transfer", "transfer_id": 0},
        {"kind": "delete_transfer", "transfer_id": 0},
        {"kind": "delete_market_value", "player_id": 0, "market_value_date": jan(2)},
        {"kind": "delete_match_performance", "player_id": 0},
        {"kind": "delete_season_performance", "player_id": 0, "league_id": 1},
    )
    run = given(
        players=[player(0, club_id=2)],
        transfers=[(0, 0, 1, 2, jan(1))],
        market_values=[(0, jan(1), 1), (0, jan(2), 2)],
        season_performances=[(1, 0)],
        admin_requests=log + log[:1],
    )
    outcomes = collect_rows(
        run("delete_fact_rows", out_dir=out_dir).orderBy("request_id"),
        "status",
        "rows_left",
    )
    assert outcomes == [
        ("deleted", 0),
        ("not_found", 0),
        ("deleted", 1),
        ("missing_value", 0),
        ("not_found", 1),
    ]
    output_db = Database.open(spark, out_dir)
    assert collect_rows(output_db["market_values"]) == [
        (0, jan(1), 1)
    ] and collect_column(output_db["players"], "club_id") == [2]
    assert output_db.paths("season_performances")[0].endswith(
        "in/season_performances.parquet"
    )


def test_delete_club_rewrites_only_tables_that_reference_it(spark, given, out_dir):
    log = make_requests({"kind": "delete_club", "club_id": 1})
    run = given(
        clubs=[club(1)],
        players=[player(0, club_id=1)],
        coaches=[(0, "Bo", "Elm")],
        admin_requests=log,
    )
    assert collect_rows(run("delete_clubs", out_dir=out_dir)) == [
        (1, "deleted", 1, 0, 0)
    ]
    output_db = Database.open(spark, out_dir)
    rewritten = [
        "/out/" in output_db.paths(name)[0]
        for name in ("clubs", "players", "coaches", "transfers")
    ]
    assert rewritten == [True, True, False, False]


def test_load_matches_and_transfers(spark, given, out_dir):
    match_lines = [
        "1,1,2,2025-1-1,3,0,Loss",
        "2,1.0,2,2025-01-01",
        "2,2,1,2025-1-1,0,,junk",
        "1,3,4,2025-1-1",
    ]
    match_lines += ["3,3,4,2025-1-1,0,1", "4,5,5.0,2025-1-1", "5,1,2,2025-2-30"]
    transfer_lines = [
        "0,1,2,2025-1-1,-0.005",
        "0,1,2,2025-1-1,-0.004",
        "1,1,2,2025-1-1, NA ",
    ]
    transfer_lines += ["1e0,1,2,2025-1-2,5", "2,1,,2025-1-1"]
    lines = csv_lines(
        match=[
            "match_id,home_team_id,away_team_id,match_date,home_score,away_score,home_result",
            *match_lines,
        ],
        transfer=[
            "transfer_id,player_id,new_club_id,transfer_date,transfer_fee",
            *transfer_lines,
        ],
    )
    run = given(csv_lines=lines)
    assert sorted(collect_rows(run("load_matches", out_dir=out_dir))) == [
        (1, None, 1, 2, jan(1), 3, 0, "Win", "Loss"),
        (2, None, 2, 1, jan(1), 0, None, "Draw", "Draw"),
        (3, None, 3, 4, jan(1), 0, 1, "Loss", "Win"),
    ]
    transfers = sorted(collect_rows(run("load_transfers", out_dir=out_dir)))
    assert transfers == [(0, 1, None, 2, jan(1), 0), (1, 1, None, 2, jan(1), None)]
    assert sorted(
        collect_rows(Database.open(spark, out_dir)["load_rejects"], "line_id", "reason")
    ) == [
        *[
            (3, "duplicate_key"),
            (5, "duplicate_key"),
            (7, "same_team"),
            (8, "bad_date"),
        ],
        *[(10, "negative_fee"), (13, "duplicate_key"), (14, "missing_value")],
    ]


def test_rejects_report_first_invalid_column_in_schema_order(given):
    valuation_lines = [
        "market_value,market_value_date,player_id\r",
        "x,never,1.5\r",
        "x,2019-3-4,1",
        '1e13,"Mar 4, 2019",1',
    ]
    # The passwords are dummy test values.
    user_lines = [
        "is_admin,username,password",
        "yes,a,b",
        f"1,{'a' * 21},b",
        "1,a",
        "1,a,b,c",
        "",
        "1,a,b",
        "1,a,b",
    ]
    rejects_df = given(
        csv_lines=csv_lines(
            marketvalue=valuation_lines, user=user_lines, scouting=["id", '"']
        )
    )("load_rejects")
    assert sorted(collect_rows(rejects_df, "line_id", "column_name", "reason")) == [
        (2, "player_id", "bad_integer"),
        (3, "market_value_date", "bad_date"),
        (4, "market_value", "bad_decimal"),
        (6, "is_admin", "bad_bool"),
        (7, "username", "too_long"),
        (8, "password", "missing_value"),
        (9, None, "broken"),
    ]
    assert collect_column(rejects_df.filter("line_id = 2"), "line_text") == [
        valuation_lines[1]
    ]


def test_raw_csv_scan_and_duplicate_key_audit(given):
    stadium_lines = [
        " CITY ,stadium_id,stadium_name",
        ' NA,7,"a ""b"", c"',
        'Null,"7"',
        '"N/A",7.0,None',
    ]
    stadium_lines += ["x,7,y,too many", "x,NA"]
    run = given(
        csv_lines=csv_lines(
            stadium1=stadium_lines,
            stadium2=["stadium_id", '""'],
            league=["league_name", "a", "a"],
        )
    )
    assert sorted(
        collect_rows(
            run("csv_scan_raw"),
            "line_id",
            "stadium_id",
            "stadium_name",
            "city",
            "capacity",
        )
    ) == [
        (2, "7", 'a "b", c', " NA", None),
        (3, "7", None, "Null", None),
        (4, "7.0", None, None, None),
        (6, None, None, "x", None),
        (8, None, None, None, None),
    ]
    expected_duplicates = [
        ("stadium", "primary_key", *line_ids, 2)
        for line_ids in [(2, 2), (3, 2), (6, 6), (8, 6)]
    ]
    assert sorted(collect_rows(run("audit_duplicate_keys"))) == expected_duplicates


def test_country_lookup_ignores_case_and_accents_but_reports_codes_as_stored(
    spark, given, out_dir
):
    run = given(
        csv_lines=csv_lines(
            country=["country_abbr,country_name", "AAA,Aland", "BBB,ÁLAND"]
        ),
        clubs=[club(0), club(1)],
        coaches=[(0, "Bo", "Elm", None, "BBB")],
        players=[
            player(n, country_abbr=code)
            for n, code in enumerate(["áaa", "", " AA", None])
        ],
    )
    expected = [
        ("clubs", "country_abbr", "AAA", 2, "Aland", False),
        ("coaches", "nationality", "BBB", 1, None, True),
        ("players", "country_abbr", "", 1, None, True),
        ("players", "country_abbr", " AA", 1, None, True),
        ("players", "country_abbr", "áaa", 1, "Aland", False),
    ]
    assert sorted(collect_rows(run("check_country_keys", out_dir=out_dir))) == expected
    assert sorted(collect_rows(JOBS["check_country_keys"](spark, out_dir))) == expected
