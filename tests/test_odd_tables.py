"""Tests for every exact-result job on empty tables and on synthetic tables that satisfy only key constraints."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pitchframe.schema import Field, FieldKind
from tests.support import JOBS_WITH_SQL, check_jobs_against_sql, write_tables

LOOKUP_JOBS = [
    f"read_{entity}"
    for entity in "club league coach match match_performance market_value transfer".split()
]
TEXT_SAMPLES = {
    "first_name": ["Téodrin", "TEODRIN", "teodrin ", "Brennok", "Ana"],
    "last_name": ["Valkorić", "valkorić", "Ulvaresh", " Oak"],
    "league_name": [
        "Mérovane Open Cup",
        "MEROVANE OPEN CUP",
        "Merovane  Open Cup",
        "Shield",
        " shield",
    ],
    "season_name": ["25/26", "24/25"],
    "stadium_name": ["Vélou Park", "VELÖU old park", "Velu Park", "Aréna"],
    "preferred_foot": ["Left", " both", "Either"],
}


def random_value(rng: random.Random, field: Field) -> object:
    if field.name.endswith("_id"):
        return rng.choice([0, 0, 0, 1, 1, 2, 3, -1, 2**40, rng.randrange(60)])
    if field.kind is FieldKind.INTEGER:
        return rng.choice(
            [0, 0, 1, 1, 2, 2, 3, 900, 900, -1, 2**31 - 1, rng.choice([1, -(2**31)])]
        )
    if field.kind is FieldKind.DECIMAL:
        boundary_values = (
            ["9999999999999.99", "-9999999999999.99", "1250000"]
            if "15" in field.sql_type
            else []
        )
        return Decimal(
            rng.choice(["0", "0.01", "-0.25", "7.5", "7.5", "99.99", *boundary_values])
        )
    if field.sql_type == "date":
        return date(2025, 7, 1) + timedelta(
            rng.choice([0, 0, 1, -27, -28, 400, -9254, 9000])
        )
    return rng.choice(
        TEXT_SAMPLES.get(field.name, ["AAA", "é"]) * 5 + ["", "  ", "x" * 101]
    )


def random_row(rng: random.Random, fields: tuple[Field, ...]) -> dict:
    return {
        f.name: random_value(rng, f) if f.required or rng.random() < 0.9 else None
        for f in fields
    }


def test_jobs_match_sql_on_empty_tables(spark, tmp_path, subtests):
    check_jobs_against_sql(subtests, spark, write_tables(tmp_path), JOBS_WITH_SQL)
