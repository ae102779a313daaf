"""Tests that the skew-aware window operators match a single sequential pass over the sorted rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pitchframe.operators.ordered import (
    as_of_join,
    with_lookback_columns,
    with_previous_value,
    with_running_totals,
)
from pitchframe.session import MAX_GROUP_ROWS
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key string, place long, value long"


@pytest.fixture(params=[1, 7, 100, 100_000], autouse=True)
def group_limit(request, configure):
    configure(MAX_GROUP_ROWS, request.param)
    return request.param


@pytest.fixture(scope="module")
def rows():
    """Generate rows with one hot key, a hot null key, a few rare keys and long runs of null values."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "a", "z", "rare"], [50, 30, 10, 9, 1], k=600)
    sort_keys = rng.sample(range(-(2**40), 2**40), len(keys))
    return [
        (key, sort_key, rng.randrange(-5, 50) if rng.random() < 0.1 else None)
        for key, sort_key in zip(keys, sort_keys)
    ]


def with_preceding_values(rows):
    """Yield each row with the values of the preceding rows that have the same key."""
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        preceding = []
        for row in group:
            yield row, list(preceding)
            preceding.append(row[2])


def test_previous_value_carries_across_all_null_slices(spark, rows):
    result = with_previous_value(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["place"],
        "previous",
        F.col("value"),
    )
    expected = [
        (
            *row,
            next((value for value in reversed(preceding) if value is not None), None),
        )
        for row, preceding in with_preceding_values(rows)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_running_totals(spark, rows):
    amounts = {"number": F.lit(1), "total": F.coalesce("value", F.lit(0))}
    result = with_running_totals(
        spark.createDataFrame(rows, SCHEMA), ["key"], ["place"], **amounts
    )
    expected = [
        (*row, len(preceding) + 1, sum(filter(None, [*preceding, row[2]])))
        for row, preceding in with_preceding_values(rows)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_row_numbering_without_partition_key(spark, rows):
    result = with_running_totals(
        spark.createDataFrame(rows, SCHEMA), [], ["place"], number=F.lit(1)
    )
    assert sorted(collect_rows(result, "number", "place")) == list(
        enumerate(sorted(row[1] for row in rows), start=1)
    )


def test_lookback_depth_can_exceed_slice_size(spark, rows, group_limit):
    def build_columns(window):
        return {
            "third_last": F.lag("value", 3).over(window),
            "rows_walked": F.row_number().over(window),
        }

    result = collect_rows(
        with_lookback_columns(
            spark.createDataFrame(rows, SCHEMA),
            ["key"],
            ["place"],
            build_columns,
            depth=3,
        )
    )
    expected = [
        (*row, preceding[-3] if len(preceding) >= 3 else None)
        for row, preceding in with_preceding_values(rows)
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert max(row[-1] for row in result) <= 2 * group_limit + 3


def test_as_of_join(spark):
    rng = random.Random(4)
    history = [
        (key, day, key * 100 + day)
        for key in (0, 1)
        for day in rng.sample(range(5, 40), 6)
    ]
    events = [
        (row_id, rng.choice([0, 0, 0, 1, 2]), rng.randrange(45))
        for row_id in range(300)
    ]
    result = as_of_join(
        spark.createDataFrame(events, "id long, key long, day long"),
        spark.createDataFrame(history, "key long, since long, price long"),
        ["key"],
        at="day",
        since="since",
        row_id="id",
    )
    expected = [
        (
            row_id,
            key,
            day,
            *max(
                (h[1:] for h in history if h[0] == key and h[1] <= day),
                default=(None, None),
            ),
        )
        for row_id, key, day in events
    ]
    assert_same_rows(collect_rows(result), expected)


def test_running_totals_on_empty_input(spark):
    assert with_running_totals(
        spark.createDataFrame([], SCHEMA), ["key"], ["place"], n=F.lit(1)
    ).isEmpty()
