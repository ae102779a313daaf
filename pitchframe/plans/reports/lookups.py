"""Row lookups by id and alphabetically sorted pick lists."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import age
from pitchframe.functions.rules import any_of
from pitchframe.functions.text import collate_name
from pitchframe.operators.joins import (
    flag_matched,
    build_id_filter,
    filter_by_ids,
    aggregate_for_skew_join,
    union_all,
)
from pitchframe.operators.ordered import with_running_totals
from pitchframe.schema import PLAYERS, STORED_LAYOUTS, Tables

# Pick list name -> (sort column, detail column).
PICK_LIST_COLUMNS = {
    "players": ("last_name", "first_name"),
    "coaches": ("last_name", "first_name"),
    "stadiums": ("stadium_name", "city"),
}


def read_players(
    tables: Tables, player_id: int | None = None, as_of: date | None = None
) -> DataFrame:
    """Return players, optionally filtered by ``player_id``, with an ``age`` column after ``dob``."""
    players = tables["players"]
    if player_id is not None:
        players = players.filter(F.col("player_id") == player_id)
    columns = PLAYERS.columns
    age_index = columns.index("dob") + 1
    return players.select(
        *columns[:age_index], age("dob", as_of).alias("age"), *columns[age_index:]
    )


def filter_by_lookups(
    df: DataFrame, lookups: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return rows that match all non-null ids of at least one lookup, without duplicating rows.

    A null id acts as a wildcard, so an all-null lookup selects every row. Small sets of lookups are also
    pushed down to the scan as a filter.
    """
    lookups = lookups.select(
        *id_columns,
        F.concat_ws(",", *(F.when(F.isnotnull(c), c) for c in id_columns)).alias(
            "given"
        ),
    )
    key_sets = sorted(lookups.agg(F.collect_set("given")).first()[0])
    if "" in key_sets:
        return df
    if len(id_columns) == 1:
        return filter_by_ids(df, lookups, id_columns[0])

    flagged, flags, filters = df, [], []
    for key_set in key_sets:
        join_keys = key_set.split(",")
        flag = f"_selected_{len(flags)}"
        lookup_ids = aggregate_for_skew_join(
            lookups.filter(F.col("given") == key_set), join_keys
        )
        flagged = flag_matched(flagged, join_keys, lookup_ids, join_keys, flag)
        flags.append(F.col(flag))
        filters.append(build_id_filter(lookup_ids, join_keys[0]))
    if all(condition is not None for condition in filters):
        flagged = flagged.filter(any_of(filters))
    return flagged.filter(any_of(flags)).select(*df.columns)


def read_dimension_rows(tables: Tables, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union the matching rows of several tables, tagged with ``table_name`` and ``row_id``."""

    def read_matching_rows(name: str) -> DataFrame:
        key = STORED_LAYOUTS[name].key
        df = filter_by_lookups(tables[name], lookups[name], key)
        return df.select(
            F.lit(name).alias("table_name"), F.col(key[0]).alias("row_id"), "*"
        )

    return union_all(read_matching_rows(name) for name in lookups)


def build_pick_list(tables: Tables, name: str, limit: int | None = None) -> DataFrame:
    """Sort a table alphabetically, ignoring case and accents and breaking ties by ascending id."""
    df = tables[name].orderBy(
        collate_name(PICK_LIST_COLUMNS[name][0]), *STORED_LAYOUTS[name].key
    )
    return df if limit is None else df.limit(limit)


def list_names(tables: Tables, player_limit: int) -> DataFrame:
    """List the first ``player_limit`` players, all coaches and all stadiums, each numbered alphabetically from 1."""

    def build_entries(name: str) -> DataFrame:
        sort_column, detail_column = PICK_LIST_COLUMNS[name]
        df = (
            build_pick_list(tables, name, player_limit)
            if name == "players"
            else tables[name]
        )
        return df.select(
            F.lit(name).alias("list_name"),
            F.col(sort_column).alias("sort_name"),
            F.col(detail_column).alias("detail"),
            collate_name(sort_column).alias("letters"),
            F.col(STORED_LAYOUTS[name].key[0]).alias("id"),
        )

    entries = union_all(build_entries(name) for name in PICK_LIST_COLUMNS)
    numbered = with_running_totals(
        entries, ["list_name"], ["letters", "id"], list_position=F.lit(1)
    )
    return numbered.select("list_name", "list_position", "sort_name", "detail")
