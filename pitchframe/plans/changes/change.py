"""Validated request batches and the commit logic that ensures no request is applied twice."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.edits import apply_edit
from pitchframe.operators.joins import union_all
from pitchframe.schema import STORED_LAYOUTS, Tables
from pitchframe.session import map_concurrently
from pitchframe.sources.database import Database

APPLIED_STATUSES = ("inserted", "updated", "deleted", "recorded", "rekeyed")
NOT_FOUND = "not_found"

OUTCOMES_TABLE = "request_outcomes"
REJECTED_REQUESTS_TABLE = "refused_requests"
COUNTS_TABLE = "affected_counts"

# Singular entity name for each table, used in request kinds such as ``insert_player``.
ENTITY_NAMES = {
    "leagues": "league",
    "stadiums": "stadium",
    "clubs": "club",
    "coaches": "coach",
    "players": "player",
    "market_values": "market_value",
    "club_matches": "match",
    "transfers": "transfer",
    "season_performances": "season_performance",
    "match_performances": "match_performance",
    "countries": "country",
    "positions": "position",
    "users": "user",
}


def get_request_kind(action: str, table: str) -> str:
    return f"{action}_{ENTITY_NAMES[table]}"


def filter_by_kind(requests: DataFrame, table: str, *actions: str) -> DataFrame:
    """Filter a mixed request log to the given actions on ``table``."""
    return requests.filter(
        F.col("kind").isin(*(get_request_kind(action, table) for action in actions))
    )


def is_applied() -> Column:
    return F.col("status").isin(*APPLIED_STATUSES)


def is_rejected() -> Column:
    """Return a predicate for rejected requests. A request for a missing row is a no-op, not a rejection."""
    return ~F.col("status").isin(*APPLIED_STATUSES, NOT_FOUND)


@dataclass(frozen=True)
class Change:
    """The staged changes from a batch of requests. Nothing is persisted until commit.

    ``outcomes`` has one row per request with at least ``request_id``, ``kind`` and ``status``. ``edit`` holds
    signed delta rows per table, and ``append`` holds rows to append. ``frees_ids_of`` lists the tables whose
    highest id may be removed. Neither that id nor any id below ``next_ids`` may be reused. The id range
    reserved for replays must cover ``reserves_ids``. A table in ``only_if`` is modified only if an applied
    request satisfies its predicate.
    """

    outcomes: DataFrame
    edit: Tables = field(default_factory=dict)
    append: Tables = field(default_factory=dict)
    frees_ids_of: Sequence[str] = ()
    next_ids: Mapping[str, int] = field(default_factory=dict)
    reserves_ids: Sequence[int] = ()
    only_if: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def together(cls, changes: Sequence["Change"]) -> "Change":
        """Merge changes to disjoint sets of tables into a single change."""
        changes = map_concurrently(
            changes[0].outcomes.sparkSession, Change.without_untouched_tables, changes
        )
        return cls(
            union_all(change.verdicts() for change in changes),
            {name: df for change in changes for name, df in change.edit.items()},
            {name: df for change in changes for name, df in change.append.items()},
            [name for change in changes for name in change.frees_ids_of],
        )

    def without_untouched_tables(self) -> "Change":
        """Return a copy that excludes unaffected tables, avoiding no-op writes."""
        table_names = [*self.edit, *self.append]
        affected_flags = [
            F.bool_or(is_applied() & self.only_if.get(name, True))
            for name in table_names
        ]
        affected_tables = (
            list(compress(table_names, self.outcomes.agg(*affected_flags).first()))
            if table_names
            else []
        )
        return Change(
            self.outcomes,
            {name: df for name, df in self.edit.items() if name in affected_tables},
            {name: df for name, df in self.append.items() if name in affected_tables},
            [name for name in self.frees_ids_of if name in affected_tables],
            self.next_ids,
            self.reserves_ids,
        )

    def verdicts(self) -> DataFrame:
        """Select the outcome columns common to all request kinds."""
        message = (
            F.col("message")
            if "message" in self.outcomes.columns
            else F.lit(None).cast("string")
        )
        return self.outcomes.select(
            "request_id", "kind", "status", message.alias("message")
        )

    def applied_to(self, tables: Tables) -> dict[str, DataFrame]:
        """Return the tables with this change applied, as lazy DataFrames."""
        appended = {
            name: tables[name].unionByName(df) for name, df in self.append.items()
        }
        edited = {
            name: apply_edit(tables[name], STORED_LAYOUTS[name], df)
            for name, df in self.edit.items()
        }
        return {**tables, **edited, **appended}


def get_pending_requests(
    database: Database, requests: DataFrame, kinds: Iterable[str]
) -> DataFrame:
    """Return deduplicated requests of the given kinds that have not been processed yet."""
    requests = requests.filter(F.col("kind").isin(*kinds)).distinct()
    if OUTCOMES_TABLE in database:
        return requests.join(database[OUTCOMES_TABLE], "request_id", "left_anti")
    return requests


def commit(database: Database, requests: DataFrame, change: Change) -> Database:
    """Atomically publish the changed tables and the outcome of each request.

    Every batch appends to ``request_outcomes`` and to ``refused_requests``, which stores each rejected
    request as JSON. ``affected_counts`` covers only the latest batch. Unaffected tables are not rewritten,
    and for bucketed tables only the affected buckets are rewritten.
    """
    change = change.without_untouched_tables()
    outcomes = change.verdicts()
    rejected_requests = (
        outcomes.filter(is_rejected())
        .withColumnRenamed("status", "reason")
        .join(
            requests.select("request_id", F.struct("*").alias("request")), "request_id"
        )
        .withColumn("request", F.to_json("request"))
    )
    counts = outcomes.groupBy("kind").agg(
        F.count("*").alias("request_count"),
        F.count_if(is_applied()).alias("rows_affected"),
        F.count_if(is_rejected()).alias("refused_count"),
    )
    appended_bucketed_tables = [
        name for name in change.append if name in database.version.arrangements
    ]
    next_ids = {
        **database.version.next_ids,
        **database.next_ids([*change.frees_ids_of, *appended_bucketed_tables]),
    }
    reserved_ids = database.version.reserved_ids
    if change.reserves_ids:
        reserved_ids = reserved_ids.covering(
            min(change.reserves_ids), max(change.reserves_ids)
        )
    return database.publish(
        replace={COUNTS_TABLE: counts},
        append={
            **change.append,
            OUTCOMES_TABLE: outcomes,
            REJECTED_REQUESTS_TABLE: rejected_requests,
        },
        edit=change.edit,
        next_ids=next_ids
        | {
            name: max(next_id, next_ids.get(name, next_id))
            for name, next_id in change.next_ids.items()
        },
        reserved_ids=reserved_ids,
    )
