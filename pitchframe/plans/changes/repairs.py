"""Repair dangling foreign keys and deduplicate players in an existing database."""

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.rules import any_of
from pitchframe.operators import edits
from pitchframe.operators.joins import flag_matched, lookup_aggregates, union_all
from pitchframe.plans.quality.consistency import duplicate_players
from pitchframe.plans.quality.integrity import missing_parents
from pitchframe.schema import (
    PLAYERS,
    STORED_LAYOUTS,
    FieldKind,
    Layout,
    Tables,
    foreign_keys,
)
from pitchframe.session import map_concurrently
from pitchframe.sources.database import Database
from pitchframe.sources.scratch import materialize

QUARANTINE_TABLE = "rows_set_aside"

_MOVED_COUNT_COLUMNS = {
    "market_values": "values_moved",
    "transfers": "transfers_moved",
    "season_performances": "seasons_moved",
    "match_performances": "performances_moved",
}


@dataclass(frozen=True)
class Repair:
    """A repair's ``report``, the ``edit`` for each affected table, and the rows to quarantine (``set_aside``)."""

    report: DataFrame
    edit: Tables
    set_aside: list[DataFrame]

    def publish(self, database: Database) -> Database:
        """Apply all table edits atomically. Removed rows are preserved in full, as JSON, in ``rows_set_aside``."""
        if not self.edit and database.version.number:
            return database
        appends = (
            {QUARANTINE_TABLE: union_all(self.set_aside)} if self.set_aside else {}
        )
        return database.publish(append=appends, edit=self.edit)


def repair_references(tables: Tables) -> Repair:
    """Remove rows whose required parent is missing or removed, and set all other dangling foreign keys to null.

    The missing ids are found first by aggregating rows per id. Only the tables that reference them are then joined
    with this small set of ids and edited.
    """
    missing = materialize(missing_parents(tables))
    dangling_columns = {
        tuple(row)
        for row in missing.select("table_name", "column_name").distinct().collect()
    }
    fks = [fk for fk in foreign_keys(tables) if fk.field.kind is FieldKind.INTEGER]
    dependencies = {
        name: [
            fk.parent.name for fk in fks if fk.child.name == name and fk.field.required
        ]
        for name in STORED_LAYOUTS
    }

    reports = [
        missing.limit(0).selectExpr(
            "table_name", "'' AS row_key", "column_name", "missing_id", "'' AS action"
        )
    ]
    table_edits = {}
    removed_keys = {}
    quarantined = []
    for name in TopologicalSorter(dependencies).static_order():
        layout, missing_ids = STORED_LAYOUTS[name], {}
        for field in (fk.field for fk in fks if fk.child is layout):
            if (name, field.name) in dangling_columns or field.parent in removed_keys:
                ids = missing.filter(
                    f"table_name = '{name}' AND column_name = '{field.name}'"
                ).select("missing_id")
                missing_ids[field] = (
                    ids.union(removed_keys[field.parent])
                    if field.parent in removed_keys
                    else ids
                )
        if not missing_ids:
            continue

        df = tables[name]
        for field, ids in missing_ids.items():
            df = flag_matched(
                df, [field.name], ids, ["missing_id"], f"{field.name}_dangles"
            )
        dangling = {field: F.col(f"{field.name}_dangles") for field in missing_ids}
        should_remove = any_of(
            flag for field, flag in dangling.items() if field.required
        )
        cleared = {
            field.name: F.when(~flag, F.col(field.name))
            for field, flag in dangling.items()
        }

        violations = F.array_compact(
            F.array(
                *(
                    F.when(flag, _missing_reference_struct(field.name))
                    for field, flag in dangling.items()
                )
            )
        )
        orphans = materialize(
            df.filter(any_of(dangling.values())).withColumns(
                {"faults": violations, "goes": should_remove}
            )
        )
        table_edits[name] = edits.edit_from_tracked(
            edits.track_changes(orphans, layout).withColumns(cleared),
            layout,
            F.col("goes"),
        )
        id_columns = F.lit(name).alias("table_name"), F.concat_ws(
            ",", *layout.key
        ).alias("row_key")
        action = F.expr("if(goes, 'removed', 'cleared') AS action")
        reports.append(orphans.select(*id_columns, F.inline("faults"), action))
        if any(field.required for field in missing_ids):
            removed_keys[name] = orphans.filter("goes").select(*layout.key)
            reason = F.concat(
                F.lit("dangling "), F.array_join("faults.column_name", ",")
            )
            quarantined.append(
                _to_quarantine_rows(layout, orphans.filter("goes"), reason)
            )
    return Repair(union_all(reports), table_edits, quarantined)


def merge_players(tables: Tables) -> Repair:
    """Reassign each duplicate player's history to that person's lowest id, and delete the other ids.

    On a key conflict, keep the row with the lower original player id.
    """
    id_mapping = materialize(
        duplicate_players(tables).selectExpr(
            "player_id", "first_player_id AS kept_player_id"
        )
    )
    duplicates = id_mapping.filter("player_id <> kept_player_id")

    def get_duplicate_history(name: str) -> DataFrame:
        df = materialize(tables[name].join(id_mapping, "player_id"))
        new_key = [
            "kept_player_id" if column == "player_id" else column
            for column in STORED_LAYOUTS[name].key
        ]
        df = lookup_aggregates(df, df, new_key, lowest_owner=F.min("player_id"))
        df = df.withColumn("stays", F.expr("player_id = lowest_owner"))
        return materialize(df.filter("player_id <> kept_player_id"))

    histories = dict(
        zip(
            _MOVED_COUNT_COLUMNS,
            map_concurrently(
                id_mapping.sparkSession, get_duplicate_history, _MOVED_COUNT_COLUMNS
            ),
        )
    )
    outcomes = [
        df.selectExpr(
            *duplicates.columns,
            f"if(stays, '{_MOVED_COUNT_COLUMNS[name]}', 'rows_set_aside') AS fate",
        )
        for name, df in histories.items()
    ]
    counts = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in (*_MOVED_COUNT_COLUMNS.values(), "rows_set_aside")
    )
    report = (
        union_all([duplicates, *outcomes]).groupBy(*duplicates.columns).agg(*counts)
    )
    if duplicates.isEmpty():
        return Repair(report, {}, [])

    deleted = tables[PLAYERS.name].join(duplicates, "player_id")
    table_edits = {PLAYERS.name: edits.removed(deleted, PLAYERS)}
    quarantined = [
        _to_quarantine_rows(
            PLAYERS, deleted, F.format_string("merged into player %d", "kept_player_id")
        )
    ]
    for name, df in histories.items():
        reassigned = df.filter("stays").withColumn("player_id", F.col("kept_player_id"))
        table_edits[name] = edits.removed(df, STORED_LAYOUTS[name]).union(
            edits.added(reassigned, STORED_LAYOUTS[name])
        )
        reason = F.format_string("same key as a row of player %d", "lowest_owner")
        quarantined.append(
            _to_quarantine_rows(STORED_LAYOUTS[name], df.filter("NOT stays"), reason)
        )
    return Repair(report, table_edits, quarantined)


def _missing_reference_struct(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"), F.col(column).alias("missing_id")
    )


def _to_quarantine_rows(layout: Layout, df: DataFrame, reason: Column) -> DataFrame:
    row_json = F.to_json(F.struct(*layout.columns))
    return df.select(
        F.lit(layout.name).alias("table_name"),
        reason.alias("reason"),
        row_json.alias("stored_row"),
    )
