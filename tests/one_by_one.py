"""In-memory reference model that applies requests sequentially, used to verify request replay."""

import unicodedata

from pitchframe.schema import STORED_LAYOUTS
from tests.support import FOOTBALL_TABLES

_TABLE_BY_ENTITY = {"match": "club_matches", "coach": "coaches"}
_PARENT_TABLE_BY_COLUMN = {
    "player_id": "players",
    "league_id": "leagues",
    "match_id": "club_matches",
    "stadium_id": "stadiums",
    "coach_id": "coaches",
    **dict.fromkeys(
        ["club_id", "home_team_id", "away_team_id", "old_club_id", "new_club_id"],
        "clubs",
    ),
}
_ON_DELETE_CASCADE = {
    ("season_performances", "league_id"),
    ("match_performances", "match_id"),
}
_ON_DELETE_SET_NULL = {
    ("clubs", "league_id"),
    ("players", "club_id"),
    ("coaches", "club_id"),
    ("transfers", "old_club_id"),
}


class SequentialReferenceModel:
    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            name: {_key(name, row): dict(row) for row in tables.get(name, [])}
            for name in FOOTBALL_TABLES
        }

    def rows(self, table_name: str) -> list[tuple]:
        return [
            tuple(map(row.get, STORED_LAYOUTS[table_name].columns))
            for row in self.tables[table_name].values()
        ]

    def apply(self, request: dict, new_id: int | None) -> str:
        request = {
            k: (v.strip(" ") or None) if isinstance(v, str) else v
            for k, v in request.items()
        }
        action, entity = request["kind"].split("_", 1)
        table_name = _TABLE_BY_ENTITY.get(entity, f"{entity}s")
        row = {
            column: request.get(column) for column in STORED_LAYOUTS[table_name].columns
        }
        if action == "delete":
            return self._delete(table_name, _key(table_name, row))
        if action == "rekey":
            return self._rekey(request.get("club_id"), request.get("new_club_id"))
        if action != "update" and len(STORED_LAYOUTS[table_name].key) == 1:
            row[STORED_LAYOUTS[table_name].key[0]] = new_id
        return (
            self._record(row)
            if action == "record"
            else self._write(table_name, row, is_new=action == "insert")
        )

    def _write(self, table_name: str, row: dict, is_new: bool) -> str:
        table = self.tables[table_name]
        key = _key(table_name, row)
        if error := _get_validation_error(table_name, row):
            return error
        if not is_new and key not in table:
            return "not_found"
        if table_name == "club_matches":
            row["league_id"] = None
        assignments = {
            col: value
            for col, value in row.items()
            if is_new or col not in STORED_LAYOUTS[table_name].key
        }
        unique_key = _get_unique_key(table_name, row)
        is_duplicate = unique_key is not None and any(
            _get_unique_key(table_name, r) == unique_key
            for k, r in table.items()
            if k != key
        )
        if self._is_orphan(table_name, assignments) and not (
            is_duplicate and is_new and table_name == "coaches"
        ):
            return "unknown_parent"
        if is_duplicate or (is_new and key in table):
            return "club_has_coach" if table_name == "coaches" else "duplicate_key"
        if table_name == "club_matches":
            home, away = row["home_score"], row["away_score"]
            results = (
                ("Draw", "Draw")
                if None in (home, away) or home == away
                else ("Win", "Loss")
            )
            row["home_result"], row["away_result"] = (
                results if (home or 0) > (away or 0) else results[::-1]
            )
            row["league_id"] = None if is_new else table[key].get("league_id")
        if row.get("preferred_foot"):
            row["preferred_foot"] = row["preferred_foot"].capitalize()
        table[key] = row
        return "inserted" if is_new else "updated"

    def _record(self, row: dict) -> str:
        player = self.tables["players"].get((row["player_id"],), {})
        row["old_club_id"] = player.get("club_id")
        if error := _get_validation_error("transfers", row):
            return error
        if row["new_club_id"] == row["old_club_id"]:
            return "same_club"
        if (row["transfer_fee"] or 0) < 0:
            return "negative_fee"
        if self._is_orphan("transfers", row):
            return "unknown_parent"
        self.tables["transfers"][(row["transfer_id"],)] = row
        player["club_id"] = row["new_club_id"]
        return "recorded"

    def _delete(self, table_name: str, key: tuple) -> str:
        if None in key:
            return "missing_value"
        if key not in self.tables[table_name]:
            return "not_found"
        references = self._pointers(table_name, key[0])
        if any(
            (child, column) not in _ON_DELETE_CASCADE | _ON_DELETE_SET_NULL
            for child, _, column in references
        ):
            return "blocked"
        for child, child_key, column in references:
            if (child, column) in _ON_DELETE_CASCADE:
                del self.tables[child][child_key]
            else:
                self.tables[child][child_key][column] = None
        del self.tables[table_name][key]
        return "deleted"

    def _rekey(self, old_id: int | None, new_id: int | None) -> str:
        clubs = self.tables["clubs"]
        if None in (old_id, new_id):
            return "missing_value"
        if (old_id,) not in clubs:
            return "not_found"
        if (new_id,) in clubs:
            return "duplicate_key"
        clubs[(new_id,)] = {**clubs.pop((old_id,)), "club_id": new_id}
        for child, child_key, column in self._pointers("clubs", old_id):
            self.tables[child][child_key][column] = new_id
        return "rekeyed"

    def _is_orphan(self, table_name: str, row: dict) -> bool:
        return any(
            row.get(column) is not None
            and parent != table_name
            and (row[column],) not in self.tables[parent]
            for column, parent in _PARENT_TABLE_BY_COLUMN.items()
        )

    def _pointers(self, parent: str, parent_id: int) -> list[tuple]:
        return [
            (child, key, column)
            for child, rows in self.tables.items()
            for column in STORED_LAYOUTS[child].columns
            if _PARENT_TABLE_BY_COLUMN.get(column) == parent != child
            for key, row in rows.items()
            if row.get(column) == parent_id
        ]


def _key(table_name: str, row: dict) -> tuple:
    return tuple(row[column] for column in STORED_LAYOUTS[table_name].key)


def _get_validation_error(table_name: str, row: dict) -> str | None:
    fields = STORED_LAYOUTS[table_name].fields
    if any(field.required and row[field.name] is None for field in fields):
        return "missing_value"
    if any(
        field.max_length and len(row[field.name] or "") > field.max_length
        for field in fields
    ):
        return "too_long"
    if (row.get("preferred_foot") or "left").lower() not in ("left", "right", "both"):
        return "bad_choice"
    if table_name == "club_matches" and row["home_team_id"] == row["away_team_id"]:
        return "same_team"
    if table_name == "season_performances":
        counters = ("goal_count", "assist_count", "appearance_count", "play_time")
        return next(
            (f"negative_{counter}" for counter in counters if (row[counter] or 0) < 0),
            None,
        )
    return None


def _get_unique_key(table_name: str, row: dict) -> object:
    if table_name == "club_matches":
        return row["home_team_id"], row["away_team_id"], row["match_date"]
    if table_name == "leagues":
        normalized = unicodedata.normalize(
            "NFD", f"{row['league_name']}|{row['season_name']}".lower()
        )
        return normalized.encode("ascii", "ignore")
    return row.get("club_id") if table_name == "coaches" else None
