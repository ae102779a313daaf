"""Schema definitions for all tables.

Loading, auditing, changes and referential actions are all driven by these definitions, so each column,
constraint and key is declared exactly once.
"""

from collections.abc import Container, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""Tables by name: a ``Database``, or any dictionary of DataFrames with the declared columns."""


class FieldKind(StrEnum):
    """The format of a value in a CSV file."""

    INTEGER = "integer"
    DECIMAL = "decimal"
    DATE = "date"
    WORDED_DATE = "worded_date"
    BOOL = "bool"
    CHOICE = "choice"
    TEXT = "text"


class OnDelete(StrEnum):
    """The referential action taken when a parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when the input lacks the column, never to an explicit null."""

    name: str
    kind: FieldKind
    sql_type: str
    required: bool = False
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    default: int | None = None
    parent: str | None = None
    on_delete: OnDelete = OnDelete.SET_NULL


@dataclass(frozen=True)
class Layout:
    """A table's schema and constraints.

    ``key`` is the primary key and ``unique`` a secondary unique key. ``exclusive`` is a business rule that
    acts as a unique constraint: no two rows may share a non-null value in these columns.

    ``lookups`` lists the id columns used for lookups, the first of which is also the join key. ``names``
    lists the columns used for name lookups.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    exclusive: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()
    names: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def generated_id(self) -> str | None:
        """The auto-generated primary key column, if the table has one."""
        if len(self.key) == 1 and self[self.key[0]].kind is FieldKind.INTEGER:
            return self.key[0]
        return None

    def reordered(self, *names: str) -> "Layout":
        """Return a copy of the layout with the given columns moved to the end."""
        other_fields = (field for field in self.fields if field.name not in names)
        return replace(self, fields=(*other_fields, *(self[name] for name in names)))


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    child: Layout
    field: Field
    parent: Layout


def _id(name: str, **options) -> Field:
    return Field(name, FieldKind.INTEGER, "bigint", **options)


def _int_field(name: str, **options) -> Field:
    return Field(name, FieldKind.INTEGER, "int", **options)


def _decimal_field(name: str, precision: int, **options) -> Field:
    return Field(name, FieldKind.DECIMAL, f"decimal({precision},2)", **options)


def _date_field(name: str, **options) -> Field:
    return Field(name, FieldKind.DATE, "date", **options)


def _text(name: str, max_length: int | None, **options) -> Field:
    return Field(name, FieldKind.TEXT, "string", max_length=max_length, **options)


def _choice_field(name: str, *choices: str) -> Field:
    return Field(name, FieldKind.CHOICE, "string", choices=choices)


# Deleting a player never cascades to history rows: they must be removed or reassigned first.
_PLAYER_FK_FIELD = _id(
    "player_id", required=True, parent="players", on_delete=OnDelete.RESTRICT
)

COUNTRIES = Layout(
    "countries",
    (
        _text("country_abbr", 3, required=True),
        _text("country_name", 100, required=True),
    ),
    key=("country_abbr",),
    unique=("country_name",),
)
POSITIONS = Layout(
    "positions",
    (
        _id("position_id", required=True),
        _text("position_name", 50, required=True),
        _text("position_category", 50),
    ),
    key=("position_id",),
)
USERS = Layout(
    "users",
    (
        Field("is_admin", FieldKind.BOOL, "boolean", required=True),
        _text("username", 20, required=True),
        _text("password", 40, required=True),
    ),
    key=("username",),
)
LEAGUES = Layout(
    "leagues",
    (
        _id("league_id", required=True),
        _text("league_name", 100, required=True),
        _text("season_name", 50, required=True),
    ),
    key=("league_id",),
    unique=("league_name", "season_name"),
    lookups=("league_id",),
    names=("league_name", "season_name"),
)
STADIUMS = Layout(
    "stadiums",
    (
        _id("stadium_id", required=True),
        _text("stadium_name", 100, required=True),
        _int_field("capacity"),
        _text("street_number", 20),
        _text("street_name", 100),
        _text("city", 100),
        _text("country", 100),
        _text("phone_number", 25),
    ),
    key=("stadium_id",),
    lookups=("stadium_id",),
)
CLUBS = Layout(
    "clubs",
    (
        _id("club_id", required=True),
        _text("club_name", 100, required=True),
        _text(
            "country_abbr",
            3,
            required=True,
            parent="countries",
            on_delete=OnDelete.RESTRICT,
        ),
        _id("league_id", parent="leagues"),
        _id("stadium_id", parent="stadiums"),
        _id("coach_id", parent="coaches"),
    ),
    key=("club_id",),
    lookups=("club_id",),
)
COACHES = Layout(
    "coaches",
    (
        _id("coach_id", required=True),
        _text("first_name", 50, required=True),
        _text("last_name", 50, required=True),
        _date_field("dob"),
        _text("nationality", 3, parent="countries"),
        _id("club_id", parent="clubs"),
    ),
    key=("coach_id",),
    exclusive=("club_id",),
    lookups=("coach_id",),
    names=("last_name", "first_name"),
)


def _player_layout(name: str, *position_fields: Field) -> Layout:
    return Layout(
        name,
        (
            _id("player_id", required=True),
            _text("first_name", 50, required=True),
            _text("last_name", 50, required=True),
            _date_field("dob"),
            _text("place_of_birth", 100),
            _decimal_field("height_cm", 5),
            _choice_field("preferred_foot", "Left", "Right", "Both"),
            *position_fields,
            _text("country_abbr", 3, parent="countries"),
            _id("club_id", parent="clubs"),
        ),
        key=("player_id",),
        lookups=("player_id",),
        names=("last_name", "first_name"),
    )


# Raw players have a position id; stored players have the position name and category denormalised.
RAW_PLAYERS = _player_layout(
    "delivered_players", _id("position_id", parent="positions")
)
PLAYERS = _player_layout(
    "players", _text("position_name", 50), _text("position_category", 50)
)

MARKET_VALUES = Layout(
    "market_values",
    (
        _PLAYER_FK_FIELD,
        Field("market_value_date", FieldKind.WORDED_DATE, "date", required=True),
        _decimal_field("market_value", 15, required=True),
    ),
    key=("player_id", "market_value_date"),
    lookups=("player_id",),
)
MATCHES = Layout(
    "club_matches",
    (
        _id("match_id", required=True),
        _id("league_id", parent="leagues", on_delete=OnDelete.RESTRICT),
        _id("home_team_id", required=True, parent="clubs", on_delete=OnDelete.RESTRICT),
        _id("away_team_id", required=True, parent="clubs", on_delete=OnDelete.RESTRICT),
        _date_field("match_date", required=True),
        _int_field("home_score"),
        _int_field("away_score"),
        _choice_field("home_result", "Win", "Loss", "Draw"),
        _choice_field("away_result", "Win", "Loss", "Draw"),
    ),
    key=("match_id",),
    unique=("home_team_id", "away_team_id", "match_date"),
    lookups=("match_id", "league_id"),
)
TRANSFERS = Layout(
    "transfers",
    (
        _id("transfer_id", required=True),
        _PLAYER_FK_FIELD,
        _id("old_club_id", parent="clubs"),
        _id("new_club_id", required=True, parent="clubs", on_delete=OnDelete.RESTRICT),
        _date_field("transfer_date", required=True),
        _decimal_field("transfer_fee", 15),
    ),
    key=("transfer_id",),
    lookups=("player_id", "transfer_id"),
)
SEASON_PERFORMANCES = Layout(
    "season_performances",
    (
        _PLAYER_FK_FIELD,
        _id("league_id", required=True, parent="leagues", on_delete=OnDelete.CASCADE),
        _int_field("appearance_count", default=0),
        _int_field("goal_count", default=0),
        _int_field("assist_count", default=0),
        _int_field("play_time", default=0),
    ),
    key=("player_id", "league_id"),
    lookups=("player_id", "league_id"),
)
MATCH_PERFORMANCES = Layout(
    "match_performances",
    (
        _id(
            "match_id", required=True, parent="club_matches", on_delete=OnDelete.CASCADE
        ),
        _PLAYER_FK_FIELD,
        _int_field("play_time", default=0),
        _decimal_field("performance_rating", 4),
    ),
    key=("match_id", "player_id"),
    lookups=("player_id", "match_id"),
)

STORED_LAYOUTS = {
    layout.name: layout
    for layout in (
        LEAGUES,
        STADIUMS,
        CLUBS,
        COACHES,
        PLAYERS,
        MARKET_VALUES,
        MATCHES,
        TRANSFERS,
        SEASON_PERFORMANCES,
        MATCH_PERFORMANCES,
        COUNTRIES,
        POSITIONS,
        USERS,
    )
}
"""The tables of a database. The last three are optional."""

FEED_LAYOUTS = {
    "country": COUNTRIES,
    "league": LEAGUES.reordered("league_name"),
    "stadium": STADIUMS,
    "position": POSITIONS,
    "coach": COACHES,
    "club": CLUBS,
    "player": RAW_PLAYERS,
    "marketvalue": MARKET_VALUES,
    "match": MATCHES.reordered("league_id"),
    "transfer": TRANSFERS,
    "seasonperformance": SEASON_PERFORMANCES,
    "matchperformance": MATCH_PERFORMANCES,
    "user": USERS,
}
"""CSV feed layouts. Column order determines the order in which validation errors are reported."""

FEED_BY_TABLE = {PLAYERS.name: "player"} | {
    layout.name: feed for feed, layout in FEED_LAYOUTS.items()
}

CSV_LINES = Layout(
    "csv_lines",
    (
        _id("line_id"),
        _text("feed", None),
        _text("file_name", None),
        _text("line_text", None),
    ),
    key=("line_id",),
)


def _request_fields() -> tuple[Field, ...]:
    """Return the fields a request can set: all columns of editable tables, except those that are always derived."""
    derived = {"home_result", "away_result", "old_club_id"}
    editable = [
        layout
        for layout in STORED_LAYOUTS.values()
        if layout not in (STADIUMS, COUNTRIES, POSITIONS, USERS)
    ]
    fields = {field.name: field for layout in editable for field in layout.fields}
    return tuple(
        Field(f.name, f.kind, f.sql_type)
        for f in fields.values()
        if f.name not in derived
    )


REQUESTS = Layout(
    "admin_requests",
    (_id("request_id"), _text("kind", None), *_request_fields()),
    key=("request_id",),
)
FOLLOWUPS = replace(REQUESTS, name="admin_followups")

INPUT_LAYOUTS = (REQUESTS, FOLLOWUPS, CSV_LINES)
"""Input tables stored alongside a database."""


def foreign_keys(tables: Container[str]) -> list[ForeignKey]:
    """Return the foreign keys whose child and parent are both among the given stored tables."""
    return [
        ForeignKey(child, field, STORED_LAYOUTS[field.parent])
        for child in STORED_LAYOUTS.values()
        for field in child.fields
        if field.parent and child.name in tables and field.parent in tables
    ]
