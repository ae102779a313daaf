"""Parse feed records into string columns and cast them to typed rows."""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.csv import extract_fields
from pitchframe.functions.parsing import to_declared_type
from pitchframe.operators.joins import first_per_key
from pitchframe.plans.ingest.cells import cells, column_cell_source
from pitchframe.schema import FEED_LAYOUTS, Field, FieldKind, Layout
from pitchframe.sources.delivery import Delivery

REJECT_COLUMNS = ("line_id", "feed", "file_name", "column_name", "reason", "line_text")

# Rejection reason for each field kind. An invalid CHOICE value becomes null instead of being rejected.
_CAST_FAILURE_REASONS = {
    FieldKind.INTEGER: "bad_integer",
    FieldKind.DECIMAL: "bad_decimal",
    FieldKind.DATE: "bad_date",
    FieldKind.WORDED_DATE: "bad_date",
    FieldKind.BOOL: "bad_bool",
    FieldKind.TEXT: "too_long",
}


def scan_raw(delivery: Delivery, feed: str) -> DataFrame:
    """Return the declared columns of well-formed records as untrimmed strings, with null markers read as null."""
    columns = (
        f"texts[{position}] AS {name}"
        for position, name in enumerate(FEED_LAYOUTS[feed].columns)
    )
    return (
        _with_text_columns(delivery, feed, trim=False)
        .filter("fields IS NOT NULL")
        .selectExpr("line_id", *columns)
    )


def parse_records(delivery: Delivery, feed: str) -> DataFrame:
    """Return every record with typed values and, if it is invalid, a rejection ``reason``.

    A column missing from a file's header takes its default value; an empty field stays null.
    """

    def text_or_default_sql(position: int, field: Field) -> str:
        default = "NULL" if field.default is None else f"'{field.default}'"
        return (
            f"if(indexes[{position}] < 0, {default}, texts[{position}]) AS {field.name}"
        )

    layout = FEED_LAYOUTS[feed]
    metadata_columns = ("line_id", "feed", "file_name", "line_text")
    records = _with_text_columns(delivery, feed, trim=True)
    records = records.selectExpr(
        *metadata_columns,
        "fields IS NULL AS broken",
        *starmap(text_or_default_sql, enumerate(layout.fields)),
    )
    return coerce_types(records, layout).selectExpr(
        *metadata_columns,
        "if(broken, NULL, column_name) AS column_name",
        "if(broken, 'broken', reason) AS reason",
        *layout.columns,
    )


def coerce_types(df: DataFrame, layout: Layout) -> DataFrame:
    """Cast a layout's columns from strings, adding ``column_name`` and ``reason`` for each row's first error."""
    text_columns = {f"{name}_text": F.col(name) for name in layout.columns}
    typed_columns = {
        field.name: to_declared_type(field.name, field) for field in layout.fields
    }
    return (
        df.withColumns({**text_columns, **typed_columns})
        .withColumn(
            "fault",
            F.coalesce(
                *(
                    _field_error_expr(f)
                    for f in layout.fields
                    if f.kind in _CAST_FAILURE_REASONS
                )
            ),
        )
        .select(*df.columns, "fault.*")
    )


def find_invalid_records(delivery: Delivery) -> DataFrame:
    """Return the invalid records of all feeds, with their raw text and first validation error."""
    fields_by_type = {
        (field.kind, field.sql_type): field
        for feed in delivery.feeds
        for field in FEED_LAYOUTS[feed].fields
    }
    reason = (
        F.when(F.isnull("place"), "broken")
        .when(F.isnull("value"), F.when(F.col("required"), "missing_value"))
        .when(
            F.expr("length(value) > max_length"), _CAST_FAILURE_REASONS[FieldKind.TEXT]
        )
    )
    for (kind, sql_type), field in fields_by_type.items():
        if kind not in (FieldKind.TEXT, FieldKind.CHOICE):
            cast_error = F.when(
                to_declared_type("value", field).isNull(), _CAST_FAILURE_REASONS[kind]
            )
            reason = reason.when(
                F.expr(f"kind = '{kind}' AND sql_type = '{sql_type}'"), cast_error
            )
    checked_cells = cells(delivery, column_cell_source(delivery, trim=True)).withColumn(
        "reason", reason
    )
    errors = checked_cells.filter("reason IS NOT NULL")
    return first_per_key(
        errors.withColumnRenamed("name", "column_name"), ["line_id"], "place"
    ).select(*REJECT_COLUMNS)


def _with_text_columns(delivery: Delivery, feed: str, trim: bool) -> DataFrame:
    """Return the feed's records with the header index and string value of each declared column."""
    indexes = F.expr(
        f"transform(array{tuple(FEED_LAYOUTS[feed].columns)}, n -> int(array_position(names, n)) - 1)"
    )
    records = delivery.of_feed(feed).records(indexes=indexes)
    return records.withColumn("texts", extract_fields("fields", "indexes", trim))


def _field_error_expr(field: Field) -> Column:
    def error_struct_sql(reason: str) -> str:
        return f"named_struct('column_name', '{field.name}', 'reason', '{reason}')"

    return F.expr(
        f"""
        CASE WHEN {field.name}_text IS NULL THEN {error_struct_sql("missing_value") if field.required else "NULL"}
             WHEN {field.name} IS NULL THEN {error_struct_sql(_CAST_FAILURE_REASONS[field.kind])} END"""
    )
