"""Request normalisation and validation against the stored tables.

A batch of requests is a DataFrame with columns from the target table and a unique ``request_id`` that
defines the processing order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.football import match_results
from pitchframe.functions.rules import any_of, business_rule_violation, domain_violation
from pitchframe.functions.text import (
    blank_to_null,
    collate_field,
    collate_key,
    normalise_choice,
)
from pitchframe.operators.joins import flag_matched, lookup_join
from pitchframe.plans.changes.narrowing import prefilter_by_ids
from pitchframe.schema import MATCHES, Field, FieldKind, Layout, Tables, foreign_keys


def apply_defaults(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in fields if field.name not in requests.columns]
    return requests.withColumns(
        {f.name: F.lit(f.default).cast(f.sql_type) for f in missing_fields}
    )


def validate_requests(
    tables: Tables, layout: Layout, requests: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Normalise the ``fields`` of each request and add validation result columns.

    ``fault`` is the first violated rule. ``orphan`` is true if a foreign key references a missing
    parent row.
    """
    requests = apply_defaults(requests, fields)
    input_types = dict(requests.dtypes)
    out_of_range = any_of(
        F.isnotnull(field.name) & normalize_field(field).isNull()
        for field in fields
        if field.sql_type not in ("string", input_types[field.name])
    )
    df = requests.select(
        "request_id",
        *({"kind"} & set(input_types)),
        *(normalize_field(field).alias(field.name) for field in fields),
        F.when(out_of_range, "out_of_range").alias("fault"),
    )
    if layout is MATCHES:
        df = df.withColumns(match_results())

    orphan_conditions, temp_columns = [], []
    for fk in foreign_keys([*tables, layout.name]):
        if fk.child is layout and fk.field in fields:
            temp_columns.append(f"{fk.field.name}_found")
            parent_key = collate_key(fk.parent, fk.parent.key)
            parent_df = prefilter_by_ids(
                tables, fk.parent.name, fk.parent.key[0], requests, fk.field.name
            )
            df = flag_matched(
                df, [collate_field(fk.field)], parent_df, parent_key, temp_columns[-1]
            )
            orphan_conditions.append(
                F.isnotnull(fk.field.name) & ~F.col(temp_columns[-1])
            )
    violation = F.coalesce(
        "fault", domain_violation(fields), business_rule_violation(layout)
    )
    return df.withColumns(
        {"fault": violation, "orphan": any_of(orphan_conditions)}
    ).drop(*temp_columns)


def flag_existing_keys(
    df: DataFrame, target_df: DataFrame, layout: Layout, *lookup_columns: str
) -> DataFrame:
    """Add a ``stored`` flag for keys that exist in ``target_df``, plus the matching row's ``lookup_columns``."""
    join_key = collate_key(layout, layout.key)
    df = lookup_join(
        df,
        join_key,
        target_df,
        join_key,
        stored=F.lit(True),
        **{name: name for name in lookup_columns},
    )
    return df.withColumn("stored", F.isnotnull("stored"))


def normalize_field(field: Field) -> Column:
    """Return an expression that converts a request field to its stored representation."""
    if field.kind is FieldKind.TEXT:
        return blank_to_null(field.name)
    if field.kind is FieldKind.CHOICE:
        text = blank_to_null(field.name)
        return F.coalesce(normalise_choice(text, field.choices), text)
    return F.col(field.name).try_cast(field.sql_type)
