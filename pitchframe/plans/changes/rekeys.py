"""Update primary keys and cascade the changes to referencing rows."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.rules import any_null, domain_violation
from pitchframe.functions.text import collate_field
from pitchframe.operators.joins import flag_matched, lookup_aggregates
from pitchframe.plans.changes.change import NOT_FOUND, Change, get_request_kind
from pitchframe.plans.changes.referential import (
    links_to,
    renumber_rows,
    with_child_counts,
)
from pitchframe.schema import STORED_LAYOUTS, Tables
from pitchframe.sources.scratch import materialize


def rekey_rows(tables: Tables, name: str, requests: DataFrame) -> Change:
    """Update a single-column primary key to the value in ``new_<key>``, cascading to all foreign keys.

    All changes are applied simultaneously, so the new key must be unused before the batch, and a request gets
    the status ``conflict`` if an earlier valid one has the same old or new key. The outcomes report the number
    of referencing rows updated in ``<table>_rows``.
    """
    layout = STORED_LAYOUTS[name]
    existing = tables[name]
    (old_column,) = layout.key
    new_column = f"new_{old_column}"
    old_key = [collate_field(layout[old_column])]
    new_key = [collate_field(layout[old_column], new_column)]

    df = flag_matched(
        requests.select("request_id", old_column, new_column),
        old_key,
        existing,
        old_key,
        "stored",
    )
    df = flag_matched(df, new_key, existing, old_key, "taken")
    validation_error = F.coalesce(
        F.when(any_null([old_column, new_column]), "missing_value"),
        domain_violation([replace(layout[old_column], name=new_column)]),
        F.when(~F.col("stored"), NOT_FOUND),
        F.when(F.col("taken"), "duplicate_key"),
    )
    df = materialize(df.withColumn("fault", validation_error))

    valid_requests = df.filter("fault IS NULL")
    df = lookup_aggregates(df, valid_requests, old_key, first_from=F.min("request_id"))
    df = lookup_aggregates(df, valid_requests, new_key, first_to=F.min("request_id"))
    status = F.expr(
        "coalesce(fault, if(least(first_from, first_to) < request_id, 'conflict', 'rekeyed'))"
    )

    fk_groups = defaultdict(list)
    for fk in links_to(tables, layout):
        fk_groups[f"{fk.child.name}_rows"].append(fk)
    df = with_child_counts(df.withColumn("status", status), tables, layout, fk_groups)
    counts = (
        f"if(status = 'rekeyed', {column}, 0) AS {column}" for column in fk_groups
    )
    kind = f"'{get_request_kind('rekey', name)}' AS kind"
    outcomes = materialize(
        df.selectExpr("request_id", kind, "status", old_column, new_column, *counts)
    )

    mapping = outcomes.filter("status = 'rekeyed'").selectExpr(
        f"{old_column} AS old_key", f"{new_column} AS new_key"
    )
    affected = {
        fks[0].child.name: F.col(column) > 0 for column, fks in fk_groups.items()
    }
    return Change(
        outcomes,
        renumber_rows(tables, layout, mapping),
        frees_ids_of=[name],
        only_if=affected,
    )
