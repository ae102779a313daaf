"""Row-level validation rules. Each returns a rejection reason, or null if the row passes."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.schema import MATCHES, SEASON_PERFORMANCES, TRANSFERS, Field, Layout

# Season counter columns in validation order; only the first negative one is reported.
COUNTER_COLUMNS = ("goal_count", "assist_count", "appearance_count", "play_time")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(F.isnull(column) for column in columns)


def same_team() -> Column:
    return F.when(F.col("home_team_id") == F.col("away_team_id"), "same_team")


def negative_fee() -> Column:
    return F.when(F.col("transfer_fee") < 0, "negative_fee")


def negative_counter() -> Column:
    return F.coalesce(
        *(
            F.when(F.col(counter) < 0, f"negative_{counter}")
            for counter in COUNTER_COLUMNS
        )
    )


_BUSINESS_RULES = {
    MATCHES.name: same_team,
    TRANSFERS.name: negative_fee,
    SEASON_PERFORMANCES.name: negative_counter,
}


def business_rule_violation(layout: Layout) -> Column:
    """Return the rejection reason if a row violates its table's business rule, otherwise null."""
    rule = _BUSINESS_RULES.get(layout.name)
    return rule() if rule else F.lit(None).cast("string")


def domain_violation(fields: Sequence[Field]) -> Column:
    """Validate typed values and return the first violation: ``missing_value``, ``too_long`` or ``bad_choice``."""
    return (
        F.when(any_null(f.name for f in fields if f.required), "missing_value")
        .when(
            any_of(F.length(f.name) > f.max_length for f in fields if f.max_length),
            "too_long",
        )
        .when(
            any_of(~F.col(f.name).isin(*f.choices) for f in fields if f.choices),
            "bad_choice",
        )
    )
