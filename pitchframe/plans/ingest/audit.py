"""Audit a delivery against the declared layouts before it is loaded.

The audit reports problems in the raw files to the sender, so it does no cleansing: fields stay untrimmed
strings, enum values must match exactly and keys are compared verbatim. Malformed records are excluded.
All checks share a single scan of the records, which emits only their keys and their invalid fields.
"""

from operator import attrgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions import parsing
from pitchframe.operators.joins import aggregate_for_skew_join, union_all
from pitchframe.plans.ingest.cells import (
    CellSource,
    cells,
    column_cell_source,
    lookup_layout_metadata,
    key_cell_source,
)
from pitchframe.schema import FieldKind
from pitchframe.sources.delivery import Delivery
from pitchframe.sources.scratch import materialize

MAX_SAMPLES = 5
MAX_LONG_TEXT_SAMPLES = 3

_ISSUE_KEY = ["feed", "check_name", "column_name"]
_KEY_CHECKS = {"primary_key": attrgetter("key"), "unique_key": attrgetter("unique")}
_MALFORMED = "broken"


def sample_bad_values(delivery: Delivery) -> DataFrame:
    """Return the first invalid records and the total count for each failed null, type, enum or length check.

    Samples for an enum check are deduplicated by value.
    """
    samples = _sample_violations(
        _find_violations(delivery, column_cell_source(delivery, trim=False))
    )
    return samples.select(
        "feed", "column_name", "check_name", "line_id", "bad_value", "bad_count"
    )


def find_duplicate_keys(delivery: Delivery) -> DataFrame:
    """Return every record whose primary or unique key is duplicated within its feed, using null-safe equality."""
    key_cells = cells(delivery, *_key_cell_sources(delivery)).filter("delivered")
    key_cells = materialize(key_cells.select("feed", "kind", "value", "line_id"))
    join_keys = ["feed", "kind", "value"]
    groups = aggregate_for_skew_join(
        key_cells, join_keys, first_line_id=F.min("line_id"), group_size=F.count("*")
    )
    duplicates = key_cells.join(groups.filter("group_size > 1"), join_keys)
    return duplicates.selectExpr(
        "feed", "kind AS check_name", "line_id", "first_line_id", "group_size"
    )


def find_issues(delivery: Delivery) -> DataFrame:
    """Return one row per failed check, with ``bad_count`` and ``samples`` of the first line ids and values."""
    return _aggregate_issues(delivery, _find_all_violations(delivery))


def audit_feeds(delivery: Delivery) -> tuple[DataFrame, DataFrame]:
    """Return a status summary for each feed, and the underlying issues.

    The status is MISSING FILE if the feed has no file, READ ERROR if a record is malformed, FAIL if the feed
    has an issue, and PASS otherwise.
    """
    violations = _find_all_violations(delivery)
    issues = materialize(_aggregate_issues(delivery, violations))
    metrics = union_all(
        [
            delivery.feed_names(),
            delivery.headers.selectExpr("feed", "1 AS file_count", "record_count"),
            violations.filter(F.col("check_name") == _MALFORMED).selectExpr(
                "feed", "records AS broken_count"
            ),
            issues.selectExpr("feed", "1 AS issue_count"),
        ]
    )
    return (
        _summarize_feed_statuses(
            metrics.groupBy("feed").agg(
                *(F.sum(name).alias(name) for name in metrics.columns[1:])
            )
        ),
        issues,
    )


def _summarize_feed_statuses(counts: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("file_count") == 0, "MISSING FILE")
        .when(F.col("broken_count") > 0, "READ ERROR")
        .when(F.col("issue_count") > 0, "FAIL")
        .otherwise("PASS")
    )
    was_read = F.col("status").isin("FAIL", "PASS")
    statuses = (
        counts.fillna(0)
        .withColumn("status", status)
        .select(
            "feed",
            "status",
            "file_count",
            F.when(was_read, F.col("record_count")).alias("record_count"),
            F.when(was_read, F.col("issue_count"))
            .otherwise(1)
            .cast("int")
            .alias("issue_count"),
        )
    )
    # There is only one status per declared feed, so it is safe to collect them into a single row.
    return statuses.agg(
        F.collect_list(F.struct("*")).alias("verdicts"),
        F.count_if(F.col("status") == "PASS").cast("int").alias("feeds_passed"),
    ).select(F.inline(F.sort_array("verdicts")), "feeds_passed")


def _find_header_issues(delivery: Delivery) -> DataFrame:
    """Find declared columns missing from any file header, and undeclared columns present in any."""
    expected = lookup_layout_metadata(delivery, "string", lambda layout: layout.columns)
    differences = F.create_map(
        F.lit("missing_columns"),
        F.array_except(expected, "names"),
        F.lit("extra_columns"),
        F.array_except("names", expected),
    )
    return (
        delivery.headers.select(
            "feed", F.explode(differences).alias("check_name", "names")
        )
        .select("feed", "check_name", F.explode("names").alias("name"))
        .groupBy("feed", "check_name")
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .select(
            "feed",
            "check_name",
            F.array_join("names", ",").alias("column_name"),
            F.size("names").cast("bigint").alias("bad_count"),
        )
    )


def _aggregate_issues(delivery: Delivery, violations: DataFrame) -> DataFrame:
    samples = F.sort_array(F.collect_list(F.struct("line_id", "bad_value"))).alias(
        "samples"
    )
    return union_all(
        [
            _find_header_issues(delivery),
            _sample_violations(violations)
            .groupBy(*_ISSUE_KEY, "bad_count")
            .agg(samples),
        ]
    )


def _key_cell_sources(delivery: Delivery) -> list[CellSource]:
    return [
        key_cell_source(delivery, check_name, get_key_columns)
        for check_name, get_key_columns in _KEY_CHECKS.items()
    ]


def _find_all_violations(delivery: Delivery) -> DataFrame:
    return _find_violations(
        delivery, column_cell_source(delivery, trim=False), *_key_cell_sources(delivery)
    )


def _find_violations(delivery: Delivery, *sources: CellSource) -> DataFrame:
    """Return each violation with its ``bad_value``, first ``line_id`` and number of ``records``.

    All occurrences of an invalid enum value or a duplicate key are grouped into one violation, as are all
    malformed records of a feed.
    """
    check_name = F.col("check_name")
    line_group_key = F.when(
        ~check_name.isin("enum", _MALFORMED, *_KEY_CHECKS), F.col("line_id")
    ).alias("own_line")
    grouped = _filter_candidate_violations(cells(delivery, *sources)).groupBy(
        *_ISSUE_KEY, "bad_value", line_group_key
    )
    counts = grouped.agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("records")
    )
    return materialize(
        counts.filter(~check_name.isin(*_KEY_CHECKS) | (F.col("records") > 1)).drop(
            "own_line"
        )
    )


def _filter_candidate_violations(all_cells: DataFrame) -> DataFrame:
    """Keep delivered fields that fail a check, all key cells and malformed records."""
    checks = {
        "int": ([FieldKind.INTEGER], parsing.is_whole_number("trimmed")),
        "decimal": ([FieldKind.DECIMAL], parsing.is_number("trimmed")),
        "date": (
            [FieldKind.DATE, FieldKind.WORDED_DATE],
            parsing.to_any_date("trimmed").isNotNull(),
        ),
        "bool": ([FieldKind.BOOL], parsing.to_bool("trimmed").isNotNull()),
        "enum": ([FieldKind.CHOICE], F.expr("array_contains(choices, value)")),
        "max_length": ([FieldKind.TEXT], F.expr("length(value) <= max_length")),
    }
    is_malformed = F.isnull("name")
    is_key = F.col("kind").isin(*_KEY_CHECKS)
    is_null = F.isnull("value")
    check_name = (
        F.when(is_malformed, _MALFORMED)
        .when(is_key, F.col("kind"))
        .when(is_null, "not_null")
    )
    is_valid = (
        F.when(is_malformed | is_key, False)
        .when(~F.col("delivered"), True)
        .when(is_null, ~F.col("required"))
    )
    for name, (kinds, predicate) in checks.items():
        matches_kind = F.col("kind").isin([kind.value for kind in kinds])
        check_name = check_name.when(matches_kind, name)
        is_valid = is_valid.when(matches_kind, predicate)
    candidates = all_cells.withColumn("trimmed", F.trim("value")).filter(~is_valid)
    return candidates.select("feed", check_name, "name", "line_id", "value").toDF(
        *_ISSUE_KEY, "line_id", "bad_value"
    )


def _sample_violations(violations: DataFrame) -> DataFrame:
    """Return the first violations of each issue, with the issue's total record count as ``bad_count``."""
    violations = violations.filter(F.col("check_name") != _MALFORMED)
    return _limit_per_issue(violations).join(
        violations.groupBy(*_ISSUE_KEY).agg(F.sum("records").alias("bad_count")),
        _ISSUE_KEY,
    )


def _limit_per_issue(violations: DataFrame) -> DataFrame:
    """Keep the first rows of each issue. Each task applies the limit locally, which bounds the shuffle size."""
    row_number = F.row_number().over(Window.partitionBy(*_ISSUE_KEY).orderBy("line_id"))
    return (
        violations.withColumn("place", row_number)
        .filter(F.col("place") <= MAX_SAMPLES)
        .filter(
            (F.col("check_name") != "max_length")
            | (F.col("place") <= MAX_LONG_TEXT_SAMPLES)
        )
        .drop("place")
    )
