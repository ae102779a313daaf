"""Helpers for building test tables and comparing results. All names and records in the tests are synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitchframe.cli import JOBS
from pitchframe.schema import (
    COUNTRIES,
    CSV_LINES,
    POSITIONS,
    REQUESTS,
    STORED_LAYOUTS,
    USERS,
)

LAYOUTS = {**STORED_LAYOUTS, REQUESTS.name: REQUESTS, CSV_LINES.name: CSV_LINES}
FOOTBALL_TABLES = [
    name
    for name, layout in STORED_LAYOUTS.items()
    if layout not in (COUNTRIES, POSITIONS, USERS)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (4, 5, 15)
    },
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples of leading column values. Omitted columns are null."""
    layout = LAYOUTS[table_name]
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.sql_type]) for field in layout.fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(layout.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_tables(spark: SparkSession, **rows_by_table: Iterable) -> dict[str, DataFrame]:
    """Build DataFrames for all football tables and any extra tables given. Tables default to empty."""
    return {
        name: make_df(spark, name, rows_by_table.get(name, []))
        for name in {*FOOTBALL_TABLES, *rows_by_table}
    }


def write_tables(folder: Path, **rows_by_table: Iterable) -> str:
    """Write a test database as Parquet files and return its path. Tables default to empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*FOOTBALL_TABLES, REQUESTS.name, CSV_LINES.name, *rows_by_table}:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_requests(*requests: Mapping, **shared: object) -> list[dict]:
    """Build requests with sequential IDs starting at 1, using ``shared`` as default field values."""
    return [
        {"request_id": request_id, **shared, **request}
        for request_id, request in enumerate(requests, start=1)
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or ["*"]).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_column(df: DataFrame, column: str) -> list:
    return [row[0] for row in collect_rows(df, column)]


def collect_statuses(outcomes: DataFrame) -> list[str]:
    return [
        status for _, status in sorted(collect_rows(outcomes, "request_id", "status"))
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def plans_that_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with every physical plan executed in the block, including intermediate ones."""
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    plans, start_index = [], store.executionsCount()
    yield plans
    listener_bus.waitUntilEmpty()
    executions = store.executionsList()
    plans += [
        executions.apply(index).physicalPlanDescription()
        for index in range(start_index, executions.size())
    ]


class Scan(NamedTuple):
    """An executed Parquet scan's description, output row count and downstream operators, nearest first."""

    description: str
    rows: int
    consumers: list[str]


@contextmanager
def scans_that_run(spark: SparkSession) -> Iterator[list[Scan]]:
    """Yield a list populated on exit with every Parquet scan executed in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    with plans_that_run(spark) as plans:
        scans = []
        yield scans
    for execution in as_list(store.executionsList().takeRight(len(plans))):
        graph, metric_values = store.planGraph(
            execution.executionId()
        ), store.executionMetrics(execution.executionId())
        metric_values = {
            pair._1(): pair._2() for pair in as_list(metric_values.toSeq())
        }
        nodes = {node.id(): node for node in as_list(graph.allNodes())}
        consumer_ids = {edge.fromId(): edge.toId() for edge in as_list(graph.edges())}
        for node_id, node in nodes.items():
            if node.name().startswith("Scan parquet"):
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_list(node.metrics())
                }
                consumers = []
                while (node_id := consumer_ids.get(node_id)) is not None:
                    consumers.append(nodes[node_id].name())
                row_count = int(
                    metric_values.get(
                        accumulator_ids["number of output rows"], "0"
                    ).replace(",", "")
                )
                scans.append(Scan(node.desc(), row_count, consumers))


class ShuffleMetrics(NamedTuple):
    """An executed shuffle's description and number of records written."""

    description: str
    rows: int


@contextmanager
def shuffles_that_run(spark: SparkSession) -> Iterator[list[ShuffleMetrics]]:
    """Yield a list populated on exit with metrics for every shuffle executed in the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    with plans_that_run(spark) as plans:
        shuffles = []
        yield shuffles
    for execution in as_list(store.executionsList().takeRight(len(plans))):
        graph, metric_values = store.planGraph(
            execution.executionId()
        ), store.executionMetrics(execution.executionId())
        metric_values = dict(
            pair.partition(" -> ")[::2]
            for pair in metric_values.mkString("\t").split("\t")
        )
        for node in as_list(graph.allNodes()):
            if node.name() == "Exchange":
                write_metric = next(
                    m
                    for m in as_list(node.metrics())
                    if m.name() == "shuffle records written"
                )
                row_count = int(
                    metric_values.get(str(write_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )
                shuffles.append(ShuffleMetrics(node.desc(), row_count))


def run_sql(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(folder, sql)
    assert df.columns == expected_columns
    assert_same_rows(collect_rows(df), expected_rows)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has none."""
    module = f"{JOBS[job_name].__module__.rpartition('.')[0]}.duckdb_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
DELIVERY_JOBS = [
    name for name in JOBS_WITH_SQL if CSV_LINES.name in get_reference_sql(name)
]


def check_jobs_against_sql(
    subtests, spark: SparkSession, folder: Path | str, job_names: Iterable[str]
) -> None:
    """Check each job against its reference SQL in a subtest. Small jobs mostly wait, so they run concurrently."""

    def check_job(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, str(folder)), folder, get_reference_sql(name)
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_job, name) for name in job_names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()
