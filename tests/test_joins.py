import pytest
from pyspark.sql import functions as F

from pitchframe.operators.joins import (
    first_per_key,
    filter_by_ids,
    lookup_join,
    lookup_aggregates,
)
from pitchframe.plans.reports.sql_functions import call_report, register_sql_functions
from pitchframe.sources.scratch import materialize
from tests.support import make_tables, collect_rows


@pytest.fixture
def skewed(spark, configure):
    """Lower the AQE skew thresholds to a few kilobytes and return a DataFrame with key 0 in a third of its rows."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    return materialize(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )
    )


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_lookup_join_supports_self_join(spark):
    people_df = spark.createDataFrame(
        [(0, None, "a"), (1, 0, "b"), (2, 9, "c")], "id long, boss long, name string"
    )
    result = lookup_join(people_df, ["boss"], people_df, ["id"], boss_name="name")
    assert sorted(collect_rows(result, "name", "boss_name")) == [
        ("a", None),
        ("b", "a"),
        ("c", None),
    ]


def test_lookup_aggregates_uses_skew_join_for_hot_key(skewed, capsys):
    result = lookup_aggregates(skewed, skewed, ["key"], size=F.count("*"))
    assert "skew=true" in get_executed_plan(result, capsys)
    assert sorted(collect_rows(result.groupBy("size").count())) == [
        (1, 40_000),
        (20_000, 20_000),
    ]


def test_filter_by_ids_uses_skew_join_for_large_id_set(skewed, capsys):
    assert "skew=true" in get_executed_plan(
        filter_by_ids(skewed, skewed, "key"), capsys
    )


def test_first_per_key_deduplicates_before_shuffle(skewed, capsys):
    assert "Partial" in get_executed_plan(
        first_per_key(skewed, ["key"], F.desc("id")), capsys
    )


def test_sql_reports_use_skew_join_and_two_stage_top_n(spark, skewed, capsys):
    tables = make_tables(spark, leagues=[(0, "Cup", "25/26")])
    columns_by_table = {
        "stadiums": ["id AS stadium_id", "'Park' AS stadium_name"],
        "clubs": ["id AS club_id", "string(id) AS club_name", "key AS stadium_id"],
        "players": ["id AS player_id"],
        "season_performances": [
            "id AS player_id",
            "0L AS league_id",
            "int(id) AS goal_count",
        ],
    }
    for name, columns in columns_by_table.items():
        tables[name] = materialize(
            tables[name].unionByName(
                skewed.selectExpr(*columns), allowMissingColumns=True
            )
        )
    register_sql_functions(spark, tables)

    assert "skew=true" in get_executed_plan(
        call_report(spark, "stadium_stats", "park"), capsys
    )
    top_scorers_df = call_report(spark, "top_scorers", "cup", "25/26", 2_000)
    assert collect_rows(top_scorers_df, "goal_count") == [
        (goals,) for goals in range(59_999, 57_999, -1)
    ]
    upstream_plan = get_executed_plan(top_scorers_df, capsys).partition(
        "Exchange SinglePartition"
    )[2]
    assert (
        "place_in_heat" in upstream_plan.partition("<= 2000")[0].rpartition("Filter")[2]
    )
