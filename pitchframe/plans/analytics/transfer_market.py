"""Club transfer balances and graph analytics on the transfer network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.operators.graph import connected_components, page_rank
from pitchframe.operators.joins import lookup_aggregates
from pitchframe.schema import Tables
from pitchframe.sources.scratch import materialize

DAMPING_FACTOR = 0.85


def filter_by_existing_clubs(
    tables: Tables, df: DataFrame, *club_columns: str
) -> DataFrame:
    """Keep rows where every column in ``club_columns`` references an existing club."""
    for column in club_columns:
        df = df.join(
            tables["clubs"].select(F.col("club_id").alias(column)), column, "left_semi"
        )
    return df


def club_transfer_balance(tables: Tables) -> DataFrame:
    """Aggregate arrivals, departures and fees by club and year, deduplicating transfers that differ only by id."""
    sides = "inline(array(struct(new_club_id, true), struct(old_club_id AS new_club_id, false))) AS (club_id, arrives)"
    transfers = tables["transfers"].drop("transfer_id").distinct()
    yearly_totals = (
        transfers.selectExpr(
            "year(transfer_date) AS transfer_year",
            "coalesce(transfer_fee, 0) AS fee",
            sides,
        )
        .groupBy("club_id", "transfer_year")
        .agg(
            F.expr("count_if(arrives) AS arrivals"),
            F.expr("count_if(NOT arrives) AS departures"),
            F.expr("sum(if(arrives, fee, 0)) AS spent"),
            F.expr("sum(if(arrives, 0, fee)) AS received"),
        )
    )
    # After aggregation, each club's window partition has only one row per year.
    balance = F.sum(F.col("received") - F.col("spent")).over(
        Window.partitionBy("club_id").orderBy("transfer_year")
    )
    return filter_by_existing_clubs(tables, yearly_totals, "club_id").withColumn(
        "running_balance", balance.cast("decimal(25,2)")
    )


def compute_club_pagerank(tables: Tables, iterations: int) -> DataFrame:
    """Compute PageRank on the transfer graph, with edges directed from seller to buyer. Scores sum to 1."""
    scores = page_rank(
        _build_nodes(tables), _build_edges(tables), iterations, DAMPING_FACTOR
    )
    return scores.withColumnRenamed("node", "club_id")


def find_club_trading_groups(tables: Tables) -> DataFrame:
    """Find the connected components of the transfer graph, each identified by its lowest club id."""
    clubs = materialize(
        connected_components(_build_nodes(tables), _build_edges(tables))
    )
    clubs = lookup_aggregates(
        clubs, clubs, ["component"], group_id=F.min("node"), group_size=F.count("*")
    )
    return clubs.selectExpr("node AS club_id", "group_id", "group_size")


def _build_nodes(tables: Tables) -> DataFrame:
    return tables["clubs"].selectExpr("club_id AS node")


def _build_edges(tables: Tables) -> DataFrame:
    """Build directed edges between existing clubs, weighted by transfer count and excluding self-loops."""
    transfers = (
        tables["transfers"]
        .selectExpr("old_club_id AS source", "new_club_id AS target")
        .filter("source <> target")
    )
    edges = transfers.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return filter_by_existing_clubs(tables, edges, "source", "target")
