"""Entry points for read-only data quality checks on the database in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe.plans.quality import consistency, integrity
from pitchframe.sources.database import Database


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every stored table."""
    return integrity.row_counts(Database.open(spark, data_dir))


def id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's ids in the range reserved for replays, and report the next id for a batch insert."""
    return integrity.id_ranges(Database.open(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that have no matching parent row."""
    return integrity.missing_parents(Database.open(spark, data_dir))


def check_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that a change request could not have produced, with the rule each one violates."""
    return integrity.broken_rules(Database.open(spark, data_dir))


def check_transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfers that are inconsistent with the player's previous transfer or current club."""
    return consistency.find_broken_transfer_chains(Database.open(spark, data_dir))


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate players stored under different player ids."""
    return consistency.duplicate_players(Database.open(spark, data_dir))


def duplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transfers stored under different transfer ids."""
    return consistency.duplicate_transfers(Database.open(spark, data_dir))


def check_coach_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List club-coach pairs where only one side references the other."""
    return consistency.find_inconsistent_coach_assignments(
        Database.open(spark, data_dir)
    )


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's match records with their reported season totals."""
    return consistency.reconcile_season_totals(Database.open(spark, data_dir))
