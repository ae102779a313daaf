"""Job entry point for optimising the storage layout of the database in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from pitchframe import session
from pitchframe.plans.storage import organize
from pitchframe.sources.database import Database


def organize_for_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Bucket and sort all tables without changing their data, and report the scan reduction for id and name lookups.

    The new version is written to ``out_dir``, which may equal ``data_dir``; omit it for a dry run. Later
    updates preserve the bucketing and sort order. Rerun the job when the tables have grown severalfold.
    """
    database = Database.open(spark, data_dir).continued_in(out_dir)
    return organize.organize(database, bucket_rows or session.get_bucket_rows(spark))[
        organize.GAINS_TABLE
    ]
