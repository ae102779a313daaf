"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitchframe.sources.files import FileSystem

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_KEY} to a folder that every executor can read and write."
        )
    return tempfile.gettempdir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory, which is deleted on exit."""
    return f"{_scope_folder.get() or _get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Like ``new_scratch_path``, but for data that must outlive the current ``scratch_scope``."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so they don't accumulate during a long run."""
    run_folder = _get_or_create_run_folder(spark)
    with FileSystem(spark, run_folder).folder_for_block(run_folder, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, using the ``spark`` session if given.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column pruning,
    and Spark knows the table's actual size when it decides whether to broadcast it. The ``partition_by``
    columns move to the end of the schema, and filters on them use partition pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


def _get_or_create_run_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, parent)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = FileSystem(spark, parent).folder_until_exit(
                parent, "pitchframe"
            )
        return _run_folders[run_key]
