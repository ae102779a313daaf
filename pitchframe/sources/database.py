"""A versioned directory of Parquet tables with atomic multi-table commits.

The simplest database is a directory of ``<table>.parquet`` files or directories. Jobs never modify those.
They write new data files alongside them, then atomically commit a small version file that lists the
current paths of every table::

    data/<write>/<table>/part-*.parquet
    data/<write>/<large table>/bucket=7/part-*.parquet
    versions/000000001.json

Readers use the latest version, so they never see a partial commit, and an interrupted run leaves
only unreferenced files behind. Only one writer is supported at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.name_keys import NAME_KEY
from pitchframe.ids import REPLAY_IDS, IdRange
from pitchframe.operators.edits import SIGN_COLUMN, apply_materialised_edit
from pitchframe.schema import INPUT_LAYOUTS, STORED_LAYOUTS, Tables
from pitchframe.session import get_bucket_rows, map_concurrently, run_concurrently
from pitchframe.sources.arrangement import BucketSpec, plan_bucket_specs
from pitchframe.sources.files import FileSystem
from pitchframe.sources.scratch import new_scratch_path

VERSION_FILE_GLOB = "[0-9]*.json"

_DECLARED_LAYOUTS = {
    layout.name: layout for layout in (*STORED_LAYOUTS.values(), *INPUT_LAYOUTS)
}


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Paths inside the database directory are relative to it.

    ``next_ids`` holds id high-water marks, so the ids of deleted rows are not reused. ``reserved_ids`` is the range
    that only a replay may allocate. ``progress`` holds stream progress, committed atomically with the stream's tables.
    ``edits`` maps each table edited in this version to the path of its signed change rows. ``rewritten`` maps each
    table that this version rewrote without changing its data to its previous paths.
    """

    number: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    next_ids: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    reserved_ids: IdRange = REPLAY_IDS
    arrangements: dict[str, BucketSpec] = field(default_factory=dict)
    edits: dict[str, str] = field(default_factory=dict)
    rewritten: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        metadata = vars(cls()) | json.loads(text)
        bucket_specs = {
            name: BucketSpec(*values)
            for name, values in metadata["arrangements"].items()
        }
        return cls(
            **metadata
            | {
                "reserved_ids": IdRange(*metadata["reserved_ids"]),
                "arrangements": bucket_specs,
            }
        )


class Database(Mapping[str, DataFrame]):
    """An immutable snapshot of a database, mapping table names to DataFrames."""

    def __init__(self, spark: SparkSession, folder: str, version: Version):
        self.spark = spark
        self.folder = folder
        self.version = version
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, version_number: int | None = None
    ) -> "Database":
        """Open the latest version in ``folder``, or ``version_number`` if given. It must contain at least one table."""
        database = cls.open_or_create(spark, folder, version_number)
        if not database:
            raise FileNotFoundError(f"No finished tables in {folder}")
        return database

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        folder: str | None = None,
        version_number: int | None = None,
    ) -> "Database":
        """Like ``open``, but allow an empty database. Version 0 consists of the plain ``<table>.parquet`` tables.

        If ``folder`` is omitted, create a temporary database that lasts until the application exits.
        """
        folder = folder or new_scratch_path(spark, "database")
        fs = FileSystem(spark, folder)
        folder = fs.absolute(folder)
        if version_number is None:
            version_number = int(
                max(
                    fs.names(f"{folder}/versions", VERSION_FILE_GLOB), default="0"
                ).removesuffix(".json")
            )
        version = (
            Version.from_json(fs.read_text(_version_file_path(folder, version_number)))
            if version_number
            else Version()
        )
        for file_name in fs.names(folder, f"{{{','.join(_DECLARED_LAYOUTS)}}}.parquet"):
            name = file_name.removesuffix(".parquet")
            version.paths.setdefault(name, [file_name])
            version.schemas.setdefault(name, _DECLARED_LAYOUTS[name].ddl)
        return cls(spark, folder, version)

    def continued_in(self, folder: str | None) -> "Database":
        """Open the database in ``folder``, as a shallow clone of this one if it has no committed version.

        No data is copied: unmodified tables are still read from their original location.
        """
        target = Database.open_or_create(self.spark, folder)
        if target.version.number or target.folder == self.folder:
            return target
        names = [
            name
            for name in self
            if name not in [layout.name for layout in INPUT_LAYOUTS]
        ]
        version = Version(
            paths={name: self.paths(name) for name in names},
            schemas={name: self.version.schemas[name] for name in names},
            next_ids=self.version.next_ids,
            reserved_ids=self.version.reserved_ids,
            arrangements=self.version.arrangements,
        )
        return Database(self.spark, target.folder, version)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.as_stored(name).drop(NAME_KEY)
            if name in self.version.arrangements
            else self.as_stored(name)
        )

    def __contains__(self, name: object) -> bool:
        return name in self.version.paths

    def __iter__(self) -> Iterator[str]:
        return iter(self.version.paths)

    def __len__(self) -> int:
        return len(self.version.paths)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table, including any name key column. Files are listed once, so every step of a job sees the same files."""
        if name not in self._opened:
            paths = self.paths(name)
            bucket_spec = self.version.arrangements.get(name)
            df = (
                bucket_spec.read(self.spark, STORED_LAYOUTS[name], paths)
                if bucket_spec
                else self.rows_in(name, paths)
            )
            self._opened.setdefault(name, df)
        return self._opened[name]

    def paths(self, name: str) -> list[str]:
        """Return the Parquet files and directories that make up a table."""
        if name not in self:
            raise KeyError(f"No table {name} in {self.folder}")
        return list(map(self.absolute, self.version.paths[name]))

    def absolute(self, path: str) -> str:
        return path if ":" in path else f"{self.folder}/{path}"

    def rows_in(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read a subset of a table's paths."""
        schema = self.version.schemas.get(name) or _DECLARED_LAYOUTS[name].ddl
        return self.spark.read.schema(schema).parquet(*map(self.absolute, paths))

    def latest_edit(self, name: str) -> DataFrame:
        """Read the signed change rows that this version applied to a table. The table must be in ``edits``."""
        reader = self.spark.read.schema(
            f"{STORED_LAYOUTS[name].ddl}, {SIGN_COLUMN} int"
        )
        return reader.parquet(self.absolute(self.version.edits[name]))

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted table and bucket directories in ``data`` that this version doesn't reference.

        They are never deleted automatically, because streams and readers of older versions may still need them.
        """
        fs = FileSystem(self.spark, self.folder)
        referenced = {path for name in self for path in self.paths(name)}
        bucket_parents = {
            path.rpartition("/")[0]
            for name in self.version.arrangements
            for path in self.paths(name)
        }
        write_dirs = (
            f"{self.folder}/data/{write_id}"
            for write_id in fs.names(f"{self.folder}/data")
        )
        table_dirs = {
            f"{write_dir}/{table}"
            for write_dir in write_dirs
            for table in fs.names(write_dir)
        }
        bucket_dirs = {
            f"{parent}/{bucket}"
            for parent in table_dirs & bucket_parents
            for bucket in fs.names(parent, "*=*")
        }
        return sorted((table_dirs | bucket_dirs) - referenced - bucket_parents)

    def next_id(self, name: str) -> int:
        """Return the id after the highest one the table has ever used, or 1 if it has never had a row.

        Once a version has recorded a high-water mark, only row groups with ids at or above it are scanned.
        """
        id_col = F.col(STORED_LAYOUTS[name].generated_id)
        high_water_mark = self.version.next_ids.get(name)
        df = (
            self[name]
            if high_water_mark is None
            else self[name].filter(id_col >= high_water_mark)
        )
        max_id = df.agg(F.max(id_col)).first()[0]
        return self.version.next_ids.get(name, 1) if max_id is None else max_id + 1

    def next_ids(self, names: Iterable[str]) -> dict[str, int]:
        """Return the ``next_id`` of each given table that has a generated id column."""
        tables_with_ids = [
            name
            for name in names
            if name in STORED_LAYOUTS and STORED_LAYOUTS[name].generated_id
        ]
        return dict(
            zip(
                tables_with_ids,
                map_concurrently(self.spark, self.next_id, tables_with_ids),
            )
        )

    def publish(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        edit: Tables | None = None,
        *,
        derive: Mapping[str, Callable[["Database"], DataFrame]] | None = None,
        arrange: Mapping[str, BucketSpec] | None = None,
        rewrite_only: Iterable[str] = (),
        next_ids: Mapping[str, int] | None = None,
        reserved_ids: IdRange | None = None,
        progress: Mapping[str, int] | None = None,
        gather: int = 1,
    ) -> "Database":
        """Atomically commit table replacements, appends and edits, and return the new snapshot.

        An append writes only the new rows, compacted into one directory with those of the previous ``gather`` - 1
        versions. An edit applies signed change rows and rewrites only the affected buckets. Tables in ``derive`` are
        computed from the others after those are written, and are part of the same commit.

        Replaced tables use the bucket specs in ``arrange``, and an edit buckets a table that has outgrown a single
        bucket. All later writes preserve that bucketing. Streams skip the replaced tables in ``rewrite_only``, whose
        data the caller declares unchanged. Raises ``FileExistsError`` if another writer has committed since this
        version was opened.
        """
        replace, append, edit, arrange = (
            replace or {},
            append or {},
            edit or {},
            arrange or {},
        )
        if conflicts := [
            name
            for name, count in Counter([*replace, *append, *edit]).items()
            if count > 1
        ]:
            raise ValueError(f"Changed in two ways at once: {conflicts}")
        if not_replaced := arrange.keys() - replace.keys():
            raise ValueError(
                f"Only a table that is replaced can be arranged: {sorted(not_replaced)}"
            )
        for name, df in append.items():
            if name in self and sorted(df.dtypes) != sorted(self[name].dtypes):
                raise ValueError(
                    f"Can't append {df.dtypes} to {name}, which has {self[name].dtypes}"
                )

        overrides = {
            "number": self.version.number + 1,
            "reserved_ids": reserved_ids or self.version.reserved_ids,
        }
        overrides |= {
            "edits": {},
            "rewritten": {name: self.version.paths[name] for name in rewrite_only},
        }
        version = Version(**deepcopy(vars(self.version)) | overrides)
        version.arrangements.update(arrange)
        version.next_ids.update(next_ids or {})
        version.progress.update(progress or {})
        writer = _VersionWriter(Database(self.spark, self.folder, version))
        operations = (
            (writer.replace, replace),
            (partial(writer.append, gather=gather), append),
            (writer.edit, edit),
        )
        run_concurrently(
            self.spark,
            *(
                partial(op, *table)
                for op, tables in operations
                for table in tables.items()
            ),
        )
        for name, compute in (derive or {}).items():
            writer.replace(name, compute(writer.database))
        FileSystem(self.spark, self.folder).create_text(
            _version_file_path(self.folder, version.number),
            json.dumps(asdict(version), indent=1),
        )
        return Database(self.spark, self.folder, version)


def is_bucketed_by(tables: Tables, name: str, column: str) -> bool:
    """Return whether a table is bucketed by ``column``, so it can be grouped and joined on it without a shuffle."""
    return (
        isinstance(tables, Database)
        and name in tables.version.arrangements
        and STORED_LAYOUTS[name].lookups[0] == column
    )


class _VersionWriter:
    """Writes the tables of an uncommitted version and records their paths in that version."""

    def __init__(self, database: Database):
        self.database = database
        self._version = database.version
        self._files = FileSystem(database.spark, database.folder)
        self._data = f"data/{self._version.number:09d}-{uuid.uuid4().hex[:12]}"

    def replace(self, name: str, df: DataFrame) -> None:
        self._write(name, df, instead_of=self._paths(name))

    def append(self, name: str, df: DataFrame, gather: int) -> None:
        compaction_cutoff = f"data/{self._version.number + 1 - gather:09d}"
        to_compact = [
            path
            for path in self._paths(name)
            if path.startswith("data/") and path > compaction_cutoff
        ]
        self._write(
            name,
            (
                self.database.rows_in(name, to_compact).unionByName(df)
                if to_compact
                else df
            ),
            instead_of=to_compact,
        )

    def edit(self, name: str, changes: DataFrame) -> None:
        self._version.edits[name] = f"{self._data}/{name}-edit"
        changes.write.parquet(self.database.absolute(self._version.edits[name]))
        layout = STORED_LAYOUTS[name]
        changes = self.database.latest_edit(name)
        affected = self._paths(name)
        if bucket_spec := self._version.arrangements.get(name):
            affected = bucket_spec.folders_of(changes, layout, affected)
        elif layout.lookups:
            self._arrange_if_large(name)
        self._write(
            name,
            apply_materialised_edit(
                self.database.rows_in(name, affected), layout, changes
            ),
            instead_of=affected,
        )

    def _arrange_if_large(self, name: str) -> None:
        """Bucket a table that exceeds the per-bucket row limit. Skip the count if even its byte size is within the limit."""
        max_rows = get_bucket_rows(self.database.spark)
        paths = list(map(self.database.absolute, self._paths(name)))
        if (
            sum(FileSystem(self.database.spark, path).size(path) for path in paths)
            > max_rows
        ):
            if (row_count := self.database.rows_in(name, paths).count()) > max_rows:
                self._version.arrangements.update(
                    plan_bucket_specs({name: row_count}, max_rows)
                )

    def _write(self, name: str, df: DataFrame, instead_of: Iterable[str]) -> None:
        path = f"{self._data}/{name}"
        superseded = set(instead_of)
        if bucket_spec := self._version.arrangements.get(name):
            bucket_spec.write(df, STORED_LAYOUTS[name], self.database.absolute(path))
            new_paths = [
                f"{path}/{bucket}"
                for bucket in self._files.names(self.database.absolute(path), "*=*")
            ]
        else:
            df.write.parquet(self.database.absolute(path))
            new_paths = [path]
        retained_paths = [
            old_path for old_path in self._paths(name) if old_path not in superseded
        ]
        self._version.paths[name] = retained_paths + new_paths
        if not retained_paths:
            self._version.schemas[name] = ", ".join(
                f"{column} {sql_type}" for column, sql_type in df.dtypes
            )

    def _paths(self, name: str) -> list[str]:
        return self._version.paths.get(name, [])


def _version_file_path(folder: str, version_number: int) -> str:
    return f"{folder}/versions/{version_number:09d}.json"
