"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Plain Parquet can't be overwritten while it is being read. Each write therefore goes to a new
directory and is committed by creating a numbered manifest that lists the table's current
directories. A job that fails before committing leaves the table unchanged. If two writers start
from the same version, only one can create the next manifest, so no update is silently lost.

Superseded directories are retained for active readers; `Table.superseded` lists them. Compaction
is never automatic: the caller must schedule `Table.compact`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.sql import parquet_source
from shelfline.schema import TableSpec
from shelfline.sources.catalog import Namespace, NamespaceConflictError
from shelfline.sources.files import Folder
from shelfline.sources.scratch import scratch_location

NAMESPACE = "analytics"

# Added to each table's location to make it read-only: Spark rejects inserts into multiple paths.
_EMPTY_FOLDERS = ("read-only-1", "read-only-2")

CommitMetadata = Mapping[str, Any]

# Merge-on-read query: the latest upserted row per key, plus the base rows with no pending upsert.
_MERGE_UPSERTS_SQL = """
    SELECT %(columns)s FROM {stored} AS s LEFT ANTI JOIN {upserted} AS u USING (%(key)s)
    UNION ALL
    SELECT newest.* FROM (
        SELECT max_by(struct(%(columns)s), _version) AS newest FROM {upserted} GROUP BY %(key)s)
"""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after it was opened. This write was not committed."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    exists: bool = False
    stored: Sequence[str] = ()
    upserted: Sequence[str] = ()
    last_written: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)


class Warehouse:
    """The tables under one location, registered in the catalog as `<namespace>.<table>`."""

    def __init__(self, spark: SparkSession, location: str, namespace: str = NAMESPACE):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self.namespace = Namespace(spark, namespace, self.location)

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its current version. The table need not exist yet."""
        return Table(self, spec)

    def tables(self) -> list[Table]:
        """Return all existing tables in the warehouse."""
        versions = (
            _read_latest_version(self.folder, name)
            for name in self.folder.names("[a-z]*")
        )
        tables = (self.table(spec) for spec, _ in filter(None, versions))
        return [table for table in tables if table.exists]

    def register_tables(self) -> None:
        """Register any existing tables that are missing from this session's catalog."""
        for table in self.tables():
            if not self.spark.catalog.tableExists(table.name):
                table.register()


@contextmanager
def temporary_warehouse(
    spark: SparkSession, location: str | None = None
) -> Iterator[Warehouse]:
    """Yield a warehouse and, on exit, drop any namespace that was created for it.

    The location defaults to a new path in the checkpoint directory. Data files are retained, so
    DataFrames read from the warehouse remain valid. If the default namespace belongs to another
    warehouse, a unique namespace is used instead.
    """
    location = location or scratch_location(spark)
    try:
        warehouse = Warehouse(spark, location)
    except NamespaceConflictError:
        warehouse = Warehouse(spark, location, f"{NAMESPACE}_{uuid4().hex}")
    try:
        yield warehouse
    finally:
        warehouse.namespace.forget()


class Table:
    """A snapshot of a table as of when it was opened, plus the writes made through this instance.

    Each write returns its rows as stored. It can atomically save commit metadata (`notes`), which
    lets a restarted job detect completed writes. An existing table keeps the spec it was created
    with, and therefore its catalog object type: a view if it is incremental, otherwise a table.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.name = warehouse.namespace.qualified(spec.name)
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self._namespace = warehouse.namespace
        self._own_folders: list[str] = []
        stored_spec, self._version = _read_latest_version(self._folder, spec.name) or (
            spec,
            _Version(),
        )
        self.spec = stored_spec if self.exists else spec

    @property
    def exists(self) -> bool:
        return self._version.exists

    @property
    def is_blank(self) -> bool:
        """Whether the table doesn't exist or has never been written to."""
        return not self._version.stored

    @property
    def version(self) -> int:
        return self._version.number

    @property
    def notes(self) -> CommitMetadata:
        return self._version.notes

    @property
    def pending_upserts(self) -> int:
        """The number of upserts that must be merged on read until `compact` is run."""
        return len(self._version.upserted)

    def read(self) -> DataFrame:
        return self._read("")

    def read_parts(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to, pruning all others."""
        if not self.spec.partitioning or self.is_blank:
            return self.read()
        parts = (
            df.selectExpr(f"string({self.spec.partitioning})")
            .distinct()
            .dropna()
            .collect()
        )
        return self._read(f"/part={{{','.join(part for part, in parts)}}}")

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in `df`. Any partitioning must derive from the key."""
        matched_df = self.read_parts(df).join(df, list(self.spec.key), "left_semi")
        return matched_df.select(*self.spec.columns)

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write."""
        return self._scan(self._version.last_written)

    def create(self) -> Table:
        """Create the table if it doesn't exist. An existing table keeps its rows."""
        if self.exists:
            self.register()
        else:
            self._commit()
        return self

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from this table."""
        new_dirs = [self._write(df)]
        self._commit(notes, stored=new_dirs, upserted=[], last_written=new_dirs)
        return self.last_written()

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append rows to the table. If it has a primary key, the appended keys must be new."""
        new_dirs = [self._write(df)]
        self._commit(
            notes, stored=[*self._version.stored, *new_dirs], last_written=new_dirs
        )
        return self.last_written()

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Insert or replace whole rows by primary key. `df` must have one row per key.

        An incremental table writes only these rows. Any other table is fully rewritten.
        """
        if not self.spec.key:
            raise ValueError(f"{self.name} has no key")
        if self.is_blank:
            return self.replace(df, notes)
        if self.spec.is_incremental:
            new_dirs = [self._write(df, f"{self.version + 1}L AS _version")]
            layout = {"upserted": [*self._version.upserted, *new_dirs]}
        else:
            new_dirs = [self._write(df)]
            unchanged_df = self.read().join(
                self._scan(new_dirs), list(self.spec.key), "left_anti"
            )
            layout = {"stored": [self._write(unchanged_df), *new_dirs]}
        self._commit(notes, last_written=new_dirs, **layout)
        return self.last_written()

    def add_columns(self, columns: Mapping[str, str], df: DataFrame) -> DataFrame:
        """Add columns to the schema and overwrite the table with `df`, which populates them."""
        self.spec = replace(self.spec, columns={**self.spec.columns, **columns})
        return self.replace(df)

    def compact(self) -> None:
        """Compact the table's data directories into one without changing its rows."""
        if len(self._version.stored) + self.pending_upserts > 1:
            self._commit(stored=[self._write(self.read())], upserted=[])

    def drop(self) -> None:
        """Drop the table if it exists. Only data files written by this instance are deleted."""
        if self.exists:
            self._publish(_Version(self.version + 1))
        while self._own_folders:
            self._folder.remove(self._inside(self._own_folders.pop()))

    def superseded(self) -> list[str]:
        """List directories from old versions and aborted writes, for a retention job to delete."""
        in_use = {
            *self._version.stored,
            *self._version.upserted,
            *self._version.last_written,
        }
        names = self._folder.names(self._inside("rows-*"))
        next_prefix = f"rows-{self.version + 1:010d}"
        return [
            self._path(name)
            for name in names
            if name < next_prefix and name not in in_use
        ]

    def register(self) -> None:
        """Point the table's catalog entry at this version. The table is read-only from SQL."""
        base_dirs = self._version.stored
        upsert_dirs = self._version.upserted
        if not self.exists:
            self._namespace.unbind(self.spec.name)
        elif self.spec.is_incremental:
            sources = {
                "stored": self._source(base_dirs),
                "upserted": self._source(upsert_dirs),
            }
            self._namespace.bind_view(
                self.spec, self._merging_query().format(**sources)
            )
        else:
            for name in _EMPTY_FOLDERS:
                self._folder.make_folder(self._inside(name))
            suffix = "/part=*" if self.spec.partitioning else ""
            pattern = _build_brace_glob(
                [*(name + suffix for name in base_dirs), *_EMPTY_FOLDERS]
            )
            self._namespace.bind_table(self.spec, self._path(pattern))

    def _write(self, df: DataFrame, *extra_exprs: str) -> str:
        """Write `df` to a new, uncommitted directory, resolving columns by name."""
        unknown_columns = [name for name in df.columns if name not in self.spec.columns]
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        exprs = {
            name: name if name in df.columns else self.spec.defaults.get(name, "NULL")
            for name in self.spec.columns
        }
        casts = [
            f"CAST({expr} AS {self.spec.data_type(c)}) AS {c}"
            for c, expr in exprs.items()
        ]
        data_dir = f"rows-{self.version + 1:010d}-{uuid4().hex}"
        self._own_folders.append(data_dir)
        df = df.selectExpr(*casts, *extra_exprs)
        if self.spec.partitioning:
            out_df = df.selectExpr("*", f"{self.spec.partitioning} AS part")
            out_df.hint("rebalance", "part").write.parquet(
                self._path(data_dir), partitionBy="part"
            )
        else:
            df.write.parquet(self._path(data_dir))
        return data_dir

    def _commit(self, notes: CommitMetadata | None = None, **layout: Any) -> None:
        notes = {**self.notes, **(notes or {})}
        changes = {"number": self.version + 1, "exists": True, "notes": notes, **layout}
        self._publish(_Version(**asdict(self._version) | changes))

    def _publish(self, version: _Version) -> None:
        text = json.dumps(
            {"spec": asdict(self.spec), "version": asdict(version)}, indent=1
        )
        try:
            self._folder.create_text(
                self._inside(f"_versions/{version.number:010d}.json"), text
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.name} has changed since it was opened"
            ) from error
        self._version = version
        self.register()

    def _read(self, suffix: str) -> DataFrame:
        base_df = self._scan(self._version.stored, suffix)
        if not self._version.upserted:
            return base_df
        upserts_df = self._scan(self._version.upserted, suffix, "_version bigint")
        return self._spark.sql(
            self._merging_query(), stored=base_df, upserted=upserts_df
        )

    def _scan(
        self, data_dirs: Sequence[str], suffix: str = "", *extra_columns: str
    ) -> DataFrame:
        reader = self._spark.read.schema(", ".join([self.spec.schema, *extra_columns]))
        paths = (
            self._matching(data_dirs, suffix) if suffix else map(self._path, data_dirs)
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _matching(self, data_dirs: Sequence[str], suffix: str) -> list[str]:
        """Return one glob for `suffix` under `data_dirs`, or an empty list if nothing matches."""
        pattern = _build_brace_glob(data_dirs) + suffix
        has_match = data_dirs and self._folder.last_name(self._inside(pattern))
        return [self._path(pattern)] if has_match else []

    def _merging_query(self) -> str:
        params = {
            "columns": ", ".join(self.spec.columns),
            "key": ", ".join(self.spec.key),
        }
        return _MERGE_UPSERTS_SQL % params

    def _source(self, dirs: Sequence[str]) -> str:
        for pattern in self._matching(
            dirs, "/part=*/*.parquet" if self.spec.partitioning else ""
        ):
            return parquet_source(pattern)
        nulls = [
            f"CAST(NULL AS {self.spec.data_type(name)}) {name}"
            for name in self.spec.columns
        ]
        return f"(SELECT {', '.join(nulls)}, 0L AS _version WHERE false)"

    def _inside(self, name: str) -> str:
        return f"{self.spec.name}/{name}"

    def _path(self, name: str) -> str:
        return self._folder.path(self._inside(name))


def _build_brace_glob(names: Sequence[str]) -> str:
    return "{" + ",".join(names) + "}"


def _read_latest_version(
    folder: Folder, table_name: str
) -> tuple[TableSpec, _Version] | None:
    file_name = folder.last_name(f"{table_name}/_versions/*.json")
    if file_name is None:
        return None
    manifest = json.loads(folder.read_text(f"{table_name}/_versions/{file_name}"))
    # Backward compatibility: older releases stored a bucket count and allowed upserts on any table.
    manifest["version"].pop("buckets", None)
    manifest["spec"].setdefault("is_incremental", bool(manifest["version"]["upserted"]))
    return TableSpec(**manifest["spec"]), _Version(**manifest["version"])
