"""A versioned Parquet store for job output, with atomic commits.

Every write goes to a new directory, `<root>/<table>/<write id>`. A job's writes become visible atomically
through a small JSON commit file in `<root>/_commits` that lists the current paths of each table. A job that
fails midway therefore changes nothing, and a DataFrame read earlier keeps its original snapshot.
Files are never overwritten or deleted. Only one job may write to a store at a time.
"""

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tellerworks.errors import ConcurrentWriteError, MissingTableError, SchemaError
from tellerworks.plans.frames import literal_rows, union_all
from tellerworks.schema import LEDGER_TABLES, TRANSACTIONS, Table
from tellerworks.sources.files import HadoopFileSystem
from tellerworks.sources.tables import Tables

_PARTITION_COLUMN = "part"
_log = logging.getLogger(__name__)


class _TableManifest(NamedTuple):
    """A table's schema and the partition label of each data path. Paths labelled None may hold any partition."""

    schema: StructType
    folders: Mapping[str, str | None]


def partition_label(value: Column) -> Column:
    """Convert a partition value to its string label. Null and empty values become "none"."""
    return F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit("none"))


class Store:
    """Versioned tables stored under `root`. Changes must be made inside `with store.commit():`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        latest_commit = self._files.last_name(f"{self.root}/_commits/*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        self._listings: dict[str, _TableManifest] = {}
        self._marks: dict[str, Any] = {}
        self._committing = False
        self._relisting = threading.Lock()
        if self.version:
            state = json.loads(self._files.read_text(self._commit_path(self.version)))
            self._marks = state["marks"]
            for name, table in state["tables"].items():
                folders = {
                    self.resolved(folder): label
                    for folder, label in table["folders"].items()
                }
                self._listings[name] = _TableManifest(
                    StructType.fromJson(table["schema"]), folders
                )

    def __contains__(self, name: str) -> bool:
        return name in self._listings

    def names(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._listings)

    def folders(self, name: str) -> dict[str, str | None]:
        """Return a table's Parquet directories and individual files, mapped to their partition labels."""
        return dict(self._listing(self._listings, name).folders)

    def parts(self, name: str) -> Counter[str | None]:
        """Count the data paths in each partition of a table. Unpartitioned paths are counted under None."""
        return Counter(self._listing(self._listings, name).folders.values())

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in `parts`. Unpartitioned paths are always read."""
        return self._scan(self._listing(self._listings, name), parts)

    def read_paths(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files of a table."""
        return self._scan(
            _TableManifest(
                self._listing(self._listings, name).schema, dict.fromkeys(paths)
            )
        )

    def tables(self) -> Tables:
        """Return a snapshot of the bank's tables that is unaffected by later changes."""
        manifests = dict(self._listings)

        def read_months_from(start_date: date) -> DataFrame:
            manifest = self._listing(manifests, TRANSACTIONS.name)
            months = {label for label in manifest.folders.values() if label}
            return self._scan(
                manifest,
                {month for month in months if not "0" <= month < f"{start_date:%Y-%m}"},
            )

        return Tables(
            lambda table: self._scan(self._listing(manifests, table.name)),
            read_months_from,
        )

    def mark(self, name: str) -> Any:
        """Return a progress marker, or None if unset. Markers are committed with the data they describe."""
        return self._marks.get(name)

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on failure. Nested blocks join the outer commit."""
        if self._committing:
            yield
            return
        snapshot = dict(self._listings), dict(self._marks)
        self._committing = True
        try:
            yield
            if snapshot != (self._listings, self._marks):
                self._publish()
                changed = [
                    name
                    for name in self.names()
                    if self._listings[name] != snapshot[0].get(name)
                ]
                _log.info(
                    "Published version %d of %s, changing: %s",
                    self.version,
                    self.root,
                    ", ".join(changed),
                )
        except BaseException:
            self._listings, self._marks = snapshot
            raise
        finally:
            self._committing = False

    def set_mark(self, name: str, value: Any) -> None:
        """Set a progress marker to any JSON-serializable value."""
        self._require_commit()
        self._marks[name] = value

    def new_folder(self, name: str) -> str:
        """Return a unique output path for one write of `name`."""
        return f"{self.root}/{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def relative(self, path: str) -> str:
        """Make a path relative to the root so the store can be moved. External paths remain full URIs."""
        return path.removeprefix(f"{self.root}/")

    def resolved(self, path: str) -> str:
        """Resolve a path returned by `relative` against the current store root."""
        return path if urlsplit(path).scheme else f"{self.root}/{path}"

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self._require_commit()
        self._listings[name] = _TableManifest(
            schema, {HadoopFileSystem(self.spark, path).absolute(path): None}
        )

    def append(
        self, name: str, df: DataFrame, partition_col: Column | None = None
    ) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows."""
        existing = self._listings.get(name)
        if existing:
            if unknown_columns := set(df.columns) - set(existing.schema.names):
                raise SchemaError(
                    f"Table {name} has no column {', '.join(sorted(unknown_columns))}; add it first."
                )
            df = df.to(existing.schema)
        new_manifest = self._write(name, df, partition_col)
        self._list(name, new_manifest)
        return self._scan(new_manifest)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column | None = None,
        parts: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Replace the data selected by `read(name, parts)` with `df` and return the written rows.

        If `rebalance` is False, rows are not shuffled by partition, so each task writes its own files per partition.
        """
        new_manifest = self._write(name, df, partition_col, rebalance)
        retained = {}
        if parts is not None and name in self:
            existing = self._listings[name].folders
            retained = {
                path: label
                for path, label in existing.items()
                if not _may_contain_partitions(label, parts)
            }
        self._listings[name] = _TableManifest(
            new_manifest.schema, {**retained, **new_manifest.folders}
        )
        return self._scan(new_manifest)

    def replaceable_paths(self, name: str, files: Iterable[str]) -> set[str]:
        """Return the paths to pass to `unlist` in order to remove `files`.

        A file in a subdirectory of an adopted directory maps to that whole directory. Other files map to themselves.
        """
        entries = self.folders(name)

        def get_replaceable_path(file: str) -> str:
            if file in entries or file.rpartition("/")[0] in entries:
                return file
            [folder] = (folder for folder in entries if file.startswith(f"{folder}/"))
            return folder

        return set(map(get_replaceable_path, files))

    def paths_by_part(
        self, name: str, paths: Iterable[str]
    ) -> dict[str | None, list[str]]:
        """Group the given paths of a table by partition. Unpartitioned paths are grouped under None."""
        entries, by_partition = self.folders(name), {}
        for path in sorted(paths):
            by_partition.setdefault(
                entries[path if path in entries else path.rpartition("/")[0]], []
            ).append(path)
        return by_partition

    def unlist(self, name: str, paths: Collection[str]) -> None:
        """Remove paths from a table's manifest. The remaining files in a directory become individual entries."""
        self._require_commit()
        with self._relisting:
            schema, folders = self._listing(self._listings, name)
            dirs_to_expand = {
                path.rpartition("/")[0] for path in paths if path not in folders
            }
            entries = {
                folder: label
                for folder, label in folders.items()
                if folder not in dirs_to_expand
            }
            for folder in sorted(dirs_to_expand):
                data_files = (
                    child
                    for child in HadoopFileSystem(self.spark, folder).names(folder)
                    if child[0] not in "_."
                )
                entries |= {
                    f"{folder}/{child}": folders[folder] for child in data_files
                }
            self._listings[name] = _TableManifest(
                schema, {path: entries[path] for path in entries if path not in paths}
            )

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self._require_commit()
        self._listings.pop(name, None)

    def append_to_part(self, name: str, df: DataFrame, label: str) -> None:
        """Append rows that all belong to one partition, without shuffling or sorting them."""
        new_manifest = self._write(
            name, df.to(self._listing(self._listings, name).schema), None
        )
        self._list(
            name,
            _TableManifest(
                new_manifest.schema, dict.fromkeys(new_manifest.folders, label)
            ),
        )

    def append_parts(self, name: str, parts: Mapping[str | None, DataFrame]) -> None:
        """Append rows to multiple partitions in evenly sized files. The None key holds unpartitioned rows."""
        if labelled_dfs := [
            df.withColumn(_PARTITION_COLUMN, F.lit(label))
            for label, df in parts.items()
            if label is not None
        ]:
            self._list(
                name,
                self._write(name, union_all(labelled_dfs), F.col(_PARTITION_COLUMN)),
            )
        if None in parts:
            self._list(name, self._write(name, parts[None].hint("rebalance"), None))

    def add_column(self, name: str, column: str, data_type: str) -> None:
        """Add a nullable column to a table's schema if it is missing. It reads as null in existing files."""
        self._require_commit()
        schema, folders = self._listing(self._listings, name)
        if column not in schema.names:
            new_field = StructField(column, DataType.fromDDL(data_type))
            self._listings[name] = _TableManifest(
                StructType([*schema.fields, new_field]), folders
            )

    def _list(self, name: str, new_manifest: _TableManifest) -> None:
        """Add newly written paths to a table's manifest. Thread-safe within one job."""
        with self._relisting:
            schema, folders = self._listings.get(name, new_manifest)
            self._listings[name] = _TableManifest(
                schema, {**folders, **new_manifest.folders}
            )

    def _listing(
        self, manifests: Mapping[str, _TableManifest], name: str
    ) -> _TableManifest:
        if name not in manifests:
            raise MissingTableError(
                f"Table {name} is missing from the store at {self.root}."
            )
        return manifests[name]

    def _scan(
        self, manifest: _TableManifest, parts: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            path
            for path, label in manifest.folders.items()
            if parts is None or _may_contain_partitions(label, parts)
        ]
        if not paths:
            return literal_rows(self.spark, [], manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet(*paths)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column | None,
        rebalance: bool = True,
    ) -> _TableManifest:
        self._require_commit()
        folder = self.new_folder(name)
        schema = df.schema.toNullable()
        if partition_col is None:
            df.write.parquet(folder)
            return _TableManifest(schema, {folder: None})
        labelled_df = df.withColumn(_PARTITION_COLUMN, partition_label(partition_col))
        (
            labelled_df.hint("rebalance", _PARTITION_COLUMN)
            if rebalance
            else labelled_df
        ).write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        partition_dirs = [
            child
            for child in self._files.names(folder)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return _TableManifest(
            schema,
            {
                f"{folder}/{child}": unquote(child.partition("=")[2])
                for child in sorted(partition_dirs)
            },
        )

    def _publish(self) -> None:
        tables = {}
        for name, (schema, folders) in self._listings.items():
            relative_paths = {
                self.relative(folder): label for folder, label in folders.items()
            }
            tables[name] = {"schema": schema.jsonValue(), "folders": relative_paths}
        state = json.dumps({"tables": tables, "marks": self._marks})
        if not self._files.create_text(self._commit_path(self.version + 1), state):
            raise ConcurrentWriteError(
                f"Another job changed the store at {self.root}; nothing was published."
            )
        self.version += 1

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _require_commit(self) -> None:
        if not self._committing:
            raise RuntimeError("Change a store inside `with store.commit():`.")


def open_ledger(
    spark: SparkSession, path: str, needed: Collection[Table] = LEDGER_TABLES
) -> Tables:
    """Open the ledger at `path`, either a store or a plain input directory containing the `needed` tables."""
    store = Store(spark, path)
    if any(table.name in store for table in LEDGER_TABLES):
        return store.tables()
    return Tables.checked(spark, path, needed)


def _may_contain_partitions(label: str | None, parts: Collection[str]) -> bool:
    return label is None or label in parts
