"""Versioned output tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new version directory, which becomes visible only once a new manifest lists it as
live. Data files are immutable and never deleted, so readers get snapshot isolation and a job
can read the same table that it is writing. Each table supports only one writer at a time.

Finding the latest manifest takes a few file system calls, regardless of the number of earlier commits.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from magnetide.functions.columns import quoted
from magnetide.operators.rows import get_latest_records, union_all
from magnetide.session import (
    broadcast_if_small,
    create_local_dataframe,
    run_concurrently,
    new_scratch_path,
)
from magnetide.sources.filesystem import Location

_TIMESTAMP_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false", "mode": "FAILFAST"},
    "csv": {**_TIMESTAMP_OPTIONS, "header": "true", "escape": '"', "mode": "FAILFAST"},
}
_VERSION_PREFIX = "version="

# Version kinds: full snapshot, appended rows, upsert delta, or all deltas since the last snapshot, compacted.
_WHOLE = "whole"
_ADDED = "added"
_CHANGED = "changed"
_ALL_CHANGES = "changes"
# Compact after this many upsert deltas to limit the number of directories merged on read.
MAX_PENDING_CHANGES = 12


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str

    @classmethod
    def of(cls, dir_name: str) -> "_Version":
        """Parse a version from its directory name."""
        number, kind, *tag = dir_name.removeprefix(_VERSION_PREFIX).split(".", 2)
        return cls(int(number), kind, "".join(tag))

    @property
    def folder(self) -> str:
        """The directory name for this version."""
        return f"{_VERSION_PREFIX}{self.number:09d}.{self.kind}.{self.tag}".rstrip(".")


class StoredTable:
    """A versioned table that supports overwrite, append and upsert by ``keys``.

    A write may include a ``tag``, such as a micro-batch ID, which lets a restarted job detect that
    the write was already committed. The schema is optional only for Parquet tables that are never upserted.
    Rows within each file are sorted by ``sort_by``, so filters on that column skip most pages.
    Set ``tail_upserts`` if upserts mostly affect the highest values of the last key column; reads then
    shuffle only those rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
        tail_upserts: bool = False,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.file_format = file_format
        self._partition_by = list(partition_by)
        self._sort_by = sort_by
        self._tail_upserts = tail_upserts
        self._options = {**_FORMAT_OPTIONS[file_format], **(options or {})}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def tag(self) -> str | None:
        """Return the tag of the latest commit."""
        return next((version.tag for version in reversed(self._live())), None)

    def version(self) -> int:
        """Return the latest commit number, which increases with each commit and is 0 before the first."""
        return self._latest_manifest()[0]

    def read(self, *, missing_ok: bool = False) -> DataFrame:
        """Read the current snapshot of the table; later writes do not affect the result."""
        live = self._live()
        if not live and missing_ok:
            return create_local_dataframe(self.spark, [], self.schema)
        if not live:
            raise FileNotFoundError(f"No finished table at {self.path}")
        base_versions, delta_versions = _split(live)
        base = self._load(base_versions).drop("version")
        return self._conform(
            self._apply(base, self._latest_changes(delta_versions))
            if delta_versions
            else base
        )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._commit(self._conform(df), _WHOLE, tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to the table."""
        self._commit(self._conform(df), _ADDED, tag)

    def upsert(
        self, df: DataFrame, tag: str = "", *, remove: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and delete the keys in ``remove``. Keys must be unique across both.

        Only the delta is written. The full table is rewritten at compaction once the deltas reach its size.
        """
        live = self._live()
        if not live:
            self.replace(df, tag)
            return
        changes = self._conform(df).withColumn("removed", lit(False))
        if remove is not None:
            changes = union_all(
                [changes, remove.select(*self.keys, lit(True).alias("removed"))]
            )
        base_versions, delta_versions = _split(live)
        if len(delta_versions) < MAX_PENDING_CHANGES:
            self._commit(changes, _CHANGED, tag)
        elif self._size(delta_versions) < self._size(base_versions):
            prior_changes = self._latest_changes(delta_versions).join(
                changes, self.keys, "left_anti"
            )
            self._commit(changes.unionByName(prior_changes), _ALL_CHANGES, tag)
        else:
            self.replace(self._apply(self.read(), changes), tag)

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need, for a retention job to delete."""
        live = self._live()
        dir_names = Location(self.spark, self.path).folder_names()
        versions = (
            _Version.of(name) for name in dir_names if name.startswith(_VERSION_PREFIX)
        )
        return [
            self._folder(version)
            for version in versions
            if live and version < live[-1] and version not in live
        ]

    def _live(self) -> list[_Version]:
        return self._latest_manifest()[1]

    def _latest_manifest(self) -> tuple[int, list[_Version]]:
        """Return the latest manifest's number and live versions.

        The hint file only speeds up the search, so it may safely be stale or partially written.
        """
        hint = self._manifest("hint")
        try:
            number = int(hint.read_text()) if hint.exists() else 0
        except (ValueError, Py4JJavaError):
            number = 0
        while self._manifest(number + 1).exists():
            number += 1
        return number, (
            list(map(_Version.of, self._manifest(number).read_text().splitlines()))
            if number
            else []
        )

    def _manifest(self, name: int | str) -> Location:
        return Location(self.spark, f"{self.path}/_manifests/{name}")

    def _commit(self, df: DataFrame, kind: str, tag: str) -> None:
        commit_count, live = self._latest_manifest()
        version = _Version(live[-1].number + 1 if live else 1, kind, tag)
        # An interrupted write may have left an orphaned directory.
        while Location(self.spark, version_dir := self._folder(version)).exists():
            version = version._replace(number=version.number + 1)
        if self._sort_by:
            df = df.sortWithinPartitions(self._sort_by)
        df.write.options(**self._options).save(
            version_dir, self.file_format, partitionBy=self._partition_by or None
        )
        retained_versions = {_WHOLE: [], _ALL_CHANGES: _split(live)[0]}.get(kind, live)
        self._manifest(commit_count + 1).publish_text(
            "\n".join(entry.folder for entry in [*retained_versions, version])
        )
        self._manifest("hint").overwrite_text(str(commit_count + 1))

    def _load(self, versions: Sequence[_Version], extra_columns: str = "") -> DataFrame:
        schema = self.schema and f"{self.schema}{extra_columns}, version string"
        paths = [self._folder(version) for version in versions]
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **self._options
        )

    def _latest_changes(self, versions: Sequence[_Version]) -> DataFrame:
        df = self._load(versions, ", removed boolean")
        return (
            get_latest_records(df, keys=self.keys, order=["version"])
            if len(versions) > 1
            else df
        ).drop("version")

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        merged = changes.filter("NOT removed").drop("removed")
        if self._tail_upserts:
            *group_keys, order_key = self.keys
            tail_starts = broadcast_if_small(
                changes.groupBy(*group_keys).agg(F.min(order_key).alias("_first"))
            )
            joined = base.join(tail_starts, group_keys, "left")
            in_tail = (col(order_key) >= col("_first")).eqNullSafe(True)
            merged = merged.unionByName(joined.filter(~in_tail).drop("_first"))
            base = joined.filter(in_tail).drop("_first")
        return merged.unionByName(base.join(changes, self.keys, "left_anti"))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)) if self.schema else df

    def _size(self, versions: Sequence[_Version]) -> int:
        return sum(
            Location(self.spark, self._folder(version)).size_bytes()
            for version in versions
        )

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.folder}"


def _split(live: Sequence[_Version]) -> tuple[list[_Version], list[_Version]]:
    base_versions = [version for version in live if version.kind in (_WHOLE, _ADDED)]
    return base_versions, [version for version in live if version not in base_versions]


class Store:
    """The root directory for a deployment's tables, models, reports and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the path to ``name`` under the store root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str | None = None, **table_options
    ) -> StoredTable:
        """Return the named table, which may not exist yet. Keyword arguments are passed to ``StoredTable``."""
        return StoredTable(self.spark, self.path(name), schema, **table_options)

    def tables(self) -> Iterator[StoredTable]:
        """Recursively yield every table in the store, with no schema set."""
        dir_names = Location(self.spark, self.root).folder_names()
        if any(name.startswith(_VERSION_PREFIX) for name in dir_names):
            yield StoredTable(self.spark, self.root)
        for name in dir_names:
            if not name.startswith((_VERSION_PREFIX, "_")):
                yield from Store(self.spark, self.path(name)).tables()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named Parquet table with ``df`` and read it back."""
        table = self.table(
            name, ", ".join(f"{quoted(column)} {dtype}" for column, dtype in df.dtypes)
        )
        table.replace(df)
        return table.read()

    def report(self, name: str) -> StoredTable:
        """Return the named report table, which may not exist yet."""
        return self.table(f"reports/{name}")

    def reports(self) -> dict[str, DataFrame]:
        """Read all committed reports, keyed by name."""
        tables = {
            name: self.report(name)
            for name in Location(self.spark, self.path("reports")).folder_names()
        }
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Overwrite the given reports concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.report(name).replace, df) for name, df in reports.items()),
        )
