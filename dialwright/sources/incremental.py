"""Incremental Parquet tables with exactly-once writes.

An increment is a micro-batch or a batch load, identified by a label. It is written to its own
``version=N`` folder and becomes visible once its commit marker exists under ``_commits``. Writes
are therefore atomic and idempotent: a job that fails midway leaves the table unchanged, and a
replayed increment is skipped. Committed folders are never modified or deleted. A table supports
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import BooleanType, StructField, StructType

from dialwright.sources import files
from dialwright.sources.sinks import empty_table
from dialwright.sources.workspace import materialize

_TOMBSTONE_COLUMN = "_removed"
# Readers use this interval to locate the latest snapshot, so it cannot change for existing tables.
SNAPSHOT_INTERVAL = 16
MERGE_FANOUT = 8


class _IncrementalTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._labels = {
            marker.partition("-")[2] for marker in self._markers("_commits")
        }

    def has(self, label: object) -> bool:
        """Return whether the increment with this label has been committed."""
        return str(label) in self._labels

    @property
    def labels(self) -> list[str]:
        """The labels of all committed increments."""
        return sorted(self._labels)

    @property
    def versions(self) -> int:
        """The number of committed increments."""
        return len(self._labels)

    def _markers(self, kind: str) -> list[str]:
        return files.list_names(self._spark, f"{self._path}/{kind}")

    def _commit(self, label: object, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._folder(self.versions))
        files.write_text(
            self._spark, f"{self._path}/_commits/{self.versions:09d}-{label}"
        )
        self._labels.add(str(label))

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"


class AppendTable(_IncrementalTable):
    """An append-only table with tiered compaction.

    Every ``MERGE_FANOUT`` increments are compacted into one folder, and compacted folders are
    merged recursively with the same fanout. The number of folders a reader opens is therefore
    logarithmic in the number of increments. Compacted rows are sorted by the ``layout`` column to
    enable data skipping when filtering on it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._layout = layout
        # Maps each start version to the exclusive end of its longest compacted range.
        self._merged = dict(
            map(int, marker.split("-")) for marker in self._markers("_merges")
        )

    def append(self, label: object, df: DataFrame) -> None:
        """Append rows, unless this label has already been committed."""
        if self.has(label):
            return
        self._commit(label, df.select(*self._schema.names))
        merge_size = 1
        while self.versions % (merge_size * MERGE_FANOUT) == 0:
            merge_size *= MERGE_FANOUT
        if merge_size > 1:
            self._merge_from(self.versions - merge_size)

    def read(self, since: int = 0) -> DataFrame:
        """Read all committed increments from version ``since`` (inclusive) onward."""
        folders = []
        while since < self.versions:
            end = self._merged.get(since)
            folders.append(
                self._run("merged", since, end) if end else self._folder(since)
            )
            since = end or since + 1
        if not folders:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _merge_from(self, first: int) -> None:
        writer = self.read(first).orderBy(self._layout).write.mode("overwrite")
        writer.parquet(self._run("merged", first, self.versions))
        files.write_text(self._spark, self._run("_merges", first, self.versions))
        self._merged[first] = self.versions

    def _run(self, kind: str, first: int, end: int) -> str:
        return f"{self._path}/{kind}/{first:09d}-{end:09d}"


class KeyedTable(_IncrementalTable):
    """A merge-on-read table that supports upserts by a non-null key.

    An upsert writes only the changed rows. Every ``SNAPSHOT_INTERVAL``-th upsert writes a full
    snapshot instead, so a reader merges one snapshot with a bounded number of deltas.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def upsert(
        self, label: object, df: DataFrame, removing: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, unless this label has already been committed.

        Existing rows for the keys in ``removing`` are deleted; new rows for them are still written.
        """
        if self.has(label):
            return
        changes = df.select(*self._schema.names, lit(False).alias(_TOMBSTONE_COLUMN))
        if removing is not None:
            tombstones = removing.select(
                *self._keys, lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if self.versions % SNAPSHOT_INTERVAL:
            self._commit(label, changes)
        else:
            # Merging reads the changes twice, and a stateful micro-batch must run only once.
            changes = materialize(changes, "changes") if self.versions else changes
            self._commit(label, self._changed(self.read(), changes))

    def read(self) -> DataFrame:
        """Read the current rows for each key."""
        active_versions = range(self._last_snapshot(), self.versions)
        snapshot = self._scan(active_versions[:1]).drop("version")
        delta_versions = active_versions[1:]
        if not delta_versions:
            return snapshot
        changes = self._scan(
            delta_versions, StructField(_TOMBSTONE_COLUMN, BooleanType())
        )
        if len(delta_versions) > 1:
            latest_first = Window.partitionBy(*self._keys).orderBy(desc("version"))
            changes = changes.withColumn("_age", rank().over(latest_first)).filter(
                "_age = 1"
            )
        return self._changed(snapshot, changes.drop("version", "_age"))

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, for cleanup by a retention policy."""
        return [self._folder(version) for version in range(self._last_snapshot())]

    def _scan(self, versions: Sequence[int], *extra_fields: StructField) -> DataFrame:
        if not versions:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(StructType([*self._schema, *extra_fields]))
        return reader.option("basePath", self._path).parquet(
            *map(self._folder, versions)
        )

    def _last_snapshot(self) -> int:
        return max(self.versions - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL

    def _changed(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes, self._keys, "left_anti")
        return (
            changes.filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
            .unionByName(unchanged)
        )


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of a keyed table, or None if it has no commits yet."""
    num_versions = len(files.list_names(spark, f"{path}/_commits"))
    if not num_versions:
        return None
    return (
        spark.read.parquet(f"{path}/version={num_versions - 1}")
        .drop(_TOMBSTONE_COLUMN)
        .schema
    )
