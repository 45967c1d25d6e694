"""Incremental ingestion: find the rows of a growing export that are not yet merged into a table.

A watermark is not sufficient: rows can share an arrival time, and a late file may contain older
rows. Instead, the new files found by a run are recorded in a manifest as one delivery and are not
read again. If those files are later rewritten, moved or compacted, their rows reappear in new
files. A ledger of row fingerprints, read only in that case, filters out rows already ingested.

The manifest and ledger are stored in the table's directory. A ledger entry takes effect once its
increment is committed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    to_json,
    unix_millis,
    xxhash64,
)

from dialwright.operators.skew import materialize_and_join_lookup
from dialwright.sources import files
from dialwright.sources.sinks import read_stored_table
from dialwright.sources.workspace import materialize

_FILE_KEY_COLUMNS = ["path", "length", "modified"]
_MANIFEST_SCHEMA = "path string, length bigint, modified bigint, delivery string"
_LEDGER_SCHEMA = "fingerprint bigint, copies bigint, delivery string"


@dataclass(frozen=True)
class Delivery:
    """A batch of export files that are not yet recorded as merged.

    Attributes:
        name: A hash of the file listing, so retrying an interrupted run yields the same delivery.
        paths: The file paths; empty if there are no new files.
        intact: The names of earlier deliveries whose files all still exist unchanged.
    """

    name: str
    paths: list[str]
    intact: list[str]
    _listing: DataFrame
    _table_path: str

    @classmethod
    def find(cls, spark: SparkSession, export_path: str, table_path: str) -> Delivery:
        """Find new export files by comparing path, size and modification time with the manifest."""
        if not files.exists(spark, export_path):
            raise FileNotFoundError(f"the export is missing: {export_path}")
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        metadata_cols = (
            "path",
            "length",
            unix_millis("modificationTime").alias("modified"),
        )
        listing_df = materialize(
            reader.load(export_path).select(*metadata_cols), "listing"
        )

        manifest_df = read_stored_table(
            spark, f"{table_path}/_deliveries/manifest", _MANIFEST_SCHEMA
        )
        changed_df = manifest_df.join(listing_df, _FILE_KEY_COLUMNS, "anti").select(
            "delivery"
        )
        intact = [
            name
            for (name,) in manifest_df.select("delivery").subtract(changed_df).collect()
        ]
        new_files_df = listing_df.join(
            manifest_df.filter(col("delivery").isin(intact)), _FILE_KEY_COLUMNS, "anti"
        )
        # Safe to collect: Spark keeps a scan's file list on the driver anyway.
        new_files = sorted(map(tuple, new_files_df.collect()))
        name = sha256(repr(new_files).encode()).hexdigest()[:16]
        return cls(
            name, [path for path, *_ in new_files], intact, new_files_df, table_path
        )

    def label(self, partition: str) -> str:
        """Return the commit label for a partition of this delivery, such as one month's rows."""
        return f"{partition}_{self.name}"

    def uncounted(
        self, df: DataFrame, partition: str, committed_labels: Sequence[str]
    ) -> DataFrame:
        """Write a partition's row fingerprints to the ledger and return the rows not yet ingested.

        A given row must always map to the same partition. ``committed_labels`` lists the labels
        already committed to the table.
        """
        string_values = array(*(col(name).cast("string") for name in df.columns))
        hashed_df = df.withColumn("fingerprint", xxhash64(to_json(string_values)))
        entries_df = hashed_df.select(
            "fingerprint", lit(1).cast("bigint"), lit(self.name)
        )
        prior_labels = [
            label for label in committed_labels if label.startswith(f"{partition}_")
        ]
        if any(
            label.removeprefix(f"{partition}_") not in self.intact
            for label in prior_labels
        ):
            counts_df = hashed_df.groupBy(hashed_df.columns).count()
            joined_df = materialize_and_join_lookup(
                counts_df, self._counted_and_gone(prior_labels), ["fingerprint"]
            )
            n_redelivered = greatest(least("count", coalesce("copies", lit(0))), lit(0))
            joined_df = materialize(
                joined_df.withColumn("again", n_redelivered), "rows"
            )
            # A redelivered row appears in two deliveries but was ingested once, so offset its count.
            corrections_df = joined_df.filter("again > 0").select(
                "fingerprint", -col("again"), lit("")
            )
            entries_df = entries_df.union(corrections_df)
            new_copies = array_repeat(
                lit(True), (col("count") - col("again")).cast("int")
            )
            hashed_df = joined_df.withColumn("left", explode(new_copies))
        writer = entries_df.toDF("fingerprint", "copies", "delivery").write.mode(
            "overwrite"
        )
        writer.parquet(self._ledger(self.label(partition)))
        return hashed_df.select(*df.columns)

    def record(self) -> None:
        """Append the files to the manifest. Call only after all their partitions are committed."""
        entries_df = self._listing.withColumn("delivery", lit(self.name))
        entries_df.write.mode("append").parquet(
            f"{self._table_path}/_deliveries/manifest"
        )

    def _counted_and_gone(self, labels: Sequence[str]) -> DataFrame:
        """Count the ingested copies of each row that no intact delivery accounts for."""
        ledger_df = self._listing.sparkSession.read.schema(_LEDGER_SCHEMA).parquet(
            *map(self._ledger, labels)
        )
        orphaned_df = ledger_df.filter(~col("delivery").isin(self.intact))
        return orphaned_df.groupBy("fingerprint").agg(F.sum("copies").alias("copies"))

    def _ledger(self, label: str) -> str:
        return f"{self._table_path}/_deliveries/ledger/{label}"
