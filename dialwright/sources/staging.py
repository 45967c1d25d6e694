"""Staged writes that replace an output only after the new version is complete.

The new output is written to a hidden sibling folder, then swapped with the old one by renaming.
The old output is archived in another hidden folder, where it can be restored or cleaned up by a
retention policy. An output supports only one writer at a time.

On HDFS and local disks each rename is atomic, and the output is missing only between the two
renames. Object stores copy on rename, so the swap is slower, but it still starts only after the
write has finished.

Before the old output is archived, a marker file pointing to its successor is written into it. If
the process crashes between the renames, readers fall back to the old output and the next run
completes the swap.

Table partitions are replaced the same way, one at a time. All are staged first and share one
completion marker, so a run that crashes partway through the swaps still takes effect in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dialwright.sources import files

# Spark readers skip names with these prefixes; everything else Spark writes is a part file.
_HIDDEN_PREFIX = "._"
_METADATA_PREFIXES = ("_", _HIDDEN_PREFIX)
_SUCCESSOR_FILE = "_SUCCESSOR"
_COMPLETE_FILE = "_COMPLETE"
_INCOMING_DIR = f"{_HIDDEN_PREFIX}incoming"
PART_FILE_PREFIXES = ("part-", ".part-")


@contextmanager
def staged(
    spark: SparkSession, path: str, contents: tuple[str, ...] = PART_FILE_PREFIXES
) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    If the block fails, ``path`` is unchanged and the staging folder is deleted. The block may read
    the output that it replaces.

    Args:
        spark: The Spark session.
        path: The output folder.
        contents: The file and folder name prefixes expected in the output.

    Raises:
        FileExistsError: The path contains something other than a previous output.
    """
    recover_interrupted_swap(spark, path)
    _validate_overwrite_target(spark, path, contents)
    staging_path = _hidden_sibling_path(spark, path, f"staging-{uuid.uuid4().hex}")
    fs, hadoop_path = files.get_filesystem_and_path(spark, staging_path)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_path
        _publish(spark, staging_path, path)
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged_partitions(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging folder whose partitions replace the table's if the block succeeds.

    Each replaced partition is archived; call ``list_previous_versions`` on its path to find it.

    Raises:
        FileExistsError: A target partition contains something other than a previous output.
            No partitions are replaced.
    """
    publish_partitions(spark, table)
    staging_path = f"{table}/{_INCOMING_DIR}/{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_filesystem_and_path(spark, staging_path)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_path
        for name in files.list_folders(spark, staging_path):
            recover_interrupted_swap(spark, f"{table}/{name}")
            _validate_overwrite_target(spark, f"{table}/{name}", PART_FILE_PREFIXES)
    except BaseException:
        fs.delete(hadoop_path, True)
        raise
    files.write_text(spark, f"{staging_path}/{_COMPLETE_FILE}")
    publish_partitions(spark, table)
    fs.delete(hadoop_path, True)


def find_pending_partitions(
    spark: SparkSession, table: str
) -> tuple[str, list[str]] | None:
    """Return the staging path and names of fully written but unpublished partitions, if any."""
    for run_id in files.list_names(spark, f"{table}/{_INCOMING_DIR}"):
        staging_path = "/".join([*_split_path(spark, table), _INCOMING_DIR, run_id])
        partition_names = files.list_folders(spark, staging_path)
        if partition_names and files.exists(spark, f"{staging_path}/{_COMPLETE_FILE}"):
            return staging_path, partition_names
    return None


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its archived location if it or its parent folder is mid-swap."""
    if files.exists(spark, path):
        return path
    if swap := _find_interrupted_swap(spark, path):
        return swap[0]
    parent, name = _split_path(spark, path)
    swap = _find_interrupted_swap(spark, f"{parent}/")
    return f"{swap[0]}/{name}" if swap else path


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Publish the completed output of a run that crashed between its two renames, if any."""
    if swap := _find_interrupted_swap(spark, path):
        files.rename(spark, swap[1], path)


def publish_partitions(spark: SparkSession, table: str) -> None:
    """Publish any staged partitions found by ``find_pending_partitions``."""
    if pending := find_pending_partitions(spark, table):
        staging_path, partition_names = pending
        for name in partition_names:
            _publish(spark, f"{staging_path}/{name}", f"{table}/{name}")


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """List the paths of an output's archived versions, oldest first."""
    archive_folder = _hidden_sibling_path(spark, path, "superseded")
    return [
        f"{archive_folder}/{name}" for name in files.list_names(spark, archive_folder)
    ]


def restore_previous_version(spark: SparkSession, path: str) -> None:
    """Restore the most recently archived version and archive the output it replaces.

    This rolls back a run that succeeded on bad input or crashed during the swap. The path may also
    point to a single table partition.
    """
    publish_partitions(spark, _split_path(spark, path)[0] + "/")
    previous_versions = list_previous_versions(spark, path)
    if not previous_versions:
        raise FileNotFoundError(f"{path} has no earlier output to restore")
    _publish(spark, previous_versions[-1], path)


def _validate_overwrite_target(
    spark: SparkSession, path: str, contents: tuple[str, ...]
) -> None:
    for name in files.list_names(spark, path):
        if not name.startswith((*contents, *_METADATA_PREFIXES)):
            raise FileExistsError(
                f"not replacing {path}: {name} is not part of an earlier output"
            )


def _find_interrupted_swap(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """Return the archived and successor paths of an incomplete swap at ``path``, if any."""
    if files.exists(spark, path) or not (
        previous_versions := list_previous_versions(spark, path)
    ):
        return None
    marker_path = f"{previous_versions[-1]}/{_SUCCESSOR_FILE}"
    if not files.exists(spark, marker_path):
        return None
    successor_path = _split_path(spark, path)[0] + files.read_text(spark, marker_path)
    return (
        (previous_versions[-1], successor_path)
        if files.exists(spark, successor_path)
        else None
    )


def _publish(spark: SparkSession, source_path: str, path: str) -> None:
    if not files.exists(spark, path):
        files.rename(spark, source_path, path)
    elif not files.list_names(spark, path):
        for name in files.list_names(spark, source_path):
            files.rename(spark, f"{source_path}/{name}", f"{path}/{name}")
    else:
        versions = (
            int(folder.rpartition("/")[2])
            for folder in list_previous_versions(spark, path)
        )
        archive_path = f"{_hidden_sibling_path(spark, path, 'superseded')}/{max(versions, default=0) + 1:06d}"
        parent, _ = _split_path(spark, path)
        files.write_text(
            spark, f"{path}/{_SUCCESSOR_FILE}", source_path.removeprefix(parent)
        )
        files.rename(spark, path, archive_path)
        try:
            files.rename(spark, source_path, path)
        except BaseException:
            files.rename(spark, archive_path, path)
            raise


def _hidden_sibling_path(spark: SparkSession, path: str, suffix: str) -> str:
    parent, name = _split_path(spark, path)
    return f"{parent}/{_HIDDEN_PREFIX}{name}.{suffix}"


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    return parent, name
