"""Tests that staged writes replace an output only once the new version is complete."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from dialwright.cli import main
from dialwright.sources import files, sinks
from dialwright.sources.exports import read_table
from dialwright.sources.schemas import ExportSchema
from dialwright.sources.staging import (
    restore_previous_version,
    staged,
    list_previous_versions,
)
from tests.tables import values

SINKS = {
    "csv": (sinks.write_csv, sinks.read_stored_csv),
    "parquet": (sinks.write_table, lambda spark, path: spark.read.parquet(path)),
}


@pytest.fixture(params=SINKS)
def sink(request):
    return SINKS[request.param]


def test_failed_overwrite_keeps_previous_output_and_cleans_up(spark, tmp_path, sink):
    (write, read), path = sink, f"{tmp_path}/out"
    write(spark.range(3), path)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        write(spark.range(9).withColumn("id", 1 / (col("id") - 8)), path)
    assert values(read(spark, path), "id") == [0, 1, 2]
    assert set(tmp_path.rglob("*")) == paths_before


def test_write_can_overwrite_its_source_path(spark, tmp_path, sink):
    (write, _), path = sink, f"{tmp_path}/out/"
    doubled_df = write(spark.range(3), path).selectExpr("2 * id AS twice")
    assert values(write(doubled_df, path), "twice") == [0, 2, 4]


def test_failed_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/out"
    original_rename = files.rename
    sinks.write_table(spark.range(2), path)

    def fail_staging_rename(session, source, target):
        if "staging" in source:
            raise OSError("made-up outage")
        original_rename(session, source, target)

    monkeypatch.setattr(files, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="outage"):
        sinks.write_table(spark.range(5), path)
    assert values(spark.read.parquet(path), "id") == [0, 1]


def test_previous_versions_are_hidden_from_readers_and_can_be_restored(spark, tmp_path):
    path = f"{tmp_path}/run_date=2026-03-04"
    with pytest.raises(FileNotFoundError):
        restore_previous_version(spark, path)
    for num_rows in (1, 2, 3):
        sinks.write_table(spark.range(num_rows), path)
    assert spark.read.parquet(str(tmp_path)).count() == 3

    main(["restore", "--output", path])
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert [
        spark.read.parquet(version).count()
        for version in list_previous_versions(spark, path)
    ] == [1, 3]


@pytest.fixture
def crashed(tmp_path, monkeypatch):
    """Simulate a crash by copying ``tmp_path/live`` between the two renames of a swap.

    Return the path of the copy, which does not exist until a swap runs.
    """
    original_rename = files.rename
    snapshot_dir = tmp_path / "crashed"

    def rename_and_snapshot(session, source, target):
        original_rename(session, source, target)
        if "superseded" in target and not snapshot_dir.exists():
            shutil.copytree(tmp_path / "live", snapshot_dir)

    monkeypatch.setattr(files, "rename", rename_and_snapshot)
    return snapshot_dir


def test_previous_output_is_readable_and_next_write_recovers_after_crash(
    spark, tmp_path, crashed
):
    for num_rows in (1, 2):
        sinks.write_table(spark.range(num_rows), f"{tmp_path}/live/out")
    path = f"{crashed}/out"
    assert not files.exists(spark, path)
    assert sinks.read_stored_table(spark, path, "id bigint").count() == 1

    assert sinks.write_table(spark.range(3), path).count() == 3
    assert [
        spark.read.parquet(version).count()
        for version in list_previous_versions(spark, path)
    ] == [1, 2]
    assert not list(crashed.glob("*staging*"))


def test_tables_within_output_are_readable_after_crash(spark, tmp_path, crashed):
    for num_rows in (1, 2):
        with staged(spark, f"{tmp_path}/live/out", ("ids",)) as staging_dir:
            spark.range(num_rows).write.parquet(f"{staging_dir}/ids.parquet")
    assert (
        read_table(
            spark, f"{crashed}/out", ExportSchema("ids", {"id": "bigint"})
        ).count()
        == 1
    )


def test_deleted_output_does_not_fall_back_to_previous_version(spark, tmp_path):
    for num_rows in (1, 2):
        sinks.write_table(spark.range(num_rows), f"{tmp_path}/out")
    shutil.rmtree(tmp_path / "out")
    assert sinks.read_stored_table(spark, f"{tmp_path}/out", "id bigint").isEmpty()
