"""Tests that incremental activity merges summarize all rows as source files are added or removed."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dialwright.jobs import accounts
from dialwright.sources.schemas import ACTIVITIES
from tests.tables import create_export_df, create_export_table, values


def activity(activity_id, day, month=3):
    return dict(
        activity_id=activity_id, account_id=1, loaded_at=datetime(2026, month, day)
    )


@pytest.fixture
def merge(spark, tmp_path):
    """Return a function that writes files, merges their directory and returns total interactions."""

    def write_and_merge(directory, **rows_by_file):
        (tmp_path / directory).mkdir(exist_ok=True)
        for name, rows in rows_by_file.items():
            pq.write_table(
                create_export_table(ACTIVITIES, rows),
                tmp_path / directory / f"{name}.parquet",
            )
        summary_df = accounts.merge_activity_loads(
            spark, f"{tmp_path}/{directory}", f"{tmp_path}/out"
        )
        return sum(values(summary_df, "total_interactions"))

    return write_and_merge


def test_new_file_is_read_once_and_counted_regardless_of_loaded_at(merge, monkeypatch):
    files_read = []
    original_read = accounts.read_export_files

    def spy_read_export_files(spark, directory, export, paths):
        files_read.extend(path.rpartition("/")[2] for path in paths)
        return original_read(spark, directory, export, paths)

    monkeypatch.setattr(accounts, "read_export_files", spy_read_export_files)
    assert merge("the feed", a=[activity(1, 2), activity(2, 5), activity(3, 5)]) == 3
    assert merge("the feed", b=[activity(4, 5), activity(3, 5), activity(5, 1)]) == 6
    assert merge("the feed") == 6
    assert files_read == ["a.parquet", "b.parquet"]


def test_redelivered_rows_are_counted_once(merge):
    initial_rows = [activity(1, 5), activity(1, 5), activity(2, 9, month=2)]
    same_timestamp_row = activity(3, 5)
    assert merge("feed", a=initial_rows) == 3
    assert merge("feed", a=[*initial_rows, same_timestamp_row]) == 4
    assert (
        merge(
            "moved",
            b=initial_rows[:1],
            c=[*initial_rows[1:], same_timestamp_row, same_timestamp_row],
        )
        == 5
    )
    assert merge("only new", d=[activity(4, 5)]) == 6


def test_empty_directory_produces_empty_summary(merge):
    assert merge("feed") == 0


def test_partitioned_feed_preserves_partition_column(spark, tmp_path, merge):
    calls_df = create_export_df(
        spark, ACTIVITIES, [{**activity(1, 5), "activity_type": "Call"}]
    )
    calls_df.write.partitionBy("activity_type").parquet(f"{tmp_path}/feed")
    assert merge("feed") == 1


def test_merges_csv_loads(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    header = "Activity_ID,Account_ID,Activity_Type,Activity_Date,Loaded_At\n"
    for load_number, loaded_at in enumerate(["2026-03-05 08:00:00", ""], 1):
        (tmp_path / f"feed/{load_number}.csv").write_text(
            f"{header}{load_number},7,Call,,{loaded_at}\n"
        )
        summary_df = accounts.merge_activity_loads(
            spark, f"{tmp_path}/feed", f"{tmp_path}/summary"
        )
        assert values(summary_df, "account_id", "calls") == [(7, load_number)]
