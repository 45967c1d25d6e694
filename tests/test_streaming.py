"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from dialwright.queries import compensation_sql, reports_sql, streams_sql
from dialwright.queries.parameters import AS_OF
from dialwright.sources import incremental
from dialwright.sources.schemas import ACTIVITIES, SALES_LOG
from dialwright.streaming import follow_ups, goal_alerts, ingest, live_tables, sessions
from dialwright.streaming.runner import TriggerOptions
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_export_table, count_scans, values, write_export

NUM_BATCHES = 3
FEEDS = ("sales_log", "activities", "account_updates")


def ingest_log(*arguments, **options):
    result = ingest.ingest_sales_log(*arguments, **options)
    return result.calls.unionByName(result.quarantine, allowMissingColumns=True).select(
        *"src_order status call_date call_time call_day rep_name outcome revenue".split()
    )


JOBS = {
    "log": (ingest_log, ["sales_log"], streams_sql.INGESTED_CALLS),
    "activities": (
        ingest.ingest_activities,
        ["activities"],
        streams_sql.UNIQUE_ACTIVITIES,
    ),
    "days": (live_tables.track_daily_figures, ["sales_log"], reports_sql.DAILY_METRICS),
    "windows": (
        live_tables.track_territory_windows,
        ["sales_log"],
        streams_sql.TERRITORY_WINDOWS,
    ),
    "commissions": (
        live_tables.accrue_commissions,
        ["sales_log", "comp_plans"],
        compensation_sql.ALL_STATEMENTS,
    ),
    "goals": (
        goal_alerts.raise_goal_alerts,
        ["sales_log", "comp_plans"],
        streams_sql.GOALS_REACHED,
    ),
    "scores": (
        partial(live_tables.refresh_lead_scores, as_of=AS_OF),
        ["activities", "accounts"],
        streams_sql.ACTIVE_ACCOUNT_SCORES,
    ),
    "mirror": (
        live_tables.mirror_accounts,
        ["account_updates"],
        streams_sql.MIRRORED_ACCOUNTS,
    ),
    "sessions": (
        sessions.track_dialing_sessions,
        ["sales_log"],
        streams_sql.DIALING_SESSIONS,
    ),
    "follow-ups": (
        partial(follow_ups.track_missed_follow_ups, as_of=AS_OF),
        ["sales_log", "activities"],
        streams_sql.MISSED_FOLLOW_UPS,
    ),
}


def split_into_batches(path, in_arrival_order):
    table = pq.read_table(path)
    if in_arrival_order:
        table = table.sort_by([("loaded_at", "ascending"), ("src_order", "ascending")])
    else:
        table = table.take(random.Random(5).sample(range(len(table)), len(table)))
    batch_size = -(-len(table) // NUM_BATCHES)
    return [
        table.slice(batch_id * batch_size, batch_size)
        for batch_id in range(NUM_BATCHES)
    ]


def simulate_crash_before_commit(output_dir, batch):
    """Delete a batch's checkpoint commit files, as if the job crashed between write and commit."""
    commit_files = list(output_dir.glob(f"_checkpoint/**/commits/*{batch}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_crash(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(incremental, "SNAPSHOT_INTERVAL", 2)
    monkeypatch.setattr(incremental, "MERGE_FANOUT", 2)
    job, inputs, sql = JOBS[name]
    source_paths = {table: f"{awkward_dir}/{table}.parquet" for table in inputs}
    feeds = {
        table: split_into_batches(source_paths[table], name == "goals")
        for table in inputs
        if table in FEEDS
    }
    input_paths = [
        str(tmp_path / table) if table in feeds else source_paths[table]
        for table in inputs
    ]

    def write_batch_and_run(batch_id):
        for table, batches in feeds.items():
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(batches[batch_id], tmp_path / table / f"{batch_id}.parquet")
        return job(
            spark,
            *input_paths,
            str(tmp_path / "output"),
            pace=TriggerOptions(files_per_batch=1),
        )

    original_conf = spark.conf.getAll
    write_batch_and_run(0)
    assert spark.conf.getAll == original_conf
    write_batch_and_run(1)
    simulate_crash_before_commit(tmp_path / "output", batch=1)
    assert_matches_sql(write_batch_and_run(2), sql, connect_duckdb(awkward_dir))


def write_single_activity_files(folder, num_files):
    folder.mkdir()
    for index in range(num_files):
        activity = {"activity_id": index // 2, "account_id": 1}
        pq.write_table(
            create_export_table(ACTIVITIES, [activity]), folder / f"{index}.parquet"
        )
    return str(folder)


def test_compaction_limits_folders_read_per_batch(spark, tmp_path, monkeypatch):
    original_read = incremental.AppendTable.read
    folder_counts = []

    def spy_read(*arguments):
        df = original_read(*arguments)
        folder_counts.append(len({file.rpartition("/")[0] for file in df.inputFiles()}))
        return df

    monkeypatch.setattr(incremental, "MERGE_FANOUT", 2)
    monkeypatch.setattr(incremental.AppendTable, "read", spy_read)
    feed_dir = write_single_activity_files(tmp_path / "feed", 7)
    stored_df = ingest.ingest_activities(
        spark, feed_dir, f"{tmp_path}/output", TriggerOptions(files_per_batch=1)
    )
    assert values(stored_df, "activity_id") == [0, 1, 2, 3]
    assert max(folder_counts) == 3


def test_accounts_are_cleaned_once_for_all_batches(
    spark, tmp_path, awkward_dir, plans_run
):
    input_paths = (
        write_single_activity_files(tmp_path / "feed", 2),
        f"{awkward_dir}/accounts.parquet",
    )
    trigger = TriggerOptions(files_per_batch=1)
    live_tables.refresh_lead_scores(
        spark, *input_paths, f"{tmp_path}/output", AS_OF, trigger
    )
    assert count_scans(plans_run(), "src_order", "company_size") == 1


@pytest.mark.usefixtures("everything_is_large")
def test_single_day_batch_is_written_by_multiple_tasks(spark, tmp_path):
    log_path = write_export(tmp_path, SALES_LOG, [{"call_date": "2026-03-04"}] * 90)
    ingest.ingest_sales_log(spark, log_path, f"{tmp_path}/output")
    part_files = (tmp_path / "output/calls/call_day=2026-03-04").glob("part-*")
    assert [pq.read_metadata(part_file).num_rows for part_file in part_files] == [
        30,
        30,
        30,
    ]


def test_interval_trigger_runs_until_stopped_and_late_call_merges_sessions(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        arguments = (
            spark,
            str(feed_dir),
            f"{tmp_path}/output",
            TriggerOptions(interval="200 milliseconds"),
        )
        future = pool.submit(sessions.track_dialing_sessions, *arguments)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for name, call_times in {
                "first": ["10:00", "11:00"],
                "late": ["10:30"],
            }.items():
                calls = [
                    {"rep_name": "Ana", "call_date": f"2026-03-04 {t}:00"}
                    for t in call_times
                ]
                pq.write_table(create_export_table(SALES_LOG, calls), tmp_path / name)
                (tmp_path / name).rename(feed_dir / name)
                query.processAllAvailable()
        finally:
            query.stop()
        assert values(future.result(), "total_calls") == [3]
