"""Tests for reading exports and settings, and for writing tables."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dialwright.operators.cleaning import coerce_dates
from dialwright.plans.call_sheets import build_sheets_by_config
from dialwright.sources import files, incremental, sinks
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import CsvOptions, MissingColumnsError, read_export
from dialwright.sources.incremental import SNAPSHOT_INTERVAL, AppendTable, KeyedTable
from dialwright.sources.schemas import (
    ACCOUNTS,
    CONTACTS,
    PROSPECTS,
    SALES_LOG,
    SHEET_CONFIGS,
)
from dialwright.sources.settings import (
    SettingsError,
    SheetSettings,
    read_settings_file,
    parse_sheet_configs,
)
from dialwright.sources.workspace import (
    materialize,
    get_shared_folder,
    short_lived_folders,
)
from tests.tables import create_export_df, create_export_table, create_df, values

KEY_VALUE_SCHEMA = "key int, value int"


def test_csv_columns_are_cast_by_header_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    header = "Revenue,Odd.Name,Date,Rep_Name\n"
    path.write_text(header + '12.5,"a, ""b""\nc",2026-03-04,NA\n$3,,x, Ana\n')
    df = read_export(spark, str(path), SALES_LOG)
    assert df.columns == ["src_order", "revenue", "Odd.Name", "call_date", "rep_name"]
    assert sorted(map(tuple, df.collect())) == [
        (1, Decimal("12.50"), 'a, "b"\nc', "2026-03-04", None),
        (2, None, None, "x", " Ana"),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_csv_with_bom_crlf_and_blank_lines(spark, tmp_path, multi_line):
    path = tmp_path / "accounts.csv"
    text = "Account_ID,Account_Name,Territory\n1,Café,East\n\n2,Other,West\n"
    path.write_text(text, encoding="utf-8-sig", newline="\r\n")
    df = read_export(spark, str(path), ACCOUNTS, CsvOptions(multi_line=multi_line))
    assert values(df, *df.columns) == [(1, 1, "Café", "East"), (2, 2, "Other", "West")]


def test_header_only_csv_returns_no_rows(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("Account_ID,Account_Name,Territory\n")
    assert read_export(spark, str(path), ACCOUNTS).count() == 0


def test_rows_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, ids in {
        "a": range(1, 50),
        "b": range(50, 900),
        "c": range(900, 1001),
    }.items():
        lines = "".join(f"{n},name,East\n" for n in ids)
        (tmp_path / f"{name}.csv").write_text(
            f"Account_ID,Account_Name,Territory\n{lines}"
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_export(spark, str(tmp_path), ACCOUNTS, CsvOptions(multi_line=False))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(df, "src_order", "account_id") == [(n, n) for n in range(1, 1001)]


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Account_ID,Account_Name,Territory\n1,Acme,East\n")
    (tmp_path / "b.csv").write_text("Account_ID,Territory,Account_Name\n2,West,Other\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_export(spark, str(tmp_path), ACCOUNTS).collect()


def test_ids_are_strings_unless_all_are_integers(spark, tmp_path):
    path = tmp_path / "contacts.csv"
    path.write_text(
        "Contact_ID,Account_ID,Full_Name\n10.0,001A0000006Vm9r,Ana\n9,7,Ben\n,,Cy\n"
    )
    inferred_ids = values(
        read_export(spark, str(path), CONTACTS), "contact_id", "account_id"
    )
    assert inferred_ids == [(None, None), (9, "7"), (10, "001A0000006Vm9r")]
    text_ids_df = read_export(spark, str(path), CONTACTS, CsvOptions(text_ids=True))
    assert values(text_ids_df, "contact_id") == [None, "10.0", "9"]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    # Intentionally malformed records.
    "broken",
    ['x,"Ana,1', 'x,Ana,"1', "x,Ana,48,000", 'x,"A"na,1', 'x,"Ana,1\nx,Ben,2\nx,"Cy,3'],
)
def test_malformed_record_raises_with_file_name(spark, tmp_path, broken, multi_line):
    header = "Date,Rep_Name,Revenue\n"
    valid_lines = "2026-03-04,Ana,1\n" * 50
    (tmp_path / "good.csv").write_text(header + valid_lines)
    (tmp_path / "torn.csv").write_text(f"{header}{valid_lines}{broken}\n{valid_lines}")
    options = CsvOptions(multi_line=multi_line)
    with pytest.raises(MalformedExportError, match="torn.csv: a record"):
        read_export(spark, str(tmp_path), SALES_LOG, options, order_matters=False)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("small_splits")
def test_large_file_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        "Date,Rep_Name\n" + '2026-03-04,5" pipe 27"\n' * 1000
    )
    df = read_export(spark, str(tmp_path), SALES_LOG, order_matters=False)
    assert df.rdd.getNumPartitions() > 5
    assert values(df, "rep_name") == ['5" pipe 27"'] * 1000


@pytest.mark.usefixtures("small_splits")
def test_multiline_records_are_parsed_across_split_boundaries(spark, tmp_path):
    rng = random.Random(5)
    # Random strings containing CSV special characters.
    texts = [
        "".join(rng.choices('a ,"\r\n\n\\é', k=rng.randint(1, 9))) for _ in range(300)
    ]
    texts += ["many lines\n\n" * 500, "x\nAccount_ID,Account_Name,Territory\ny"]
    records = [
        (account_id, text, rng.choice(texts)) for account_id, text in enumerate(texts)
    ]
    for name, file_records in {"a": records[:200], "b": records[200:]}.items():
        with (tmp_path / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [("Account_ID", "Account_Name", "Territory"), *file_records]
            )
    df = read_export(spark, str(tmp_path), ACCOUNTS)
    assert [row[1:] for row in values(df, *df.columns)] == records


def test_applies_date_formats_and_logs_unparseable_values(spark, tmp_path, caplog):
    dates = ["2/3/2026", "04.03.2026", "2026-03-05 10:00:00", "30.02.2026", "TBD", ""]
    (tmp_path / "log.csv").write_text(
        "Date,Rep_Name,Revenue\n" + ",Ana,$3\n".join(dates) + ",Ana,"
    )
    options = CsvOptions(date_formats=["M/D/YYYY", "DD.MM.YYYY"])
    df = read_export(spark, str(tmp_path), SALES_LOG, options, order_matters=False)
    assert values(df, "call_date") == [None, "2026-02-03", "2026-03-04", *dates[2:5]]
    assert (
        "call_date: 2 unreadable" in caplog.text
        and "revenue: 5 unreadable" in caplog.text
    )

    parsed_df = coerce_dates(
        create_df(spark, "day string", zip(dates[:2])), ["day"], ["M/D/YYYY"]
    )
    assert values(parsed_df, "day") == [None, datetime(2026, 2, 3)]


def test_adds_src_order_to_parquet_when_missing(spark, tmp_path):
    table = create_export_table(
        ACCOUNTS, [{"account_id": account_id} for account_id in (7, 3, 5)]
    )
    pq.write_table(table.drop_columns("src_order"), tmp_path / "accounts.parquet")
    df = read_export(spark, f"{tmp_path}/accounts.parquet", ACCOUNTS)
    assert values(df, "src_order", "account_id") == [(1, 7), (2, 3), (3, 5)]


def test_errors_report_missing_export_and_all_missing_columns(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    with pytest.raises(FileNotFoundError, match="accounts export"):
        read_export(spark, str(path), ACCOUNTS)
    path.write_text("Account_Name\nAcme\n")
    with pytest.raises(MissingColumnsError, match="account_id, territory"):
        read_export(spark, str(path), ACCOUNTS)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    rng = random.Random(3)
    alphabet = "a ,\"'\r\n\\#\t\0\ufeffé😀"
    # Random strings containing CSV special characters.
    random_strings = ["".join(rng.choices(alphabet, k=n % 5)) for n in range(2000)]
    texts = [None, "NA", "x" * 50_000, *random_strings]
    rows = [(text, n, rng.choice(texts)) for n, text in enumerate(texts)]
    stored_df = sinks.write_csv(
        create_df(spark, "a string, n int, b string", rows), str(tmp_path)
    )
    assert sorted(map(tuple, stored_df.collect()), key=lambda row: row[1]) == rows


def test_csv_round_trip_preserves_types(spark, tmp_path):
    rows = [
        (
            datetime(2026, 3, 8, 2, 30),
            date(2026, 3, 8),
            Decimal("-0.10"),
            0.1 + 0.2,
            True,
        ),
        (datetime(1, 1, 1, 0, 0, 0, 1), None, None, 1e300, None),
    ]
    schema = "t timestamp_ntz, d date, m decimal(18,2), x double, b boolean"
    assert set(
        sinks.write_csv(create_df(spark, schema, rows), str(tmp_path)).collect()
    ) == set(rows)


def test_write_overwrites_only_previous_output(spark, tmp_path):
    sinks.write_csv(spark.range(5), f"{tmp_path}/out")
    assert values(sinks.write_csv(spark.range(2), f"{tmp_path}/out"), "id") == [0, 1]
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(2), str(tmp_path))
    assert (tmp_path / "out").exists()


def test_keyed_table_applies_upserts_and_deletes_across_snapshot(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
        )

    rng, expected = random.Random(4), {}
    for batch_id in range(SNAPSHOT_INTERVAL + 2):
        updates, deletes = dict.fromkeys(
            rng.sample(range(20), 4), batch_id
        ), rng.sample(range(20), 2)
        deletes_df = create_df(spark, "key int", zip(deletes))
        open_table().upsert(
            batch_id, create_df(spark, KEY_VALUE_SCHEMA, updates.items()), deletes_df
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | updates
        if batch_id in (0, 1, 5) or batch_id >= SNAPSHOT_INTERVAL:
            assert values(open_table().read(), "key", "value") == sorted(
                expected.items()
            )
    assert len(open_table().superseded_folders()) == SNAPSHOT_INTERVAL


def test_append_is_idempotent_after_failed_attempt(spark, tmp_path):
    def open_table():
        return AppendTable(spark, str(tmp_path), spark.range(0).schema, layout="id")

    failing_df = spark.range(9).withColumn("id", 1 / (col("id") - 8))
    with pytest.raises(PySparkException):
        open_table().append("load", failing_df)
    assert open_table().read().count() == 0
    open_table().append("load", spark.range(3))
    open_table().append("load", spark.range(3))
    assert values(open_table().read(), "id") == [0, 1, 2]


def test_append_table_compaction_limits_folders_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_FANOUT", 3)
    folder_counts = []
    for batch_id in range(11):
        table = AppendTable(spark, str(tmp_path), spark.range(0).schema, layout="id")
        table.append(batch_id, spark.range(2 * batch_id, 2 * batch_id + 2))
        folder_counts.append(
            len({file.rpartition("/")[0] for file in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert values(table.read(), "id") == list(range(22))


def test_materialize_uses_shared_folder_and_cleans_up_short_lived_tables(spark):
    (retained_file,) = materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    with short_lived_folders(spark):
        (temp_file,) = materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in retained_file
    assert files.exists(spark, retained_file) and not files.exists(spark, temp_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_override_only_specified_keys(spark, tmp_path):
    path = tmp_path / "settings.json"
    assert read_settings_file(spark, str(path)) == SheetSettings()
    path.write_text('{"weight_fit": 1, "default_capacity": null, "comment": "all"}')
    settings = read_settings_file(spark, str(path))
    assert (settings.weights, settings.thresholds, settings.cap) == (
        (0.4, 0.35, 1),
        (7, 4.5),
        None,
    )


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        '{"default_capacity": -1}',
        '{"default_capacity": 2.5}',
        '{"weight_ltv": "0.3"}',
        '{"weight_ltv": true}',
        '{"tier_1_threshold": null}',
        '{"tier_2_threshold": NaN}',
    ],
)
def test_invalid_settings_are_rejected(spark, text):
    with pytest.raises(SettingsError):
        SheetSettings.from_json(text)
    with pytest.raises(SettingsError, match="faulty"):
        parse_sheet_configs(
            create_df(spark, SHEET_CONFIGS.schema, [("fine", "{}"), ("faulty", text)])
        )


def test_builds_one_sheet_per_config_for_many_configs(spark):
    config_rows = [
        (str(n), f'{{"weight_fit": {n}, "default_capacity": {n}}}') for n in range(1500)
    ]
    settings = parse_sheet_configs(create_df(spark, SHEET_CONFIGS.schema, config_rows))
    prospects_df = create_export_df(spark, PROSPECTS, [{"rep_name": "Ana"}])
    sheets_df = build_sheets_by_config(prospects_df, datetime(2026, 3, 4), settings)
    assert values(sheets_df, "combined_score") == [5 * n for n in range(1500)]
