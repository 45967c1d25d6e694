"""Test the generic operators against brute-force results, on both the default and hot-key paths."""

import random
import statistics
from datetime import date
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, when

from dialwright.operators.asof import join_as_of, to_asof_events
from dialwright.operators.cleaning import filter_valid_dates
from dialwright.operators.graph import connected_components, find_roots
from dialwright.operators.quantiles import exact_median
from dialwright.operators.ranking import (
    keep_first_per_key,
    with_row_number,
    with_dense_rank,
)
from dialwright.operators.sequences import (
    next_value,
    previous_non_null,
    running_total,
    scan_groups,
)
from dialwright.operators.skew import (
    HotKeys,
    join_lookup,
    join_salted,
    local_copy_if_small,
)
from tests.tables import create_df, values

SCHEMA = "id bigint, key string, value bigint"


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 8 + [f"cold {n}" for n in range(30)]
    return [
        (n, rng.choice(keys), rng.randrange(-5, 20))
        for n in rng.sample(range(999), 120)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[1]), row[0]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


@pytest.mark.parametrize("stored_as", ["string", "date", "timestamp_ntz"])
def test_date_range_is_inclusive_for_each_column_type(spark, stored_as):
    date_strings = [
        "2026-01-31 23:59:59",
        "2026-02-01",
        "2026-02-28T23:59:59",
        "2026-03-01",
        "2026-02-2x",
    ]
    df = create_df(spark, "id int, at string", enumerate(date_strings))
    typed_df = df.withColumn("at", col("at").try_cast(stored_as))
    february_df = filter_valid_dates(
        typed_df, "at", "time", date(2026, 2, 1), date(2026, 2, 28)
    )
    assert values(february_df, "id") == [1, 2]


def test_detects_hot_key_with_one_third_of_rows(spark):
    key = when(col("id") % 3 > 0, col("id"))
    hot_keys = HotKeys.of(spark.range(3_000_000).withColumn("key", key), ["key"])
    assert values(hot_keys.values, "key") == [None]
    assert not HotKeys.of(spark.range(3_000_000), ["id"])


@pytest.mark.usefixtures("everything_is_large")
def test_only_small_tables_are_copied_for_broadcast(spark):
    assert values(local_copy_if_small(spark.range(2)), "id") == [0, 1]
    assert local_copy_if_small(spark.range(3)) is None


@pytest.mark.usefixtures("either_size")
def test_scan_groups_propagates_state_across_slices(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    scanned_df = scan_groups(
        df,
        HotKeys.of(df, ["key"]),
        ["id"],
        total=running_total(col("value")),
        last_rare=previous_non_null(when(col("value") == 0, col("id"))),
        next_id=next_value(col("id")),
    )
    expected = []
    for group in group_by_key(rows):
        ids = [row[0] for row in group]
        previous_zero_ids = [
            max((i for i, _, v in group if v == 0 and i < n), default=None) for n in ids
        ]
        totals = accumulate(row[2] for row in group)
        expected += zip(ids, totals, previous_zero_ids, [*ids[1:], None], strict=True)
    assert values(scanned_df, "id", "total", "last_rare", "next_id") == sorted(expected)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("limit", [2, None])
def test_with_row_number(spark, rows, limit):
    numbered_df = with_row_number(
        create_df(spark, SCHEMA, rows), ["key"], ["id"], "place", limit
    )
    expected = [
        (row[0], n)
        for group in group_by_key(rows)
        for n, row in enumerate(group[:limit], 1)
    ]
    assert values(numbered_df, "id", "place") == sorted(expected)


def test_keep_first_treats_null_as_one_key_and_is_idempotent(spark, rows):
    deduped_df = keep_first_per_key(
        create_df(spark, SCHEMA, rows).repartition(5), ["key"], ["id"]
    )
    expected = sorted(group[0][0] for group in group_by_key(rows))
    assert (
        values(deduped_df, "id")
        == values(keep_first_per_key(deduped_df, ["key"], ["id"]), "id")
        == expected
    )


@pytest.mark.usefixtures("either_size")
def test_dense_ranks_have_no_gaps(spark, rows):
    ranked_df = with_dense_rank(create_df(spark, SCHEMA, rows), "value", "rank")
    scores = sorted({row[2] for row in rows}, reverse=True)
    assert ranked_df.columns == ["id", "key", "value", "rank"]
    assert values(ranked_df, "id", "rank") == sorted(
        (n, scores.index(v) + 1) for n, _, v in rows
    )


@pytest.mark.usefixtures("either_size")
def test_join_lookup_preserves_all_rows_and_is_null_safe(spark, rows):
    labels = {"hot": 1, None: 2, "cold 3": 3, "unused": 4}
    df = create_df(spark, SCHEMA, rows)
    lookup_df = create_df(spark, "key string, label int", labels.items())
    joined_df = join_lookup(df, lookup_df, HotKeys.of(df, ["key"]))
    assert values(joined_df, "id", "label") == sorted(
        (n, labels.get(key)) for n, key, _ in rows
    )


@pytest.mark.usefixtures("either_size")
def test_salted_join_returns_each_matching_pair_once(spark, rows):
    left_df = create_df(spark, SCHEMA, rows[:90])
    right_df = create_df(
        spark, "other bigint, key string", [row[:2] for row in rows[90:]]
    )
    expected = [
        (a[0], b[0]) for a in rows[:90] for b in rows[90:] if a[1] and a[1] == b[1]
    ]
    joined_df = join_salted(left_df, right_df, HotKeys.of(left_df, ["key"]))
    assert values(joined_df, "id", "other") == sorted(expected)


@pytest.mark.usefixtures("either_size")
def test_exact_median(spark, rows):
    medians_df = exact_median(
        create_df(spark, SCHEMA, rows), ["key"], "value", "median"
    )
    expected = {
        g[0][1]: statistics.median(row[2] for row in g) for g in group_by_key(rows)
    }
    assert dict(values(medians_df, "key", "median")) == expected


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("strict", [True, False])
def test_as_of_join(spark, rows, strict):
    probes, events = rows[:60], rows[60:] * 2
    left_df = create_df(spark, SCHEMA, probes)
    right_df = create_df(spark, SCHEMA, events)
    events_df = to_asof_events(right_df, "key", col("value"), col("id"), col("id"))
    hot_keys = HotKeys.across([left_df, right_df], ["key"])

    def find_latest_event_id(key, time):
        candidates = [
            (t, n) for n, k, t in events if key and k == key and t <= time - strict
        ]
        return max(candidates)[1] if candidates else None

    joined_df = join_as_of(left_df, events_df, hot_keys, "value", "id", strict=strict)
    assert values(joined_df, "id", "event") == sorted(
        (n, find_latest_event_id(k, t)) for n, k, t in probes
    )


def test_find_roots_resolves_deep_chain_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 101)]
    cycles = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 201)]
    roots_df = find_roots(
        create_df(spark, "node bigint, parent bigint", chain + cycles)
    )
    assert values(roots_df, "node", "root", "depth") == [
        (n, 0, n) for n in range(1, 101)
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, n) for n in range(100, 110)),
        (300, 300),
    ]
    components_df = connected_components(
        create_df(spark, "node bigint, neighbour bigint", edges)
    )
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 110), 199], 100),
    }
    assert values(components_df, "node", "component") == sorted(expected.items())
