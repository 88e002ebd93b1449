"""Compare the generic operators with brute-force results on skewed data (one key has at least a third of the rows)."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from rosterlake.operators import near_text, sequences
from rosterlake.operators.as_of import as_of_join
from rosterlake.operators.components import connected_components
from rosterlake.operators.frequent import find_frequent_values
from rosterlake.operators.joins import (
    LEFT_DRIVEN_JOINS,
    MAX_BROADCAST_BYTES_SETTING,
    lookup_join,
    salted_join,
)
from rosterlake.operators.latest import get_latest_per_key, last_write_wins_order
from rosterlake.operators.medians import compute_exact_medians
from rosterlake.operators.periods import build_period_spans
from rosterlake.operators.skew import HotKeys
from tests.compare import assert_rows
from tests.scale import simulate_large_scale, configured, get_physical_plan

SKEWED_KEYS = ["hot"] * 8 + [None] * 4 + list("abcdefgh")

# Disable AQE coalescing and auto-broadcast, or Spark would collapse the small test data back into a single task.
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_max_partition_size(df) -> int:
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_last_write_wins_orders_by_time_nulls_first_then_tiebreaker(frame):
    writes = [
        ("a", 1, 1),
        ("a", 2, 0),
        ("b", None, 0),
        ("b", 9, 1),
        ("c", 5, 0),
        ("c", 5, 1),
        (None, 1, 0),
    ]
    latest_df = get_latest_per_key(
        frame("key string, time int, id int", *writes * 2),
        ["key"],
        last_write_wins_order("time", "id"),
    )
    assert_rows(latest_df, ("a", 2, 0), ("b", None, 0), ("c", 5, 1), (None, 1, 0))


def test_superseded_rows_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(
        get_latest_per_key(
            spark.range(100).withColumn("key", F.col("id") % 3), ["key"], ["id"]
        )
    )
    assert "row_number(), 1, Partial" in plan


def test_hot_key_must_exceed_row_threshold_and_per_task_share(spark):
    def find_hot_keys(row_count: int) -> list:
        df = spark.range(row_count).select(
            F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
        )
        return df.filter(HotKeys.find(df, ["key"]).is_hot()).distinct().collect()

    assert find_hot_keys(300_000) == [(None,)]
    assert find_hot_keys(3_000) == find_hot_keys(0) == []


@pytest.mark.parametrize("how", LEFT_DRIVEN_JOINS)
def test_lookup_join_matches_regular_join(frame, either_scale, how):
    keys = [7] * 40 + [None] * 20 + [8] * 20 + list(range(20))
    left_df = frame("key int, copy int", *((key, i % 7) for i, key in enumerate(keys)))
    right_df = frame(
        "key bigint, label string",
        (7, "x"),
        (7, "y"),
        (3, None),
        (None, "z"),
        (2**40, "too large"),
    )
    assert_rows(
        lookup_join(left_df, right_df, ["key"], how),
        *left_df.join(right_df, "key", how).collect(),
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, frame):
    left_df = spark.range(10).toDF("key")
    with configured(
        spark, {MAX_BROADCAST_BYTES_SETTING: 1000, **FIXED_PARTITIONS_CONF}
    ):
        narrow_df, wide_df = (
            frame("key bigint, text string", (1, "x" * width)) for width in (10, 1000)
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(left_df, narrow_df, ["key"], "left")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(left_df, wide_df, ["key"], "left")
        )


def test_salted_join_distributes_hot_key_across_partitions(spark, frame):
    left_df = spark.range(4000).withColumn("key", (F.col("id") < 0).cast("int"))
    with simulate_large_scale(spark), configured(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_size(
                salted_join(left_df, frame("key int", (0,), (1,)), ["key"], "inner")
            )
            < 1500
        )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_window_measures_match_brute_force_per_key(frame, either_scale):
    rng = random.Random(1)
    times = [None, *range(150)]
    values = [None] * 20 + list(range(5))
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), i, rng.choice(values))
        for i in range(400)
    ]
    amount = F.zeroifnull("value")
    first_step = {
        "position": sequences.row_number(),
        "so_far": sequences.running_sum(amount),
        "overall": sequences.overall_sum(amount),
        "previous": sequences.lag_value("value"),
        "following": sequences.lead_value("value"),
        "known": sequences.last_non_null("value"),
        "known_before": sequences.last_non_null_before("value"),
        "earlier_max": sequences.earlier_max("value"),
        "later_max": sequences.later_max("value"),
    }
    df = frame("key string, time int, id int, value int", *rows, *rows[:50])
    second_step = {"two_back": sequences.lag_value("previous")}
    result_df = sequences.with_window_measures(
        df, ["key"], ["time"], first_step, second_step, tiebreaks=["id"]
    )

    expected = []
    for key in set(SKEWED_KEYS):
        latest_by_time = {row[1]: row for row in rows if row[0] == key}
        deduped = [latest_by_time[time] for time in times if time in latest_by_time]
        padded = [None, None, *(row[3] for row in deduped), None]
        for index, row in enumerate(deduped):
            preceding, through_current, following = (
                [window_row[3] for window_row in window if window_row[3] is not None]
                for window in (
                    deduped[:index],
                    deduped[: index + 1],
                    deduped[index + 1 :],
                )
            )
            lag_2, lag_1, _, lead_1 = padded[index : index + 4]
            sums = (index + 1, sum(through_current), sum(through_current + following))
            last_non_nulls = ([None, *through_current][-1], [None, *preceding][-1])
            maxima = (max(preceding, default=None), max(following, default=None))
            expected.append(
                (*row, *sums, lag_1, lead_1, *last_non_nulls, *maxima, lag_2)
            )
    assert_rows(result_df, *expected)


def test_window_measures_distribute_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.col("id") < 0)
    with simulate_large_scale(spark), configured(spark, FIXED_PARTITIONS_CONF):
        numbered_df = sequences.with_window_measures(
            df, ["key"], ["id"], {"position": sequences.row_number()}
        )
        correctly_numbered_df = numbered_df.filter("position = id + 1")
        assert correctly_numbered_df.count() == 4000
        assert get_max_partition_size(correctly_numbered_df) < 1500


def test_as_of_join_matches_latest_row_at_or_before_each_time(frame, either_scale):
    rng, times = random.Random(2), [None, *range(30)]
    left = [(rng.choice(SKEWED_KEYS), rng.choice(times), i) for i in range(200)]
    right = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), i, rng.choice([None, "x"]))
        for i in range(100)
    ]
    joined_df = as_of_join(
        frame("key string, asked int, question int", *left),
        frame("key string, since int, change int, value string", *right * 2),
        ["key"],
        ("asked", "question"),
        ("since", "change"),
    )

    def find_latest_match(key, as_of):
        matches = [
            row[1:]
            for row in right
            if None not in (key, as_of, row[1]) and row[0] == key and row[1] <= as_of
        ]
        return max(matches, default=(None, None, None))

    assert_rows(joined_df, *((*row, *find_latest_match(*row[:2])) for row in left))


def test_medians_are_exact(frame, either_scale):
    rng = random.Random(3)
    amounts = [None, *(Decimal(10**20) + Decimal(step) / 10**6 for step in range(60))]
    rows = [(rng.choice(SKEWED_KEYS), rng.choice(amounts)) for _ in range(300)] + [
        ("only nulls", None)
    ]
    groups = {
        key: [amount for row_key, amount in rows if row_key == key and amount]
        for key in SKEWED_KEYS
    }
    medians_df = compute_exact_medians(
        frame("key string, amount decimal(28,6)", *rows), ["key"], "amount"
    )
    assert_rows(
        medians_df,
        *(
            (key, statistics.median(values), len(values))
            for key, values in groups.items()
        ),
    )


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = random.Random(4).sample(range(200), 200)
    star = list(range(1000, 1100))
    pair = [2001, 2000]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1050, node) for node in star),
        pair,
        pair,
        (3000, 3000),
    ]
    expected = [
        (node, min(members), len(members))
        for members in (chain, star, pair)
        for node in members
    ]
    assert_rows(connected_components(frame("one int, other int", *edges)), *expected)


def test_connected_components_ignores_self_loops_and_null_endpoints(frame):
    assert_rows(connected_components(frame("one int, other int", (1, 1), (2, None))))


def test_finds_each_pair_within_one_edit_exactly_once(frame, either_scale, monkeypatch):
    monkeypatch.setattr(near_text, "TILE_ROWS", 3)
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé\U0001d4b3", repeat=length)
    ]
    long_text = "abcdefghij" * 30
    texts += ["aé"] * 10 + [
        long_text,
        long_text[1:],
        long_text[:-1],
        long_text[:100] + "?" + long_text[101:],
    ]
    rows = [(i, "block", text) for i, text in enumerate(texts)]
    unmatched = [
        (-1, "another block", "aé"),
        (-2, None, "aé"),
        (-3, None, "aé"),
        (-4, "block", None),
    ]

    def get_edit_distance(left: str, right: str) -> int | None:
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return {0: 0, 1: 1}.get(
                sum(a != b for a, b in zip(shorter, longer, strict=True))
            )
        return (
            1
            if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
            else None
        )

    all_pairs = [
        (a[0], b[0], "block", get_edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
    ]
    df = frame("id int, site string, text string", *rows, *unmatched)
    pairs_df = near_text.find_pairs_within_one_edit(df, "id", ["site"], "text")
    assert_rows(pairs_df, *(pair for pair in all_pairs if pair[3] is not None))


def test_frequent_values_are_exactly_those_at_or_above_min_share(frame):
    values = (
        ["a"] * 100
        + ["b"] * 99
        + [""] * 300
        + [None] * 501
        + [str(i) for i in range(9000)]
    )
    frequent_df = find_frequent_values(
        frame("value string", *zip(values)), ["value"], min_share=0.01
    )
    counts = Counter(value for value in values if value is not None)
    assert_rows(
        frequent_df,
        *(("value", value, count) for value, count in counts.items() if count >= 100),
    )


def test_late_arriving_row_does_not_supersede_newer_row(frame):
    df = frame(
        "key string, made int, known int, value string",
        ("a", -5, -5, "overtaken"),
        ("a", -1, -1, "opening"),
        ("a", 3, 3, "newer"),
        ("a", 2, 5, "late"),
        ("a", 9, 9, "too new"),
    )
    spans_df = build_period_spans(
        df, ["key"], ["made"], ["value"], F.col("known"), covered=(0, 9)
    )
    assert_rows(
        spans_df, ("a", 0, 3, "opening"), ("a", 3, 5, "newer"), ("a", 5, 9, "newer")
    )
