"""Tests comparing merges and ordered joins with brute-force results on data with many ties and nulls."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from haulwire.operators import merges
from haulwire.operators.asof import AsofMatch, AsofPosition, asof_join
from haulwire.operators.followers import with_first_follower
from haulwire.operators.intervals import intervals_at_points, overlap_counts
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, parse_utc


def minute(offset: int):
    return parse_utc("1969-12-31 23:30:00") + timedelta(minutes=offset)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_null_keys_and_suffixes_shared_columns(spark, how):
    left_df = create_literal_df(
        spark, [(None, 1), ("", 2), ("a", None)], "key string, value int"
    )
    right_df = create_literal_df(
        spark, [(None, 4), (None, 5), ("A", None)], "key string, value int"
    )
    expected = [(None, 1, 4, "both"), (None, 1, 5, "both")]
    expected += (
        [("", 2, None, "left_only"), ("a", None, None, "left_only")]
        if how in ("left", "outer")
        else []
    )
    expected += [("A", None, None, "right_only")] if how in ("right", "outer") else []
    merged_df = merges.merge(
        left_df, right_df, ["key"], how, indicator="side", validate="1:m"
    )
    assert merged_df.columns == ["key", "value_x", "value_y", "side"]
    assert_same_rows(merged_df, expected)


def test_one_to_one_merge_rejects_duplicate_keys(spark):
    df = create_literal_df(spark, [(None, 1), (None, 2)], "key string, value int")
    with pytest.raises(merges.CardinalityError):
        merges.merge(df.limit(1), df, ["key"], validate="1:1")


def test_asof_join_on_numeric_columns(spark, either_size):
    rng = random.Random(2)
    left_rows, right_rows = (
        [
            (n, rng.choice("aab") if n % 9 else None, rng.randint(0, 25))
            for n in range(70)
        ]
        for _ in "lr"
    )
    left_rows.append((99, "a", None))
    lookups = {
        f"{direction}_{exact}": AsofMatch(direction, exact, 3)
        for direction in ("backward", "forward", "nearest")
        for exact in (True, False)
    }
    input_dfs = (
        create_literal_df(spark, left_rows, "id int, key string, at int"),
        create_literal_df(spark, right_rows, "tag int, key string, t int"),
    )
    result_df = asof_join(
        *input_dfs,
        "at",
        "t",
        {**lookups, "earlier": AsofPosition()},
        by=["key"],
        tie_break="tag",
    )

    def find_expected_tag(key, at, match):
        candidates = [
            (t, tag)
            for tag, k, t in right_rows
            if k == key and abs(t - at) <= 3 and (match.exact or t != at)
        ]
        backward = max((row for row in candidates if row[0] <= at), default=None)
        forward = min((row for row in candidates if row[0] >= at), default=None)
        options = {
            "backward": [backward],
            "forward": [forward],
            "nearest": [backward, forward],
        }[match.direction]
        return min(
            filter(None, options),
            key=lambda row: abs(row[0] - at),
            default=(None, None),
        )[1]

    expected = [
        (
            n,
            *(find_expected_tag(key, at, match) for match in lookups.values()),
            sum(k == key and t < at for _, k, t in right_rows),
        )
        for n, key, at in left_rows[:-1]
    ]
    assert_same_rows(
        result_df.select("id", *(f"{name}.tag" for name in lookups), "earlier"),
        [*expected, (99, *[None] * 7)],
    )


def test_asof_match_rejects_negative_tolerance():
    with pytest.raises(ValueError):
        AsofMatch(tolerance=timedelta(seconds=-1))


def test_first_follower_with_out_of_order_timestamps(spark, either_size):
    rng = random.Random(3)
    max_delay = timedelta(minutes=10)
    rows = [(rng.choice("aaab"), seq, minute(rng.randint(0, 45))) for seq in range(400)]
    leaders, followers = rows[::2], rows[1::2]
    input_dfs = (
        create_literal_df(spark, side, "key string, seq_no bigint, time timestamp")
        for side in (leaders, followers)
    )
    expected = [
        (
            seq,
            min(
                (
                    s
                    for k, s, t in followers
                    if k == key and s > seq and time <= t <= time + max_delay
                ),
                default=None,
            ),
        )
        for key, seq, time in leaders
    ]
    result_df = with_first_follower(
        *input_dfs, ["key"], "seq_no", "time", max_delay, "answer"
    )
    assert_same_rows(
        result_df.select("seq_no", F.col("answer.seq_no").alias("answer")), expected
    )


def test_interval_operators_handle_shared_endpoints(spark, either_size):
    rng = random.Random(4)
    intervals = [
        (f"{n:02}", minute(rng.randint(0, 12)), minute(rng.randint(0, 12)), n)
        for n in range(60)
    ]
    intervals_df = create_literal_df(
        spark, intervals, "label string, start timestamp, end timestamp, amount int"
    )
    points = [minute(n) for n in range(-1, 15)]

    expected = []
    for point in points:
        active = sorted(
            (start, label, amount)
            for label, start, end, amount in intervals
            if start < point <= end
        )
        expected.append(
            (
                point,
                len(active),
                sum(row[2] for row in active),
                active[0][1] if active else None,
            )
        )
    points_df = create_literal_df(
        spark, [(point,) for point in points * 2], "moment timestamp"
    )
    assert_same_rows(
        intervals_at_points(
            points_df, "moment", intervals_df, "start", "end", "label", "amount"
        ),
        expected,
    )

    valid_intervals = [
        interval[:3] for interval in intervals if interval[1] < interval[2]
    ]
    expected = [
        (
            label,
            sum(s < end and start < e for _, s, e in valid_intervals) - 1,
            sum(s <= end and start <= e for _, s, e in valid_intervals) - 1,
        )
        for label, start, end in valid_intervals
    ]
    assert_same_rows(
        overlap_counts(intervals_df, [], "start", "end", "label"), expected
    )
