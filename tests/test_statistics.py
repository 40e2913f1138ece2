"""Tests for ranking, quantiles, binning, sampling, sketches and rolling window options."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwire.feed.model import FEED_FIELDS
from haulwire.functions import statistics
from haulwire.operators import quantiles, ranks, selection
from haulwire.operators.binning import DataBins, cut
from haulwire.operators.correlation import kendall_tau
from haulwire.operators.exponential import (
    Decay,
    exponential_statistics,
    smoothing_factor,
)
from haulwire.operators.resample import Frequency, downsample
from haulwire.operators.reshape import flatten_structs, repeat_rows
from haulwire.operators.rolling import Rolling, taper
from haulwire.operators.sampling import weighted_sample
from haulwire.operators.series import Series
from haulwire.plans import groups, ordering
from haulwire.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    evaluate,
    records,
    run_sql,
    collect_tuples,
    parse_utc,
)


def test_quantiles_match_numpy_for_every_interpolation(spark, either_size):
    rng = random.Random(5)
    percents = [0, 10, 25, 50, 75, 100]
    samples = {
        size: [rng.randint(0, 20) for _ in range(size)] for size in (1, 2, 3, 4, 7, 120)
    }
    df = create_literal_df(
        spark,
        [(size, v) for size, values in samples.items() for v in [*values, None]],
        "key int, v int",
    )
    quantile_cols = (
        quantiles.interpolate("around", mode).alias(mode)
        for mode in quantiles.INTERPOLATIONS
    )
    expected = [
        (
            size,
            percent,
            *(
                float(np.percentile(values, percent, method=mode))
                for mode in quantiles.INTERPOLATIONS
            ),
        )
        for size, values in samples.items()
        for percent in percents
    ]
    assert_same_rows(
        quantiles.quantile_brackets(df, ["key"], "v", percents).select(
            "key", "step", *quantile_cols
        ),
        expected,
    )


def test_kendall_tau_counts_concordant_and_discordant_pairs(spark, either_size):
    rng = random.Random(6)
    points = {
        key: [(rng.randint(0, 30), rng.randint(0, 30)) for _ in range(size)]
        for key, size in enumerate((1, 5, 400))
    }
    expected = []
    for key, group in points.items():
        signs = Counter(
            np.sign((a[0] - b[0]) * (a[1] - b[1])) for a, b in combinations(group, 2)
        )
        expected.append((key, len(group), signs[1], signs[-1]))
    df = create_literal_df(
        spark,
        [(key, *point) for key, group in points.items() for point in group],
        "key int, a int, b int",
    )
    assert_same_rows(kendall_tau(df, ["key"], "a", "b").drop("tau_b"), expected)


def test_rank_with_every_tie_and_null_option(spark):
    values = [3, None, 1, 3, None, 2, 3]
    specs = {
        f"{ties}_{nulls}": ranks.RankSpec(ties, nulls)
        for ties in ("average", "min", "max", "first", "dense")
        for nulls in ("keep", "top", "bottom")
    }

    def expected_rank(index, spec):
        if values[index] is None and spec.nulls == "keep":
            return None
        filled = [
            (-math.inf if spec.nulls == "top" else math.inf) if value is None else value
            for value in values
        ]
        current = filled[index]
        below = [value for value in filled if value < current]
        low = len(below) + 1
        high = len(below) + filled.count(current)
        by_ties = {
            "first": low + filled[:index].count(current),
            "dense": len(set(below)) + 1,
            "average": (low + high) / 2,
        }
        return {"min": low, "max": high, **by_ties}[spec.ties]

    actual = ranks.rank(
        create_literal_df(spark, list(enumerate(values)), "n int, v int"),
        [],
        "v",
        "n",
        specs,
    )
    expected = [
        (n, *(expected_rank(n, spec) for spec in specs.values()))
        for n in range(len(values))
    ]
    assert_same_rows(actual.drop("v"), expected)


def test_first_draw_frequencies_are_proportional_to_weights(spark):
    trials, weights = 4000, [1, 2, 7]
    df = spark.range(trials).select(
        "id", F.explode(F.lit([*weights, 0, -1])).alias("weight")
    )
    keyed_df = df.withColumn("name", F.concat_ws("-", "id", "weight"))
    counts = Counter(
        row["weight"]
        for row in records(
            weighted_sample(keyed_df, ["id"], 1, "weight", "name", seed=1)
        )
    )
    assert set(counts) == set(weights)
    for weight in weights:
        probability = weight / sum(weights)
        assert abs(counts[weight] / trials - probability) < 4 * math.sqrt(
            probability * (1 - probability) / trials
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1, 200).withColumn("key", F.col("id") % 3)
    baseline, repartitioned, reseeded = (
        sorted(collect_tuples(weighted_sample(input_df, ["key"], 5, "id", "id", seed)))
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert baseline == repartitioned != reseeded


def test_audit_sample_draws_up_to_five_eligible_orders_per_station(spark, rough_tables):
    query = "SELECT origin_station, list(pk_order_no) FROM shipment_header WHERE charges > 0 GROUP BY ALL"
    eligible = {
        station: set(orders)
        for station, orders in collect_tuples(run_sql(query, rough_tables))
        if station is not None
    }
    sample = collect_tuples(groups.weighted_group_sample(spark, str(rough_tables)))
    expected = [
        (station, n + 1, len(orders))
        for station, orders in eligible.items()
        for n in range(min(5, len(orders)))
    ]
    assert_same_rows([row[:3] for row in sample], expected)
    assert all(order in eligible[station] for station, _, _, order in sample)
    assert len({row[3] for row in sample}) == len(sample)


def test_feed_fingerprints_match_iff_records_are_equal(spark, data_root):
    tables_dir = data_root / "sf0.01"
    actual = collect_tuples(ordering.row_fingerprints(spark, str(tables_dir)))
    first_seq_sql = f"SELECT input_seq, min(input_seq) OVER (PARTITION BY {', '.join(FEED_FIELDS)}) FROM diff_feed"
    assert_same_rows(
        [(seq, first_seq) for seq, _, first_seq in actual],
        run_sql(first_seq_sql, tables_dir),
    )
    assert (
        len({row[1] for row in actual})
        == len({row[2] for row in actual})
        == len({row[1:] for row in actual})
    )


def test_approx_distinct_file_counts_are_within_tolerance(spark, data_root):
    subquery = """SELECT unnest(['month', 'system', 'all']) AS grain, file_nbr,
                      unnest([strftime(timezone('UTC', arrived_at), '%Y-%m'), source_system, 'all']) AS name
               FROM diff_feed WHERE file_nbr IS NOT NULL"""
    counts_sql = f"""SELECT grain, name, count(*), count(DISTINCT file_nbr)
                  FROM ({subquery}) WHERE name IS NOT NULL GROUP BY ALL"""
    expected = sorted(collect_tuples(run_sql(counts_sql, data_root / "sf0.1")))
    actual = sorted(
        collect_tuples(groups.approx_distinct_files(spark, str(data_root / "sf0.1")))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for approx, exact in zip(actual, expected)
    )


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, data_root):
    statement = """SELECT status_code, epoch(created_at - event_time) AS lag FROM {{milestone_records}}
                   WHERE status_code <> '' AND event_time IS NOT NULL ORDER BY lag"""
    lags = defaultdict(list)
    for status, lag in collect_tuples(run_sql(statement, data_root / "sf0.1")):
        lags[status].append(lag)
    actual = collect_tuples(
        groups.approx_capture_lag_quantiles(spark, str(data_root / "sf0.1"))
    )
    assert len(actual) == 3 * len(lags)
    for status, percent, n, estimate in actual:
        low = math.floor((percent / 100 - 0.005) * n)
        high = math.ceil((percent / 100 + 0.005) * n) + 1
        assert (
            n == len(lags[status])
            and lags[status][max(low, 1) - 1]
            <= estimate
            <= lags[status][min(high, n) - 1]
        )


def test_cut_supports_left_and_right_closed_bins(spark):
    values = [-1.0, 0.0, 5.0, 7.0, 10.0, math.nan, None]
    assert evaluate(spark, cut("x", [0, 5, 10]), values, "double") == [
        None,
        0,
        0,
        1,
        1,
        None,
        None,
    ]
    left_closed = cut("x", [0, 5, 10], right=False, include_outer=False)
    assert evaluate(spark, left_closed, values, "double") == [
        None,
        0,
        1,
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("values", "expected"), [([Decimal("1.10")] * 3, (4, None)), ([None], (None, None))]
)
def test_binning_handles_constant_or_null_values(spark, values, expected):
    df = create_literal_df(spark, [(value,) for value in values], "x decimal(12,2)")
    bins = DataBins.fit(df, "x", 10)
    assert set(
        collect_tuples(
            df.select(
                bins.equal_width().alias("width"), bins.equal_count().alias("count")
            )
        )
    ) == {expected}


def test_constant_column_has_zero_skew_and_kurtosis_and_null_correlation(spark):
    df = spark.range(0, 999, numPartitions=7).withColumn("x", F.lit(0.1))
    actual = df.agg(
        statistics.skew("x"),
        statistics.excess_kurtosis("x"),
        statistics.correlation("x", "id"),
    )
    assert tuple(actual.first()) == (0.0, 0.0, None)


def test_rolling_frames_by_closed_side(spark):
    frames = {
        closed: Rolling.trailing(3, 1, closed).values("id")
        for closed in ("right", "left", "both", "neither")
    }
    other_measures = {
        "centred": Rolling.centred(4).values("id"),
        "spread": Rolling.trailing(3).variance("id", ddof=0),
    }
    actual = (
        Series(spark.range(10), [], ["id"])
        .with_columns(**frames, **other_measures)
        .where("id = 5")
    )
    assert_same_rows(
        actual, [(5, [3, 4, 5], [2, 3, 4], [2, 3, 4, 5], [3, 4], [3, 4, 5, 6], 2 / 3)]
    )
    assert (taper("triangular", 5), taper("triangular", 4)) == (
        [1, 2, 3, 2, 1],
        [0.5, 1.5, 1.5, 0.5],
    )


def test_decay_parameters_are_equivalent_and_mutually_exclusive():
    assert (
        smoothing_factor(span=3)
        == smoothing_factor(center_of_mass=1)
        == smoothing_factor(half_life=1)
        == 0.5
    )
    with pytest.raises(ValueError):
        smoothing_factor(span=3, half_life=1)


def test_exponential_statistics_retain_observation_after_long_null_gap(spark):
    df = spark.range(400).withColumn(
        "x", F.when(F.col("id") == 0, 1e9).when(F.col("id") == 300, 1e9 + 4)
    )
    actual = exponential_statistics(
        Series(df, [], ["id"]), F.col("x"), {"fading": Decay.per_row(0.25)}
    )
    assert_same_rows(
        actual.where("id = 399").select("fading.mean", "fading.variance"),
        [(1e9 + 4, 8.0)],
    )


def test_downsample_to_fixed_and_quarterly_buckets(spark):
    timestamps = [
        (parse_utc(f"2024-03-31 {time_of_day}"),)
        for time_of_day in ("21:00:00", "21:00:01", "23:59:59")
    ]
    df = create_literal_df(spark, timestamps, "at timestamp")
    hourly = downsample(
        df,
        [],
        "at",
        {"hour": Frequency.fixed(timedelta(hours=1), closed_right=True)},
        n=F.count("*"),
    )
    labels = [
        parse_utc("2024-03-31 21:00:00") + timedelta(hours=offset)
        for offset in range(4)
    ]
    assert_same_rows(hourly.drop("freq"), list(zip(labels, [1, 1, None, 1])))
    quarterly = downsample(df, [], "at", {"q": Frequency.months(3)}, n=F.count("*"))
    assert collect_tuples(quarterly) == [("q", date(2024, 3, 31), 3)]
    assert (
        selection.with_time_offsets(df, "at")
        .where(F.col("after_first") < timedelta(seconds=1))
        .count()
        == 1
    )


def test_repeat_rows_handles_counts_above_run_length(spark):
    repeated_df = repeat_rows(spark.range(-1, 8), "id", "copy", run_length=3)
    assert_same_rows(
        repeated_df,
        [(count, copy_index) for count in range(8) for copy_index in range(count)],
    )


def test_flatten_structs_respects_max_level(spark):
    df = spark.sql("SELECT struct(1 AS b, struct(2 AS d) AS c) AS a")
    assert flatten_structs(df).columns == ["a_b", "a_c_d"]
    assert flatten_structs(df, max_level=1).columns == ["a_b", "a_c"]


def test_sql_expression_parameters_are_bound_not_interpolated(spark):
    actual = selection.apply_sql_expressions(
        spark.range(5),
        ["id > :least"],
        {"note": "concat('{', :text)"},
        {"least": 3, "text": "' OR 1"},
    )
    assert collect_tuples(actual) == [(4, "{' OR 1")]
