"""Hand-computed results for synthetic orders, covering ties, nulls and window boundaries where definitions differ."""

from __future__ import annotations

import cmath
import math
import statistics
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from haulwire.functions.date_text import with_fuzzy_date
from haulwire.operators import sampling, summaries, trailing
from haulwire.operators.binning import fitted_histograms
from haulwire.operators.daily_signals import daily_spectrum
from haulwire.operators.domains import AllowedValues, Required, with_validation_errors
from haulwire.operators.folds import refilling_credit
from haulwire.operators.gaps import interpolate_gaps_spline
from haulwire.operators.measures import Extent, Max, Product
from haulwire.operators.selection import ColumnSelector
from haulwire.operators.series import Series
from haulwire.plans import dates, groups, shapes
from haulwire.sources.tables import create_literal_df
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    settings,
    make_table,
    collect_tuples,
    parse_utc,
)

WEEK = timedelta(days=7)


@pytest.fixture
def orders(spark, tmp_path):
    """Return a function that writes orders to Parquet and returns the data directory.

    Each order is an (ordered_at, charges) tuple or a dict of column values.
    Orders share one account and lane by default.
    """

    def write_orders(*rows: tuple[str, int | None] | dict) -> str:
        defaults = {"bill_to_nbr": "A", "origin_station": "O", "dest_station": "D"}
        row_dicts = (
            (
                row
                if isinstance(row, dict)
                else {"ordered_at": parse_utc(row[0]), "charges": row[1]}
            )
            for row in rows
        )
        records = (
            {"pk_order_no": str(order_no), **defaults, **row}
            for order_no, row in enumerate(row_dicts, 1)
        )
        make_table(spark, "shipment_header", *records).write.parquet(
            str(tmp_path / "shipment_header.parquet")
        )
        return str(tmp_path)

    return write_orders


@pytest.fixture
def frame_rows(spark):
    """Return rolling window arguments where rows 2 and 3 share a timestamp exactly one week after row 1."""
    rows = [
        (1, "01", 1),
        (2, "08", 10),
        (3, "08", 100),
        (4, "09", None),
        (5, "30", None),
    ]
    timestamped_rows = [
        ("k", row_id, parse_utc(f"2024-01-{day}"), value) for row_id, day, value in rows
    ]
    return (
        create_literal_df(
            spark, timestamped_rows, "key string, id int, at timestamp, x int"
        ),
        ["key"],
        "at",
        "id",
        "x",
        WEEK,
    )


def test_rolling_totals_at_window_boundaries(frame_rows, either_size):
    totals_df = trailing.compute_rolling_totals(*frame_rows).orderBy("id")
    assert collect_tuples(
        totals_df.select("right.total", "both.total", "neither.total", "left.total")
    ) == [
        (1, 1, None, None),
        (10, 11, None, 1),
        (110, 111, 10, 11),
        (110, 110, 110, 110),
        (None, None, None, None),
    ]


def test_window_frame_excludes_later_rows_with_same_timestamp(frame_rows, either_size):
    result_df = trailing.compute_rolling_aggregates(*frame_rows, largest=Max)
    assert_same_rows(result_df, [(1, 1), (2, 10), (3, 100), (4, 100), (5, None)])


@pytest.mark.parametrize(
    ("closed", "medians"),
    [
        ("right", [1, 10, 55, 55, None]),
        ("both", [1, 5.5, 10, 55, None]),
        ("neither", [None, None, 10, 55, None]),
        ("left", [None, 1, 5.5, 55, None]),
    ],
)
def test_rolling_medians_at_window_boundaries(frame_rows, closed, medians, either_size):
    result_df = trailing.compute_rolling_quantiles(
        *frame_rows, {"median": (Fraction(1, 2), "linear")}, closed
    )
    assert_same_rows(result_df.drop("n"), enumerate(medians, 1))


def test_credit_ledger_clamps_balance_and_selects_earliest_longest_run(
    spark, orders, either_size
):
    days = ["01", "01", "03", "03", "04", "04", "04"]
    data_dir = orders(
        *zip((f"2024-01-{day}" for day in days), [1200, 5, None, -2000, 900, 101, 1])
    )
    result_df = groups.account_credit_ledger(spark, data_dir).orderBy("pk_order_no")
    assert collect_tuples(
        result_df.select("available", "credit_left", "shortfall")
    ) == [
        *[(1000, 0, 200), (0, 0, 5), (50, 50, 0), (50, 1000, 0)],
        *[(1000, 100, 0), (100, 0, 1), (0, 0, 1)],
    ]
    assert set(
        collect_tuples(result_df.select("total_shortfall", "longest_run", "run_start"))
    ) == {(Decimal(207), 2, "1")}


def test_custom_group_functions_use_caller_defined_output_names(spark, orders):
    functions = {
        "per_row": refilling_credit(10, 1),
        "per_group": {"middle_half": summaries.trimmed_mean(25)},
    }
    result_df = groups.group_custom_function(
        spark, orders(("2024-01-01", 4), ("2024-01-02", 8)), **functions
    )
    assert_same_rows(
        result_df.select("pk_order_no", "available", "middle_half"),
        [("1", 10, 6.0), ("2", 7, 6.0)],
    )


def test_upsampling_fills_months_between_quarters(spark, orders):
    data_dir = orders(("2024-03-31 23:59", 60), ("2024-07-01", 0))
    result_df = dates.period_upsample_fill(spark, data_dir).orderBy("month_start")
    forward_filled, backfilled, interpolated = map(
        list,
        zip(
            *collect_tuples(
                result_df.select("carried_forward", "carried_back", "interpolated")
            )
        ),
    )
    assert forward_filled == [60] * 6 + [0] * 3
    assert backfilled == [60] * 3 + [None] * 3 + [0] * 3
    assert interpolated == pytest.approx([None, None, 60, 50, 40, 30, 20, 10, 0])


def test_delivery_forecast_distributes_orders_over_observed_lags(spark, orders):
    day_pairs = [("01", "01"), ("01", "04"), ("02", "01")]
    data_dir = orders(
        *(
            {
                "ordered_at": parse_utc(f"2024-01-{order_day}"),
                "delivered_at": parse_utc(f"2024-01-{delivery_day}"),
            }
            for order_day, delivery_day in day_pairs
        )
    )
    result_df = dates.delivery_volume_forecast(spark, data_dir).orderBy("forecast_day")
    expected = [(2, 1.0, 1), (1, 0.5, 0), (0, 0.0, 0), (0, 1.0, 1), (0, 0.5, 0)]
    assert (
        collect_tuples(result_df.select("placed", "expected", "delivered")) == expected
    )


def test_daily_spectrum_matches_reference_dft(spark):
    def bessel_i0(x: float) -> float:
        return sum((x / 2) ** (2 * m) / math.factorial(m) ** 2 for m in range(40))

    daily_counts = [3, 0, 0, 5, 1, 0, 2, 4]
    counts_by_key = {"busy": daily_counts, "flat": [2, 2, 2], "short": [1, 9]}
    rows = [
        (key, date(2024, 1, day), n)
        for key, counts in counts_by_key.items()
        for day, n in enumerate(counts, 1)
        if n
    ]
    tapered = [
        (n - 15 / 8) * bessel_i0(5 * math.sqrt(1 - (2 * i / 7 - 1) ** 2)) / bessel_i0(5)
        for i, n in enumerate(daily_counts)
    ]
    dft_coeffs = {
        k: sum(x * cmath.exp(-2j * math.pi * i * k / 8) for i, x in enumerate(tapered))
        for k in (1, 2, 3)
    }
    expected = [
        ("busy", k, 8 / k, *cmath.polar(coeff)) for k, coeff in dft_coeffs.items()
    ] + [("flat", 1, 3.0, 0.0, None)]
    counts_df = create_literal_df(spark, rows, "key string, day date, count long")
    assert_same_rows(daily_spectrum(counts_df, ["key"], 5), expected)


def test_bootstrap_resamples_have_n_draws_and_match_theoretical_moments(spark):
    n = 3 * sampling.BOOTSTRAP_BUCKET_ROWS + 5
    df = spark.range(n).select(F.lit("k").alias("key"), "id", F.col("id").alias("x"))
    resamples = sorted(
        collect_tuples(sampling.bootstrap_totals(df, ["key"], "x", "id", 200, seed=1))
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            sorted(
                collect_tuples(
                    sampling.bootstrap_totals(
                        df.repartition(3), ["key"], "x", "id", 200, seed=1
                    )
                )
            )
            == resamples
        )
    _, resample_ids, draw_counts, distinct_counts, totals = zip(*resamples)
    standard_error = statistics.pstdev(range(n)) * math.sqrt(n)
    assert resample_ids == tuple(range(1, 201)) and set(draw_counts) == {n}
    assert statistics.mean(distinct_counts) / n == pytest.approx(
        1 - 1 / math.e, abs=0.002
    )
    assert statistics.mean(totals) == pytest.approx(
        n * (n - 1) / 2, abs=0.3 * standard_error
    )
    assert statistics.stdev(totals) == pytest.approx(standard_error, rel=0.2)


def test_expression_filter_keeps_all_orders_when_conditions_are_empty(spark, orders):
    data_dir = orders(
        ("2020-01-01 15:00", 100),
        ("2024-01-01 12:00", 100),
        ("2023-07-05 12:00", 100),
        {},
    )
    assert shapes.expression_filter(spark, data_dir, conditions=()).count() == 4
    assert collect_tuples(
        shapes.expression_filter(spark, data_dir).select("pk_order_no")
    ) == [("2",)]


def test_spline_propagates_outlier_to_distant_gap_regardless_of_partitioning(spark):
    weights = [1e100] + [1.0] * 150 + [None] + [1.0] * 300
    df = create_literal_df(
        spark,
        [("k", *row) for row in enumerate(weights)],
        "key string, n int, y double",
    )
    baseline_rows = collect_tuples(
        interpolate_gaps_spline(Series(df, ["key"], ["n"]), F.col("y"), "fill")
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            interpolate_gaps_spline(Series(df, ["key"], ["n"]), F.col("y"), "fill"),
            baseline_rows,
        )
    assert abs(baseline_rows[0][-1]) > 1e10


def test_product_with_zero_factor_is_zero_despite_overflow(spark, either_size):
    df = create_literal_df(
        spark,
        list(enumerate([1e200, 1e200, 0.0, 1e200, 1e200, 2.0])),
        "n int, x double",
    )
    result_df = (
        Series(df, [], ["n"])
        .with_columns(running=Product("x"), whole=Product("x", Extent.ALL))
        .orderBy("n")
    )
    assert collect_tuples(result_df.select("running", "whole")) == [
        (1e200, 0),
        (math.inf, 0),
        *[(0, 0)] * 4,
    ]


def test_histogram_includes_empty_bins(spark):
    df = create_literal_df(
        spark, [("k", x) for x in [0.0] * 8 + [9.0]], "key string, x double"
    )
    result_df = fitted_histograms(df, ["key"], "x", ["square_root"]).select(
        "lower_edge", "row_count"
    )
    assert_same_rows(result_df, [(0.0, 8), (3.0, 0), (6.0, 1)])


def test_validation_distinguishes_whitespace_padding_from_disallowed_values(spark):
    df = create_literal_df(
        spark,
        [("A", "x"), ("A\t ", " "), (" A", None), (None, "x")],
        "code string, file_nbr string",
    )
    validated_df = with_validation_errors(
        df,
        [
            Required(ColumnSelector(pattern="_nbr$")),
            AllowedValues(ColumnSelector(["code"]), ["A"]),
        ],
    )
    expected = [[], ["padded", "missing"], ["not_allowed", "missing"], ["not_allowed"]]
    assert [
        errors for (errors,) in collect_tuples(validated_df.select("problems.problem"))
    ] == expected


@pytest.mark.parametrize(
    ("year_first", "cases"),
    [
        (
            False,
            {
                "10-Apr-24": "2024-04-10",
                "10 Apr 24": "2024-04-10",
                "OCT 28 23, rear gate": "2023-10-28",
                "ready 5 March 2 pallets": "2024-03-05",
                "Fri, 01 Mar 2024 08:30:00 -0500": "2024-03-01 13:30",
                "2024-03-01 08:30 -05:00": "2024-03-01 13:30",
                "ready Feb 6 at 1 pm +05:30": "2024-02-06 07:30",
                "20240301T083000": "2024-03-01 08:30",
                "24/06/04": "2004-06-24",
                "99/06/04": "1999-06-04",
            },
        ),
        (
            True,
            {
                "24/06/04": "2024-06-04",
                "24-Apr-10": "2024-04-10",
                "3/13/24": "2024-03-13",
            },
        ),
        (True, {"10/06/99": "1999-10-06"}),
    ],
)
def test_fuzzy_date_parses_two_digit_years_utc_offsets_and_compact_times(
    spark, year_first, cases
):
    df = create_literal_df(spark, [(note,) for note in cases], "note string")
    result_df = with_fuzzy_date(
        df, "note", F.lit(date(2024, 1, 31)), "at", year_first=year_first
    )
    assert dict(collect_tuples(result_df)) == {
        note: parse_utc(expected) for note, expected in cases.items()
    }
