"""Jobs for date parsing, calendars, time zones, recurrences and resampling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.functions import calendars, clock
from haulwire.functions.date_text import parse_mixed_date, with_fuzzy_date
from haulwire.functions.durations import format_iso_duration
from haulwire.functions.statistics import first_non_null, last_non_null
from haulwire.functions.zones import localize
from haulwire.milestones.event_status import OFFICE_ZONE, format_office_timestamp
from haulwire.operators import gaps
from haulwire.operators.business_days import BusinessCalendar
from haulwire.operators.daily_signals import convolve_days, daily_spectrum
from haulwire.operators.hot_keys import find_hot_keys
from haulwire.operators.lookups import join_lookup, with_group_aggregates
from haulwire.operators.measures import Nearest
from haulwire.operators.recurrence import expand_recurrences
from haulwire.operators.resample import (
    Frequency,
    downsample,
    upsample_periods,
    upsample,
)
from haulwire.operators.schedules import expand_schedule
from haulwire.operators.series import Series
from haulwire.operators.sets import stack_tables
from haulwire.operators.sizing import materialize_if_large
from haulwire.plans.orders import (
    ACCOUNT_KEY,
    ORDER_KEY,
    ORDERED_AT,
    read_account_orders,
    read_orders,
)
from haulwire.sources.storage import materialize
from haulwire.sources.tables import read_table

STATION = "origin_station"
# Dates (MM-dd) on which recurring pickups are skipped.
CLOSED_DAYS = ("12-25", "01-01")
CHECK_RULES = (
    "FREQ=HOURLY;INTERVAL=7",
    "FREQ=MINUTELY;INTERVAL=100;BYHOUR=8,9",
    "FREQ=WEEKLY;INTERVAL=2;WKST=SU;BYDAY=SU,MO,FR;BYHOUR=12",
    "FREQ=YEARLY;BYWEEKNO=1,26,-3;BYDAY=MO,TH;BYHOUR=6",
    "FREQ=YEARLY;BYYEARDAY=60,200,-100;BYHOUR=18;BYMINUTE=15,45",
)
CHECK_EXCLUSIONS = ("FREQ=HOURLY;BYDAY=SA",)


def mixed_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each order's pickup-ready time from a manually entered date in any common format."""
    return read_orders(
        spark, tables_dir, ORDER_KEY, parse_mixed_date("ready_text").alias("ready_at")
    )


def fuzzy_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-parse each order's ready time from text like "ready Apr 10", taking missing fields from the order date."""
    orders_df = read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        "ready_text",
        clock.utc_date(ORDERED_AT).alias("default_day"),
    )
    return with_fuzzy_date(orders_df, "ready_text", F.col("default_day"), "ready_at")


def ready_note_times(
    spark: SparkSession,
    tables_dir: str,
    *,
    day_first: bool = False,
    year_first: bool = False,
) -> DataFrame:
    """Parse the freight-ready time from each free-text note, taking missing fields from the order date."""
    notes_df = read_table(spark, tables_dir, "ready_notes")
    order_dates_df = read_orders(
        spark,
        tables_dir,
        F.col(ORDER_KEY).alias("fk_order_no"),
        clock.utc_date(ORDERED_AT).alias("day"),
    )
    joined_df = join_lookup(
        notes_df,
        order_dates_df,
        ["fk_order_no"],
        hot=find_hot_keys(notes_df, ["fk_order_no"], spread_by="note_seq"),
    )
    parsed_df = with_fuzzy_date(
        joined_df,
        "note_text",
        F.col("day"),
        "ready_at",
        day_first=day_first,
        year_first=year_first,
    )
    return parsed_df.drop("day")


def calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive calendar fields, periods and rounded times from each order timestamp, in UTC."""
    day, hour = F.col("order_day"), timedelta(hours=1)
    quarter_start, quarter_end = calendars.period_bounds(day, "quarter")
    return read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        ORDERED_AT,
        clock.utc_date(ORDERED_AT).alias("order_day"),
    ).select(
        ORDER_KEY,
        day,
        F.weekday(day).alias("weekday_no"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.dayofyear(day).alias("day_of_year"),
        calendars.iso_year(day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        F.day(F.last_day(day)).alias("days_in_month"),
        (day == F.last_day(day)).alias("is_month_end"),
        calendars.is_leap_year(day).alias("is_leap_year"),
        quarter_start.alias("quarter_start"),
        quarter_end.alias("quarter_end"),
        calendars.fiscal_quarter(day, last_month=3).alias("fiscal_quarter"),
        calendars.floor_time(ORDERED_AT, hour).alias("floor_hour"),
        calendars.ceil_time(ORDERED_AT, hour).alias("ceil_hour"),
        calendars.round_time(ORDERED_AT, hour).alias("round_hour"),
        calendars.julian_day(ORDERED_AT).alias("julian_day"),
        clock.format_local_timestamp(ORDERED_AT, before_time="T").alias("iso_text"),
    )


def calendar_offsets(
    spark: SparkSession, tables_dir: str, *, cutoff: date = date(2025, 2, 28)
) -> DataFrame:
    """Compute each sales order's next billing and planning dates and the number of whole months until ``cutoff``."""

    def last_workday_of_quarter(day: Column) -> Column:
        return calendars.workday_on_or_before(calendars.period_end(day, "quarter"))

    def third_friday(day: Column) -> Column:
        return calendars.nth_weekday_of_month(day, calendars.FRIDAY, 3)

    return _read_sales_order_dates(spark, tables_dir).select(
        "o_orderkey",
        F.add_months("day", 1).alias("plus_month"),
        calendars.next_anchor("day", "month", F.last_day).alias("next_month_end"),
        calendars.next_anchor("day", "quarter", last_workday_of_quarter).alias(
            "next_business_quarter_end"
        ),
        calendars.next_anchor("day", "month", third_friday).alias("next_third_friday"),
        calendars.next_anchor(
            "day", "year", lambda day: calendars.easter(F.year(day))
        ).alias("next_easter"),
        calendars.weekday_on_or_after("day", calendars.MONDAY).alias(
            "monday_on_or_after"
        ),
        calendars.whole_months_until("day", F.lit(cutoff)).alias("months_to_cutoff"),
    )


def calendar_ages_and_anchors(
    spark: SparkSession, tables_dir: str, *, as_of: date = date(2000, 2, 29)
) -> DataFrame:
    """Compute each sales order's age in years, months and days, nearby month boundaries and next Orthodox Easter."""

    def first_workday_of_month(day: Column) -> Column:
        return calendars.workday_on_or_after(F.trunc(day, "month"))

    def orthodox_easter(day: Column) -> Column:
        return calendars.orthodox_easter(F.year(day))

    age_parts = zip(
        calendars.calendar_difference("day", F.lit(as_of)),
        ("age_years", "age_months", "age_days"),
    )
    return _read_sales_order_dates(spark, tables_dir).select(
        "o_orderkey",
        *(part.alias(name) for part, name in age_parts),
        calendars.nearest_anchor("day", "month", F.last_day).alias("nearest_month_end"),
        calendars.previous_anchor("day", "month", first_workday_of_month).alias(
            "business_month_start"
        ),
        calendars.next_anchor("day", "year", orthodox_easter).alias(
            "next_orthodox_easter"
        ),
    )


def retail_calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sales order's week and quarter in a 52/53-week retail calendar, and its semi-monthly billing date."""
    year_start, year_end = calendars.RetailCalendar().year_bounds("day")
    week, quarter = calendars.fiscal_week_and_quarter("day", "year_start")
    order_dates_df = _read_sales_order_dates(spark, tables_dir).withColumns(
        {"year_start": year_start, "year_end": year_end}
    )
    period_cols = {
        "fiscal_week": week,
        "fiscal_quarter": quarter,
        "billed_on": calendars.next_semi_month_end("day"),
    }
    return order_dates_df.withColumns(period_cols).drop("day")


def period_charge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each station's charges by month and roll them up to quarters and years, with each period's start and end."""
    month = F.trunc(clock.utc_date(ORDERED_AT), "month").alias("month")
    orders_df = read_orders(spark, tables_dir, STATION, month, "charges").dropna(
        subset=[STATION, "month"]
    )
    monthly_df = orders_df.groupBy(STATION, "month").agg(
        F.count("*").alias("orders"), F.sum("charges").alias("charges")
    )
    periods = ("month", "quarter", "year")
    period_exprs = (
        expr
        for period in periods
        for expr in (F.lit(period), *calendars.period_bounds("month", period))
    )
    period_cols = ["period", "period_start", "period_end"]
    stacked_df = monthly_df.select(
        "*", F.stack(F.lit(len(periods)), *period_exprs).alias(*period_cols)
    )
    return stacked_df.groupBy(STATION, *period_cols).agg(
        F.sum("orders").alias("orders"), F.sum("charges").alias("charges")
    )


def period_upsample_fill(
    spark: SparkSession,
    tables_dir: str,
    *,
    coarse: str = "quarter",
    fine: str = "month",
    forward_from: Literal["start", "end"] = "start",
    backward_from: Literal["start", "end"] = "end",
    backward_limit: int | None = 2,
) -> DataFrame:
    """Upsample each account's quarterly charges to months with forward fill, backward fill and interpolation.

    A total can be aligned to the first or last month of its quarter. Both alignments are returned; ``forward_from``
    selects the one to forward-fill, and ``backward_from`` the one to backward-fill and interpolate.
    """
    orders_df = read_account_orders(spark, tables_dir, "charges").dropna()
    start_col = f"{fine}_start"
    grouped_orders = orders_df.groupBy(
        ACCOUNT_KEY, F.trunc(clock.utc_date(ORDERED_AT), coarse).alias(start_col)
    )
    totals_df = materialize_if_large(
        grouped_orders.agg(F.sum("charges").alias("total"))
    )
    upsampled_df = materialize_if_large(
        upsample_periods(totals_df, [ACCOUNT_KEY], start_col, "total", coarse, fine)
    )
    series = Series(upsampled_df, [ACCOUNT_KEY], [start_col]).extend(
        carried_forward=Nearest(f"at_{forward_from}")
    )
    return gaps.with_known_neighbours(series, F.col(f"at_{backward_from}")).select(
        ACCOUNT_KEY,
        start_col,
        (
            F.col(start_col) if fine == "day" else calendars.period_end(start_col, fine)
        ).alias(f"{fine}_end"),
        "at_start",
        "at_end",
        "carried_forward",
        gaps.fill_from_neighbour("backward", backward_limit).alias("carried_back"),
        gaps.interpolated().alias("interpolated"),
    )


def delivery_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each lane's daily deliveries from its transit time distribution, alongside actual orders and deliveries.

    The forecast extends past the last order by the longest transit time.
    """
    lane_keys = [STATION, "dest_station"]
    order_date = clock.utc_date(ORDERED_AT)
    orders_df = read_orders(
        spark, tables_dir, *lane_keys, ORDERED_AT, "delivered_at"
    ).dropna(subset=[*lane_keys, ORDERED_AT])
    transit_days = F.date_diff(clock.utc_date("delivered_at"), order_date)
    counts_df = materialize(
        orders_df.groupBy(
            *lane_keys, order_date.alias("day"), transit_days.alias("lag")
        ).count()
    )
    placed_df = counts_df.groupBy(*lane_keys, "day").agg(F.sum("count").alias("count"))
    valid_transit_df = counts_df.where("lag >= 0")
    forecast_df = convolve_days(
        placed_df,
        valid_transit_df.groupBy(*lane_keys, "lag").agg(F.sum("count").alias("weight")),
        lane_keys,
    )
    delivered_df = valid_transit_df.groupBy(
        *lane_keys, F.date_add("day", "lag").alias("day")
    ).agg(F.sum("count").alias("delivered"))
    daily_df = (
        forecast_df.join(placed_df, [*lane_keys, "day"], "left")
        .join(delivered_df, [*lane_keys, "day"], "left")
        .fillna(0)
    )
    return daily_df.selectExpr(
        *lane_keys,
        "day AS forecast_day",
        "count AS placed",
        "convolved AS expected",
        "delivered",
    )


def order_volume_spectrum(
    spark: SparkSession, tables_dir: str, *, kaiser_beta: float = 5.0
) -> DataFrame:
    """Compute the spectrum of each station's daily orders, giving the magnitude and phase of weekly and seasonal cycles."""
    order_dates_df = read_orders(
        spark, tables_dir, STATION, clock.utc_date(ORDERED_AT).alias("day")
    ).dropna()
    return daily_spectrum(
        order_dates_df.groupBy(STATION, "day").count(), [STATION], kaiser_beta
    )


def zone_localize_dst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localize ETAs to Chicago time, handling DST gaps and overlaps, and format them in Berlin time."""
    orders_df = read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        ORDERED_AT,
        clock.parse_nullable_timestamp("eta_date_time").alias("wall"),
    )
    return (
        orders_df.dropna(subset=["wall"])
        .withColumn("eta", localize("wall", OFFICE_ZONE))
        .select(
            ORDER_KEY,
            "eta.clock_case",
            F.col("eta.earliest").alias("earliest_at"),
            F.col("eta.latest").alias("latest_at"),
            clock.format_local_timestamp("eta.earliest", "Europe/Berlin").alias(
                "berlin_text"
            ),
            format_office_timestamp(ORDERED_AT).alias("ordered_stamp"),
        )
    )


def business_day_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each order's transit time in US business days and its due date for a five-day service."""
    date_cols = clock.utc_date(ORDERED_AT).alias("ordered_on"), clock.utc_date(
        "delivered_at"
    ).alias("delivered_on")
    orders_df = read_orders(spark, tables_dir, ORDER_KEY, *date_cols).dropna(
        subset=["ordered_on"]
    )
    transit_df = BusinessCalendar().measure(
        orders_df, "ordered_on", "delivered_on", due_after=5
    )
    return transit_df.selectExpr(
        ORDER_KEY,
        "is_business_day AS ordered_on_business_day",
        "business_days",
        "due_day",
    )


def business_hour_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each delivered order's transit time in business hours: 09:00 to 17:00 UTC on US business days."""
    orders_df = read_orders(
        spark, tables_dir, ORDER_KEY, ORDERED_AT, "delivered_at"
    ).dropna()
    business_hours = timedelta(hours=9), timedelta(hours=17)
    return (
        BusinessCalendar()
        .open_hours(orders_df, ORDERED_AT, "delivered_at", *business_hours)
        .select(ORDER_KEY, "business_hours")
    )


def business_hour_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each order's confirmation deadline, twelve business hours after placement, and the elapsed time allowed."""
    orders_df = read_orders(spark, tables_dir, ORDER_KEY, ORDERED_AT)
    business_hours = (timedelta(hours=9), timedelta(hours=17))
    deadlines_df = BusinessCalendar().deadline(
        orders_df, ORDERED_AT, timedelta(hours=12), *business_hours
    )
    return deadlines_df.select(
        ORDER_KEY,
        "due_at",
        format_iso_duration(clock.micros_between(ORDERED_AT, "due_at")).alias(
            "time_allowed"
        ),
    )


def recurrence_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each recurring pickup rule into dates for the year after its order, excluding carrier holidays."""
    start = clock.utc_date(ORDERED_AT)
    orders_df = read_orders(
        spark, tables_dir, ORDER_KEY, ORDERED_AT, "pickup_rule"
    ).dropna()
    pickups_df = expand_recurrences(
        orders_df, [ORDER_KEY], "pickup_rule", start, F.date_add(start, 365)
    )
    return pickups_df.where(
        ~F.date_format("day", "MM-dd").isin(*CLOSED_DAYS)
    ).withColumnRenamed("day", "pickup_day")


def transit_check_schedule(
    spark: SparkSession,
    tables_dir: str,
    *,
    rules: Sequence[str] = CHECK_RULES,
    exclusions: Sequence[str] = CHECK_EXCLUSIONS,
) -> DataFrame:
    """Schedule shipment checks between order and delivery, using recurrence rules anchored at the order's hour."""
    orders_df = read_orders(spark, tables_dir, ORDER_KEY, ORDERED_AT, "delivered_at")
    start = calendars.floor_time(ORDERED_AT, timedelta(hours=1))
    ordered_at = F.col(ORDERED_AT)
    delivered_at = F.col("delivered_at")
    checks_df = expand_schedule(
        orders_df,
        [ORDER_KEY],
        rules,
        exclusions,
        start=start,
        first=ordered_at,
        last=delivered_at,
    )
    return checks_df.selectExpr(
        ORDER_KEY, "at AS check_at", "occurrence_no AS check_no", "rule_nos"
    )


def account_pickup_calendar(
    spark: SparkSession,
    tables_dir: str,
    *,
    first_day: date = date.min,
    last_day: date | None = None,
) -> DataFrame:
    """Count each account's recurring and one-off pickups per business day.

    The calendar runs from ``first_day`` to ``last_day``, which defaults to 365 days after the latest order. Every rule
    is expanded over the full range, regardless of how long ago its order was placed.
    """
    start = clock.utc_date(ORDERED_AT)
    orders_df = read_orders(
        spark, tables_dir, ACCOUNT_KEY, ORDERED_AT, "pickup_rule", "ready_text"
    )
    last_day = (
        last_day or orders_df.agg(F.date_add(F.max(start), 365)).first()[0] or date.max
    )
    sources = {
        "standing": expand_recurrences(
            orders_df, [ACCOUNT_KEY], "pickup_rule", start, F.lit(last_day)
        ),
        "one_off": orders_df.select(
            ACCOUNT_KEY, clock.utc_date(parse_mixed_date("ready_text")).alias("day")
        ),
    }
    in_range_df = stack_tables(sources, "source").where(
        F.col("day").between(first_day.isoformat(), last_day.isoformat())
    )
    count_cols = (
        F.count_if(F.col("source") == name).alias(f"{name}_pickups") for name in sources
    )
    daily_pickups_df = materialize(
        in_range_df.groupBy(ACCOUNT_KEY, "day").agg(*count_cols)
    ).dropna()
    business_days_df = (
        BusinessCalendar()
        .covering(daily_pickups_df, ["day"])
        .where("is_business_day")
        .select("day")
    )
    return join_lookup(
        daily_pickups_df, business_days_df, ["day"], "left_semi"
    ).withColumnRenamed("day", "pickup_day")


def resample_with_empty_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample each station's orders by day, week and month with OHLC charges, including empty buckets."""
    orders_df = read_orders(
        spark, tables_dir, ORDER_KEY, STATION, ORDERED_AT, "charges"
    ).dropna(subset=[STATION])
    return downsample(
        orders_df,
        [STATION],
        ORDERED_AT,
        {
            "day": Frequency.days(),
            "week": Frequency.weeks(),
            "month": Frequency.months(),
        },
        order_count=F.count("*"),
        total=F.sum("charges"),
        open_value=first_non_null("charges", ORDERED_AT, ORDER_KEY),
        high_value=F.max("charges"),
        low_value=F.min("charges"),
        close_value=last_non_null("charges", ORDERED_AT, ORDER_KEY),
    ).fillna(0, ["order_count", "total"])


def upsample_grid_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsample each station's charges to a six-hour grid with exact, forward/backward-filled, nearest and interpolated values."""
    orders_df = read_orders(
        spark, tables_dir, ORDER_KEY, STATION, ORDERED_AT, "charges"
    ).dropna(subset=[STATION])
    return upsample(
        orders_df, [STATION], ORDERED_AT, "charges", ORDER_KEY, timedelta(hours=6)
    ).select(
        STATION,
        "grid_time",
        F.col("here.value").alias("exact_value"),
        gaps.fill_from_neighbour("forward", limit=clock.DAY, axis="time").alias(
            "forward_value"
        ),
        gaps.fill_from_neighbour("backward").alias("backward_value"),
        gaps.nearest("time").alias("nearest_value"),
        gaps.interpolated("time").alias("interpolated"),
    )


def duration_parts_and_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each transit time into days, hours, minutes and seconds, and assign twelve-hour buckets from the minimum."""
    transit_micros = F.col("transit")
    orders_df = read_orders(
        spark,
        tables_dir,
        ORDER_KEY,
        clock.micros_between(ORDERED_AT, "delivered_at").alias("transit"),
    )
    min_transit_micros = F.lit(orders_df.agg(F.min(transit_micros)).first()[0]).cast(
        "bigint"
    )
    days, hours, minutes, seconds = clock.duration_parts(transit_micros)
    durations_df = orders_df.dropna().select(
        ORDER_KEY,
        (transit_micros / clock.SECOND).alias("total_seconds"),
        days.alias("whole_days"),
        hours.alias("hour_part"),
        minutes.alias("minute_part"),
        seconds.alias("second_part"),
        clock.floor_div(transit_micros - min_transit_micros, 12 * clock.HOUR).alias(
            "bucket_no"
        ),
    )
    return with_group_aggregates(
        durations_df, ["bucket_no"], spread_by=ORDER_KEY, bucket_orders=F.count("*")
    )


def _read_sales_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "orders").select(
        "o_orderkey", F.col("o_orderdate").cast("date").alias("day")
    )
