"""Tests for reports on small synthetic inputs, with hand-computed results independent of the reference SQL."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from haulwire.plans.catalog import discover_jobs
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    settings,
    make_table,
    parse_utc,
)

JOBS = discover_jobs()


class ReportCase(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def at(day: int, hour: int = 0):
    return parse_utc(f"2024-01-{day:02} {hour:02}:00")


def columns_to_rows(**columns: list) -> list[dict]:
    return [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]


def orders(**columns: list) -> dict[str, list[dict]]:
    """Build orders numbered "1", "2" and so on, by default for a single account and one day apart."""
    defaults = {
        "bill_to_nbr": "A",
        "origin_station": "O",
        "dest_station": "D",
        "service_level": "EXPRESS",
    }
    rows = enumerate(columns_to_rows(**columns), 1)
    return {
        "shipment_header": [
            {"pk_order_no": str(n), "ordered_at": at(n), **defaults, **row}
            for n, row in rows
        ]
    }


def feed(**columns: list) -> dict[str, list[dict]]:
    defaults = {
        "object_key": "shipment-info.csv000",
        "bill_to_nbr": "A",
        "arrived_at": at(1),
    }
    return {
        "diff_feed": [
            {"input_seq": n, **defaults, **row}
            for n, row in enumerate(columns_to_rows(**columns), 1)
        ]
    }


def make_snapshots(days: list[int], **columns: list) -> dict[str, list[dict]]:
    rows = columns_to_rows(
        snapshot_date=[date(2024, 1, day) for day in days], **columns
    )
    return {"warehouse_snapshots": [{"subject": "s", **row} for row in rows]}


def milestones(*events: tuple[str | None, str, int]) -> dict[str, list[dict]]:
    field_names = ("fk_order_no", "fk_order_status_id", "event_date_time")
    images = (
        zip(field_names, (order_no, status, f"2024-01-{day:02} 00:00:00"))
        for order_no, status, day in events
    )
    typed_images = ({name: {"s": value} for name, value in image} for image in images)
    return {
        "milestone_changes": [
            {"sequence_no": n, "new_image": image}
            for n, image in enumerate(typed_images)
        ]
    }


_SUBSCRIBE_BODY = '{"EventType":"T","Endpoint":"https://a.example","SharedSecret":"made-up","Preference":"Change"}'
REGISTRY_TABLES = {
    "event_topics": [{"event_type": "T"}],
    "subscriptions": [{"customer_id": "C", "event_type": "T"}],
    "registry_requests": columns_to_rows(
        request_seq=[1, 2, 3, 4],
        op=["subscribe", "unsubscribe", "unsubscribe", "subscribe"],
        customer_id=["C"] * 4,
        request_body=[_SUBSCRIBE_BODY] * 4,
    ),
}

CASES = {
    "lane_on_time_performance": ReportCase(
        orders(eta_date_time=["2024-01-05 00:00:00", "1900-01-01 00:00:00.000", None])
        | milestones(
            ("1", "PUP", 1),
            ("1", "PUP", 2),
            ("1", "DEL", 5),
            ("2", "PUP", 1),
            ("2", "DEL", 5),
        ),
        "shipments, median_hours, over_three_days, promised, on_time_share",
        [(2, 84.0, 1, 1, 1.0)],
    ),
    "status_transition_dwell": ReportCase(
        milestones(
            *[("1", "PUP", 1)] * 2,
            ("1", "OFD", 3),
            ("1", "DEL", 3),
            ("2", "PUP", 1),
            ("2", "PUP", 2),
        ),
        "from_status, to_status, mean_hours, share",
        [
            ("PUP", "DEL", 48.0, 0.5),
            ("DEL", "OFD", 0.0, 1.0),
            ("PUP", "PUP", 24.0, 0.5),
        ],
    ),
    "semi_anti_open_orders": ReportCase(
        orders(housebill=[None, None, None])
        | milestones(
            *[("1", "PUP", 1)] * 2, ("2", "CAN", 1), ("2", "PUP", 2), (None, "DEL", 1)
        ),
        "pk_order_no",
        [("1",)],
    ),
    "pivot_with_margins": ReportCase(
        orders(
            charges=[10, 20, 60, 99],
            service_level=["EXPRESS", "EXPRESS", "ECONOMY", "express"],
        ),
        "origin_station, economy, standard, express, all_levels",
        [("O", 60.0, None, 15.0, 30.0), ("All", 60.0, None, 15.0, 30.0)],
    ),
    "crosstab_normalized": ReportCase(
        feed(
            source_system=["a", "a", "a", "", None],
            order_status=["x", "x", "y", "y", "z"],
        ),
        "source_system, order_status, row_count, share_of_status, system_margin",
        [
            ("a", "x", 2, 1.0, 0.75),
            ("a", "y", 1, 0.5, 0.75),
            ("", "x", 0, 0.0, 0.25),
            ("", "y", 1, 0.5, 0.25),
        ],
    ),
    "value_counts_and_modes": ReportCase(
        feed(order_status=["x", "x", "", "", "y", None]),
        "order_status, share, is_mode",
        [("x", 0.4, True), ("", 0.4, True), ("y", 0.2, False)],
    ),
    "column_profile": ReportCase(
        orders(
            weight_kg=[1.0, 5.0, math.inf, math.nan], housebill=["b", "a", "b", "a"]
        ),
        "column_name, n, p25, largest, top_value",
        [
            ("weight_kg", 2, 2.0, 5.0, None),
            ("housebill", 4, None, None, "a"),
            ("pieces", 0, None, None, None),
        ],
        where="column_name IN ('weight_kg', 'housebill', 'pieces')",
    ),
    "group_positional_picks": ReportCase(
        orders(weight_kg=[math.nan, 2.0, math.inf, 2.0, None]),
        "first_weighed_order, last_weight, heaviest_order, lightest_order, third_order, second_last_order",
        [("2", 2.0, "3", "2", "3", "4")],
    ),
    "group_summary_stats": ReportCase(
        orders(
            bill_to_nbr=[*"ABB", None],
            weight_kg=[math.inf, 0.0, 4.0, 1.0],
            insured=[None, True, False, None],
        ),
        "bill_to_nbr, total, total_min2, sem, nonzero, any_hazardous, all_insured",
        [("A", 0.0, None, None, 0, False, True), ("B", 4.0, 4.0, 2.0, 1, False, False)],
    ),
    "group_transform_filter": ReportCase(
        orders(charges=[0, 0, 2, 4, 4, None, 9], bill_to_nbr=[*"AAAAAA", "B"]),
        "z_score, month_total",
        [(z_score, 10) for z_score in (-1.0, -1.0, 0.0, 1.0, 1.0, None)],
    ),
    "ordered_merge_fill": ReportCase(
        orders(ordered_at=[at(2), at(2), at(5)], delivered_at=[at(1), at(4), at(4)]),
        "day(activity_day), ordered_count, delivered_count",
        [(1, None, 1), (2, 2, 1), (4, 2, 2), (5, 1, 2)],
    ),
    "key_set_operations": ReportCase(
        orders(housebill=["a", "a", None, ""])
        | {"entitlements": columns_to_rows(house_bill_number=["", "A"])},
        "operation, housebill",
        [("intersection", ""), ("difference", "a"), ("difference", None)],
        where="operation IN ('intersection', 'difference')",
    ),
    "housebill_customer_lists": ReportCase(
        {
            "entitlements": columns_to_rows(
                house_bill_number=["h"] * 4, customer_id=["9", "10", None, "9"]
            )
        },
        "customer_list, distinct_customers",
        [(",10,9,9", ["10", "9"])],
    ),
    "duplicate_marks": ReportCase(
        feed(id=[None, "", None, None]),
        "input_seq, repeats_earlier, repeats_later",
        [(1, False, True), (2, False, False), (3, True, True), (4, True, False)],
    ),
    "factorize_keys": ReportCase(
        feed(file_nbr=["9", None, "10", "9"]),
        "input_seq, appearance_code, sorted_code, occurrences",
        [(1, 0, 1, 2), (2, -1, -1, None), (3, 1, 0, 1), (4, 0, 1, 2)],
    ),
    "top_k_with_ties": ReportCase(
        orders(charges=[5, 5, 5, 5, None]),
        "left(selection, 5), pk_order_no",
        [
            *(("large", order) for order in "123"),
            *(("small", order) for order in "234"),
        ],
        where="selection != 'largest_overall'",
    ),
    "shift_diff_change": ReportCase(
        orders(charges=[0, -4, None, -6]),
        "second_next, rolled, difference, pct_change",
        [
            (None, -6, None, None),
            (-6, 0, -4, -math.inf),
            (0, -4, None, 0.0),
            (0, None, None, 0.5),
        ],
    ),
    "gap_fill_interpolate": ReportCase(
        orders(
            weight_kg=[None, 0.0, None, math.nan, None, 8.0, None],
            ordered_at=[at(day) for day in (1, 2, 3, 4, 5, 10, 11)],
        ),
        "pk_order_no, filled_forward, filled_backward, by_position, by_time",
        [
            ("1", None, 0, None, None),
            ("3", 0, None, 2, 1),
            ("5", None, 8, 6, 3),
            ("7", 8, None, 8, 8),
        ],
        where="int(pk_order_no) % 2 = 1",
    ),
    "upsample_grid_fill": ReportCase(
        orders(ordered_at=[at(1, 3), at(1, 9), at(1, 9)], charges=[10, 99, 40]),
        "grid_time, forward_value, backward_value, nearest_value, interpolated",
        [(at(1), None, 10, 10, None), (at(1, 6), 10, 40, 40, 25.0)],
    ),
    "rolling_variable_bounds": ReportCase(
        orders(
            ordered_at=[at(3), at(3, 1), at(8)], charges=[1, 10, 100], pieces=[9, 0, 3]
        ),
        "business_total, custom_total",
        [(1, 1), (11, 10), (110, 111)],
    ),
    "missing_value_cleanup": ReportCase(
        orders(
            pieces=[0, 1],
            weight_kg=[math.inf, math.nan],
            volume_m3=[None, 1.0],
            charges=[-1, None],
        ),
        "present_count, row_max, clean_pieces, clean_weight, clean_volume, clean_charges",
        [(3, math.inf, 1, 5000.0, 0.0, None)],
    ),
    "melt_measures": ReportCase(
        orders(
            pieces=[0, None], weight_kg=[math.nan, None], volume_m3=[math.inf, None]
        ),
        "measure_name, measure_value",
        [("pieces", 0.0), ("volume_m3", math.inf)],
    ),
    "indicator_columns": ReportCase(
        orders(
            service_level=["EXPRESS", "express"],
            accessorials=["INSIDE|INSIDE| LIFTGATE", None],
        ),
        "level_express, level_missing, has_inside, has_liftgate",
        [(1, 0, 1, 0), (0, 1, 0, 0)],
    ),
    "unstack_addresses": ReportCase(
        {
            "shipment_addresses": columns_to_rows(
                address_seq=[2, 1],
                address_type=["shipper"] * 2,
                fk_order_no=["1", "1"],
                city=["X", None],
            )
        },
        "shipper_city, consignee_city, ambiguous",
        [(None, None, True)],
    ),
    "snapshot_align_combine": ReportCase(
        make_snapshots(
            [1, 1, 3, 2, 3], id=[*"aaabb"], total_charges=[1, 5, None, 9, 2]
        ),
        "id, patched, updated, difference, larger",
        [("a", 5, 5, -5, 5), ("b", 2, None, 2, 2)],
    ),
    "snapshot_cell_compare": ReportCase(
        make_snapshots(
            [1, 2, 3, 3, 2, 3, 3],
            id=[*"aaaabbb"],
            remarks=["old", None, "", "", "x", "y", "z"],
        ),
        "id, column_name, old_value, new_value",
        [("a", "remarks", None, "")],
    ),
    "snapshot_record_history": ReportCase(
        make_snapshots([1, 2, 4], id=[*"aba"]),
        "id, day(valid_from), day(valid_until)",
        [("a", 1, 2), ("b", 2, 4), ("a", 4, None)],
    ),
    "extract_arrival_gaps": ReportCase(
        feed(
            object_key=[f"{n}/shipment-info.csv000" for n in range(4)],
            arrived_at=[at(1, h) for h in (0, 1, 3, 8)],
        ),
        "gap_hours, usual_gap_hours, overdue",
        [(None, 2.0, None), (1.0, 2.0, False), (2.0, 2.0, False), (5.0, 2.0, True)],
    ),
    "registry_request_outcomes": ReportCase(
        REGISTRY_TABLES,
        "request_seq, outcome",
        [(1, "already_exists"), (2, "removed"), (3, "not_found"), (4, "added")],
    ),
    "subscription_history": ReportCase(
        REGISTRY_TABLES, "added_by, removed_by", [(None, 2), (4, None)]
    ),
}


@pytest.fixture(scope="module", params=["whole", "cut"])
def outcomes(request, spark, tmp_path_factory):
    """Run all cases concurrently, since a single job leaves most cores idle on tables this small."""
    root = tmp_path_factory.mktemp("by-hand")

    def check_report(name: str, case: ReportCase) -> None:
        for table, rows in case.tables.items():
            make_table(spark, table, *rows).write.parquet(
                str(root / name / f"{table}.parquet")
            )
        result_df = JOBS[name](spark, str(root / name)).where(case.where)
        assert_same_rows(
            result_df.selectExpr(f"struct({case.columns}) AS shown").select("shown.*"),
            case.expected,
        )

    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "cut" else {}
    ), ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(check_report, name, case) for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report(outcomes, name):
    outcomes[name].result()
