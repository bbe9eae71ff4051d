"""Test optimized reports against naive reference implementations and boundary cases."""

from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction
from random import Random

from martloom.history.stock import aggregate_stock_out_sales
from martloom.operators.literals import literal_table
from martloom.reports.products import abc_classes
from martloom.reports.replenishment import stock_transfers
from martloom.streaming.stock import reorder_alerts
from tests.support.compare import assert_rows_equal


def test_stock_transfers_match_greedy_allocation(spark):
    rng = Random(4)
    rows = [
        (
            f"P{product}",
            f"W{warehouse_index}",
            rng.choice([0, 4.5, 10, 15.5, 20, 30]),
            10,
            0,
        )
        for product in range(60)
        for warehouse_index in range(rng.randrange(1, 9))
    ]
    balances_by_product = defaultdict(dict)
    for product, warehouse, available, reorder_point, _ in rows:
        balances_by_product[product][warehouse] = Fraction(available) - reorder_point

    expected = []
    for product, balances in balances_by_product.items():
        ranked_warehouses = sorted(
            balances, key=lambda warehouse: (-abs(balances[warehouse]), warehouse)
        )
        for destination in ranked_warehouses:
            for source in ranked_warehouses:
                if (units := min(balances[source], -balances[destination])) > 0:
                    balances[source] -= units
                    balances[destination] += units
                    expected.append((product, source, destination, float(units)))

    inventory_df = literal_table(
        spark,
        rows,
        "product_code string, warehouse string, available_stock double, reorder_point double, "
        "src_order long",
    )
    assert_rows_equal(stock_transfers(inventory_df).collect(), expected)


def test_reorder_alerts_match_sequential_processing(spark):
    rng = Random(6)
    rows = [
        (
            "P",
            rng.choice("AB"),
            n,
            date(2025, 1, 1 + n // 9 + rng.randrange(4)),
            n,
            5,
            is_low,
        )
        for n, is_low in enumerate(rng.choices([True, False], k=200))
    ]
    expected = []
    states = defaultdict(lambda: (date.min, False))
    for _, warehouse, count_id, day, _, _, is_low in rows:
        latest_day, was_low = states[warehouse]
        if day >= latest_day:
            states[warehouse] = day, is_low
            if is_low != was_low:
                expected.append((count_id, "raised" if is_low else "cleared"))

    counts_df = literal_table(
        spark,
        rows + rows[:50],
        "product_code string, warehouse string, count_id long, count_day date, "
        "stock_on_hand double, reorder_point double, below_reorder boolean",
    )
    alerts_df = reorder_alerts(counts_df, counts_df.limit(0))
    assert_rows_equal(alerts_df.select("count_id", "alert").collect(), expected)


def test_product_on_abc_boundary_gets_lower_class(spark):
    revenues = [
        ("P1", 0.7),
        ("P2", 0.1),
        ("P3", 0.1),
        ("P4", 0.05),
        ("P5", 0.05),
        ("P6", 0.0),
    ]
    products_df = literal_table(
        spark, revenues, "product_code string, total_net_revenue double"
    )
    assert [
        row.abc_class for row in sorted(abc_classes(products_df).collect())
    ] == list("AABBC")


def test_stock_out_period_includes_start_day_and_excludes_end_day(spark):
    jan_2, jan_4, jan_9 = (date(2025, 1, day) for day in (2, 4, 9))
    periods = [
        ("P", "A", jan_2, jan_4),
        ("P", "B", jan_4, None),
        ("P", "C", jan_9, None),
    ]
    sales_df = literal_table(
        spark,
        [("P", datetime(2025, 1, day, 23, 59), 10**day, None) for day in range(1, 6)],
        "product_code string, sale_date timestamp_ntz, units_sold double, net_revenue double",
    )
    schema = "product_code string, warehouse string, start_day date, end_day date"
    demand_df = aggregate_stock_out_sales(
        literal_table(spark, periods, schema), sales_df
    )
    assert [row[4:] for row in sorted(demand_df.collect())] == [
        (2, 1100, 0),
        (2, 110_000, 0),
        (0, 0, 0),
    ]
