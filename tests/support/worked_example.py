"""Sample data for four products with hand-calculated expected metrics. Empty fields are null."""

CATALOG_TEXT = """
    product_code,unit_cost,is_active
    PRD-1,4.00,True
    prd_1,99.00,False
    PRD-2,$5,yes
    PRD-3,1.00, true
    PRD-4,2.00,1
"""

# The first T1 row is filtered out as a return, so deduplication keeps the second.
SALES_TEXT = """
    transaction_id,product_code,sale_date,region,units_sold,unit_price,discount_pct,\
gross_revenue,net_revenue
    T1,PRD-1,2024-01-02,East,-5,10,0,50,50
    T1,prd.1,2024-01-15, West ,10,10,0.1,100 USD,
    T1,PRD-1,2024-01-20,East,7,10,0,70,70
    T2,PRD_1,2024-04-01,,5,12,,,
    T3,PRD-2,2024-02-30,East,,8,0.5,16,
    T4,PRD-4,2024-03-31,East,2,3,1,6,0
    T5,PRD-9,2024-01-31,East,1,20,0,20,20
"""

INVENTORY_TEXT = """
    product_code,warehouse,stock_on_hand,reserved_stock,reorder_point,stock_value_usd
    PRD-1,WH-B,40.0,10,50,160
    prd.1,WH-A,,5,10,30
    PRD-2,WH-A,0,,,0
    PRD-3,WH-A,20,25,20,20
"""

EXPECTED_PRODUCTS = {
    "product_code": ["PRD-1", "PRD-2", "PRD-3", "PRD-4"],
    "unit_cost": [4, None, 1, 2],
    "is_active": [True, True, False, True],
    "total_transactions": [2, 1, None, 1],
    "total_units_sold": [15, 0, None, 2],
    "total_gross_revenue": [160, 16, None, 6],
    "total_net_revenue": [150, 8, None, 0],
    "avg_unit_price": [11, 8, None, 3],
    "avg_discount_pct": [0.1, 0.5, None, 1],
    "regions_sold_in": ["Unknown|West", "East", None, "East"],
    "top_region": ["West", "East", None, "East"],
    "total_stock_on_hand": [40, 0, 20, None],
    "total_reserved_stock": [15, 0, 25, None],
    "total_available_stock": [30, 0, 0, None],
    "total_stock_value_usd": [190, 0, 20, None],
    "warehouse_count": [2, 1, 1, None],
    "warehouses": ["WH-A|WH-B", "WH-A", "WH-A", None],
    "any_below_reorder": [True, False, False, None],
    "any_stock_out": [True, True, False, None],
    "revenue_per_unit": [10, None, None, 0],
    "gross_margin_usd": [90, None, None, -4],
    "gross_margin_pct": [60, None, None, None],
    "inventory_turnover": [0.38, None, None, None],
    "has_sales": [True, True, False, True],
    "has_inventory": [True, True, True, False],
}

EXPECTED_COUNTS = {
    "catalog": 4,
    "sales_clean": 5,
    "inventory_clean": 4,
    "unified_products": 4,
    "unified_transactions": 5,
}


def collect_product_metrics(products_df) -> dict[str, list]:
    """Collect product metrics into a dict of columns with the same layout as `EXPECTED_PRODUCTS`."""
    return (
        products_df.select(*EXPECTED_PRODUCTS)
        .toArrow()
        .sort_by("product_code")
        .to_pydict()
    )
