import pytest

from shoplake import jobs
from shoplake.plans import reports

from oracle import assert_same

CASES = [
    ("dashboard_totals", reports.DASHBOARD_TOTALS_SQL),
    ("orders_by_status", reports.ORDERS_BY_STATUS_SQL),
    ("recent_orders", reports.RECENT_ORDERS_SQL),
    ("top_products_by_quantity", reports.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("category_activity", reports.CATEGORY_ACTIVITY_SQL),
    ("category_share", reports.CATEGORY_SHARE_SQL),
    ("top_products_by_revenue", reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("monthly_sales", reports.MONTHLY_SALES_SQL),
    ("period_overview", reports.PERIOD_OVERVIEW_SQL),
    ("order_status_summary", reports.ORDER_STATUS_SUMMARY_SQL),
    ("inventory_summary", reports.INVENTORY_SUMMARY_SQL),
    ("category_avg_price", reports.CATEGORY_AVG_PRICE_SQL),
    ("top_rated_products", reports.TOP_RATED_PRODUCTS_SQL),
    ("order_value_summary", reports.ORDER_VALUE_SUMMARY_SQL),
    ("top_customers", reports.TOP_CUSTOMERS_SQL),
    ("quick_stats", reports.QUICK_STATS_SQL),
    ("recent_activity", reports.RECENT_ACTIVITY_SQL),
    ("low_stock", reports.LOW_STOCK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, request, which, name, sql):
    path = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, path), path, sql)
