import pytest

from martcraft.plans import basket, cleaning, cohort
from martcraft.plans import eda as e
from tests.compare import assert_frames_match, duck

CASES = [
    (e.order_status_share, e.ORDER_STATUS_SHARE_SQL, ["order_status"]),
    (e.level_order_spending, e.LEVEL_ORDER_SPENDING_SQL, ["membership_level"]),
    (e.weekday_orders, e.WEEKDAY_ORDERS_SQL, ["day_of_week"]),
    (e.weekend_vs_weekday, e.WEEKEND_VS_WEEKDAY_SQL, ["is_weekend"]),
    (e.monthly_revenue_trend, e.MONTHLY_REVENUE_TREND_SQL, ["order_month"]),
    (e.monthly_paid_chart, e.MONTHLY_PAID_CHART_SQL, ["month"]),
    (e.province_sales, e.PROVINCE_SALES_SQL, ["province"]),
    (e.province_spending, e.PROVINCE_SPENDING_SQL, ["province"]),
    (e.top_cities, e.TOP_CITIES_SQL, ["shipping_province", "shipping_city"]),
    (e.top_cities_by_revenue, e.TOP_CITIES_BY_REVENUE_SQL, ["city"]),
    (e.category_sales, e.CATEGORY_SALES_SQL, ["category"]),
    (e.top_subcategories_per_category, e.TOP_SUBCATEGORIES_PER_CATEGORY_SQL, ["category", "subcategory"]),
    (e.top_products_by_units, e.TOP_PRODUCTS_BY_UNITS_SQL, ["product_id"]),
    (e.top_products_by_revenue, e.TOP_PRODUCTS_BY_REVENUE_SQL, ["product_id"]),
    (e.top_brands, e.TOP_BRANDS_SQL, ["brand"]),
    (e.business_summary, e.BUSINESS_SUMMARY_SQL, ["metric"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key)


DERIVED_CASES = [
    (cleaning.order_fact_view, cleaning.ORDER_FACT_VIEW_SQL, ["item_id"], 1e-9),
    # DuckDB rounds each lift as a double, the job rounds the exact decimal half up:
    # a lift may differ in its last (fourth) decimal.
    (basket.lift_summary, basket.LIFT_SUMMARY_SQL, None, 1e-4),
    (cohort.retention_by_period, cohort.RETENTION_BY_PERIOD_SQL, ["age_months"], 0.011),
]


@pytest.mark.parametrize("fn,sql,key,atol", DERIVED_CASES, ids=[c[0].__name__ for c in DERIVED_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_fact_view_and_derived_summaries_match_sql(spark, request, which, fn, sql, key, atol):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key, atol=atol)
