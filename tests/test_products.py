import pytest

from martcraft.plans import products as p
from tests.compare import assert_frames_match, duck

CASES = [
    (p.product_performance_bands, p.PRODUCT_PERFORMANCE_BANDS_SQL, ["product_id"]),
    (p.top_rated_products, p.TOP_RATED_PRODUCTS_SQL, ["rank"]),
    (p.restock_alert, p.RESTOCK_ALERT_SQL, ["product_id"]),
    (p.category_rating_spread, p.CATEGORY_RATING_SPREAD_SQL, ["category"]),
    (p.category_ranking, p.CATEGORY_RANKING_SQL, ["category"]),
    (p.category_product_rank, p.CATEGORY_PRODUCT_RANK_SQL, ["product_id"]),
    (p.category_price_stats, p.CATEGORY_PRICE_STATS_SQL, ["category"]),
    (p.price_tier_counts, p.PRICE_TIER_COUNTS_SQL, ["price_tier"]),
    (p.tier_rating_stats, p.TIER_RATING_STATS_SQL, ["price_tier"]),
    (p.product_metric_correlation, p.PRODUCT_METRIC_CORRELATION_SQL, ["x", "y"]),
    (p.top_products_chart, p.TOP_PRODUCTS_CHART_SQL, ["rank"]),
    (p.product_sales_performance, p.PRODUCT_SALES_PERFORMANCE_SQL, ["product_id"]),
    (p.price_tier_performance, p.PRICE_TIER_PERFORMANCE_SQL, ["price_tier"]),
    (p.category_sale_amount, p.CATEGORY_SALE_AMOUNT_SQL, ["category"]),
    (p.category_price_elasticity, p.CATEGORY_PRICE_ELASTICITY_SQL, ["category"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key)


def test_elasticity_labels(spark):
    df = spark.createDataFrame([(v,) for v in (-0.5, -0.3, -0.2, -0.1, 0.0, 0.1, 0.5, None)], "p double")
    got = [r[0] for r in df.select(p.elasticity_label(df.p)).collect()]
    assert got == ["strong", "weak", "weak", "none", "none", "positive", "positive", "positive"]


def test_short_name(spark):
    df = spark.createDataFrame([("a" * 20,), ("b" * 21,), ("商品名称" * 6,)], "n string")
    got = [r[0] for r in df.select(p.short_name(df.n)).collect()]
    assert got == ["a" * 20, "b" * 18 + "…", ("商品名称" * 6)[:18] + "…"]
