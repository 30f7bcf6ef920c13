import pytest

from martcraft.plans import reviews as r
from tests.compare import assert_frames_match, duck

CASES = [
    (r.review_sentiment, r.REVIEW_SENTIMENT_SQL, ["sentiment"]),
    (r.negative_review_products, r.NEGATIVE_REVIEW_PRODUCTS_SQL, ["product_id"]),
    (r.rating_distribution, r.RATING_DISTRIBUTION_SQL, ["rating"]),
    (r.monthly_review_stats, r.MONTHLY_REVIEW_STATS_SQL, ["month"]),
    (r.review_response_lag, r.REVIEW_RESPONSE_LAG_SQL, ["category", "rating"]),
    (r.verified_review_comparison, r.VERIFIED_REVIEW_COMPARISON_SQL, ["is_verified_purchase"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key)


def test_sentiment_treats_tab_only_text_as_non_blank(spark):
    rows = [(1, 1, 1, 5, "\t"), (2, 1, 1, 1, "   "), (3, 2, 2, 9, "great"), (4, 2, 3, None, "meh")]
    df = spark.createDataFrame(rows, "review_id long, user_id long, product_id long, rating int, review_text string")
    got = {x["sentiment"]: x["reviews"] for x in r.review_sentiment_mart(df).collect()}
    assert got == {"positive": 2, "negative": 1}
