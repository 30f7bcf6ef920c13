"""Review marts: sentiment split, most-criticised products, rating distribution, monthly ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import mean, month_str, pct, round_half_up, trim_spaces
from martcraft.operators.shares import top_k, with_share
from martcraft.plans.cleaning import CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL
from martcraft.sources.tables import ShopTables

REVIEW_SENTIMENT_SQL = """
WITH r AS (SELECT *, CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
           FROM reviews WHERE review_text IS NOT NULL AND trim(review_text, ' ') <> '')
SELECT sentiment, count(*) AS reviews, round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users
FROM r GROUP BY sentiment
"""


def review_sentiment_mart(reviews: DataFrame) -> DataFrame:
    r = F.col("rating")
    sentiment = F.when(r >= 4, "positive").when(r == 3, "neutral").otherwise("negative")
    kept = reviews.filter(F.col("review_text").isNotNull() & (trim_spaces("review_text") != ""))
    g = kept.groupBy(sentiment.alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("product_id").alias("products"),
        F.count_distinct("user_id").alias("users"))
    return with_share(g, "reviews").select("sentiment", "reviews", "pct", "products", "users")


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_sentiment_mart(ShopTables(spark, data_dir).raw("reviews"))


NEGATIVE_REVIEW_PRODUCTS_SQL = """
WITH g AS (SELECT r.product_id, count(*) AS reviews, count(*) FILTER (WHERE rating <= 2) AS negative,
                  count(*) FILTER (WHERE rating >= 4) AS positive
           FROM reviews r JOIN products p ON p.product_id = r.product_id GROUP BY r.product_id HAVING count(*) >= 20)
SELECT g.product_id, p.product_name, p.category, p.rating_avg, reviews, negative,
       round(100 * negative / reviews, 2) AS negative_pct, positive, round(100 * positive / reviews, 2) AS positive_pct
FROM g JOIN products p USING (product_id) ORDER BY negative_pct DESC, product_id LIMIT 15
"""


def negative_review_products_mart(reviews: DataFrame, products: DataFrame, min_reviews: int = 20,
                                  k: int = 15) -> DataFrame:
    r = F.col("rating")
    g = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(r <= 2).alias("negative"),
        F.count_if(r >= 4).alias("positive")).filter(F.col("reviews") >= min_reviews)
    j = g.join(products.select("product_id", "product_name", "category", "rating_avg"), "product_id", "inner")
    out = j.select("product_id", "product_name", "category", "rating_avg", "reviews", "negative",
                   pct("negative", "reviews").alias("negative_pct"), "positive",
                   pct("positive", "reviews").alias("positive_pct"))
    return top_k(out, k, F.desc("negative_pct"), "product_id")


def negative_review_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return negative_review_products_mart(t.raw("reviews"), t.products)


RATING_DISTRIBUTION_SQL = f"""
WITH r AS ({CLEAN_REVIEWS_SQL}),
t AS (SELECT avg(rating) AS m, count(*) FILTER (WHERE rating >= 4) AS pos, count(*) FILTER (WHERE rating <= 2) AS neg,
             count(*) AS n FROM r WHERE rating IS NOT NULL)
SELECT rating, count(*) AS reviews, round(100 * count(*) / (SELECT n FROM t), 2) AS pct,
       round((SELECT m FROM t), 2) AS mean_rating, round(100 * (SELECT pos FROM t) / (SELECT n FROM t), 2) AS positive_rate,
       round(100 * (SELECT neg FROM t) / (SELECT n FROM t), 2) AS negative_rate
FROM r WHERE rating IS NOT NULL GROUP BY rating
"""


def rating_distribution_mart(clean_reviews: DataFrame) -> DataFrame:
    g = (clean_reviews.filter(F.col("rating").isNotNull()).groupBy("rating")
         .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_sum")))
    every = Window.partitionBy()
    total = F.sum("reviews").over(every)
    pos = F.sum(F.when(F.col("rating") >= 4, F.col("reviews")).otherwise(0)).over(every)
    neg = F.sum(F.when(F.col("rating") <= 2, F.col("reviews")).otherwise(0)).over(every)
    return g.select(
        "rating", "reviews", pct(F.col("reviews"), total).alias("pct"),
        round_half_up(F.sum("_sum").over(every).cast("decimal(30,0)") / total, 2).alias("mean_rating"),
        pct(pos, total).alias("positive_rate"), pct(neg, total).alias("negative_rate")).orderBy("rating")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution_mart(ShopTables(spark, data_dir).clean_reviews)


MONTHLY_REVIEW_STATS_SQL = f"""
SELECT strftime(review_date, '%Y-%m') AS month, count(*) AS reviews, round(avg(rating), 3) AS avg_rating
FROM ({CLEAN_REVIEWS_SQL}) WHERE review_date IS NOT NULL GROUP BY 1
"""


def monthly_review_stats_mart(clean_reviews: DataFrame) -> DataFrame:
    return (clean_reviews.filter(F.col("review_date").isNotNull())
            .groupBy(month_str("review_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 mean("rating", 3).alias("avg_rating"))
            .orderBy("month"))


def monthly_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_review_stats_mart(ShopTables(spark, data_dir).clean_reviews)


REVIEW_RESPONSE_LAG_SQL = f"""
SELECT p.category, r.rating, count(*) AS reviews, avg(r.review_date::DATE - o.order_date::DATE) AS mean_days,
       median(r.review_date::DATE - o.order_date::DATE) AS median_days
FROM ({CLEAN_REVIEWS_SQL}) r JOIN shop_orders o USING (order_id) JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = r.product_id
WHERE r.rating IS NOT NULL AND r.review_date IS NOT NULL AND o.order_date IS NOT NULL GROUP BY p.category, r.rating
"""


def response_lags(clean_reviews: DataFrame, orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Reviews, mean and median days from order to review per category and rating.

    Equal lags are counted before the median, so its state is one entry per
    distinct number of days however many reviews a group has.
    """
    dated = clean_reviews.filter(F.col("rating").isNotNull() & F.col("review_date").isNotNull())
    lag = F.datediff("review_date", F.to_date("order_date")).alias("lag")
    joined = (dated.select("order_id", "product_id", "rating", "review_date")
              .join(orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id")
              .join(clean_products.select("product_id", "category"), "product_id"))
    counts = joined.groupBy("category", "rating", lag).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("category", F.col("rating").cast("int").alias("rating")).agg(
        F.sum("n").alias("reviews"), (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.percentile("lag", 0.5, F.col("n")).alias("median_days"))


def review_response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether unhappy buyers review sooner: days from order to review by category and rating."""
    t = ShopTables(spark, data_dir)
    return response_lags(t.clean_reviews, t.raw("shop_orders"), t.clean_products)


VERIFIED_REVIEW_COMPARISON_SQL = f"""
SELECT is_verified_purchase, count(*) AS reviews, 100 * count(*) / sum(count(*)) OVER () AS pct, avg(rating) AS mean_rating,
       100 * count(*) FILTER (WHERE rating >= 4) / nullif(count(rating), 0) AS positive_pct,
       100 * count(*) FILTER (WHERE rating <= 2) / nullif(count(rating), 0) AS negative_pct, avg(review_length) AS mean_length
FROM ({CLEAN_REVIEWS_SQL}) GROUP BY is_verified_purchase
"""


def verified_comparison(clean_reviews: DataFrame) -> DataFrame:
    rating, rated = F.col("rating"), F.nullif(F.count("rating"), F.lit(0))
    return clean_reviews.groupBy("is_verified_purchase").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
        (100 * F.count_if(rating >= 4) / rated).alias("positive_pct"),
        (100 * F.count_if(rating <= 2) / rated).alias("negative_pct"), F.avg("review_length").alias("mean_length"),
    ).select("is_verified_purchase", "reviews", (100 * F.col("reviews") / F.sum("reviews").over(Window.partitionBy())).alias("pct"),
             "mean_rating", "positive_pct", "negative_pct", "mean_length")


def verified_review_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, rating and length of reviews of verified purchases beside the rest."""
    return verified_comparison(ShopTables(spark, data_dir).clean_reviews)
