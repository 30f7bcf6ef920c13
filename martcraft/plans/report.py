"""Narrative summaries as metric rows: key findings of the exploratory marts and
summary metrics across the advanced analyses.

Each finding is read from an aggregated mart (a handful of rows) and emitted
as (section, metric, value, label); text formatting is left to the consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.plans import basket, churn, cohort, eda, forecast, products, rfm
from martcraft.plans.eda import level_order_spending_mart
from martcraft.sources.tables import ShopTables

SCHEMA = "section string, metric string, value double, label string"


def _rows(one_row: DataFrame, section: str, items: list[tuple[str, F.Column, F.Column | None]]) -> DataFrame:
    """Emit one (section, metric, value, label) row per item from a one-row DataFrame."""
    structs = [F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"),
                        (lbl if lbl is not None else F.lit(None)).cast("string").alias("label"))
               for m, v, lbl in items]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select(
        F.lit(section).alias("section"), "r.metric", "r.value", "r.label")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine findings: age spread, top category share, level AOV ratio, satisfaction,
    price-rating sign, repeat rate, recent trend, brand concentration, weekday effect."""
    t = ShopTables(spark, data_dir)
    parts = []
    ages = t.clean_users.agg(F.percentile("age", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    parts.append(_rows(ages, "1_age", [("median_age", F.col("q")[1], None), ("age_q25", F.col("q")[0], None),
                                       ("age_q75", F.col("q")[2], None)]))
    cats = eda.category_sales(spark, data_dir).agg(F.max_by(F.struct("category", "revenue_pct"), "revenue").alias("c"))
    parts.append(_rows(cats, "2_top_category", [("top_category_revenue_pct", F.col("c.revenue_pct"),
                                                 F.col("c.category"))]))
    lv = level_order_spending_mart(t.clean_orders, t.clean_users).filter(F.col("membership_level").isNotNull())
    lv = lv.agg(F.max_by("membership_level", "mean_paid").alias("best"), F.max("mean_paid").alias("hi"),
                F.min_by("membership_level", "mean_paid").alias("worst"), F.min("mean_paid").alias("lo"))
    parts.append(_rows(lv, "3_level_value", [
        ("best_level_mean_paid", F.col("hi"), F.col("best")), ("worst_level_mean_paid", F.col("lo"), F.col("worst")),
        ("best_to_worst_ratio", F.when(F.col("lo") > 0, F.col("hi") / F.col("lo")), None)]))
    rv = t.clean_reviews.agg(F.avg("rating").alias("m"),
                             (F.count_if(F.col("rating") >= 4) * 100.0 / F.count(F.lit(1))).alias("pos"))
    parts.append(_rows(rv, "4_satisfaction", [("mean_rating", F.col("m"), None), ("positive_pct", F.col("pos"), None)]))
    corr = products.product_metric_correlation(spark, data_dir).filter(
        (F.col("x") == "price") & (F.col("y") == "rating_avg")).agg(F.first("pearson").alias("r"))
    sign = F.when(F.col("r") > 0, "positive").otherwise("negative")
    parts.append(_rows(corr, "5_price_rating", [("price_rating_pearson", F.col("r"), sign)]))
    users = t.clean_users.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("total_orders") > 1).alias("rep"))
    revenue = t.clean_orders.agg(F.sum("actual_amount")).scalar()
    parts.append(_rows(users, "6_loyalty", [("repeat_rate_pct", F.col("rep") * 100.0 / F.col("n"), None),
                                            ("spend_per_user", revenue / F.col("n"), None)]))
    monthly = eda.monthly_revenue_trend(spark, data_dir)
    last3 = monthly.withColumn("_k", F.row_number().over(Window.orderBy(F.desc("order_month")))).filter("_k <= 3")
    trend = last3.agg(F.sort_array(F.collect_list(F.struct(F.col("order_month"), F.col("revenue")))).alias("s"),
                      F.max_by("revenue", "order_month").alias("latest"))
    xs = F.transform("s", lambda e: e["revenue"])
    up = F.forall(F.sequence(F.lit(2), F.size(xs)), lambda i: F.element_at(xs, i) >= F.element_at(xs, i - 1))
    down = F.forall(F.sequence(F.lit(2), F.size(xs)), lambda i: F.element_at(xs, i) <= F.element_at(xs, i - 1))
    label = F.when(F.size(xs) < 3, "too_short").when(up, "rising").when(down, "falling").otherwise("fluctuating")
    parts.append(_rows(trend, "7_recent_trend", [("latest_month_revenue", F.col("latest"), label)]))
    brands = eda.top_brands(spark, data_dir)
    top3 = brands.withColumn("_k", F.row_number().over(Window.orderBy(F.desc("revenue"), "brand"))).agg(
        (F.sum(F.when(F.col("_k") <= 3, F.col("revenue"))) * 100.0 / F.sum("revenue")).alias("p"))
    conc = F.when(F.col("p") > 50, "high").when(F.col("p") > 30, "medium").otherwise("low")
    parts.append(_rows(top3, "8_brand_concentration", [("top3_share_of_top10_pct", F.col("p"), conc)]))
    wk = t.clean_orders.filter(F.col("day_of_week").isNotNull()).agg(
        F.avg(F.when(F.col("day_of_week") < 5, F.col("actual_amount"))).alias("wd"),
        F.avg(F.when(F.col("day_of_week") >= 5, F.col("actual_amount"))).alias("we"))
    parts.append(_rows(wk, "9_weekday_effect", [
        ("weekday_mean_paid", F.col("wd"), None),
        ("weekend_mean_paid", F.col("we"), F.when(F.col("we") > F.col("wd"), "weekend_higher").otherwise("weekend_lower"))]))
    return _union(parts)


def analysis_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary metrics across RFM, basket, cohort, forecast, churn and elasticity analyses."""
    seg = rfm.rfm_quartile_segments(spark, data_dir)
    vip = F.col("segment").isin("important_value", "important_develop", "important_keep")
    retain = F.col("segment").isin("important_retain", "general_retain")
    s = seg.agg(F.count_if(vip).alias("vip"), F.count(F.lit(1)).alias("n"), F.count_if(retain).alias("ret"))
    best = seg.groupBy("segment").agg(F.avg("monetary").alias("m")).agg(
        F.max_by("segment", "m").alias("seg"), F.max("m").alias("m"))
    parts = [
        _rows(s, "rfm", [("vip_users", F.col("vip"), None), ("vip_pct", F.col("vip") * 100.0 / F.col("n"), None),
                         ("users_to_retain", F.col("ret"), None)]),
        _rows(best, "rfm", [("best_segment_mean_monetary", F.col("m"), F.col("seg"))]),
    ]
    rules = basket.subcategory_association_rules(spark, data_dir)
    top = rules.agg(F.max_by(F.struct("a", "b", "lift"), F.struct("lift", F.lit(0) - F.col("pair_count"))).alias("t"),
                    F.count_if(F.col("lift") > 1).alias("valid"))
    parts.append(_rows(top, "basket", [("strongest_pair_lift", F.col("t.lift"), F.concat_ws(" + ", "t.a", "t.b")),
                                       ("pairs_lift_above_1", F.col("valid"), None)]))
    strong = (rules.filter(F.col("lift") > 3).orderBy(F.desc("lift"), F.desc("pair_count"), "a", "b").limit(5)
              .select(F.lit("basket").alias("section"), F.lit("bundle_candidate_lift").alias("metric"),
                      F.col("lift").cast("double").alias("value"), F.concat_ws(" + ", "a", "b").alias("label")))
    parts.append(strong)
    byp = cohort.retention_by_period(spark, data_dir)
    ret = byp.agg(F.max(F.when(F.col("age_months") == 1, F.col("mean_retention_pct"))).alias("m1"),
                  F.max(F.when(F.col("age_months") == 3, F.col("mean_retention_pct"))).alias("m3"))
    parts.append(_rows(ret, "cohort", [
        ("month1_retention_pct", F.col("m1"), None), ("month3_retention_pct", F.col("m3"), None),
        ("retention_decay_pct", F.when(F.col("m1") > 0, (1 - F.col("m3") / F.col("m1")) * 100), None)]))
    fc = forecast.trend_forecast(spark, data_dir)
    parts.append(fc.select(F.lit("forecast").alias("section"), F.lit("forecast_revenue").alias("metric"),
                           F.col("forecast").alias("value"), F.col("month").alias("label")))
    parts.append(_rows(fc.agg(F.first("growth").alias("g")), "forecast", [("monthly_growth", F.col("g"), None)]))
    bt = forecast.forecast_backtest(spark, data_dir)
    parts.append(_rows(bt, "forecast", [("sma3_backtest_mape_pct", F.col("sma3_mape"), None)]))
    cs = churn.churn_status(spark, data_dir)
    c = cs.agg(F.count_if("at_risk").alias("ar"), F.count_if("churned").alias("ch"), F.count(F.lit(1)).alias("n"))
    parts.append(_rows(c, "churn", [("at_risk_users", F.col("ar"), None), ("at_risk_pct", F.col("ar") * 100.0 / F.col("n"), None),
                                    ("churned_users", F.col("ch"), None), ("churned_pct", F.col("ch") * 100.0 / F.col("n"), None)]))
    lvl = churn.churn_by_level(spark, data_dir).agg(F.max_by("membership_level", "at_risk_pct").alias("l"),
                                                     F.max("at_risk_pct").alias("p"))
    parts.append(_rows(lvl, "churn", [("highest_risk_level_pct", F.col("p"), F.col("l"))]))
    el = products.category_price_elasticity(spark, data_dir).filter(F.col("pearson").isNotNull())
    e = el.agg(F.min_by("category", "pearson").alias("most"), F.min("pearson").alias("lo"),
               F.max_by("category", "pearson").alias("least"), F.max("pearson").alias("hi"))
    parts.append(_rows(e, "elasticity", [("most_elastic_pearson", F.col("lo"), F.col("most")),
                                         ("least_elastic_pearson", F.col("hi"), F.col("least"))]))
    return _union(parts)
