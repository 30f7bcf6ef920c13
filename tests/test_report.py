from martcraft.plans import exports, report


def test_key_findings(spark, sf001):
    rows = report.key_findings(spark, sf001).collect()
    sections = {r["section"] for r in rows}
    assert len(sections) == 9
    by = {r["metric"]: r for r in rows}
    assert 0 < by["median_age"]["value"] < 120
    assert by["latest_month_revenue"]["label"] in {"rising", "falling", "fluctuating", "too_short"}
    assert by["top3_share_of_top10_pct"]["label"] in {"high", "medium", "low"}


def test_analysis_report_metrics(spark, sf001):
    rows = report.analysis_report_metrics(spark, sf001).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"rfm", "basket", "cohort", "forecast", "churn", "elasticity"}
    by = {r["metric"]: r for r in rows}
    assert 0 <= by["vip_pct"]["value"] <= 100
    assert by["strongest_pair_lift"]["label"]


def test_export_marts_writes_non_empty(spark, sf0001, tmp_path):
    small = {k: exports.DEFAULT_MARTS[k] for k in ("business_summary", "top_brands")}
    listing = exports.run_export(spark, sf0001, str(tmp_path), small).collect()
    assert {r["mart"] for r in listing} == {"business_summary", "top_brands"}
    for r in listing:
        assert spark.read.option("header", True).csv(r["csv_path"]).count() == r["rows"]


def test_cleaning_run_default_folder(spark, sf0001):
    rows = {r["table_name"]: r for r in exports.cleaning_run(spark, sf0001, version="20260101_000001").collect()}
    assert set(rows) == {"users", "products", "orders", "order_lines", "reviews"}
