import pytest

from martcraft.plans import cleaning_report as r
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_values_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    report = r.cleaning_quality_report(spark, data_dir)
    assert_frames_match(report.filter("metric not in ('columns', 'new_column')"), duck(data_dir), r.CLEANING_VALUES_SQL,
                        key=["table_name", "metric", "item"])


def test_columns_and_written_report(spark, sf0001, tmp_path):
    written = r.run_quality_report(spark, sf0001, str(tmp_path), "20260731_000000")
    rows = {(x["table_name"], x["metric"], x["item"]): x["value"] for x in written.collect()}
    assert rows["reviews", "columns", ""] == 9 and rows["reviews", "new_column", "review_length"] == 1
    assert rows["order_lines", "new_column", "line_total"] == 1 and ("products", "new_column", "price") not in rows
