import pytest

from martcraft.plans import quality
from tests.compare import assert_frames_match, duck

CASES = [
    (quality.row_count_report, quality.ROW_COUNT_REPORT_SQL, ["table_name"]),
    (quality.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL, ["table_name", "column_name"]),
    (quality.duplicate_profile, quality.DUPLICATE_PROFILE_SQL, ["table_name"]),
    (quality.orphan_reference_counts, quality.ORPHAN_REFERENCE_COUNTS_SQL, ["relation"]),
    (quality.anomaly_counts, quality.ANOMALY_COUNTS_SQL, ["check_name"]),
    (quality.time_range_overview, quality.TIME_RANGE_OVERVIEW_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, fn, sql, key):
    assert_frames_match(fn(spark, odd_dir), duck(odd_dir), sql, key=key, atol=1e-9)


def test_schema_conformance_lists_text_dates(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in quality.schema_conformance(spark, sf001).collect()}
    assert rows[("shoppers", "registration_date")]["stored_type"] == "string"
    assert rows[("shoppers", "registration_date")]["declared_type"] == "date"
    assert rows[("shoppers", "registration_date")]["nonconforming_values"] > 0
    assert ("products", "price") not in rows
    assert rows[("reviews", "is_verified_purchase")]["nonconforming_values"] > 0
