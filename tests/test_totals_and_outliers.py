import pytest

from martcraft.plans import outliers, sales, user_totals as u
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", [
    (u.rebuild_user_totals, u.REBUILD_USER_TOTALS_SQL, ["user_id"]),
    (outliers.numeric_outliers, outliers.NUMERIC_OUTLIERS_SQL, ["table_name", "column_name"]),
    (sales.monthly_order_growth, sales.MONTHLY_ORDER_GROWTH_SQL, ["months"])], ids=["totals", "outliers", "growth"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir), sql, key=key)


def test_second_rebuild_changes_no_user(spark, sf0001, tmp_path):
    t, root = ShopTables(spark, sf0001), str(tmp_path / "users")
    first = u.run_rebuild(t.users, t.orders, t.raw("reviews"), root, "v1").first()
    assert first["changed_users"] and first["orders_of_unknown_users"]
    again = u.run_rebuild(sinks.read_version(spark, root, "users"), t.orders, t.raw("reviews"), root, "v2").first()
    assert again["changed_users"] == 0
