import pytest

from martcraft.plans import delivery as d
from martcraft.sources import sinks
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(d.apply_delivery(spark, data_dir), duck(data_dir), d.APPLY_DELIVERY_SQL, key=["table_name"])


def test_second_run_changes_nothing(spark, sf0001, tmp_path):
    stored, delivery = d.tables(spark, sf0001)
    root = str(tmp_path / "shop")
    first = {r["table_name"]: r for r in d.run_delivery(stored, delivery, root, "v1").collect()}
    assert all(r["inserted"] for r in first.values()) and first["shoppers"]["updated"]
    new = {name: sinks.read_version(spark, root, name, "v1") for name in d.KEYS}
    rejected = sinks.read_version(spark, root, "shop_orders_rejected", "v1")
    assert rejected.count() == first["shop_orders"]["unknown_reference"] and not rejected.filter("reason = ''").count()
    second = {r["table_name"]: r for r in d.run_delivery(new, delivery, root, "v2").collect()}
    for name, key in d.KEYS.items():
        assert second[name]["inserted"] == 0 and second[name]["rows_before"] == first[name]["rows_after"]
        after = sinks.read_version(spark, root, name, "v2").select(*new[name].columns)
        assert after.exceptAll(new[name]).count() == 0 and new[name].exceptAll(after).count() == 0
