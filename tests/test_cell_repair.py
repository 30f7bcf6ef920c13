import datetime
from decimal import Decimal

from martcraft.sources import sinks
from martcraft.sources.cell_repair import load_repaired


def test_cells_are_converted_or_logged_and_every_record_stays(spark, tmp_path):
    """The damaged cells are made up for the test."""
    rows = [("1", " 12 ", "2024-02-29", "1.50", "x"), ("2", "7.9", "2024-02-30", "many", None), ("3", "-7.9", "", None, ""),
            ("4", "12 pcs", None, "1e999", " y "), ("5", "99999999999", "2024-2-1", "2", "z"), ("6", ".5", None, None, None),
            ("7", "-2147483648", None, None, None), ("8", "9" * 60, None, None, None), ("9", "", None, None, None), ("9", "", None, None, None)]
    export = spark.createDataFrame(rows, "id string, n string, d string, money string, t string")
    schema = spark.createDataFrame([], "id bigint, n int, d date, money decimal(10,2), t string").schema
    log = load_repaired({"things": export}, {"things": schema}, str(tmp_path), "v1").collect()
    assert sorted((r["record_id"], r["column_name"], r["cell_text"], r["reason"]) for r in log) == [
        (2, "d", "2024-02-30", "not_a_date"), (2, "money", "many", "not_a_number"), (4, "money", "1e999", "not_a_number"),
        (4, "n", "12 pcs", "not_a_number"), (5, "d", "2024-2-1", "not_a_date"), (5, "n", "99999999999", "out_of_range"),
        (8, "n", "9" * 60, "out_of_range"), (9, "n", "", "not_a_number")]
    table = {r["id"]: tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/v1/things").collect()}
    assert table[1] == (12, datetime.date(2024, 2, 29), Decimal("1.50"), "x") and table[2][0] == 7 and table[3][0] == -7
    assert table[4] == (None, None, None, " y ") and table[6][0] == 0 and table[7][0] == -(2 ** 31) and len(table) == 9
    assert spark.read.parquet(f"{tmp_path}/v1/things").count() == 10


def test_numbers_at_the_edge_of_their_type(spark, tmp_path):
    """The cells are made up for the test."""
    cells = {"2147483647": 2147483647, "2147483648": "out_of_range", "-2147483648.9": -2147483648, "0" * 50 + "7": 7, "+.5": 0, "12.": 12, "12\x85": 12,
             "\x0112": "not_a_number", ".": "not_a_number", "1e3": "not_a_number", None: None}
    export = spark.createDataFrame([(str(i), text) for i, text in enumerate(cells)], "id string, n string")
    log = load_repaired({"things": export}, {"things": spark.createDataFrame([], "id bigint, n int").schema}, str(tmp_path), "v1").collect()
    table = {r["id"]: r["n"] for r in spark.read.parquet(f"{tmp_path}/v1/things").collect()}
    assert [table[i] for i in range(len(cells))] == [None if isinstance(want, str) else want for want in cells.values()]
    assert {r["record_id"]: r["reason"] for r in log} == {i: want for i, want in enumerate(cells.values()) if isinstance(want, str)}


def test_reasons_are_worked_out_only_for_records_with_an_unusual_cell(spark, tmp_path, monkeypatch, capsys):
    publish = sinks.publish_version
    monkeypatch.setattr(sinks, "publish_version", lambda tables, *where: (tables["rejected_cells"].explain(), publish(tables, *where))[1])
    export = spark.createDataFrame([("1", "2", "3.50")], "id string, n string, price string")
    load_repaired({"things": export}, {"things": spark.createDataFrame([], "id bigint, n int, price decimal(10,2)").schema}, str(tmp_path), "v1")
    filters = [line for line in capsys.readouterr().out.splitlines() if " Filter " in line]
    assert len(filters) == 1 and "not_a_number" not in filters[0] and "regexp_replace" not in filters[0]
