from martcraft.sources import csv_exports
from martcraft.sources.schemas import RAW_SCHEMAS


def test_any_text_survives_and_checks_are_reported(spark, tmp_path):
    """The rows are made up for the test; texts hold what CSV uses as marks."""
    texts = ["\\N", "", None, '"', ' a,"b"\r\n c ', "\\", "null", "é\t"]
    rows = {name: [] for name in csv_exports.LOADERS}
    rows["reviews"] = [(i, 1, 1, 5, 9 if i == 3 else 4, text, "2024-01-02", "true") for i, text in enumerate(texts)]
    for name, own in rows.items():
        (spark.createDataFrame(own, RAW_SCHEMAS[name]).write.options(**csv_exports.CSV_FORMAT).option("lineSep", "\r\n")
         .csv(f"{tmp_path}/{name}.csv"))
    root = str(tmp_path / "loaded")
    report = {r["table_name"]: r for r in csv_exports.import_exports(spark, str(tmp_path), root, "v1").collect()}
    assert report["reviews"]["rows_loaded"] == len(texts) and report["products"]["rows_read"] == 0
    loaded = spark.read.parquet(f"{root}/v1/reviews").orderBy("review_id").collect()
    assert [r["review_text"] for r in loaded] == texts
    found = {r["check_name"]: r["rows_found"] for r in csv_exports.load_checks(spark, root, "v1").collect()}
    assert found["reviews.rating_out_of_range"] == 1 and found["reviews.order_id->shop_orders.order_id"] == len(texts)


def test_records_that_do_not_fit_are_counted_and_set_aside_without_another_read(spark, tmp_path, capsys):
    """The damaged record is made up for the test."""
    for name in csv_exports.LOADERS:
        header = ",".join(RAW_SCHEMAS[name].names)
        lines = ["7,1,2,3,9.50,0.10", "7,1,2,3,9.50,0.10", "8,1,2,many,9.50,0.10"] if name == "order_lines" else []
        (tmp_path / f"{name}.csv").write_text("\r\n".join([header, *lines, ""]), newline="")
    root = str(tmp_path / "loaded")
    report = csv_exports.import_exports(spark, str(tmp_path), root, "v1")
    assert {tuple(r) for r in report.collect()} == {("order_lines", 3, 1, 0, 0)} | {(name, 0, 0, 0, 0) for name in csv_exports.LOADERS if name != "order_lines"}
    assert [r["item_id"] for r in spark.read.parquet(f"{root}/v1/order_lines_quarantine").collect()] == [8]
    report.explain()
    assert "FileScan" not in capsys.readouterr().out
