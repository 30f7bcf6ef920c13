from martcraft.llm.line_dedup import remove_boilerplate

MENU = "Home | Shop | Help"


def cleaned(spark, rows, schema="doc_id long, source string, text string", **options):
    return {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, schema), **options).collect()}


def test_line_frequent_on_its_own_site_goes(spark):
    rows = [(i, "a", f"{MENU}\npage {i}\n  {MENU} ") for i in range(10)]
    rows += [(100 + i, "b", f"{MENU}\nother {i}" if i == 0 else f"other {i}") for i in range(20)]
    got = cleaned(spark, rows)
    assert got[3]["text"] == "page 3" and got[3]["lines_removed"] == 2
    assert got[100]["text"] == f"{MENU}\nother 0" and got[100]["lines_removed"] == 0


def test_share_counts_pages_not_occurrences(spark):
    rows = [(i, "a", f"only {i}\n" + "x\n" * 50 if i == 0 else f"only {i}") for i in range(100)]
    assert cleaned(spark, rows)[0]["text"] == rows[0][2]


def test_nulls_blank_lines_and_pages_of_boilerplate_alone(spark):
    rows = [(i, None, f"{MENU}\npage {i}" if i else MENU) for i in range(6)] + [(10, None, None), (11, None, ""), (12, None, f"\n\n{MENU}\n")]
    got = cleaned(spark, rows)
    assert got[0]["text"] == "" and got[10]["text"] is None and got[11]["text"] == "" and got[12]["text"] == "\n\n"


def test_copies_of_a_page_keep_their_text(spark):
    page = "a story\nin three\nlines"
    rows = [(i, "a", f"{MENU}\n{page}" if i % 3 == 0 else f"{MENU}\nother {i}") for i in range(60)]
    got = cleaned(spark, rows)
    assert {got[i]["text"] for i in range(0, 60, 3)} == {page} and got[1]["text"] == "other 1"


def test_small_site_is_left_alone_and_empty_table_works(spark):
    assert cleaned(spark, [(1, "a", "same"), (2, "a", "same")])[1]["text"] == "same"
    assert cleaned(spark, []) == {}


def test_clashing_columns_survive(spark):
    rows = [(i, "a", MENU if i == 2 else f"{MENU}\npage {i}", "kept", 7, 3) for i in range(6)]
    got = cleaned(spark, rows, "doc_id long, source string, text string, _boilerplate string, _site int, row int")
    assert got[2]["_boilerplate"] == "kept" and got[2]["_site"] == 7 and got[2]["row"] == 3 and got[2]["text"] == ""
