import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(8)
    stock = [f"{a}{b}" for a in ("ta", "mo", "li", "ser", "wun") for b in ("ken", "ra", "dil", "po", "shi", "vo")]
    prose = lambda n: " ".join(draw.choices(stock, k=n))
    leak, original = prose(30), prose(200)
    texts = [f"Menu and more\n{prose(60)}" for _ in range(20)]
    texts += [original, original, f"{prose(50)} {leak} {prose(50)}", None, "", "12 34 !!"]
    docs = spark.createDataFrame([(i, t, "aa", "site", len(t or ""), "extra") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept["language"]) == list(range(23))
    assert all("Menu" not in r["text"] and r["n_chars"] == len(r["text"]) for r in kept["boilerplate"].values())
    assert sorted(kept["near duplicates"]) == [i for i in range(23) if i != 21]
    assert sorted(kept["benchmarks"]) == list(range(21))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(range(21))


def test_repeated_rows_stay_once(spark, tmp_path):
    texts = [(1, "one two three four"), (1, "one two three four"), (2, "five six seven eight nine"), (3, "one two three four")]
    docs = spark.createDataFrame([(i, t, "aa", "site", len(t), None) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_documents_without_id_are_dropped(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"{i} two three four five", "aa", "site", 20, None) for i in (1, None)], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()] == [1]
