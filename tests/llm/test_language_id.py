import itertools
import random

import numpy as np

from martcraft.llm.language_id import PieceTrie, identify, learn, vocabulary_file, word_scores

STOCK = {"aa": "the house and garden with water over stone under light".split(),
         "bb": "das haus und der garten mit wasser auf stein unter licht".split()}


def test_forward_sum_equals_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab", "bab"]
    chances = np.random.default_rng(0).random((len(pieces), 3))
    words = ["", "a", "ab", "abab", "babab", "aaz"]
    got = word_scores(words, PieceTrie(pieces), chances)
    for word, scores in zip(words, got):
        letters, total = "▁" + word, np.zeros(3)
        for cuts in itertools.product((0, 1), repeat=len(letters) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(letters)]
            parts = [letters[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in pieces or len(p) == 1 for p in parts):
                total += np.prod([sum(([chances[pieces.index(p)]] if p in pieces else []) + ([np.full(3, 1e-7)] if len(p) == 1 else []))
                                  for p in parts], axis=0)
        assert np.allclose(scores, np.log(total))


def test_held_out_texts_and_odd_rows(spark, tokenizer_dir):
    draw, model = random.Random(2), vocabulary_file(tokenizer_dir)
    rows = [(i, " ".join(draw.choices(STOCK[lang], k=12)), lang) for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    schema = "doc_id long, text string, lang string"
    langs, chances = learn(spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "x", None)], schema), model)
    odd = [(1000, None, None), (1001, "", None), (1002, "123 !?", None), (1003, "日本語" * 4000, None), (1004, "the " * 50_000, None)]
    got = {r["doc_id"]: r for r in identify(spark.createDataFrame(rows[200:] + odd, schema), langs, chances, model).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in rows[200:]]) > 0.95
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003]["lang_pred"] in langs and got[1004]["lang_pred"] == "aa"


def test_nothing_to_learn_from(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    langs, chances = learn(docs, vocabulary_file(tokenizer_dir))
    assert [tuple(r) for r in identify(docs, langs, chances, vocabulary_file(tokenizer_dir)).collect()] == [(1, "und", 0.0)]
