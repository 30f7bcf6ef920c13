import itertools
import random
import re

import pytest

from martcraft.llm import minhash_forest

SCHEMA = "doc_id long, text string, node string, digest int"


def brute_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets, group = {doc: brute_shingles(text) for doc, text in rows}, {doc: doc for doc, _ in rows}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group[max(top(a), top(b))] = min(top(a), top(b))
    return {doc: (len(sets[doc]), top(doc), top(doc) == doc) for doc in sets}


def made_up_documents(seed):
    """Random texts with copies that differ in a few words, so that similarities lie on both sides of the limit."""
    draw, rows = random.Random(seed), []
    for _ in range(30):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice((1, 4, 5, 40, 120, 400)))]
        for _ in range(draw.choice((1, 2, 5, 20))):
            rows.append(" ".join(words))
            for _ in range(draw.choice((0, 1, 1, 2))):
                words[draw.randrange(len(words))] = f"W{draw.randrange(5000)}"
    ids = draw.sample(range(10_000), len(rows) + 3)
    return list(zip(ids, [*rows, None, "", " \n"]))


@pytest.mark.parametrize("region, block", [(1024, 1 << 17), (3, 500)])
def test_groups_equal_brute_force(spark, monkeypatch, region, block):
    """Small regions are sorted deeper, down to the last depth; small blocks split the groups."""
    monkeypatch.setattr(minhash_forest, "REGION", region)
    monkeypatch.setattr(minhash_forest, "BLOCK_SHINGLES", block)
    rows = made_up_documents(4)
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows] + [(None, "no key", None, None)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:] for r in minhash_forest.near_duplicates(docs).collect()}
    assert got == brute_groups(rows)


def test_shingle_sets_of_odd_texts():
    for text in (None, "", " \t", "one", "A b c D é", "a\x0bb c d e f", "x " * 40_000, "ein zwei drei vier\nfünf " * 9):
        assert len(minhash_forest.shingles(text)) == len(brute_shingles(text))


def test_crowded_regions_get_more_orders():
    for depth in (4, 8, 12):
        orders = minhash_forest.orders_needed(depth)
        assert (1 - 0.85 ** depth) ** orders <= minhash_forest.MISSED < (1 - 0.85 ** depth) ** (orders - 1)


def test_empty_table_and_repeated_rows(spark):
    assert minhash_forest.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(7, "a b c d e f", None, None)] * 2, SCHEMA)
    assert list(map(tuple, minhash_forest.near_duplicates(twice).collect())) == [(7, 2, 7, True)] * 2
