import itertools
import random

import pytest
import xxhash

from martcraft.llm import simhash


def brute_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = {node: node for node in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x
    for a, b in itertools.combinations(prints, 2):
        if bin(prints[a] ^ prints[b]).count("1") <= 2:
            group[max(top(a), top(b))] = min(top(a), top(b))
    return {node: top(node) for node in prints}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \t\n", "one", "two words", "A b C a b c É", "x " * 40_000, "ein zwei drei vier\nfünf " * 9):
        assert simhash.fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("limit", [64, 1])
def test_links_equal_brute_force(spark, monkeypatch, limit):
    """Fingerprints a few bits apart, in chains and dense balls; a limit of 1 sends all through the neighbour lists."""
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    draw, prints = random.Random(3), {}
    for start in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints[len(prints) * 7 % 1009] = value
            for _ in range(draw.choice((1, 2, 2, 3))):
                value ^= 1 << draw.randrange(64)
    unique = {v: k for k, v in sorted(prints.items(), reverse=True)}
    signed = [(k, v - (1 << 64) if v >> 63 else v) for v, k in unique.items()]
    nodes = spark.createDataFrame(signed, "node long, bits long")
    links = simhash.connected_components(simhash.similar_fingerprints(nodes))
    found = {r["node"]: r["component"] for r in links.collect()}
    assert {k: found.get(k, k) for k in unique.values()} == brute_groups({k: v for v, k in unique.items()})


def test_documents_with_copies_and_empty_texts(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (9, base.upper()), (7, base + " tail"), (1, "other text here now"), (2, None), (3, ""), (4, " ")]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["component_id"] for i in (5, 9, 1, 2, 3, 4)] == [5, 5, 1, 2, 2, 2]
    assert got[2]["fingerprint"] == "0" * 16 and got[1]["fingerprint"] == f"{brute_fingerprint(rows[3][1]):016x}"
    near = bin(brute_fingerprint(base) ^ brute_fingerprint(base + " tail")).count("1") <= 2
    assert got[7]["component_id"] == (5 if near else 7)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
