import random
from itertools import combinations

import pytest

from martcraft.llm.decontaminate import MASKS, MIN_AGREEMENT, WINDOW, contaminated

DRAW = random.Random(4)
WORDS = [f"w{i}" for i in range(3000)]


def prose(n):
    return DRAW.choices(WORDS, k=n)


def found(spark, docs, items):
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return {(r["doc_id"], r["item_id"]): r for r in got.collect()}


def aligned(doc, item):
    """Start of the item, and equal words, of the best alignment that holds an acceptable window; None without one."""
    window, best = min(len(item), WINDOW), None
    for shift in range(-len(item), len(doc)):
        start = max(0, shift)
        equal = [a == b for a, b in zip(doc[start:], item[start - shift:])]
        if any(sum(equal[i:i + window]) >= MIN_AGREEMENT * window for i in range(len(equal) - window + 1)):
            best = max(best or (0, 0), (sum(equal), -shift))
    return best and (-best[1], best[0])


@pytest.mark.parametrize("window", MASKS)
def test_masks_find_every_choice_of_replaced_words(window):
    replaced = next(n for n in range(window, -1, -1) if window - n >= MIN_AGREEMENT * window)
    for changed in combinations(range(window), replaced):
        assert any(not {at + i for i in mask} & set(changed) for mask in MASKS[window] for at in range(window - mask[-1]))
    assert all(mask[-1] >= len(mask) for mask in MASKS[window]) or window < 3  # each skips a word


def test_random_texts_equal_a_plain_aligner(spark):
    """A vocabulary of few words lets items and documents agree in parts, by chance and at odd places."""
    draw = random.Random(8)
    items = {n: draw.choices("abcde", k=length) for n, length in enumerate((1, 2, 3, 5, 5, 7, 8, 10, 11, 13, 14, 15, 16, 25, 40))}
    docs = {}
    for doc in range(150):
        item, words = items[doc % len(items)], draw.choices("abcde", k=draw.choice((0, 3, 12)))
        cut = draw.choice((0, 0, 4))
        docs[doc] = words + [draw.choice("abcde") if draw.random() < 0.15 else w for w in item[cut:]] + draw.choices("abcde", k=9)
    want = {(d, i): best for d, doc in docs.items() for i, item in items.items() if (best := aligned(doc, item))}
    got = found(spark, [(d, " ".join(doc)) for d, doc in docs.items()], [(i, " ".join(item)) for i, item in items.items()])
    assert {key: (row["first_word"], row["matched_words"]) for key, row in got.items()} == want


def test_passages_at_every_offset_with_replaced_words(spark):
    items = {i: prose(WINDOW + 5 * i) for i in range(6)}
    docs, want = [], set()
    for number in range(120):
        item = number % 6
        passage = [w.upper() for w in items[item]]
        if number % 2:
            passage[DRAW.randrange(len(passage))] = "changed"
        docs.append((number, " ".join(prose(number) + [", ".join(passage)] + prose(40))))
        if number % 2 == 0 or item:  # the shortest item leaves no second window if a word changes
            want.add((number, item))
    docs += [(1000 + i, " ".join(prose(300))) for i in range(40)]
    got = found(spark, docs, [(i, " ".join(words)) for i, words in items.items()])
    assert want <= set(got) and all(doc < 1000 for doc, _ in got)
    assert got[(2, 2)]["first_word"] == 2 and got[(2, 2)]["matched_words"] == got[(2, 2)]["item_words"] == WINDOW + 10


def test_every_choice_of_replaced_words_is_found(spark):
    items = {n: [f"i{n}x{at}" for at in range(n)] for n in (5, 6, 9, 10, 12, 14, 15, 20)}
    docs = []
    for n, item in items.items():
        for replaced in combinations(range(n), {5: 1, 6: 1, 9: 1, 15: 3, 20: 3}.get(n, 2)):
            passage = ["changed" if at in replaced else w for at, w in enumerate(item)]
            docs.append((len(docs) * 100 + n, " ".join(prose(len(docs) % 7) + passage + prose(5))))
    got = found(spark, docs, [(n, " ".join(item)) for n, item in items.items()])
    assert set(got) == {(doc, doc % 100) for doc, _ in docs}


def test_short_items_are_found_unchanged(spark):
    items = [(n, " ".join(f"s{n}x{at}" for at in range(n))) for n in range(1, 15)]
    docs = [(n, " ".join(prose(n) + [text.upper()] + prose(30))) for n, text in items] + [(90, "s4x0 s4x1 other s4x3 s2x0 s3x0 s3x1")]
    got = found(spark, docs, items)
    assert {k: (r["first_word"], r["matched_words"], r["item_words"]) for k, r in got.items()} == {(n, n): (n, n, n) for n, _ in items}


def test_scattered_words_are_no_passage(spark):
    item = prose(40)
    near = [w if i % 3 else "other" for i, w in enumerate(item)]  # agrees in two words of three
    runs = [w if i % 7 < 4 else "other" for i, w in enumerate(item)]  # has many seeds, but agrees in four words of seven
    assert found(spark, [(1, " ".join(near)), (2, " ".join(runs))], [(1, " ".join(item))]) == {}


def test_nulls_short_texts_repeats_and_empty_tables(spark):
    item = " ".join(prose(20))
    docs, items = [(1, None), (2, ""), (3, "w1 w2"), (4, item), (4, item)], [(1, item), (1, item), (2, None), (3, ""), (4, "w1 w2")]
    assert set(found(spark, docs, items)) == {(4, 1), (3, 4)}
    assert found(spark, [], items) == {} and found(spark, docs, []) == {}
    clash = spark.createDataFrame([(4, item, 1, "x", 2)], "doc_id long, text string, item_id long, seed string, window int")
    assert contaminated(clash, clash.drop("doc_id")).count() == 1
