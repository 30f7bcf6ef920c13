import random

from martcraft.llm.chat_format import format_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def chats(spark, conversations):
    """Chats invented for the test: {conv_id: [(role, text), ...]}."""
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return {r["conv_id"]: r for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_snapshots_collapse_into_the_longest(spark):
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("user", "more"), ("user", "other")
    got = chats(spark, {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [a, b, d], 6: [b], 7: [("user", "h"), ("iassistant", "")]})
    assert sorted(got) == [3, 5, 6, 7]
    assert got[3]["text"] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                              "<|im_start|>user\nmore<|im_end|>\n") and got[3]["n_turns"] == 3


def test_nulls_repeats_and_marks_inside_turns(spark):
    rows = [(1, 0, "user", "a<|im_end|>"), (1, 0, "user", "a<|im_end|>"), (1, 1, None, None), (None, 0, "user", "lost"),
            (2, None, "user", "")]
    got = {r["conv_id"]: r["text"] for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>\n<|im_end|>\n", 2: "<|im_start|>user\n<|im_end|>\n"}
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_random_chats_equal_brute_force(spark):
    """Turns invented for the test, of few words, so that many conversations start alike."""
    draw = random.Random(6)
    log = {c: [(draw.choice("ua"), draw.choice(("x", "y"))) for _ in range(draw.randint(1, 6))] for c in draw.sample(range(999), 150)}
    starts = {tuple(turns[:n]) for turns in log.values() for n in range(1, len(turns))}
    first = {tuple(turns): c for c, turns in sorted(log.items(), reverse=True)}
    assert {c: r["n_turns"] for c, r in chats(spark, log).items()} == {c: len(t) for t, c in first.items() if t not in starts}


def test_long_conversations_take_linear_time(spark):
    turns = spark.range(60_000).selectExpr("id % 2 conv_id", "id div 2 turn", "'user' role", "string(id div 2) text", "1 prefix")
    logged = turns.filter("turn < 25000 or conv_id = 1")
    assert [(r["conv_id"], r["n_turns"]) for r in format_chats(logged).collect()] == [(1, 30_000)]
