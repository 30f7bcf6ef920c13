import random
import re

from martcraft.llm.license_scan import BASE_PHRASES, rules, scan_licenses


def scan(spark, texts, schema="doc_id long, text string"):
    return {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), schema)).collect()}


def brute(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_base_places_equal_brute_force(spark):
    draw = random.Random(5)
    stock = ["MIT", "License", "license", "apache", "CC", "BY", "cc-by", "gnu", "General", "public", "é", "x1", "ſ", "K", "İ", "mit"]
    texts = [None, "", " .,;", "MIT License MIT license", "cc/by cc_by", "gnu general public license"]
    texts += ["".join(draw.choice(stock) + draw.choice([" ", "\n", "-", ", ", "\x7f"]) for _ in range(60)) for _ in range(60)]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == brute(text), text


def test_rules_and_containment(spark):
    got = scan(spark, ["Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v2.1",
                       "SPDX-License-Identifier: MIT", "licensed under CC BY-NC 4.0", "no terms at all", "All rights reserved. Copyright x"])
    assert [got[i]["labels"] for i in range(6)] == ["apache,apache-2.0", "lgpl-2.1", "mit", "cc-by,cc-by-nc-4.0", "", "all-rights-reserved"]
    assert got[2]["score"] == 1.0 and got[4]["score"] == 0.0 and all(0 <= r["score"] <= 1 for r in got.values())


def test_everyday_words_are_no_licenses(spark):
    got = scan(spark, ["Wir kommen mit dem Zug. Licensed under the Apache License, Version 2.0.", "Licensed under MIT", "released under GPL v3"])
    assert [got[i]["labels"] for i in range(3)] == ["apache,apache-2.0", "mit", "gpl-3.0"]


def test_places_after_unusual_line_ends(spark):
    row = scan(spark, ["one\u2028two\u0085 three MIT License"])[0]
    assert (row["n_words"], row["first_word"], row["last_word"]) == (4, 2, 2)


def test_many_places_in_a_long_text(spark):
    row = scan(spark, ["Released under the MIT License. " * 3000])[0]
    assert (row["n_base"], row["last_word"], row["labels"]) == (3000, 3 + 5 * 2999, "mit")


def shortest(pattern):
    """The shortest text that a rule's pattern describes: no optional part, and the first of several choices."""
    pattern = re.sub(r"\(\?!.*?\)", "", pattern).replace("(?:[^ ]+ ){1,20}", "someone ")
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern)
    return re.sub(r"\[(.).*?\]", r"\1", re.sub(r".\?", "", pattern))


def test_every_rule_works_alone(spark):
    texts = [shortest(pattern) for *_, pattern in rules()]
    assert all(re.fullmatch(pattern, text) for text, (*_, pattern) in zip(texts, rules()))
    got = scan(spark, [text.replace(" ", "-\n") for text in texts])
    assert [texts[i] for i, row in got.items() if not row["labels"] or row["score"] < 0.8] == []


def test_statements_without_the_word_license(spark):
    got = scan(spark, ["Released under Apache 2.0", "Distributed under the MIT", "available under MPL 2.0", "in the public\ndomain"])
    assert [got[i]["labels"] for i in range(4)] == ["apache-2.0", "mit", "mpl-2.0", "public-domain"]


def test_license_texts_that_do_not_name_themselves(spark):
    got = scan(spark, [
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated files",
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted",
        "Redistribution and use in source and binary forms ... Neither the name of the copyright holder nor the names of its\n"
        "contributors may be used to endorse or promote products derived from this software",
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License"])
    assert [got[i]["labels"] for i in range(4)] == ["mit", "bsd", "bsd,bsd-3-clause", "gpl,gpl-3.0"]


def test_text_with_thousands_of_statements(spark):
    """Places are gathered in blocks; what contains them is still recognised in the last one."""
    text = "released under the MIT license. " * 20_000 + "licensed under the Apache License, Version 2.0"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_base"], row["first_word"], row["last_word"]) == (20_001, 3, 100_003)
    assert row["labels"] == "apache,apache-2.0,mit" and row["score"] == 0.95
