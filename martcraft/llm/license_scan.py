"""License detection by ordered signature rules.

Each rule names a keyword that all its statements hold, and runs only on texts
with that keyword.  The rules, built from the tables below, find places in the
text; a place that lies inside a longer one, or that a stronger rule also
claims, is suppressed.  Everything happens inside a row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.llm.tables import SEPARATORS, read_table

#: Phrases that always count, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Version numbers as they read once punctuation has become blanks.
_V1, _V2, _V21, _V3 = "1(?: 0)?", "2(?: 0)?", "2 1", "3(?: 0)?"
_GNU = "(?:gnu )?"
_VERSION = "(?: licen[sc]e)?(?: version| v)? ?"

#: Licenses: label, a word that each of its statements holds, and its name as a pattern over lower-case words.
LICENSES = (
    ("gpl-1.0", "general public", f"{_GNU}general public{_VERSION}{_V1}"),
    ("gpl-2.0", "general public", f"{_GNU}general public{_VERSION}{_V2}"),
    ("gpl-3.0", "general public", f"{_GNU}general public{_VERSION}{_V3}"),
    ("gpl-2.0", "gpl", f"{_GNU}gpl ?v?{_V2}"),
    ("gpl-3.0", "gpl", f"{_GNU}gpl ?v?{_V3}"),
    ("lgpl-2.0", "general public", f"{_GNU}(?:library|lesser) general public{_VERSION}{_V2}"),
    ("lgpl-2.1", "general public", f"{_GNU}lesser general public{_VERSION}{_V21}"),
    ("lgpl-3.0", "general public", f"{_GNU}lesser general public{_VERSION}{_V3}"),
    ("lgpl-2.1", "lgpl", f"lgpl ?v?{_V21}"),
    ("lgpl-3.0", "lgpl", f"lgpl ?v?{_V3}"),
    ("agpl-3.0", "affero", f"{_GNU}affero general public{_VERSION}{_V3}"),
    ("agpl-3.0", "agpl", f"agpl ?v?{_V3}"),
    ("gfdl-1.2", "free documentation", f"{_GNU}free documentation{_VERSION}1 2"),
    ("gfdl-1.3", "free documentation", f"{_GNU}free documentation{_VERSION}1 3"),
    ("apache-1.1", "apache", f"apache(?: software)?{_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache(?: software)?{_VERSION}{_V2}"),
    ("mit", " mit ", "mit(?: x11)?(?: licen[sc]e)?"),
    ("mit", "expat", "expat(?: licen[sc]e)?"),
    ("mit-0", " mit ", "mit (?:no attribution|0)(?: licen[sc]e)?"),
    ("isc", " isc ", "isc(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|old bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd|bsd zero clause)(?: licen[sc]e)?"),
    ("mpl-1.1", "mozilla", f"mozilla public{_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public{_VERSION}{_V2}"),
    ("mpl-2.0", "mpl", f"mpl ?v?{_V2}"),
    ("epl-1.0", "eclipse", f"eclipse public{_VERSION}{_V1}"),
    ("epl-2.0", "eclipse", f"eclipse public{_VERSION}{_V2}"),
    ("edl-1.0", "eclipse", f"eclipse distribution{_VERSION}{_V1}"),
    ("cddl-1.0", "common development", f"common development and distribution{_VERSION}{_V1}"),
    ("cddl-1.1", "common development", f"common development and distribution{_VERSION}1 1"),
    ("cpl-1.0", "common public", f"common public{_VERSION}{_V1}"),
    ("artistic-1.0", "artistic", f"artistic{_VERSION}{_V1}"),
    ("artistic-2.0", "artistic", f"artistic{_VERSION}{_V2}"),
    ("bsl-1.0", "boost", f"boost software{_VERSION}{_V1}"),
    ("busl-1.1", "business source", f"business source{_VERSION}1 1"),
    ("eupl-1.1", "european union", f"european union public{_VERSION}1 1"),
    ("eupl-1.2", "european union", f"european union public{_VERSION}1 2"),
    ("ms-pl", "microsoft ", "microsoft public(?: licen[sc]e)?"),
    ("ms-rl", "microsoft ", "microsoft reciprocal(?: licen[sc]e)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font{_VERSION}1 1"),
    ("osl-3.0", "open software", f"open software{_VERSION}{_V3}"),
    ("afl-3.0", "academic free", f"academic free{_VERSION}{_V3}"),
    ("zlib", "zlib", "zlib(?: libpng)?(?: licen[sc]e)?"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("psf-2.0", "python software", f"python software foundation{_VERSION}{_V2}"),
    ("php-3.01", "php", f"php{_VERSION}3 01"),
    ("ruby", "ruby", "ruby licen[sc]e"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("ncsa", "illinois", "university of illinois ncsa open source(?: licen[sc]e)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("upl-1.0", "universal permissive", f"universal permissive{_VERSION}{_V1}"),
    ("odbl-1.0", "open database", f"open database{_VERSION}{_V1}"),
    ("odc-by-1.0", "open data commons", f"open data commons attribution{_VERSION}{_V1}"),
    ("pddl-1.0", "domain dedication", f"public domain dedication and{_VERSION}{_V1}"),
    ("cc0-1.0", "cc0", f"cc0(?: {_V1})?(?: universal)?"),
    ("cc0-1.0", "creative commons", f"creative commons zero(?: {_V1})?(?: universal)?"),
    ("public-domain", "public domain", "public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
) + tuple(  # the Creative Commons family: four sets of conditions in five versions
    (f"cc-{code}-{version}.{minor}", " cc " if short else "creative commons",
     (f"cc {code.replace('-', ' ')}" if short else f"creative commons {words}")
     + f"(?: licen[sc]e)?(?: version)? {version} {minor}")
    for code, words in (("by", "attribution"), ("by-sa", "attribution share ?alike"),
                        ("by-nc", "attribution non ?commercial"), ("by-nd", "attribution no ?deriv(?:ative)?s"),
                        ("by-nc-sa", "attribution non ?commercial share ?alike"),
                        ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s"))
    for version, minor in ((1, 0), (2, 0), (2, 5), (3, 0), (4, 0)) for short in (True, False))

_FSF = "general public license as published by the free software foundation(?: either)? version"

#: License texts and file headers that needn't name their license: label, keyword, and a sentence that marks them.
TEXTS = (
    ("mit", "permission is hereby granted",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "permission is hereby granted",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote products",
     "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose "
     "with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose "
     "with or without fee is hereby granted(?! provided)"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want", "do what the fuck you want to"),
    ("gpl-2.0", "free software foundation", f"gnu {_FSF} 2"),
    ("gpl-3.0", "free software foundation", f"gnu {_FSF} 3"),
    ("lgpl-2.0", "free software foundation", f"(?:library|lesser) {_FSF} 2"),
    ("lgpl-2.1", "free software foundation", f"lesser {_FSF} 2 1"),
    ("lgpl-3.0", "free software foundation", f"lesser {_FSF} 3"),
    ("agpl-3.0", "free software foundation", f"affero {_FSF} 3"),
)

#: Licenses whose names are everyday words, such as the German "mit": alone they count only with "license" after them.
EVERYDAY_NAMES = frozenset(("mit", "mit-0", "isc", "zlib"))
_OPTIONAL, _REQUIRED = "(?: licen[sc]e)?", " licen[sc]e"

#: What may stand before a license name, strongest evidence first, and the confidence that it gives.
STATEMENTS = (
    ("spdx licen[sc]e identifier ", 1.0),
    ("(?:licen[sc]ed|released|distributed|published|available|provided|covered)(?: to you)? (?:under|by|with)"
     "(?: the)?(?: terms of)?(?: the)? ", 0.95),
    ("", 0.8),
)
_BASE_SCORE = 0.7
_TEXT_SCORE = 0.9
#: Places of a rule that are gathered in one array at a time.
_BLOCK = 128


def rules() -> list[tuple[float, str, str, str]]:
    """Confidence, label, keyword and pattern of each rule, in order of priority."""
    alone = lambda label, name: name.replace(_OPTIONAL, _REQUIRED) if label in EVERYDAY_NAMES else name
    named = [(confidence, label, keyword, before + name if before else alone(label, name))
             for before, confidence in STATEMENTS for label, keyword, name in LICENSES]
    return named + [(_TEXT_SCORE, *text) for text in TEXTS]


def _keyword_groups() -> Column:
    """The rules as an array of (keyword, its rules)."""
    groups: dict[str, list[Column]] = {}
    for i, (confidence, label, keyword, pattern) in enumerate(rules()):
        groups.setdefault(keyword, []).append(F.struct(
            F.lit(i).alias("priority"), F.lit(confidence).alias("confidence"), F.lit(label).alias("label"),
            F.lit(f"(?<= ){pattern}(?= )").alias("pattern")))
    return F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*own).alias("rules")) for keyword, own in groups.items()])


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _places(words: Column, rule: Column) -> Column:
    """Where the rule's pattern stands in the text: an array of (start, -end, priority, confidence, label)."""
    hits = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda hit: F.length(hit))
    gaps = F.transform(F.split(words, rule["pattern"], -1), lambda gap: F.length(gap))
    steps = F.filter(F.zip_with(hits, gaps, lambda hit, gap: F.struct(gap.alias("gap"), hit.alias("hit"))), lambda step: step["hit"].isNotNull())
    return _bound(steps, lambda steps: _bound(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")), lambda i: F.slice(steps, i * _BLOCK + 1, _BLOCK)),
        lambda blocks: _gathered(blocks, rule)))


def _gathered(blocks: Column, rule: Column) -> Column:
    """Places of all blocks.  Arrays are copied as they grow, so each block gathers its own, from where it starts."""
    length = lambda block: F.aggregate(block, F.lit(0), lambda acc, step: acc + step["gap"] + step["hit"])
    starts = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, block: F.concat(acc, F.array(F.element_at(acc, -1) + length(block))))
    return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, at: _block_places(block, at, rule)))


def _block_places(steps: Column, at: Column, rule: Column) -> Column:
    start = F.struct(at.alias("at"), F.array().cast(
        "array<struct<start:int,back:int,priority:int,confidence:double,label:string>>").alias("places"))
    return F.aggregate(steps, start, lambda acc, step: F.struct(
        (acc["at"] + step["gap"] + step["hit"]).alias("at"),
        F.concat(acc["places"], F.array(F.struct(
            (acc["at"] + step["gap"]).alias("start"), (-(acc["at"] + step["gap"] + step["hit"])).alias("back"),
            rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
            rule["label"].alias("label")))).alias("places")), lambda acc: acc["places"])


def _detected(words: Column) -> Column:
    """Labels and best confidence of the places that no longer or stronger place contains."""
    held = F.filter(_keyword_groups(), lambda group: F.contains(words, group["keyword"]))
    gated = F.flatten(F.transform(held, lambda group: group["rules"]))
    ordered = F.array_sort(F.flatten(F.transform(gated, lambda rule: _places(words, rule))))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(ordered, start, lambda acc, place: F.when(-place["back"] <= acc["reach"], acc).otherwise(F.struct(
        (-place["back"]).alias("reach"), F.array_union(acc["labels"], F.array(place["label"])).alias("labels"),
        F.greatest(acc["score"], place["confidence"]).alias("score"))))


def _word_number(before: Column) -> Column:
    """Number of the word that follows ``before``, which ends in a blank."""
    return F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: words, places of the base phrases, and the licenses it states.

    Null, empty and wordless texts have no words, no places, empty labels and
    score 0.  ``score`` is the confidence of the strongest surviving rule.
    """
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    spaced = F.trim(F.regexp_replace("_low", SEPARATORS, " "))
    base = "(?<= )(?:" + "|".join(BASE_PHRASES) + ")(?= )"
    named = F.array_sort(F.array_compact(F.array(*[
        F.when(F.contains("_words", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in BASE_PHRASES.items()])))
    rows = (docs.select(key, low.alias("_low"))
            .select(key, spaced.alias("_spaced"))
            .withColumn("_words", F.concat(F.lit(" "), F.col("_spaced"), F.lit(" ")))
            .withColumn("_found", _detected(F.col("_words")))
            .withColumn("_base", named)
            .withColumn("n_base", F.when(F.size("_base") > 0, F.regexp_count("_words", F.lit(base))).otherwise(0).cast("long")))
    first = F.element_at(F.split("_words", base, 2), 1)
    last = F.regexp_extract("_words", f"(?s)^(.*){base}", 1)
    labels = F.array_union("_base", F.col("_found.labels"))
    return rows.select(
        key,
        F.when(F.col("_spaced") == "", 0).otherwise(
            F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        "n_base",
        F.when(F.col("n_base") > 0, _word_number(first)).cast("long").alias("first_word"),
        F.when(F.col("n_base") > 0, _word_number(last)).cast("long").alias("last_word"),
        F.array_join("_base", ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.col("_found.score"),
                   F.when(F.col("n_base") > 0, _BASE_SCORE).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
