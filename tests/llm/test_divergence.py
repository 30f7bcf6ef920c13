import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from martcraft.llm import divergence

SCHEMA = "lang string, source string, text string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_audit(rows, min_documents):
    counts, docs, groups, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for lang, source, text, _ in rows:
        lang, source, words = lang or "", source or "", TERM.findall(lower(text or ""))
        groups[lang].add(source)
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= min_documents]
        shares = {}
        for source in [*sources, None]:
            own = {t: sum(counts[lang, s][t] for s in (sources if source is None else [source])) for t in kept}
            shares[source] = {t: 1 + 10**9 * (n + 2) // (sum(own.values()) + 2 * len(kept)) for t, n in own.items()}
        for source in sources:
            p, q = shares[source], shares[None]
            pairs = [(-sum(differ(p[t], shares[other][t]) for t in kept), other.encode()) for other in sources - {source}]
            terms = [(-differ(p[t], q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def made_up_rows(count, seed=2):
    """Random words, among them long ones with equal starts, accents and digits in between."""
    draw = random.Random(seed)
    words = ["a", "B", "é", "Straße", "abcdefgh", "abcdefghi", "ABCDEFGHIJKLMNOPQ", "abcdefghijklmnopr", "日本", "x1y", "--", "\x00"]
    words += [f"w{chr(97 + i)}" for i in range(20)]
    return [(draw.choice(("en", "de", None, "zz")), draw.choice(("s1", "s2", "ß", None, "s10")),
             draw.choice((None, "", " 1 ")) if draw.random() < 0.1 else draw.choice(("", " ")) + " ".join(
                 draw.choices(words, k=draw.choice((1, 5, 30)))), "clash") for _ in range(count)]


@pytest.mark.parametrize("size", [4_000_000, 60])
def test_audit_equals_brute_force(spark, monkeypatch, size):
    """Tiny slices cut most texts into pieces."""
    monkeypatch.setattr(divergence, "SLICE_BYTES", size)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", size)
    rows = made_up_rows(150) + [("fr", "only", "un seul texte", None), ("it", "a", "x", None), ("it", "b", None, None)] * 2
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=3)
    assert sorted(map(tuple, got.collect())) == brute_audit(rows, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
