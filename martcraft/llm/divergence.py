"""How the wording of a corpus's sources differs, language by language.

Terms are counted by sorting: a pointer to the start of every word goes into an
array over the texts' own Arrow buffer, and a multikey quicksort orders the
pointers eight bytes at a time.  Equal runs give a term's occurrences and the
documents that hold it, without a string per word.  Spark adds up the counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.llm.tables import read_table, staged

#: Documents of a language that must hold a term.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Bytes of text, about, whose words are sorted at a time.
SLICE_BYTES = 4_000_000
#: Terms, about, that are compared between all sources in one task.
BLOCK_TERMS = 512

_COUNTS = "lang string, source string, term string, n long, docs long"
#: ASCII letters in lower case and all bytes of other characters; 0 for what separates terms.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:65] = _LETTERS[91:97] = _LETTERS[123:128] = 0
_LETTERS[65:91] += 32


def equal_runs(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each pointer that is the same for equal terms only."""
    run, live, depth, used = np.zeros(len(start), np.int64), np.arange(len(start)), 0, 0
    while len(live):
        key = np.zeros(len(live), np.uint64)
        left = length[live] - depth
        for i in range(8):
            byte = text[np.minimum(start[live] + depth + i, len(text) - 1)]
            key = key << np.uint64(8) | np.where(left > i, byte, 0).astype(np.uint64)
        order = np.lexsort((key, run[live])) if depth else np.argsort(key)
        live, key = live[order], key[order]
        before = run[live]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (before[1:] != before[:-1])))
        run[live] = used + np.cumsum(new)
        used += int(new.sum())
        depth += 8
        live = live[length[live] > depth]  # equal so far, with more to compare
    return run


def _terms(raw: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of the texts between ``bounds`` in a buffer."""
    text = _LETTERS[raw[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    letter = text != 0
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = bounds[(bounds > 0) & (bounds < len(text))]
    first[edges] |= letter[edges]
    last[edges - 1] |= letter[edges - 1]
    start = np.flatnonzero(first)
    length = np.flatnonzero(last) + 1 - start
    run = equal_runs(text, start, length)
    doc = np.searchsorted(bounds, start, side="right") - 1
    held, at, n = np.unique(run * len(bounds) + doc, return_index=True, return_counts=True)
    own = group[held % len(bounds)]
    _, where, inverse, docs = np.unique(held // len(bounds) * (group.max(initial=0) + 1) + own,
                                        return_index=True, return_inverse=True, return_counts=True)
    chosen, data = at[where], text.tobytes()
    words = [data[a:a + b].decode("utf-8", "replace") for a, b in zip(start[chosen], length[chosen])]
    return own[where], words, np.bincount(inverse, n, len(where)).astype(np.int64), docs


def _long_text(raw: np.ndarray, start: int, end: int) -> tuple[list[str], list[int]]:
    """Terms and occurrences of one text that is too long for a slice, cut between words."""
    total: Counter[str] = Counter()
    while start < end:
        cut = min(start + SLICE_BYTES, end)
        while cut < end and _LETTERS[raw[cut]]:
            cut += 1
        _, words, n, _ = _terms(raw, np.array([start, cut]), np.zeros(1, np.int64))
        total.update(dict(zip(words, n.tolist())))
        start = cut
    return list(total), list(total.values())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("text").cast(pa.large_string())
        _, offsets, buffer = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        if not len(column) or bounds[0] == bounds[-1]:
            continue
        raw = np.frombuffer(buffer, np.uint8)
        group, names = pd.factorize(pd.MultiIndex.from_arrays([batch.column("lang").to_pandas(), batch.column("source").to_pandas()]))
        low = 0
        while low < len(column):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE_BYTES, side="right")) - 1)
            if high == low + 1 and bounds[high] - bounds[low] > SLICE_BYTES:
                words, n = _long_text(raw, int(bounds[low]), int(bounds[high]))
                own, docs = np.full(len(words), group[low]), np.ones(len(words), np.int64)
            else:
                own, words, n, docs = _terms(raw, bounds[low:high + 1], group[low:high])
            lang, source = (names.get_level_values(i).to_numpy(object)[own] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(words, pa.string()),
                                              pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                                             names=["lang", "source", "term", "n", "docs"])
            low = high


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of each lower-cased term by ``lang`` and ``source``."""
    return docs.mapInArrow(_counted, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _between_sources(block: pd.DataFrame) -> pd.DataFrame:
    """Summed divergence of each two sources over a block of terms, every source having every term."""
    block = block.sort_values(["term", "source"])
    names = np.unique(block["source"].to_numpy(object))
    share = block["p"].to_numpy().reshape(-1, len(names))
    found = [((share - share[:, i:i + 1]) ** 2 // (share + share[:, i:i + 1])).sum(axis=0) for i in range(len(names))]
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)),
                         "value": np.concatenate(found)})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that each overuses.

    ``docs`` has ``lang``, ``source`` and ``text``; null reads as empty, other
    columns are ignored, and a repeated row is a document of its own.  Terms are
    runs of letters and non-ASCII characters; a language keeps those in at least
    ``min_documents`` of its documents.  A term's share p of a group is counted
    in billionths with two occurrences added, and two shares differ by
    (p - q)^2 / (p + q), rounded down.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part
    ``pair`` lists every other source of the language with the differences
    summed over all kept terms, part ``term`` the ``top_terms`` terms that differ
    most from the whole language among those the source uses more.  Ranks count
    from 1, equal values in the order of ``item``.  Sources without a term take
    part in pairs; an empty table gives no rows.
    """
    present = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = staged(term_counts(present), "term-counts")
    groups = staged(present.select("lang", "source").distinct(), "lang-sources")
    kept = staged(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .filter(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    used = counts.drop("docs").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang")
    totals = staged(totals.withColumn("total", F.coalesce("total", F.lit(0))), "source-totals")

    # Decimals, as a billion times a count overflows a long in a very large corpus.
    share = lambda n, total: F.expr(f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * terms)")
    every = kept.join(totals, "lang").join(counts.drop("docs"), ["lang", "source", "term"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    block = F.pmod(F.xxhash64("term"), F.floor(F.col("terms") / BLOCK_TERMS) + 1)
    sums = (every.select("lang", "source", "term", share("n", "total").alias("p"), block.alias("block"))
            .groupBy("lang", "block").applyInPandas(_between_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = (used.join(totals, ["lang", "source"]).withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total"))
             .filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                     F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of every language over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
