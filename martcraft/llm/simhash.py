"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits have, cut into two
halves, either an equal half or exactly one differing bit in each half.  Every
fingerprint is therefore indexed under both halves and under the upper half's
one-wildcard variants; an equality join of that index proposes pairs and a
count of differing bits decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.llm.components import connected_components
from martcraft.llm.tables import read_table, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_BLOCK = 1 << 15
#: Fingerprints that an index bucket may hold before it is split by its members' neighbours.
BUCKET_LIMIT = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set if it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else iter([words])
    votes, total, digest = np.zeros(64, np.uint64), 0, xxhash.xxh64_intdigest
    while hashes := [digest(b" ".join(shingle), _SEED) for _, shingle in zip(range(_BLOCK), shingles)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint64)
        total += len(hashes)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``node`` (the key) and ``bits`` (the fingerprint as a signed long) of every document."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"node": batch["node"], "bits": found.view(np.int64)})

    rows = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    return rows.mapInPandas(hashed, "node long, bits long")


def _halves(bits: Column) -> Column:
    """Index entries (wildcard, bucket): both halves, and the upper half with one bit masked in turn."""
    upper = F.shiftrightunsigned(bits, 32)
    exact = [F.struct(F.lit(None).cast("int").alias("wildcard"), F.xxhash64(F.lit(part), half).alias("bucket"))
             for part, half in (("upper", upper), ("lower", bits.bitwiseAND(F.lit(0xFFFFFFFF))))]
    masked = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda at: F.struct(
        (at + 32).alias("wildcard"),
        F.xxhash64(at, upper.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), at)))).alias("bucket")))
    return F.concat(F.array(*exact), masked)


def similar_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that connect all those at most two bits apart.

    ``nodes`` has one row per fingerprint: ``node`` and ``bits``.  Buckets of up
    to ``BUCKET_LIMIT`` fingerprints are joined and verified.  The members of
    fuller buckets are listed under their own value and the 64 values one bit
    away: two fingerprints are at most two bits apart exactly if they share such
    a value, so linking each to the smallest under that value loses no
    connection and needs no pairs.
    """
    index = nodes.select("bits", F.inline(_halves(F.col("bits"))))
    size = F.count(F.lit(1)).over(Window.partitionBy("bucket"))
    shared = staged(index.withColumn("size", size).filter("size > 1"), "shared-fingerprints")
    small = shared.filter(F.col("size") <= BUCKET_LIMIT)
    left = small.select("bucket", "wildcard", F.col("bits").alias("bits_a"))
    differing = F.col("bits_a").bitwiseXOR(F.col("bits_b"))
    at_wildcard = F.coalesce(F.getbit(differing, F.col("wildcard")) == 1, F.lit(True))
    pairs = (left.join(small.select("bucket", F.col("bits").alias("bits_b")), "bucket").filter("bits_a > bits_b")
             .filter(at_wildcard & (F.bit_count(differing) <= MAX_DISTANCE)).select("bits_a", "bits_b"))
    around = F.transform(F.sequence(F.lit(-1), F.lit(63)), lambda at: F.when(at < 0, F.col("bits")).otherwise(
        F.col("bits").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))))
    listed = (shared.filter(F.col("size") > BUCKET_LIMIT).select("bits").distinct()
              .select(F.col("bits").alias("bits_a"), F.explode(around).alias("value")))
    lowest = listed.groupBy("value").agg(F.min("bits_a").alias("bits_b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = staged(pairs.union(listed.join(lowest, "value").select("bits_a", "bits_b")).distinct(), "fingerprint-links")
    named = [nodes.select(F.col("bits").alias(f"bits_{side}"), F.col("node").alias(f"node_{side}")) for side in "ab"]
    return named[1].join(named[0].join(links, "bits_a"), "bits_b").select("node_a", "node_b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest key that a document reaches over links.
    Null, empty and blank texts share fingerprint 0 and are linked like others.
    """
    printed = staged(fingerprints(docs, key, text), "fingerprints")
    nodes = staged(printed.groupBy("bits").agg(F.min("node").alias("node")), "distinct-fingerprints")
    found = connected_components(similar_fingerprints(nodes))
    groups = staged(nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")),
                    "fingerprint-groups")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return printed.join(groups, "bits").select(F.col("node").alias(key), digits.alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
