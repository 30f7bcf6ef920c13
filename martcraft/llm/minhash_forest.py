"""Near-duplicate documents by word shingles, with an LSH forest of MinHash signatures.

A signature is cut into several orders.  Sorted by one of them, documents that
share its first values lie next to each other in a region, and neighbours whose
whole signatures mostly agree are candidates.  A region that is too crowded is
sorted anew by longer prefixes, in as many more orders as keep the chance of
losing a similar pair below ``MISSED``.  Candidates only tell which documents to
compare: links are decided on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.llm.components import connected_components
from martcraft.llm.tables import read_table, staged

SHINGLE_WORDS = 5
#: Shared shingles of two linked documents, in percent of all that either has.
MIN_SIMILARITY = 85
#: Values that documents of a region share: at first, more per step in crowded regions, and at most.
DEPTH, DEEPEST = 4, 12
MISSED = 1e-5
#: Documents that a region may hold before it is sorted deeper.
REGION = 1024
#: Shingles, about, that are compared in one group.
BLOCK_SHINGLES = 1 << 17
_CHUNK = 1 << 12


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit codes of a text's word shingles; a shorter text is one shingle, a wordless one has none.

    ASCII letters are lower-cased and words end at ASCII white space.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(codes))
    mixed = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def orders_needed(depth: int, similarity: float = MIN_SIMILARITY / 100) -> int:
    """Orders in which similar documents miss each other's region with at most the chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** depth))


def _signer(values: int) -> Callable[[np.ndarray], np.ndarray]:
    draw = np.random.default_rng(values)
    factor, offset = draw.integers(0, 1 << 63, (2, values), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(codes: np.ndarray) -> np.ndarray:
        low = np.full(values, np.iinfo(np.uint32).max, np.uint64)
        for at in range(0, len(codes), _CHUNK):
            low = np.minimum(low, ((codes[at:at + _CHUNK, None] * factor + offset) >> np.uint64(32)).min(axis=0))
        return low.astype(np.uint32).view(np.int32)
    return sign


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """``node``, its number of shingles, a digest of the set, and the signature."""
    values = depth * orders_needed(depth)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sign = _signer(values)
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column("text")]
            flat = np.concatenate([sign(own) for own in sets]) if sets else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([len(own) for own in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(own) for own in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * values, flat)],
                names=["node", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(signed, "node long, n_shingles long, digest binary, signature array<int>")


def _forest(linked: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """For each of n places the smallest place that it reaches over the links."""
    label = np.arange(n)
    if not linked:
        return label
    a, b = (np.concatenate(side) for side in zip(*linked))
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        np.minimum.at(label, before, label)
        label = label[label]
        if (label == before).all():
            return label


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between documents of a region whose signatures agree about as much as those of similar documents."""
    def similar(rows: pd.DataFrame) -> pd.DataFrame:
        region, node, sign = rows["region"].to_numpy(), rows["node"].to_numpy(), np.stack(rows["signature"])
        share = MIN_SIMILARITY / 100
        least = share - 4.5 * math.sqrt(share * (1 - share) / sign.shape[1])
        at, apart, linked = np.arange(len(node)), 1, []
        while len(at := at[at + apart < len(node)]) and len(at := at[region[at] == region[at + apart]]):
            close = at[(sign[at] == sign[at + apart]).mean(axis=1) >= least]
            linked.append((close, close + apart))
            apart += 1
        label = _forest(linked, len(node))
        joined = label != np.arange(len(node))
        return pd.DataFrame({"a": node[joined], "b": node[label[joined]]})

    rest = None  # the last region, which may go on in the next batch
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        whole = rows["region"] != rows["region"].iloc[-1] if len(rows) else []
        rest = rows[~whole] if len(rows) else None
        if any(whole):
            yield similar(rows[whole])
    if rest is not None:
        yield similar(rest)


def _candidates(docs: DataFrame, classes: DataFrame) -> list[DataFrame]:
    """Links that connect all similar documents, and some others; ``classes`` has a signature for every distinct set."""
    found, depth = [], DEPTH
    while True:
        prefixes = F.transform(F.sequence(F.lit(0), F.lit(orders_needed(depth) - 1)), lambda order: F.xxhash64(
            order, F.slice("signature", order * depth + 1, depth)))
        listed = classes.select("node", F.explode(prefixes).alias("region"))
        sizes = listed.groupBy("region").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first")).filter("members > 1")
        regions = staged(listed.join(sizes, "region"), "signature-regions")
        fitting = regions.filter(F.col("members") <= REGION).select("node", "region").join(classes.select("node", "signature"), "node")
        found.append(staged(fitting.repartition("region").sortWithinPartitions("region")
                            .mapInPandas(_neighbours, "a long, b long").distinct(), "similar-signatures"))
        crowded = regions.filter(F.col("members") > REGION)
        if crowded.isEmpty():
            return found
        if depth >= DEEPEST:
            return found + [crowded.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()]
        depth += DEPTH
        classes = staged(_signatures(docs.join(crowded.select("node").distinct(), "node"), depth), "deeper-signatures")


def _linked(block: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the documents of a block whose shingle sets are similar enough."""
    codes = sorted(zip(map(len, block["codes"]), block["node"], block["codes"]), key=lambda row: row[:2])
    size, node = (np.array(column) for column in list(zip(*codes))[:2])
    known, flat = np.unique(np.concatenate([own for *_, own in codes]), return_inverse=True)
    start, held, linked = np.concatenate(([0], np.cumsum(size))), np.zeros(len(known), np.uint8), []
    for i in range(len(node) - 1):
        end = np.searchsorted(size, 100 * size[i] // MIN_SIMILARITY, side="right")  # larger sets can't be similar enough
        if end > i + 1:
            held[flat[start[i]:start[i + 1]]] = 1
            shared = np.add.reduceat(held[flat[start[i + 1]:start[end]]], start[i + 1:end] - start[i + 1], dtype=np.int64)
            held[flat[start[i]:start[i + 1]]] = 0
            similar = np.flatnonzero(100 * shared >= MIN_SIMILARITY * (size[i] + size[i + 1:end] - shared)) + i + 1
            linked.append((np.full(len(similar), i), similar))
    label = _forest(linked, len(node))
    joined = label != np.arange(len(node))
    return pd.DataFrame({"a": node[joined], "b": node[label[joined]]})


def _confirmed(docs: DataFrame, classes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links on the full sets of all documents that candidates connect.

    Documents connected by candidates are compared with each other, in blocks
    where they are many; every two blocks meet.
    """
    found = connected_components(candidates)
    members = staged(found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
                     .join(classes.select("node", "n_shingles"), "node"), "candidate-groups")
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    members = members.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("own")))
    members = staged(members.select("node", "component", "own", others.alias("others")), "candidate-blocks")

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(codes=[shingles(text).view(np.int64) for text in batch["text"]]).drop(columns="text")

    sets = docs.join(members, "node").mapInPandas(coded, "node long, component long, own long, others array<long>, codes array<long>")
    return (sets.select("node", "component", "own", "codes", F.explode("others").alias("other"))
            .groupBy("component", F.least("own", "other"), F.greatest("own", "other"))
            .applyInPandas(_linked, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of five-word shingles have at least 85 %
    in common; ``component_id`` is the smallest key that a document reaches over
    links, and ``kept`` marks that document itself.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Documents are told apart by
    ``key``: a repeated row is returned again, and rows without a key are left
    out.  Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).filter("node is not null")
    signed = staged(_signatures(docs, DEPTH), "signatures")
    classes = staged(signed.filter("n_shingles > 0").groupBy("digest")
                     .agg(F.min(F.struct("node", "n_shingles", "signature")).alias("first")).select("digest", "first.*"), "distinct-sets")
    candidates = reduce(DataFrame.unionByName, _candidates(docs, classes))
    found = connected_components(_confirmed(docs, classes, candidates))
    groups = staged(classes.select("digest", "node").join(found, "node", "left")
                    .select("digest", F.coalesce("component", "node").alias("component_id")), "near-duplicate-groups")
    group = F.coalesce("component_id", "node")
    return signed.select("node", "n_shingles", "digest").join(groups, "digest", "left").select(
        F.col("node").alias(key), "n_shingles", group.alias("component_id"), (F.col("node") == group).alias("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
