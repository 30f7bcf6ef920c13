"""The trie of conversation openings, with the tokens that sharing them saves.

Conversations are sorted by their turns, so those that share an opening lie next
to each other.  The numbers of turns that neighbours share form an array; a
sparse table of its range minima lets every opening find, by binary search to
the left and to the right, the interval of conversations that start with it.
No opening waits for another, so no stack is kept.

The sorted list is cut into shards of bounded size.  A shard solves its own
part; openings that reach over a shard's edge are summed up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from martcraft.llm.tables import staged

#: Turns, about, that one task sorts and searches.
SHARD_TURNS = 500_000
_PART = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends string, origin long, parent_origin long, shard long")


class RangeMinimum:
    """Minima of any range of an array from a table of the minima of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [np.asarray(values, np.int64)]
        while (step := 1 << len(self.levels)) <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:len(values) - step + 1], below[step // 2:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << int(k)) + 1])
        return found

    def reach(self, at: np.ndarray, least: np.ndarray, left: bool) -> np.ndarray:
        """How far each place extends while neighbours share at least ``least``; entry i joins i - 1 and i."""
        n, at = len(self.levels[0]), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step = 1 << k
            first = at - step + 1 if left else at + 1
            inside = (first >= 1) if left else (at + step < n)
            wide = inside & (self.levels[k][np.where(inside, first, 0)] >= least)
            at[wide] += -step if left else step
        return at


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turns' 128-bit hashes, as two numbers each, and their sizes in UTF-8 bytes."""
    present = lambda name: F.coalesce(F.col(name), F.lit(""))
    step = F.struct(F.col("turn"), F.xxhash64(present("role"), present("text")).alias("a"),
                    F.xxhash64(present("text"), F.lit("turn"), present("role")).alias("b"),
                    F.octet_length(present("text")).cast("long").alias("size"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"),
                          F.flatten(F.transform("steps", lambda s: F.array(s["a"], s["b"]))).alias("codes"),
                          F.transform("steps", lambda s: s["size"]).alias("sizes"))


def _shared(left: Column, right: Column) -> Column:
    """Number of turns that two code arrays have in common at their start."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("long")
    return F.floor(F.when(differs > 0, differs - 1).otherwise(F.size(left)) / 2)


def _solve(part: pd.DataFrame, shards: np.ndarray, borders: np.ndarray, through: np.ndarray) -> pd.DataFrame:
    """All openings of one shard.

    ``borders`` holds the turns that each shard's first conversation shares with
    the one before it, ``through`` those that it also shares with its shard's last.
    """
    part = part.sort_values("place")
    n, ids = len(part), part["conv_id"].to_numpy()
    codes, sizes = list(part["codes"]), list(part["sizes"])
    here = int(np.searchsorted(shards, part["shard"].iloc[0]))
    before, after = borders[here], borders[here + 1] if here + 1 < len(borders) else -1

    length = np.array([len(own) for own in sizes])
    lcp = np.full(n, before)
    for i in range(1, n):
        a, b = codes[i - 1], codes[i]
        both = min(len(a), len(b))
        differing = np.flatnonzero(a[:both] != b[:both])
        lcp[i] = (differing[0] if len(differing) else both) // 2
    start = np.concatenate(([0], np.cumsum(length + 1)))
    spent = np.concatenate([np.concatenate(([0], np.cumsum(own))) for own in sizes]).astype(np.int64)  # bytes up to each turn
    whole = spent[start[1:] - 1]
    added = whole - spent[start[:-1] + np.maximum(lcp, 0)]  # bytes of the openings that a conversation adds
    leaf = np.append(lcp[1:], after) < length
    sums = lambda values: np.concatenate(([0], np.cumsum(values)))
    whole_sum, added_sum, leaf_sum = sums(whole), sums(added), sums(leaf)

    local = lcp.copy()
    local[0] = -1  # the first conversation lists its openings anew, down to the empty one
    count = length - local
    first_node = sums(count)
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - first_node[at] + local[at] + 1
    joined, smallest = RangeMinimum(lcp), RangeMinimum(ids)
    last = joined.reach(at, depth, left=False)
    above = joined.reach(at, depth - 1, left=True)
    parent = np.where(depth > 0, first_node[above] + depth - 1 - local[above] - 1, 0)
    low = smallest.between(at, last)
    from_turn = np.maximum(depth, 1) - 1
    spoken = whole_sum[last + 1] - whole_sum[at] - (last - at + 1) * spent[start[at] + from_turn]
    distinct = (added_sum[last + 1] - added_sum[at + 1] + whole[at]
                - spent[start[at] + np.maximum(np.where(at == 0, before, -1), from_turn)])

    origin = np.full(len(at), -1)
    origin[(last == n - 1) & (depth <= after)] = here
    earlier = (at == 0) & (depth <= before)
    origin[earlier] = RangeMinimum(through).reach(np.full(earlier.sum(), here - 1), depth[earlier], left=True)
    same = np.flatnonzero(np.append((lcp[1:] < length[:-1]) | (length[1:] != length[:-1]), True))
    ending = np.where(length[at] == depth, same[np.searchsorted(same, at)] + 1, at)
    ends = [",".join(map(str, ids[a:b])) for a, b in zip(at, ending)]
    ends = [text if o >= 0 else hashlib.sha256(text.encode()).hexdigest() for text, o in zip(ends, origin)]
    return pd.DataFrame({
        "conv_id": low, "depth": depth, "parent_conv_id": pd.array(np.where(depth > 0, low[parent], 0), "Int64"),
        "n_convs": last - at + 1,
        "n_children": np.bincount(parent[(depth > 0) & (depth > lcp[at])], minlength=len(at)),
        "n_leaves": leaf_sum[last + 1] - leaf_sum[at], "saved_tokens": spoken - distinct, "ends": ends,
        "origin": origin, "parent_origin": np.where(depth > 0, origin[parent], -1), "shard": here})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each opening's pieces of text, which arrive in order; holds one piece at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for origin, depth, text in zip(batch["origin"], batch["depth"], batch["ends"]):
            if (origin, depth) == key:
                digest.update(b"," + text.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (origin, depth), hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["origin", "depth", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["origin", "depth", "ends_sha256"])


def opening_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening: the first ``depth`` turns (role and text) of some conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id`` that have no turns.  Columns: ``conv_id``, the
    smallest conversation that starts so; ``depth``; ``parent_conv_id``, that of
    the opening one turn shorter, null for the empty opening; ``n_convs``;
    ``n_children``; ``n_leaves``, openings below (or this one) that nothing
    continues; ``saved_tokens``, the UTF-8 bytes that needn't be computed again
    when all turns from this one on are shared; ``ends_sha256``, the hash of the
    sorted ids of conversations that end here.

    Turns stand in the order of ``turn``, null first; repeated rows are turns of
    their own, and turns with equal numbers keep one fixed order.  Null roles and
    texts read as empty.  Rows without a ``conv_id`` are left out, and without
    any conversation there is no row.  Other columns are ignored.  The hashes of
    one conversation's turns must fit in one row, 24 bytes a turn.
    """
    sequences = staged(_sequences(turns, conversations), "turn-sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    placed = (sequences.repartitionByRange(-(-total // SHARD_TURNS) or 1, "codes", "conv_id")
              .sortWithinPartitions("codes", "conv_id")
              .select("*", F.spark_partition_id().cast("long").alias("shard"), F.monotonically_increasing_id().alias("place")))
    placed = staged(placed, "sorted-conversations")
    edges = placed.groupBy("shard").agg(F.min_by("codes", "place").alias("first"), F.max_by("codes", "place").alias("last"))
    previous = F.lag("last").over(Window.orderBy("shard"))  # one row per shard
    lcp = F.coalesce(_shared(previous, F.col("first")), F.lit(-1))
    known = edges.select("shard", lcp, F.least(lcp, _shared(F.col("first"), F.col("last")))).orderBy("shard").collect()
    shards, borders, through = np.array(known, np.int64).reshape(-1, 3).T  # three numbers for each shard

    parts = staged(placed.groupBy("shard").applyInPandas(lambda part: _solve(part, shards, borders, through), _PART), "trie-parts")
    wide = parts.filter("origin >= 0")
    digests = (wide.filter("ends != ''").select("origin", "depth", "shard", "ends").repartition("origin", "depth")
               .sortWithinPartitions("origin", "depth", "shard").mapInPandas(_digests, "origin long, depth long, ends_sha256 string"))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (wide.groupBy("origin", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("parent_origin").alias("parent_origin"))
              .join(digests, ["origin", "depth"], "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    merged = staged(merged, "wide-openings")
    parents = merged.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("wide_parent"))
    nodes = (parts.filter("origin < 0").withColumnRenamed("ends", "ends_sha256").drop("origin", "shard")
             .unionByName(merged.drop("origin"), allowMissingColumns=True))
    return nodes.join(parents, ["parent_origin", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("wide_parent", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
