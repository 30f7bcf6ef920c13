"""Benchmark passages in training documents, found by spaced seeds.

A passage counts if enough words of a window agree with the item, so words in
it may have been replaced.  Fixed masks pick some of a few neighbouring words
and ignore the rest; documents and items are hashed under them at every word,
and equal hashes propose an alignment, which is then compared word by word.  The
masks are chosen by the length of the item so that, whichever words an
acceptable passage has replaced, one mask looks only at words that it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.llm.tables import lower_words, read_table, staged

#: Words of an aligned window, and the share of them that must agree.  Shorter items are one window.
WINDOW = 15
MIN_AGREEMENT = 0.8
#: For each length of a window, the masks that find it: the words that each looks at, counted from its first.
MASKS = {
    1: ((0,),),
    2: ((0, 1),),
    3: ((0, 2),),
    4: ((0, 1, 3),),
    5: ((0, 1, 3), (0, 2, 3)),
    6: ((0, 1, 2, 4), (0, 2, 3, 4)),
    7: ((0, 1, 3, 4),),
    8: ((0, 1, 2, 4),),
    9: ((0, 1, 2, 4, 5),),
    10: ((0, 1, 3),),
    11: ((0, 1, 2, 4),),
    12: ((0, 1, 2, 4),),
    13: ((0, 1, 3, 6, 7),),
    14: ((0, 1, 2, 3, 5),),
    15: ((0, 1, 2, 4, 5), (0, 1, 3, 7, 8)),
}


def _seeds(codes: Column, mask: tuple[int, ...]) -> Column:
    """The words' hash under a mask at every word; where the mask reaches over the end, it equals no whole one."""
    name = F.lit(",".join(map(str, mask)))
    return F.transform(codes, lambda code, at: F.xxhash64(name, code, *[F.get(codes, at + i) for i in mask[1:]]))


def _coded(table: DataFrame, key: str, text: str, name: str) -> DataFrame:
    words = table.select(F.col(key).alias(name), lower_words(F.col(text)).alias("words"))
    return words.select(name, F.transform("words", lambda word: F.xxhash64(word)).alias("codes"))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per (document, benchmark item) found in it.

    Columns: ``key``, ``item``, ``first_word`` (where the item's first word
    would stand in the document, from 0), ``matched_words`` of the alignment and
    ``item_words``.  Words are compared in lower case without punctuation.  Items
    of fewer than five words must stand in the document unchanged.  Null, empty
    and wordless texts match nothing.  Rows repeated under one key count once;
    other columns are ignored.
    """
    items = staged(_coded(benchmark, item, item_text, "_item").filter(F.size("codes") > 0)
                   .withColumn("window", F.least(F.size("codes"), F.lit(WINDOW))), "benchmark-items")
    used = {row["window"] for row in items.select("window").distinct().collect()}  # at most WINDOW numbers
    masks = sorted({mask for window in used or {WINDOW} for mask in MASKS[window]})
    whole = lambda mask: F.slice(_seeds(F.col("codes"), mask), 1, F.size("codes") - mask[-1])
    own = F.concat(*[F.when(F.col("window").isin([window for window in MASKS if mask in MASKS[window]]), F.transform(
        whole(mask), lambda seed, at: F.struct(at.alias("at"), seed.alias("seed")))).otherwise(F.array()) for mask in masks])
    targets = staged(items.select("_item", F.explode(own).alias("hit"))
                     .select("_item", F.col("hit.at").alias("_item_at"), "hit.seed"), "benchmark-seeds")
    words = _coded(docs, key, text, "_doc")
    probes = words.select("_doc", F.size("codes").alias("_size"), F.posexplode(
        F.concat(*[_seeds(F.col("codes"), mask) for mask in masks])).alias("_at", "seed"))
    shift = F.col("_at") % F.col("_size") - F.col("_item_at")
    hits = probes.join(targets, "seed").select("_doc", "_item", shift.alias("shift"))
    shifts = staged(hits.groupBy("_doc", "_item").agg(F.collect_set("shift").alias("shifts")), "seed-hits")

    found = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(shifts, "_doc")
    found = found.select("_doc", "_item", "shifts",
                         F.transform(lower_words(F.col("_text")), lambda word: F.xxhash64(word)).alias("_words"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda acc, flag: acc + flag)

    def agreement(shift: Column) -> Column:
        start = F.greatest(F.lit(0), shift)
        length = F.least(F.size("_words") - start, F.size("codes") - (start - shift))
        return F.struct((-shift).alias("back"), F.zip_with(
            F.slice("_words", start + 1, length), F.slice("codes", start - shift + 1, length),
            lambda ours, theirs: (ours == theirs).cast("int")).alias("flags"))

    def passes(flags: Column) -> Column:
        starts = F.when(F.size(flags) >= F.col("window"), F.sequence(F.lit(1), F.size(flags) - F.col("window") + 1))
        return F.exists(starts, lambda at: total(F.slice(flags, at, F.col("window"))) >= MIN_AGREEMENT * F.col("window"))

    aligned = found.join(items, "_item").withColumn("_aligned", F.transform("shifts", agreement))
    accepted = F.filter("_aligned", lambda one: passes(one["flags"]))
    checked = aligned.select("_doc", "_item", F.size("codes").alias("item_words"), F.array_max(F.transform(
        accepted, lambda one: F.struct(total(one["flags"]).alias("matched"), one["back"].alias("back")))).alias("one"))
    best = (checked.filter(F.col("one").isNotNull()).groupBy("_doc", "_item")
            .agg(F.max(F.struct("one.matched", "one.back", "item_words")).alias("best")))
    return best.select(F.col("_doc").alias(key), F.col("_item").alias(item), (-F.col("best.back")).alias("first_word"),
                       F.col("best.matched").alias("matched_words"), F.col("best.item_words").alias("item_words"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
