"""Chat training texts from logged conversations.

Chat services often log a conversation again after each turn, so a log holds
many snapshots of which each is a prefix of the next.  Rolling hashes of the
turn prefixes find the snapshots that a longer conversation continues; only
maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.llm.tables import read_table, staged

#: Marks around each turn of the rendered text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _present(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no longer conversation starts with.

    Of several equal conversations the one with the smallest ``conv_id`` stays.
    A prefix's hash combines those of its numbered turns, so it rolls on from
    turn to turn however long the conversation is.
    """
    digest = F.md5(F.concat(F.length(_present(F.col("role"))).cast("string"), F.lit(":"), _present(F.col("role")),
                            _present(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (turns.select("conv_id", "turn", "role", digest.alias("digest")).distinct()
                .withColumn("n_turns", F.row_number().over(order)))
    hashes = staged(numbered.select(
        "conv_id", "n_turns", F.lead("n_turns").over(order).isNull().alias("whole"),
        F.bit_xor(F.xxhash64("n_turns", "digest")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("digest", "n_turns")).over(so_far).alias("check")), "turn-prefixes")
    whole = hashes.filter("whole").groupBy("prefix", "check").agg(F.min(F.struct("conv_id", "n_turns")).alias("first"))
    shorter = hashes.filter("not whole").select("prefix", "check").distinct()
    return whole.join(shorter, ["prefix", "check"], "left_anti").select("first.*")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and the rendered ``text``.

    Turns stand in the order of ``turn`` (then role and text); a repeated row
    counts once, null roles and texts read as empty, and rows without a
    ``conv_id`` belong to no conversation; other columns are ignored.  Marks inside a turn's own text are
    broken up, so no turn can pose as another speaker.
    """
    rows = turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    kept = staged(maximal_conversations(rows), "maximal-conversations")
    plain = lambda value: F.replace(_present(value), F.lit("<|"), F.lit("< |"))
    whole = (rows.join(kept, "conv_id").groupBy("conv_id", "n_turns")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("steps")))
    rendered = F.transform("steps", lambda step: F.concat(
        F.lit(TURN_START), plain(step["role"]), F.lit("\n"), plain(step["text"]), F.lit(TURN_END + "\n")))
    return whole.select("conv_id", "n_turns", F.array_join(rendered, "").alias("text"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximal conversations of the log as chat training texts."""
    return format_chats(read_table(spark, data_dir, "conversations"))
