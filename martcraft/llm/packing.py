"""Packing documents into fixed token windows by concatenating and cutting.

The first pass tokenises every document once and writes its token ids with its
position inside the partition.  Prefix sums over the partitions' token totals
then give every document's place in the concatenation of all, and the second
pass cuts it at window borders.  No text or token is shuffled.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.llm.tables import read_table, staged

WINDOW_TOKENS = 1024
#: Token id that ends every document.
END_ID = 0
#: How the byte-pair vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one mark; where a text holds it, it is a single token.
MARKS = {"<|endoftext|>": 50256}

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(path: str) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file, read once per process."""
    if path not in _encoders:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encoders[path] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=MARKS)
    return _encoders[path]


def token_ids(text: str, ranks: str) -> list[int]:
    """Token ids of a text.

    A run of a million blanks or more exceeds the fast encoder's split; such a
    text goes through the slower tokenizer of the same vocabulary.
    """
    try:
        return encoder(ranks).encode(text, allowed_special="all")
    except ValueError:
        slower = tokenizers.Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
        return slower.encode(text, add_special_tokens=False).ids


def tokenize(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document and its place in its partition: ``part``, ``at``, ``doc_tokens``, ``ids``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                ids = [np.array([*token_ids(t or "", ranks), END_ID], "<u4") for t in piece.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = at + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([part] * len(ids), pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                     pa.array([x.tobytes() for x in ids], pa.binary())], ["doc", "part", "at", "doc_tokens", "ids"])
                at = int(ends[-1])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, "doc long, part long, at long, doc_tokens long, ids binary")


def _cut(window: int):
    schema = pa.schema([(name, pa.int64()) for name in (
        "doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first, total, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                ids, start = memoryview(ids), 0
                while start < total:
                    sequence, offset = divmod(first + start, window)
                    length = min(window - offset, total - start)
                    rows.append((doc, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, sequence, offset))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or
                                             [pa.array([], pa.int64())] * len(schema), schema=schema)
    return pieces


def pack(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
         window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence of ``window`` tokens.

    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's; ``ids_crc32`` is the checksum of the piece's little-endian 32-bit
    ids.  All sequences are full except the last.  A null or empty text is one
    end token; long documents run over as many sequences as they need.
    """
    tokens = staged(tokenize(docs, ranks, key, text), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")), "part-offsets")
    placed = tokens.join(offsets, "part").select("doc", (F.col("before") + F.col("at")).alias("first"), "doc_tokens", "ids")
    cut = placed.mapInArrow(_cut(window), "doc long, start long, length long, ids_crc32 long, doc_tokens long, "
                                          "sequence_id long, offset long")
    return cut.withColumnRenamed("doc", key)


def rank_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; vocabulary from ``tokenizer_dir`` or TOKENIZER_DIR."""
    return pack(read_table(spark, data_dir, "documents"), rank_file(tokenizer_dir))
