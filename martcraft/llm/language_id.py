"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all its segmentations into
pieces, which a forward pass computes without listing them; a text's is the
product over its words.  Only words' letters count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.llm.tables import read_table

#: Labelled documents per language, about, that the piece probabilities are learned from.
TRAINING_DOCS = 1000
#: Count that every piece gets besides its own, and the probability of a letter outside the vocabulary.
SMOOTHING, UNKNOWN_LETTER = 0.1, 1e-7
#: Longer runs of letters are scored in stretches of this length.
STRETCH = 24
UNDETERMINED = "und"
_SPACE = "▁"
_ROWS = 2000


class PieceTrie:
    """The vocabulary as a trie in arrays, walked for many words at once."""

    def __init__(self, pieces: list[str]):
        nodes, ends = {}, {0: -1}
        for number, piece in enumerate(pieces):
            node = 0
            for letter in piece:
                node = nodes.setdefault((node << 21) | ord(letter), len(nodes) + 1)
            ends[node] = number
        keys = np.array(list(nodes), np.int64)
        order = np.argsort(keys)
        self.keys, self.child = keys[order], np.array(list(nodes.values()), np.int64)[order]
        self.piece = np.array([ends.get(node, -1) for node in range(len(nodes) + 1)], np.int64)

    def matches(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the (word, first letter, piece) of all pieces in ``codes`` (words x letters)."""
        word, at = (x.ravel() for x in np.indices(codes.shape))
        node = np.zeros(len(word), np.int64)
        for length in range(1, codes.shape[1] + 1):
            inside = at + length <= codes.shape[1]
            word, at, node = word[inside], at[inside], node[inside]
            key = (node << 21) | codes[word, at + length - 1]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive = self.keys[found] == key
            word, at, node = word[alive], at[alive], self.child[found[alive]]
            if not len(word):
                return
            whole = self.piece[node] >= 0
            yield length, word[whole], at[whole], self.piece[node[whole]]


def word_scores(words: list[str], trie: PieceTrie, chances: np.ndarray) -> np.ndarray:
    """Log probability of every word in every language, summed over all segmentations.

    ``chances`` (pieces x languages) holds the piece probabilities.
    """
    scores = np.zeros((len(words), chances.shape[1]))
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        codes = np.array([_SPACE + words[i] for i in rows], f"U{size + 1}").view(np.uint32).reshape(len(rows), -1).astype(np.int64)
        found = np.full((size + 2, size + 1, len(rows)), -1, np.int64)  # by length and first letter
        longest = 1
        for longest, word, at, piece in trie.matches(codes):
            found[longest, at, word] = piece
        table = np.vstack([chances, np.zeros(chances.shape[1])])
        forward = [np.ones((len(rows), chances.shape[1]))]
        for end in range(1, size + 2):
            total = forward[-1] * UNKNOWN_LETTER
            for length in range(1, min(end, longest) + 1):
                pieces = found[length, end - length]
                if (pieces >= 0).any():
                    total = total + forward[end - length] * table[pieces]
            forward.append(total)
        scores[rows] = np.log(forward[-1])
    return scores


def _letters(text: pa.Array) -> pa.ListArray:
    """The lower-cased runs of letters of every text."""
    low = pc.utf8_lower(pc.fill_null(text, ""))
    spaced = pc.utf8_trim(pc.replace_substring_regex(low, r"[^\pL]+", " "), " ")
    cut = pc.replace_substring_regex(spaced, rf"(\pL{{{STRETCH}}})", r"\1 ")
    return pc.split_pattern(pc.utf8_trim(pc.replace_substring(cut, "  ", " "), " "), " ")


def learn(labelled: DataFrame, model_file: str, text: str = "text", lang: str = "lang",
          training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` in order, and the probability of each vocabulary piece in each.

    About ``training_docs`` documents of each language are read, chosen by a
    hash of their text.  The counts that reach the driver are at most one per
    language and piece.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(sizes)
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file).vocab_size()
    if not langs:
        return [], np.zeros((vocabulary, 0))
    share = F.create_map(*[F.lit(x) for name in langs for x in (name, training_docs / sizes[name])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    number = F.create_map(*[F.lit(x) for item in enumerate(langs) for x in reversed(item)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = sentencepiece.SentencePieceProcessor(model_file=model_file), {}
        for batch in batches:
            for language, words in zip(batch.column(0).to_pylist(), _letters(batch.column(1)).to_pylist()):
                own = counts.setdefault(language, np.zeros(vocabulary, np.int64))
                np.add.at(own, model.encode(" ".join(words), num_threads=1), 1)
        for language, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.int32()), pa.array(used), pa.array(own[used])],
                                             ["language", "piece", "n"])

    sample = rows.filter(draw < share[F.col("lang")]).select(number[F.col("lang")].alias("language"), "text")
    summed = (sample.mapInArrow(counted, "language int, piece long, n long")
              .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((vocabulary, len(langs)), SMOOTHING)
    counts[summed["piece"], summed["language"]] += summed["n"]
    return langs, counts / counts.sum(axis=0)


def identify(docs: DataFrame, langs: list[str], chances: np.ndarray, model_file: str, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every document, from its whole text.

    ``score`` is the language's share of the probability that all languages
    give the text.  A null text, or one without letters, is ``und`` with score 0;
    equally likely languages resolve to the first in alphabetical order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(pieces)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                lists = _letters(batch.column(1))
                words = lists.flatten().dictionary_encode()
                owner = np.asarray(pc.list_parent_indices(lists))
                index, names = np.asarray(words.indices), words.dictionary.to_pylist()
                scores = word_scores(names, trie, chances)
                said = np.bincount(owner, np.array([bool(n) for n in names], float)[index], batch.num_rows) > 0
                total = np.stack([np.bincount(owner, scores[index, i], batch.num_rows) for i in range(len(langs))], axis=1)
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                best = total.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([langs[b] if s else UNDETERMINED for b, s in zip(best, said)]),
                    pa.array(np.where(said, share[np.arange(len(best)), best], 0.0))], ["doc", "lang_pred", "score"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    if not langs:
        return rows.select(F.col("doc").alias(key), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(scored, "doc long, lang_pred string, score double").withColumnRenamed("doc", key)


def held_out(key: str = "doc_id"):
    """True for the fifth of the documents that nothing is learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predicted_languages(docs: DataFrame, model_file: str) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict the language of all."""
    langs, chances = learn(docs.filter(~held_out()), model_file)
    found = identify(docs, langs, chances, model_file)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document; vocabulary from ``tokenizer_dir`` or TOKENIZER_DIR."""
    return predicted_languages(read_table(spark, data_dir, "documents"), vocabulary_file(tokenizer_dir))
