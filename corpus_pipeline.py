"""A training corpus from raw documents, in five stages.

``STAGES`` lists (name, function); a function takes (spark, docs, data_dir) and
returns the next stage's documents, the last one the packed sequences.  Each
result is written to the shared folder and read again, so a lost executor never
costs more than its own stage.  Documents are told apart by ``doc_id``; those
without one are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.llm import decontaminate, language_id, line_dedup, packing, simhash
from martcraft.llm.tables import read_table, staged


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without words in any language."""
    found = language_id.predicted_languages(docs, language_id.vocabulary_file())
    return _only(docs, found.filter(F.col("lang_pred") != language_id.UNDETERMINED))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take their source's boilerplate lines out of the documents."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one of its repeated rows."""
    first = staged(simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id"), "first-documents")
    repeated = staged(first.groupBy("doc_id").count().filter("count > 1"), "repeated-ids")
    single = _only(docs, first.join(repeated, "doc_id", "left_anti"))
    return single.unionByName(_only(docs, repeated).dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontaminate.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, packing.rank_file())


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
