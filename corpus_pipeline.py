"""A training corpus from the ``documents`` table, in five stages.

Documents that fail the quality rules go; one document of each group of near-duplicates
stays; passages that occur earlier are cut; the rest is put in the order of a mix of all
sources; and every text is encoded. Each stage takes ``(spark, docs, folder)`` and works on
all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoscope.llm import bpe, quality_rules, repeated_text, simhash, source_mix
from kinoscope.llm.text import find_package, read_documents
from kinoscope.session import job_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the standard policy."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group: three-word shingles, two bits."""
    find_package(spark)
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; every document stays."""
    find_package(spark)
    return repeated_text.remove_repeats(docs, length=20)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order all documents so that every stretch has the sources in their target proportions."""
    return source_mix.in_mixed_order(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, and its ``slot`` and ``offset`` in the mix; rows are sorted by these."""
    find_package(spark)
    return bpe.encode(source_mix.in_mixed_order(docs, with_places=True), bpe.read_ranks())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; each one's result is written to the session's shared folder and read again."""
    docs = read_documents(spark, folder)
    target = job_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{n}")
        docs = spark.read.parquet(f"{target}/{n}")
    return docs
