"""Jobs over a data folder, one per operator of this package; each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.llm import (
    bpe,
    lexical_search,
    private_data,
    quality_rules,
    repeated_text,
    simhash,
    source_mix,
    text_scores,
    token_counts,
    toxicity,
    vector_search,
)
from kinoscope.llm.text import read_documents, read_table

MAX_SENT_LABELS = 3_000_000


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, the verdict of the base rules and of the standard policy."""
    rows = quality_rules.ledger(read_documents(spark, root))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "failures",
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_documents(spark, root), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Each document encoded and decoded again: its token count and digests of both results."""
    docs = read_documents(spark, root).select("doc_id", "text")
    rows = bpe.encode_and_decode(docs, bpe.read_ranks(rank_file)).select("doc_id", "coded.*")
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier 20-word passages, and a digest of the rest."""
    rows = repeated_text.repeated_words(read_documents(spark, root), length=20)
    kept = F.when(F.col("kept_text").isNull(), F.lower(F.hex("digest"))).otherwise(F.sha2("kept_text", 256))
    return rows.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def source_order(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document in a mix of all sources by the square root of their sizes."""
    return source_mix.mix(read_documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows with the highest inner products for every fiftieth embedding."""
    rows = read_table(spark, root, "embeddings")
    rows = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(rows, F.col("vec_id") % 50 == 0, k=5)


def _fold(folds: int):
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log probability under word frequencies and under the byte model, both
    learned from six sevenths of the documents."""
    return text_scores.score(read_documents(spark, root), _fold(7) == 2)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity; a fifth of the documents is held out from learning."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = read_table(spark, root, "labels").where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labels = labels.where(_fold(5) != 0)
    # A label takes some 20 bytes. Texts only move to meet their labels where these are too many to send.
    labels = F.broadcast(labels) if labels.count() <= MAX_SENT_LABELS else labels
    model = toxicity.fit(docs.join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def document_token_counts(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Each document's token count before and after contact details are replaced."""
    return token_counts.edited_counts(read_documents(spark, root), bpe.read_ranks(rank_file))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return lexical_search.search(read_documents(spark, root), read_table(spark, root, "benchmark"), k=20)


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each document's personal identifiers: how many of each format, where these are (as a digest),
    and where they and those found by their surroundings are."""
    rows = private_data.find(read_documents(spark, root))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in private_data.FORMATS]
    formats = private_data.listed(F.filter("spans", lambda s: s["kind"] != private_data.OTHER))
    return rows.select("doc_id", *counts, F.sha2(formats, 256).alias("base_sha256"), private_data.listed(F.col("spans")).alias("spans"))
