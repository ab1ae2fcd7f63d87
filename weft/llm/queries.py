"""Corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import byte_bpe, chat, fingerprint, jaccard, packing, passages, quality, repeats, rules, toxicity, vectors, whitening
from weft.tables import load


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, unless given, ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness."""
    return fingerprint.compare_with_edits(load(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(load(spark, folder, "documents"), ranks)
    return byte_bpe.decode(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack_documents(load(spark, folder, "documents"), f.read())


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without its repeated strings of 100 bytes."""
    return repeats.without_repeats(load(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would answer it."""
    return chat.perspectives(load(spark, folder, "conversations"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every text and whether the quality rules keep it."""
    return rules.verdicts(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learnt from the labelled ones."""
    return quality.classified(load(spark, folder, "documents"), load(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and toxic words of every text, learnt from the labelled ones."""
    return toxicity.classified(load(spark, folder, "documents"), load(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least 0.8."""
    return jaccard.similar_groups(load(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that nearly repeat an earlier text's."""
    return passages.near_repeats(load(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vectors.near_groups(load(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitening.whitened(load(spark, folder, "embeddings"))
