"""The training-data operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    line_dedup,
    merkle,
    ngram_lm,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    token_alignment,
    toxicity,
)
from ringtide.llm.common import stored
from ringtide.llm.private_data import find_private_data as private_data_spans
from ringtide.sources.tables import read_table


def fold(folds: int, key: str = "doc_id") -> Column:
    """A document's fold, from 0 to ``folds - 1``: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def digest(values: Column) -> Column:
    """SHA-256 (hex) of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as pieces of 1024-token training sequences.

    The tokenizer's rank file comes from ``tokenizer_dir`` or, without it, from the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), ranks)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with runs of lines that stand in an earlier place removed."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four label folds."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(4) != 2)
    scores = toxicity.score_documents(documents, toxicity.train(documents, labels))
    return scores.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which items."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated", "near_ids",
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one fold of five is held out of the model."""
    scored = ngram_lm.score_documents(read_table(spark, tables_dir, "documents"), fold(5) != 1)
    return scored.select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, by a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words that disclose it."""
    found = private_data_spans(read_table(spark, tables_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"] != "term")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_extraction.extract_text(read_table(spark, tables_dir, "pages"), html_extraction.train(spark))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur elsewhere."""
    kept = substring_dedup.drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of membership, checked against a copy that lost its line breaks.

    Half of the documents are presented without their line breaks, as a careless
    export would leave them. ``verified`` tells which of them still lead to the root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    exported = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        merkle.row_digest(*fields, F.col("text")).alias("digest"),
        F.when(exported.isNotNull(), merkle.row_digest(*fields, exported)).alias("exported"),
    )
    proofs = merkle.prove_dataset(documents, "source", ["doc_id"])
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = merkle.fold(F.coalesce("exported", "digest"), F.col("path"))
    checked = proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: fixed minimum standards, then rules certified on the labels of each language."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality_rules.measure_documents(documents), "document-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passing = measured.where(~failed)
    judged = quality_rules.judge(passing, read_table(spark, tables_dir, "labels"), "lang").withColumn("base_failed", F.lit(False))
    rest = measured.where(failed).withColumns({"passed": F.lit(False), "base_failed": F.lit(True)})
    return judged.unionByName(rest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("passed").alias("kept")
    )


def token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document (see ``packed_sequences`` for the folder)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, model = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(read_table(spark, tables_dir, "documents"), ranks, model, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
