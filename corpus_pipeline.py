"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``, where
``docs`` is what the step before it kept, and all but the last return the columns
of ``docs``. ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtide.llm import decontamination, line_dedup, packing, simhash, toxicity
from ringtide.llm.common import stored
from ringtide.sources.tables import read_table


ROW = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key per row, since a ``doc_id`` may be missing or stand in several rows."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _texts(keyed: DataFrame) -> DataFrame:
    """The texts, with the row key as their id."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents whose toxicity score is 0.3 or more."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines seen before, and reject documents that consist of nothing else."""
    cut = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns]
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``, if any has one."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(_texts(keyed)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    firsts = keyed.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return keyed.join(firsts, ROW, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold a passage of the benchmark."""
    keyed = _keyed(docs)
    found = decontamination.contamination(_texts(keyed), read_table(spark, tables_dir, "benchmark"), phrases_only=True)
    clean = found.where("not contaminated").select(F.col("doc_id").alias(ROW))
    return keyed.join(clean, ROW, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the remaining documents into 1024-token sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
