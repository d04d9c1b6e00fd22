"""Turns a table of documents into token ids for training a language model.

Five stages, each on all that the one before it kept:

1. documents that do not read like trusted text go;
2. of equal texts one stays;
3. of near copies (four fifths of their five-word shingles) one stays;
4. documents that repeat benchmark questions or answers go;
5. the remaining texts are encoded by a byte-level BPE vocabulary.

Documents can be long, so workers get at most ``BATCH_ROWS`` of them or
``BATCH_BYTES`` at once, which keeps the memory of all stages small.

Every stage's result is written as Parquet to the session's shared work
folder and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.byte_bpe import RANK_FILE, ByteBpe, read_ranks
from changefold.llm.common import settled, table
from changefold.llm.decontamination import uncontaminated
from changefold.llm.exact_dedup import stored_half, text_digest, without_copies
from changefold.llm.near_duplicates import without_near_copies
from changefold.llm.quality import good_documents, trusted_ids

BATCH_ROWS = 500
BATCH_BYTES = 8 << 20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language model of trusted text accepts."""
    return good_documents(docs, trusted_ids(table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return without_copies(docs, stored_half())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return uncontaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids, lossless``; the last tells whether decoding gives the text back."""
    bpe = ByteBpe(spark, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    rows = docs.select("doc_id", "lang", "source", text_digest("text").alias("digest"), "text")
    # Stored, so that a task never runs an encoding and a decoding worker side by side.
    encoded = settled(bpe.encode(rows), "encoded")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    decoded = bpe.decode(encoded.select("*", n_tokens.alias("n_tokens"), F.col("ids").alias("kept")))
    lossless = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "lang", "source", "n_tokens", F.col("kept").alias("ids"), lossless.alias("lossless"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with small Arrow batches, which hold for what the session runs after it too."""

    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("quality classifier", in_small_batches(keep_good)),
    ("exact dedup", in_small_batches(drop_copies)),
    ("n-gram Jaccard join", in_small_batches(drop_near_copies)),
    ("benchmark decontamination", in_small_batches(drop_benchmark_text)),
    ("byte-level BPE", in_small_batches(encode)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
