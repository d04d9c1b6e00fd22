"""Draws documents whose word features are like those of a target text collection.

Importance resampling over hashed n-grams (Xie et al., 2023): every run of one
to three words is hashed into a bucket, a bucket's gain says how much more
frequent it is in the target than in the corpus, and a document's weight is
the sum of its features' gains.  Gumbel noise on the weights makes the highest
scores a random draw in proportion to them.

A feature's hash is the CRC-32 of its bytes.  CRCs are linear, so the hash is
the exclusive or of one contribution per byte, which depends only on the
byte and its distance from the feature's end, and a constant for the length.
Contributions come from a precomputed table, for all features of a text at
once.  Features longer than the table fold in blocks of its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import FOLD, in_slices, settled, table, utf8

BUCKETS = 10_000
WORDS = 3
SHARE = 5  # of 100 documents
MIN_WORDS = 20
SEED = 42
REACH = 64
_AT_ONCE = 1 << 13


def _contributions() -> np.ndarray:
    """``[distance from the end, byte]``: what a byte adds to a CRC."""
    rows = []
    for after in range(REACH):
        zeros = bytes(after)
        none = zlib.crc32(b"\0" + zeros)
        rows.append([zlib.crc32(bytes([b]) + zeros) ^ none for b in range(256)])
    return np.array(rows, np.uint32)


TABLE = _contributions()
_FLAT = TABLE.ravel()
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _long_crc(data: np.ndarray) -> int:
    """The CRC of more bytes than the table reaches, block by block.

    Zeros in front add nothing.  The state after a block acts on what follows
    like four bytes added to the start of the next one.
    """
    padded = np.concatenate([np.zeros(-len(data) % REACH, np.uint8), data]).reshape(-1, REACH)
    state = 0
    for at in range(0, len(padded), _AT_ONCE):
        blocks = np.bitwise_xor.reduce(TABLE[np.arange(REACH - 1, -1, -1), padded[at : at + _AT_ONCE]], axis=1)
        for block in blocks.tolist():
            for i in range(4):
                block ^= int(TABLE[REACH - 1 - i, (state >> (8 * i)) & 255])
            state = block
    return state ^ zlib.crc32(bytes(len(data)))


def _crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span ``data[start:end]``."""
    sizes = ends - starts
    out = np.empty(len(starts), np.uint32)
    short = sizes <= REACH
    size = sizes[short]
    if len(size):
        first = np.cumsum(size) - size
        steps = np.arange(first[-1] + size[-1], dtype=np.int64)
        after = np.repeat(first + size - 1, size) - steps
        at = np.repeat(starts[short] - first, size) + steps
        out[short] = np.bitwise_xor.reduceat(_FLAT[(after << 8) + data[at]], first) ^ _LENGTHS[size]
    for i in np.flatnonzero(~short):
        out[i] = _long_crc(data[starts[i] : ends[i]])
    return out


def feature_buckets(raw: bytes, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words of a text, some thousand words at a time.

    The first array has one bucket per word, the others those of the longer
    runs that start in the same stretch, so memory does not grow with the text.
    """
    joined = b" ".join(raw.translate(FOLD).split())
    if not joined:
        return
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    for at in range(0, len(starts), _AT_ONCE):
        stop = at + _AT_ONCE
        runs = [(starts[at : min(stop, len(starts) - n)], ends[at + n : stop + n]) for n in range(WORDS)]
        first, last = (np.concatenate(x) for x in zip(*runs))
        yield _crcs(data, first, last) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; only these sums leave the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                for found in feature_buckets(raw.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    parts = texts.select(utf8(text)).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one added to every count."""
    all_corpus, all_target = (int(x.sum()) + len(x) for x in (corpus, target))
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weighted_documents(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight`` for every row of ``documents``; null and empty texts have none and weigh 0."""
    gain = documents.sparkSession.sparkContext.broadcast(gains(bucket_counts(documents, text), bucket_counts(target)))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        figures = np.zeros((2, batch.num_rows), np.int64)
        for i, raw in enumerate(batch.column(1)):
            for found in feature_buckets(raw.as_py()):
                figures[:, i] += len(found), gain.value[found].sum()
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures)], names=["row_key", "n_features", "weight"])

    rows = documents.select(F.col(key).alias("row_key"), utf8(text).alias("raw"))
    kind = rows.schema["row_key"].dataType.simpleString()
    weighed = rows.mapInArrow(in_slices(weigh), f"row_key {kind}, n_features long, weight long")
    # One word is one run; every further word adds three, the second only two.
    n_words = F.when(F.col("n_features") > 0, F.floor(F.col("n_features") / 3) + 1).otherwise(0)
    return weighed.select(F.col("row_key").alias(key), n_words.alias("n_words"), "n_features", "weight")


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, the same for a key and seed in every run."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def drawn_documents(weighted: DataFrame, key: str = "doc_id", share: int = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``weighted`` with ``score`` and ``rank``, which only drawn rows have.

    Of the rows with at least ``min_words`` words, ``share`` in 100 with the
    highest scores are drawn; ties go to the smaller key.  Rows are sorted
    over the whole cluster and numbered by where each part begins.
    """
    eligible = F.col("n_words") >= min_words
    scored = weighted.withColumn("score", F.col("weight") + gumbel_noise(key, seed))
    order = [eligible.desc(), F.col("score").desc(), F.col(key).asc()]
    # The id holds the part's number in its upper bits and the row's place in the part in the lower 33.
    placed = settled(scored.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count(F.when(eligible, 1)).alias("eligible")).orderBy("part").collect()
    before, starts = 0, []
    for row in sizes:
        starts += [F.lit(row["part"]), F.lit(before)]
        before += row["n"]
    drawn = sum(row["eligible"] for row in sizes) * share // 100
    first = F.create_map(*starts)[part] if starts else F.lit(0)
    rank = first + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("rank", F.when(rank <= drawn, rank).cast("long")).drop("__place")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of those drawn for it."""
    weighted = weighted_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn_documents(weighted).select("doc_id", "n_features", "weight", "score", "rank")
