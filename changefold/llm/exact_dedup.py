"""Exact de-duplication of a new batch of texts against an immutable snapshot.

A snapshot keeps, per distinct text, its SHA-256 digest, the largest id and
the number of rows, in buckets by digest; every bucket has a static binary
fuse filter.  A new batch is handled in four steps:

1. its own copies are grouped by digest;
2. each distinct digest is screened by the filter of its bucket, so that most
   new texts never touch the snapshot's rows;
3. the positives are joined with the snapshot's exact digests;
4. the texts of every group of copies are compared byte by byte.

A text with any number of copies is one row after step 1, so hot texts do not
load a bucket; bucket sizes follow the number of distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.binary_fuse import BinaryFuse, build
from changefold.llm.common import id_bucket, settled, sized_for_broadcast, table

KEYS_PER_BUCKET = 1 << 18


def text_digest(text: str) -> Column:
    """SHA-256 of the unchanged text in UTF-8, as lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest id, the number of rows, and the rows that carry that id."""
    per_id = digests.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    top = F.max(F.struct("doc_id", "n"))
    return per_id.groupBy("digest").agg(top.alias("top"), F.sum("n").alias("n_rows")).select(
        "digest", F.col("top.doc_id").alias("last_id"), "n_rows", F.col("top.n").alias("n_last")
    )


@dataclass
class Snapshot:
    """An immutable set of known texts: exact rows and one filter per bucket."""

    rows: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.col("key"), F.lit(buckets)).cast("int")


def take_snapshot(digests: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET) -> Snapshot:
    """A snapshot of ``digests`` (columns ``digest``, ``doc_id``)."""
    rows = settled(grouped(digests).withColumn("key", F.xxhash64("digest")), "snapshot")
    buckets = max(1, -(-rows.count() // keys_per_bucket))

    def filter_of(part: pd.DataFrame) -> pd.DataFrame:
        fuse = build(part["key"].to_numpy().view(np.uint64))
        return pd.DataFrame(
            {
                "bucket": part["bucket"].iloc[:1].to_numpy(),
                "seed": [fuse.seed],
                "segment": [fuse.segment],
                "segments": [fuse.segments],
                "cells": [fuse.cells.tobytes()],
            }
        )

    filters = (
        rows.select("key", _bucket(buckets).alias("bucket"))
        .groupBy("bucket")
        .applyInPandas(filter_of, "bucket int, seed int, segment int, segments int, cells binary")
    )
    return Snapshot(rows, settled(filters, "snapshot-filters"), buckets)


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``batch`` that the snapshot may hold: all that it holds and a few in a thousand others."""

    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(filters):
            return rows[["digest"]][:0]
        one = filters.iloc[0]
        fuse = BinaryFuse(int(one.seed), int(one.segment), int(one.segments), np.frombuffer(one.cells, np.uint8))
        return rows.loc[fuse.may_contain(rows["key"].to_numpy().view(np.uint64)), ["digest"]]

    keyed = batch.select("digest", F.xxhash64("digest").alias("key"))
    return (
        keyed.withColumn("bucket", _bucket(snapshot.buckets))
        .groupBy("bucket")
        .cogroup(snapshot.filters.groupBy("bucket"))
        .applyInPandas(probe, "digest string")
    )


def copy_groups(documents: DataFrame, is_stored: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts among stored documents and a new batch.

    ``is_stored`` says which rows the snapshot is taken of; the others are the
    new batch.  Returns ``digest, keep_id, n_rows, n_keep`` per text with more
    than one row: the largest id of both sides, the rows of both sides and how
    many of them carry that id.

    Null ids rank lowest; a text of which all ids are null keeps a null id.
    A group of equal digests whose texts differ is left out, so that each of
    its rows stands for itself.
    """
    digests = settled(
        documents.select(F.col(key).alias("doc_id"), text_digest(text).alias("digest"), F.coalesce(is_stored, F.lit(False)).alias("stored")),
        "digests",
    )
    snapshot = take_snapshot(digests.where("stored"))
    batch = settled(grouped(digests.where("not stored")), "batch")
    old = snapshot.rows.select(
        "digest",
        F.col("last_id").alias("old_id"),
        F.col("n_rows").alias("old_rows"),
        F.col("n_last").alias("old_last"),
    )
    known = settled(batch.join(screen(batch, snapshot), "digest", "left_semi").join(old, "digest"), "known")
    newer = F.coalesce(F.col("last_id") >= F.col("old_id"), F.col("old_id").isNull())
    both = known.select(
        "digest",
        F.when(newer, F.col("last_id")).otherwise(F.col("old_id")).alias("keep_id"),
        (F.col("n_rows") + F.col("old_rows")).alias("n_rows"),
        (
            F.when(newer, F.col("n_last")).otherwise(F.col("old_last"))
            + F.when(F.col("last_id").eqNullSafe(F.col("old_id")), F.col("old_last")).otherwise(0)
        ).alias("n_keep"),
    )
    alone = [
        side.where("n_rows > 1")
        .join(known, "digest", "left_anti")
        .select("digest", F.col("last_id").alias("keep_id"), "n_rows", F.col("n_last").alias("n_keep"))
        for side in (batch, snapshot.rows)
    ]
    groups = settled(both.unionByName(alone[0]).unionByName(alone[1]), "copy-groups")
    differing = _byte_check(documents, groups, text)
    return groups.join(differing, "digest", "left_anti")


def _byte_check(documents: DataFrame, groups: DataFrame, text: str) -> DataFrame:
    """Digests whose rows do not all hold the same bytes."""
    rows = documents.select(text_digest(text).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    copies = rows.join(sized_for_broadcast(groups.select("digest")), "digest", "left_semi")
    return copies.groupBy("digest").agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a != b").select("digest")


def without_copies(documents: DataFrame, is_stored: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row per distinct text: the one with the largest id, all its columns unchanged."""
    groups = settled(copy_groups(documents, is_stored, key, text), "copies")
    rows = documents.select(text_digest(text).alias("digest"), F.col(key).alias("id"), F.struct("*").alias("row"))
    joined = rows.join(sized_for_broadcast(groups), "digest", "left")
    stays = joined.where(F.col("n_rows").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    if groups.where("n_keep > 1").isEmpty():
        return stays.select("row.*")
    # Some ids are repeated with their text: one row of each stays.
    repeated = F.coalesce(F.col("n_keep") > 1, F.lit(False))
    once = stays.where(repeated).dropDuplicates(["digest"])
    return stays.where(~repeated).unionByName(once).select("row.*")


def stored_half(key: str = "doc_id") -> Column:
    """A stable half of the ids, taken as the documents that are stored already."""
    return id_bucket(key, 2) == 0


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays of its equal texts, one half arriving as a new batch."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    groups = copy_groups(documents, stored_half())
    rows = documents.select("doc_id", text_digest("text").alias("digest"))
    keep = F.when(F.col("n_rows").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(sized_for_broadcast(settled(groups, "copies")), "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
