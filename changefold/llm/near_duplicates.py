"""Links documents whose word shingles overlap almost completely.

A document's set is its distinct shingles of ``words`` consecutive words.  Two
documents link when the Jaccard similarity of their sets is at least
``percent`` hundredths.  The join finds every link:

1. Documents with equal sets become one row.
2. Sizes are cut into bands.  In a band every set has a parity sketch: shingles
   are dealt to ``p`` words of 64 bits, and each flips the bits of its code in
   its word by XOR.  Shingles that two sets share cancel out, so the number of
   words that differ (the sketches' distance) is never above the size of the
   sets' symmetric difference, which the similarity bounds by ``d``.
3. With more than ``d`` words, linked sets must agree in one (pigeonhole).  A
   set emits the ``d + 1`` words that most shingles were dealt to, ties
   included; the argument still holds, and words that only a common phrase
   fills are rarely among them.
4. Sets that share a word are candidates.  Each is first compared with two
   pivots of every shared word, which joins a large group of near copies at a
   cost that grows with its members, not its pairs.  Then only pairs in
   different groups are left.  Of those, the join itself passes on the ones
   whose parity bits (every shingle flips one of ``PARITY_BITS``) are no
   further apart than two linked sets can be.

Comparisons are exact, over the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from changefold.llm.common import settled, sized_for_broadcast, table, utf8
from changefold.llm.components import connected_components

WORDS = 5
PERCENT = 80
PARITY_BITS = 1024
# Rows that one Arrow batch of results holds; keeps a worker's memory small.
_SLICE = 512

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x = x * _ODD[3]
    x = x ^ (x >> np.uint64(29))
    x = x * _ODD[0]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted 64-bit codes of a text's distinct shingles.

    A-Z count as a-z; words are runs without ASCII white space.  A text with
    fewer words is one shingle, one without words has none.
    """
    found = text.lower().split()
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not found:
        return codes
    take = min(words, len(found))
    total = np.full(len(found) - take + 1, take, np.uint64)
    for i in range(take):
        total = _mixed(total * _ODD[1] + codes[i : len(found) - take + 1 + i])
    return np.unique(total)


class Bands:
    """Size bands and the sketch of a set in each band where it can have a partner."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.ratio = 1.5

    def _band(self, size: int) -> int:
        return int(np.log(size) / np.log(self.ratio) + 1e-9)

    def _difference(self, total: int) -> int:
        """The most shingles in which two linked sets of ``total`` shingles together can differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of (band, word index, word) that any linked, unequal set shares at least one of."""
        size, out = len(shingles), []
        largest = size * 100 // self.percent if size else 0
        for band in range(self._band(size), self._band(largest) + 1) if size else ():
            top = int(self.ratio ** (band + 1)) + 1  # at least every size in the band
            d = self._difference(size + min(top, largest))
            if not d:
                continue  # only an equal set can link
            p = np.uint64(1.3 * (self._difference(2 * top) + 1))
            mixed = _mixed(shingles + np.uint64(band))
            word = (((mixed >> np.uint64(32)) * p) >> np.uint64(32)).astype(np.int64)
            sketch = np.zeros(int(p), np.uint64)
            np.bitwise_xor.at(sketch, word, shingles)
            filled = np.bincount(word, minlength=int(p))
            chosen = np.flatnonzero(filled >= np.partition(filled, -d - 1)[-d - 1])
            out.append(_mixed(sketch[chosen] ^ _mixed(chosen.astype(np.uint64) * _ODD[2] + np.uint64(band + 1))))
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether an odd number of shingles fall into it."""
    cells = np.bincount((_mixed(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.uint64)


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _sketched(documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """``doc_id, n, digest, keys`` per row; the digest of an empty set is null."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                sets = [shingle_set(raw.as_py(), words) for raw in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        _longs([bands.keys(s) for s in sets]),
                    ],
                    names=["doc_id", "n", "digest", "keys"],
                )

    rows = documents.select(F.col(key).cast("long").alias("doc_id"), utf8(text).alias("raw"))
    return rows.mapInArrow(sketch, "doc_id long, n long, digest binary, keys array<long>")


def _sets(documents: DataFrame, nodes: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``node, shingles, bits`` of the documents that stand for ``nodes``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                sets = [shingle_set(raw.as_py(), words) for raw in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _longs(sets), _longs([parity_bits(s) for s in sets])],
                    names=["node", "shingles", "bits"],
                )

    rows = documents.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    return rows.join(sized_for_broadcast(nodes), "node").select("node", utf8("text").alias("raw")).mapInArrow(
        shingle, "node long, shingles array<long>, bits array<long>"
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_groups(
    documents: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and texts without words have no shingles and link with
    nothing.  Equal texts always share a component; rows that repeat an id are
    expected to repeat its text.  A row without an id can join a group but not
    name it.
    """
    sketches = settled(_sketched(documents, key, text, words, percent), "sketches")
    nodes = sketches.where("digest is not null and doc_id is not null").groupBy("digest")
    distinct = settled(nodes.agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys")), "sets")

    word = Window.partitionBy("key")
    shared = settled(
        distinct.select("node", "n", F.explode("keys").alias("key"))
        .withColumn("sharers", F.count("*").over(word))
        .where("sharers > 1")
        .drop("sharers"),
        "shared-words",
    )
    sets = settled(_sets(documents, settled(shared.select("node").distinct(), "candidates"), key, text, words), "shingles")

    def similar_size(n: str, m: str):
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    pivots = [F.min(F.struct(F.xxhash64(F.lit(seed), "node").alias("h"), "node", "n")).over(word) for seed in (1, 2)]
    first_pairs = settled(
        shared.withColumn("pivots", F.array(*pivots))
        .select("node", "n", F.explode("pivots").alias("pivot"))
        .where((F.col("node") != F.col("pivot.node")) & similar_size("n", "pivot.n"))
        .select("node", F.col("pivot.node").alias("other"))
        .select(*_ordered("node", "other"))
        .distinct(),
        "pivot-pairs",
    )
    first_links = settled(_linked(first_pairs, sets, percent), "pivot-links")
    groups = settled(connected_components(first_links), "groups")

    member = shared.join(groups, "node", "left").select("key", "node", "n", F.coalesce("component", "node").alias("component"))
    split = member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    member = member.join(split.select("key"), "key", "left_semi").join(sets.select("node", "bits"), "node")
    member = settled(member, "split-words")
    other = member.select(
        "key",
        F.col("node").alias("other"),
        F.col("n").alias("m"),
        F.col("component").alias("apart"),
        F.col("bits").alias("other_bits"),
    )
    distance = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(PARITY_BITS // 64))
    close = (100 + percent) * distance <= (100 - percent) * (F.col("n") + F.col("m"))
    rest = (
        member.join(other, "key")
        .where((F.col("component") < F.col("apart")) & similar_size("n", "m") & close)
        .select(*_ordered("node", "other"))
        .distinct()
        .join(first_pairs, ["a", "b"], "left_anti")
    )
    links = first_links.unionByName(_linked(settled(rest, "other-pairs"), sets, percent))
    components = settled(connected_components(links), "components")

    named = distinct.select("digest", "node").join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    return sketches.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def without_near_copies(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one id per group of near copies, the smallest, all columns unchanged.

    Rows that repeat that id stay with it, and rows without an id always stay.
    """
    groups = near_duplicate_groups(documents.select("doc_id", "text"), words, percent)
    marks = sized_for_broadcast(settled(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies"))
    return documents.alias("all").join(marks.alias("dropped"), F.col("all.doc_id") == F.col("dropped.doc_id"), "left_anti")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), words=3, percent=90)
