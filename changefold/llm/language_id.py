"""Identifies languages by the nearest of several centroids per language.

A text is a vector of hashed character n-grams (one to three characters,
letters only, words set apart by spaces), weighted by TF-IDF and normalised.
The vectors of each language are clustered, so a language may have several
centroids (scripts, registers, short texts).  A text gets the language of the
centroid with the highest cosine; one that is further from it than nearly all
of the centroid's own texts is marked as rejected.

The model is fitted on a sample of about ``PER_LANGUAGE`` texts for each
language; every text is then read whole.  Centroids are sent to the tasks in
blocks of ``BLOCK`` languages (some 50 kB each).  With more languages than
that, every block scores every text, and the best cosine of all blocks counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import id_bucket, in_slices, settled, sized_for_broadcast, table

PER_LANGUAGE = 1_500
BLOCK = 1_000
CENTROIDS = 3
CELLS = 4096
UNKNOWN = "und"
_PRIMES = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(text: str) -> np.ndarray:
    """How often the hashed n-grams of each cell occur."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = np.where((codes >= 128) | ((codes >= 97) & (codes <= 122)), codes, np.uint32(32))
    gap = letters == 32
    letters = letters[~(gap & np.concatenate([[False], gap[:-1]]))]
    one = letters * _PRIMES[0]
    two = one[:-1] + letters[1:] * _PRIMES[1]
    three = two[:-1] + letters[2:] * _PRIMES[2]
    mixed = np.concatenate([one, two + np.uint32(1), three + np.uint32(2)])
    mixed ^= mixed >> np.uint32(15)
    return np.bincount((mixed * _PRIMES[1]) >> np.uint32(20), minlength=CELLS)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = (np.log1p(counts) * idf).astype(np.float32)
    return weighted / max(float(np.linalg.norm(weighted)), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and the cosine that 99 in 100 of each one's vectors reach."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centroids)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    reach = [np.quantile(own, 0.01) if len(own := cosines[nearest == i, i]) else 1.0 for i in range(len(centroids))]
    return centroids.astype(np.float32), np.array(reach)


def fit(examples: DataFrame, key: str) -> tuple[np.ndarray, DataFrame]:
    """IDF, and a stored table ``lang, centroid, reach``, learned from ``key, text, lang`` rows with letters."""
    share = F.least(F.lit(1.0), PER_LANGUAGE / F.count("*"))
    shares = sized_for_broadcast(settled(examples.groupBy("lang").agg(share.alias("share")), "language-shares"))
    # Drawn by key, not by text: a text with many copies is then drawn in proportion, never all at once.
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < F.col("share") * 1_000_000

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [ngram_counts(text.as_py()).astype(np.int32).tobytes() for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "counts"])

    counted = examples.select(key, "lang", "text").join(shares, "lang").where(drawn).select("lang", "text").mapInArrow(in_slices(count), "lang string, counts binary")
    counted = settled(counted, "ngram-counts")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for raw in batch.column(0):
                total += np.frombuffer(raw.as_py(), np.int32) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(CELLS), -1], pa.int32()), pa.array([*total.tolist(), rows], pa.int64())], names=["cell", "texts"]
        )

    frequency = counted.select("counts").mapInArrow(present, "cell int, texts long").groupBy("cell").agg(F.sum("texts").alias("texts"))
    texts = {r["cell"]: r["texts"] for r in frequency.collect()}
    idf = np.log((1 + texts.get(-1, 0)) / (1 + np.array([texts.get(i, 0) for i in range(CELLS)]))) + 1

    def centroids_of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("counts")
        vectors = np.stack([unit_vector(np.frombuffer(x, np.int32), idf) for x in rows["counts"]])
        centroids, reach = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in centroids], "reach": reach})

    model = counted.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid binary, reach double")
    return idf, settled(model, "language-centroids")


def _block(model: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, centroids and reaches of a stretch of the sorted languages."""
    inside = F.col("lang").between(languages[0], languages[-1]) if languages else F.lit(False)
    held = model.where(inside).toPandas().sort_values(["lang", "centroid"])
    matrix = np.array([np.frombuffer(x, np.float32) for x in held["centroid"]]).reshape(-1, CELLS)
    return held["lang"].tolist(), matrix, held["reach"].to_numpy()


def has_letter(text: str):
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified_languages(
    documents: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK
) -> DataFrame:
    """``key, lang_pred, score, rejected`` for every row of ``documents``.

    ``examples`` has the key, ``text`` and ``lang``; rows without a language or letter
    are not learned from.  ``score`` is the cosine, 0 to 1.  Texts that are
    null or have no letter, and all texts if nothing was learned, get ``und``
    with score 0.
    """
    context = documents.sparkSession.sparkContext
    idf, model = fit(examples.where(F.col("lang").isNotNull() & has_letter("text")), key)
    languages = [r["lang"] for r in model.select("lang").distinct().orderBy("lang").collect()]
    blocks = [languages[i : i + block] for i in range(0, len(languages), block)] or [[]]
    rows = documents.select(F.col(key).alias("row_key"), F.when(has_letter(text), F.col(text)).alias("text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    if len(blocks) > 1:  # stored with a number per row, as keys may repeat
        rows = settled(rows.withColumn("row", F.monotonically_increasing_id()), "numbered").select("row", "text", "row_key")
        found = None
        for part in blocks:
            scored = rows.select("row", "text").mapInArrow(_identifier(context.broadcast((idf, *_block(model, part)))), _FOUND.format(key="long"))
            found = scored if found is None else found.unionByName(scored)
        best = F.max(F.struct("score", "lang_pred", "rejected")).alias("best")
        best = found.groupBy(F.col("row_key").alias("row")).agg(best)
        return rows.join(best, "row").select(F.col("row_key").alias(key), "best.lang_pred", "best.score", "best.rejected")
    found = rows.mapInArrow(_identifier(context.broadcast((idf, *_block(model, blocks[0])))), _FOUND.format(key=kind))
    return found.withColumnRenamed("row_key", key)


_FOUND = "row_key {key}, lang_pred string, score double, rejected boolean"


def _identifier(model):
    """Finds the nearest of the broadcast centroids for rows of a key and a text."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, centroids, reach = model.value

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            best, cosines = [], []
            for raw in batch.column(1):
                text = raw.as_py()
                if text is None or not languages:
                    best.append(-1)
                    cosines.append(0.0)
                    continue
                similar = centroids @ unit_vector(ngram_counts(text), idf)
                best.append(int(similar.argmax()))
                cosines.append(float(np.clip(similar[best[-1]], 0, 1)))
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([UNKNOWN if i < 0 else languages[i] for i in best], pa.string()),
                    pa.array(cosines, pa.float64()),
                    pa.array([i < 0 or c < reach[i] for i, c in zip(best, cosines)], pa.bool_()),
                ],
                names=["row_key", "lang_pred", "score", "rejected"],
            )

        yield from in_slices(each)(batches)

    return identify


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from fitting."""
    documents = table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    return identified_languages(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
