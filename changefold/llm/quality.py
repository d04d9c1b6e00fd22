"""Keeps documents that read like trusted text, judged by an n-gram language model.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman,
1999) over characters.  Texts are dealt into ``FOLDS`` folds, and each fold is
scored by a model trained on the trusted texts of the others: no text, trusted
or not, meets a model that has seen it, so their perplexities compare.
Counting, discounting and interpolation are joins of count tables keyed by
fold and n-gram or context, so training grows with the cluster.

For scoring, a model is cut into shards of at most ``SHARD_ENTRIES`` by the
two characters before the last, so that everything one position needs lies in
one shard.  Each shard is joined with the documents where they lie, and the
partial sums are added up per document: no text is shuffled.

A document's threshold is the perplexity that all but a few trusted documents
of its language stay under.  Where these are too few to show it, it lies above
their highest one, by a margin that follows from the spread of the languages
with many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import in_slices, settled, sized_for_broadcast, table

ORDER = 5
FOLDS = 5
_BITS = 12
# Characters have 12 bits: the first 2048 code points their own value, others a hashed one.
_OWN, _BORDER = 2048, 4095
SHARD_ENTRIES = 8_000_000


def ngrams(text: str) -> np.ndarray:
    """One packed n-gram per character of the text, with border symbols before its start."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    hashed = _OWN + ((codes * 2654435761) >> 7) % (_BORDER - _OWN)
    codes = np.concatenate([np.full(ORDER - 1, _BORDER), np.where(codes < _OWN, codes, hashed)])
    packed = np.zeros(len(text), np.int64)
    for i in range(ORDER):
        packed = (packed << _BITS) | codes[i : len(codes) - ORDER + 1 + i]
    return packed


def fold_of(text_key: Column) -> Column:
    """The fold of a text, by its hash: copies of one text share it."""
    return F.pmod(text_key, F.lit(FOLDS)).cast("int")


def _counted(texts: DataFrame) -> DataFrame:
    """``fold, gram, c``: the occurrences of every n-gram of the highest order outside each fold."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        # The fold fits above the n-gram's bits.
        grams = np.concatenate([ngrams(t.as_py()) | (f.as_py() << (_BITS * ORDER)) for f, t in zip(batch.column(0), batch.column(1))])
        codes, kinds = pd.factorize(grams)
        columns = [kinds >> (_BITS * ORDER), kinds & ((1 << (_BITS * ORDER)) - 1), np.bincount(codes, minlength=len(kinds))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["fold", "gram", "c"])

    partial = texts.select(fold_of(F.xxhash64("text")), "text").mapInArrow(in_slices(count, 512), "fold long, gram long, c long")
    inside = [F.sum(F.when(F.col("fold") == fold, F.col("c")).otherwise(0)) for fold in range(FOLDS)]
    outside = [F.struct(F.lit(fold).alias("fold"), (F.sum("c") - own).alias("c")) for fold, own in enumerate(inside)]
    return partial.groupBy("gram").agg(F.array(*outside).alias("models")).select("gram", F.inline("models")).where("c > 0")


def _discount(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a row's count: per fold, one for counts of one, two, and three or more."""
    found = counts.where("c <= 4").groupBy("fold", "c").agg(F.count("*").alias("n")).collect()
    n = {(r["fold"], r["c"]): r["n"] for r in found}
    chosen = F.lit(None).cast("double")
    for fold in range(FOLDS):
        n1, n2, n3, n4 = (max(1, n.get((fold, i), 0)) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        d1, d2, d3 = (min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw))
        own = F.when(F.col("c") == 1, d1).when(F.col("c") == 2, d2).otherwise(d3)
        chosen = F.when(F.col("fold") == fold, own).otherwise(chosen)
    return chosen


def train(texts: DataFrame) -> DataFrame:
    """One model per fold, of the texts outside it, as ``fold, n, kind, gram, value``.

    ``kind`` is ``p`` for the log-probability of an n-gram's last character
    and ``b`` for the log-weight of the lower order after a context of
    ``n - 1`` characters.
    """
    counts = [settled(_counted(texts), "ngrams-5")]
    for n in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before an n-gram
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (_BITS * n)) - 1))
        fewer = counts[-1].select("fold", shorter.alias("gram")).groupBy("fold", "gram").agg(F.count("*").alias("c"))
        counts.append(settled(fewer, f"ngrams-{n}"))
    parts, lower = [], None
    for n, counted in enumerate(reversed(counts), 1):
        keyed = counted.withColumn("context", F.shiftright("gram", _BITS)).withColumn("d", _discount(counted))
        contexts = keyed.groupBy("fold", "context").agg(F.sum("c").alias("total"), (F.sum("d") / F.sum("c")).alias("back"))
        joined = keyed.join(contexts, ["fold", "context"])
        if lower is None:
            joined = joined.withColumn("low", F.lit(1.0 / (1 << _BITS)))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << (_BITS * (n - 1))) - 1))
            shorter = lower.select("fold", F.col("gram").alias("suffix"), F.col("p").alias("low"))
            joined = joined.withColumn("suffix", suffix).join(shorter, ["fold", "suffix"])
        p = (F.col("c") - F.col("d")) / F.col("total") + F.col("back") * F.col("low")
        lower = settled(joined.select("fold", "gram", p.alias("p")), f"probabilities-{n}")
        parts.append(lower.select("fold", F.lit(n).alias("n"), F.lit("p").alias("kind"), "gram", F.log("p").alias("value")))
        parts.append(
            contexts.select("fold", F.lit(n).alias("n"), F.lit("b").alias("kind"), F.col("context").alias("gram"), F.log("back").alias("value"))
        )
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    return settled(model, "language-model")


def _shard_of(before: np.ndarray, shards: int) -> np.ndarray:
    """The shard for the two characters before a position's own."""
    return (before * 2654435761 >> 9) % shards


def _lookup(table_: tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table_
    if not len(keys):
        return np.zeros(len(grams), bool), np.zeros(len(grams))
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return keys[at] == grams, values[at]


def log_probabilities(grams: np.ndarray, shard: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The interpolated log-probability of each n-gram's last character."""
    out = np.full(len(grams), -np.log(1 << _BITS))
    for n in range(1, ORDER + 1):
        own = grams & ((1 << (_BITS * n)) - 1)
        known, weight = _lookup(shard[n, "b"], own >> _BITS)
        seen, value = _lookup(shard[n, "p"], own)
        out = np.where(seen, value, out + np.where(known, weight, 0))
    return out


def perplexities(documents: DataFrame, models: DataFrame, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """A stored table ``doc_id, text_key, perplexity`` per distinct id and text; empty texts have perplexity 1.

    ``documents`` has ``doc_id`` and ``text``; each is scored by the model of its fold.
    """
    spark = documents.sparkSession
    largest = models.groupBy("fold").count().agg(F.max("count")).first()[0] or 0
    shards = max(1, -(-largest // shard_entries))
    # Grams hold the two characters before the last at bits 12 to 36; contexts, which lack the last, at bits 0 to 24.
    place = F.when(F.col("kind") == "p", F.shiftright("gram", _BITS)).otherwise(F.col("gram"))
    before = place.bitwiseAND(F.lit((1 << (2 * _BITS)) - 1))
    anywhere = F.col("n") < 3
    home = (F.shiftright(before * 2654435761, 9) % shards).cast("int")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    sums, held_by_tasks = None, []
    for fold, shard in product(range(FOLDS), range(shards)):
        held = models.where((F.col("fold") == fold) & (anywhere | (home == shard))).drop("fold").sort("gram").toArrow()
        tables = {
            (n, kind): (part["gram"].to_numpy(), part["value"].to_numpy().astype(np.float32))
            for n in range(1, ORDER + 1)
            for kind in "pb"
            for part in [held.filter((pc.field("n") == n) & (pc.field("kind") == kind))]
        }
        own = rows.where(fold_of(F.col("text_key")) == fold)
        held_by_tasks.append(spark.sparkContext.broadcast(tables))
        scored = own.mapInArrow(_scorer(held_by_tasks[-1], shard, shards), "doc_id long, text_key long, total double, n long")
        sums = scored if sums is None else sums.unionByName(scored)
    mean = F.sum("total") / F.greatest(F.sum("n"), F.lit(1))
    stored = settled(sums.groupBy("doc_id", "text_key").agg(F.exp(-mean).alias("perplexity")), "perplexities")
    for tables in held_by_tasks:
        tables.unpersist()
    return stored


def _scorer(tables, shard: int, shards: int):
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = [ngrams(t.as_py()) for t in batch.column(2)]
        grams = [g[_shard_of((g >> _BITS) & ((1 << (2 * _BITS)) - 1), shards) == shard] for g in grams] if shards > 1 else grams
        sizes = np.array([len(g) for g in grams])
        codes, kinds = pd.factorize(np.concatenate(grams))
        values = np.concatenate([[0.0], np.cumsum(log_probabilities(kinds, tables.value)[codes])])
        ends = np.cumsum(sizes)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(values[ends] - values[ends - sizes]), pa.array(sizes)],
            names=["doc_id", "text_key", "total", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_slices(score, 64)(batches)

    return run


def _cuts(good: DataFrame, passing: float) -> DataFrame:
    """``lang, cut``: the perplexity that a share of ``passing`` of each language's clean texts stays under.

    ``good`` has ``lang`` and ``perplexity`` of trusted texts; the row with a
    null language is for all of them.  The highest of n scores is passed by
    one new text in n + 1.  For languages with too few texts, the way from
    there to the wanted share is that of an exponential tail.  It is as wide
    as in the languages with enough texts (or in all, if none has), or as the
    language's own if that is wider.
    """
    level, rare = F.log("perplexity"), 1 - passing
    middle, high = (F.percentile_approx(level, F.lit(q), F.lit(10_000)) for q in (0.5, 0.9))
    top = F.percentile_approx("perplexity", F.lit(passing), F.lit(10_000))
    # Between the median and the highest tenth, an exponential tail falls to a fifth.
    figures = [F.count("*").alias("n"), ((high - middle) / F.log(F.lit(5.0))).alias("width"), top.alias("top"), F.max("perplexity").alias("highest")]
    each = settled(good.where("lang is not null").groupBy("lang").agg(*figures), "levels")
    enough = F.col("n") * rare >= 1
    common = each.agg(F.coalesce(F.avg(F.when(enough, F.col("width"))), F.avg("width"), F.lit(0.0)).alias("width")).first()["width"]
    margin = F.greatest("width", F.lit(common)) * F.greatest(F.lit(0.0), -F.log((F.col("n") + 1) * rare))
    rows = each.unionByName(good.agg(F.lit(None).cast("string").alias("lang"), *figures))
    return rows.select("lang", F.when(enough, F.col("top")).otherwise(F.col("highest") * F.exp(margin)).alias("cut"))


def judged_documents(documents: DataFrame, trusted: DataFrame, passing: float = 0.995) -> DataFrame:
    """``doc_id, text_key, lang, perplexity, threshold, kept`` per distinct id and text.

    ``documents`` has ``doc_id, text, lang``; ``trusted`` holds the ids of
    documents known to be good.  A language's threshold is what a share of
    ``passing``, below 1, of its trusted documents stays under; languages
    without any, and null, use that of all.  Documents at the threshold stay,
    empty ones too, and without any trusted text everything stays.
    """
    ids = sized_for_broadcast(settled(trusted.select("doc_id").distinct(), "trusted"))
    texts = documents.where(F.col("text").isNotNull()).join(ids, "doc_id", "left_semi")
    scores = perplexities(documents, train(texts))
    languages = documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "lang").groupBy("id", "key").agg(F.min("lang").alias("lang"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    scored = settled(scores.join(languages, same).select("doc_id", "text_key", "perplexity", "lang"), "judged-languages")
    cuts = settled(_cuts(scored.join(ids, "doc_id", "left_semi"), passing), "thresholds")
    overall = cuts.where("lang is null").first()["cut"]
    own = sized_for_broadcast(cuts.where("lang is not null"))
    threshold = F.coalesce("cut", F.lit(float("inf") if overall is None else overall))
    judged = scored.join(own, "lang", "left").select(*scored.columns, threshold.alias("threshold"))
    return judged.select("doc_id", "text_key", "lang", "perplexity", "threshold", (F.col("perplexity") <= F.col("threshold")).alias("kept"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1").select("doc_id")


def good_documents(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``documents`` without those that the model rejects, all columns unchanged.

    Repeated rows are judged alike; rows without an id are judged by their text.
    """
    judged = settled(judged_documents(documents.select("doc_id", "text", "lang"), trusted), "judged")
    rejected = sized_for_broadcast(judged.where(~F.col("kept")).select("doc_id", "text_key")).alias("rejected")
    rows = documents.alias("all")
    same = F.col("all.doc_id").eqNullSafe(F.col("rejected.doc_id")) & (F.xxhash64("all.text") == F.col("rejected.text_key"))
    return rows.join(rejected, same, "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, trusting those labelled as good."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judged_documents(documents, trusted_ids(table(spark, data_dir, "labels"))).drop("text_key")
