"""Finds benchmark questions and answers inside documents.

Text is normalised to words: A-Z becomes a-z, and a word is a run of a-z, 0-9
and characters outside ASCII.  Every run of ``window`` consecutive words of a
benchmark item is a pattern (an item with fewer words is one pattern).
Patterns go into an Aho-Corasick automaton, which finds all overlapping matches
in one scan of a document.

An automaton is broadcast and must fit a worker, so it takes about
``PART_BYTES`` of patterns.  A larger benchmark is split by a hash of the
pattern, the documents are scanned once per part, and the stretches that the
parts cover are united per document before words are counted.  With one part,
documents are never shuffled or grouped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import FOLD, in_slices, settled, sized_for_broadcast, table, utf8

# An automaton takes some 40 bytes per byte of patterns.
PART_BYTES = 4 << 20

_WORD = re.compile(rb"[^ ]+")

OVERLAP_SCHEMA = (
    "row_key {key}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
)


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, in UTF-8."""
    return (text or "").encode().translate(FOLD).split()


def item_windows(text: str | None, window: int) -> set[bytes]:
    """The distinct windows of an item, words joined by single spaces."""
    words = words_of(text)
    return {b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1) if words else 0)}


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """``pattern, ids``: each distinct window with the ids of the items (``id, text``) that hold it."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(i, w) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for w in item_windows(text, window)]
        columns = [pa.array([i for i, _ in found], pa.string()), pa.array([w for _, w in found], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "pattern"])

    held = items.where("id is not null").mapInArrow(in_slices(cut), "id string, pattern binary")
    return held.groupBy("pattern").agg(F.collect_set("id").alias("ids"))


def _automaton(windows: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    # latin-1 keeps one character per byte; the spaces around a pattern hold it to word borders.
    automaton = ahocorasick.Automaton()
    for key, ids in windows:
        automaton.add_word(f" {key.decode('latin-1')} ", (len(key) + 2, key.count(b" ") + 1, ids))
    if windows:
        automaton.make_automaton()
    return automaton


def _united(stretches: list[tuple[int, int]], n_words: int) -> list[tuple[int, int]]:
    """Stretches of words (first, stop), with those that overlap or touch made one."""
    steps = np.zeros(n_words + 1, np.int64)
    for first, stop in stretches:
        steps[first] += 1
        steps[stop] -= 1
    hit = np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]


def _covered(raw: bytes, automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
    """The stretches of words that the automaton's patterns cover, and the ids of their items."""
    words = raw.translate(FOLD).split()
    if not words or not len(automaton):
        return [], set()
    joined = b" " + b" ".join(words) + b" "
    matches = [(end - size + 1, n, ids) for end, (size, n, ids) in automaton.iter(joined.decode("latin-1"))]
    if not matches:
        return [], set()
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    firsts = np.searchsorted(spaces, [m[0] for m in matches])
    return _united([(at, at + m[1]) for at, m in zip(firsts, matches)], len(words)), {i for m in matches for i in m[2]}


def _summary(raw: bytes, stretches: list[tuple[int, int]], items: set[str]) -> tuple[int, int, list[str], list[dict]]:
    folded = raw.translate(FOLD)
    if not stretches:
        return len(folded.split()), 0, [], []
    places = [m.span() for m in _WORD.finditer(folded)]
    spans, chars, done, n_hit = [], 0, 0, 0
    for first, stop in _united(stretches, len(places)):
        start, end = places[first][0], places[stop - 1][1]
        chars += len(raw[done:start].decode())
        size = len(raw[start:end].decode())
        spans.append({"start": chars, "end": chars + size})
        chars, done, n_hit = chars + size, end, n_hit + stop - first
    return len(places), n_hit, sorted(items), spans


def _summaries(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    n_words, n_hit, items, spans = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [
            keys,
            pa.array(n_words, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ],
        names=["row_key", "n_words", "n_hit", "items", "spans"],
    )


def _hits(rows: DataFrame, part) -> DataFrame:
    """``row, stretches, items`` of the rows that hold a pattern of the broadcast part."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(part.value)
        for batch in batches:
            found = [(row.as_py(), *_covered(raw.as_py(), automaton)) for row, raw in zip(batch.column(0), batch.column(1))]
            found = [x for x in found if x[1]]
            stretches = pa.array([[{"first": a, "stop": b} for a, b in x[1]] for x in found], pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())])))
            columns = [pa.array([x[0] for x in found], pa.int64()), stretches, pa.array([list(x[2]) for x in found], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "stretches", "items"])

    return rows.select("row", "raw").mapInArrow(scan, "row long, stretches array<struct<first:int,stop:int>>, items array<string>")


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Per document row, the words that lie inside benchmark windows.

    Columns: ``key``; ``n_words``; ``n_hit``, the words covered by any
    occurrence of a window; ``items``, the sorted ids of the items with an
    occurring window; ``spans``, the covered stretches as character offsets
    into the original text.

    Null and empty texts have no words; an item without words matches
    nothing; rows are independent, so repeated ids give repeated rows.
    """
    context = documents.sparkSession.sparkContext
    items = benchmark.select(F.col(item_key).cast("string").alias("id"), F.col(item_text).alias("text"))
    windows = settled(benchmark_windows(items, window), "benchmark-windows")
    size = windows.agg(F.sum(F.octet_length("pattern") + F.octet_length(F.array_join("ids", " ")))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))

    def part(i: int):
        rows = windows.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == i).toArrow()
        return context.broadcast(list(zip(rows["pattern"].to_pylist(), rows["ids"].to_pylist())))

    rows = documents.select(F.col(key).alias("row_key"), utf8(text).alias("raw"))
    schema = OVERLAP_SCHEMA.format(key=rows.schema["row_key"].dataType.simpleString())
    if parts == 1:
        whole = part(0)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(whole.value)
            for batch in batches:
                yield _summaries(batch.column(0), [_summary(raw.as_py(), *_covered(raw.as_py(), automaton)) for raw in batch.column(1)])

        return rows.mapInArrow(scan, schema).withColumnRenamed("row_key", key)

    # Stored with a number per row, as ids may repeat.
    rows = settled(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    hits = None
    for i in range(parts):
        found = settled(_hits(rows, part(i)), "benchmark-hits")
        hits = found if hits is None else hits.unionByName(found)
    united = hits.groupBy("row").agg(
        F.flatten(F.collect_list("stretches")).alias("stretches"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )

    def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))
        return _summaries(batch.column(0), [_summary(raw, [(x["first"], x["stop"]) for x in at or []], set(ids or [])) for raw, at, ids in found])

    joined = rows.join(sized_for_broadcast(settled(united, "united-hits")), "row", "left").select("row_key", "raw", "stretches", "items")
    return joined.mapInArrow(in_slices(summarise), schema).withColumnRenamed("row_key", key)


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold any benchmark window, all columns unchanged."""
    overlaps = benchmark_overlaps(documents.select(F.xxhash64("doc_id", "text").alias("row"), "text"), benchmark, key="row")
    hit = sized_for_broadcast(settled(overlaps.where("n_hit > 0").select("row").distinct(), "contaminated"))
    return documents.alias("all").join(hit.alias("hit"), F.xxhash64("all.doc_id", "all.text") == F.col("hit.row"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats the benchmark, and a digest of the items it repeats."""
    found = benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
