"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
offset, a group of tokens ends, and its last two tokens are linked.  How often
the corpus links two vocabulary entries tells which entry of one vocabulary
best stands for an entry of the other.

The alignment walks both lists of token ends at once.  As long as they agree
at the current shift between the two indexes, it skips ahead in steps that
double; where they part, it goes on token by token to the next common end,
which sets the new shift.

Of two tokens that end together the shorter is the end of the longer, so the
vocabularies alone bound the number of different links: there are at most as
many as their entries have bytes (some 600,000 for two of the usual size, and
few more where entries share their bytes).  The table of link counts may
therefore be broadcast, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changefold.llm.byte_bpe import PATTERN
from changefold.llm.common import in_slices, settled, table
from changefold.llm.vocabularies import spelled_bytes

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# A link is one number: the first tokenizer's id above these bits, the second's in them.
_BITS = 32


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Where two rising lists with the same last value hold common values, as ``(i, j, n)``.

    Each entry stands for ``n`` neighbours in both: ``a[i : i + n] == b[j : j + n]``.
    """
    found = []
    i = j = 0
    while i < len(a):
        x, y = a[i], b[j]
        while x != y:  # an irregular group: on to its end, which sets the shift
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        at_i, at_j, step = i, j, 2
        i, j = i + 1, j + 1
        while (run := a[i : i + step]) and run == b[j : j + step]:
            i, j, step = i + len(run), j + len(run), step * 2
        while step > 1:  # what is left of the stretch is shorter than the step that failed
            step //= 2
            if (run := a[i : i + step]) == b[j : j + step]:
                i, j = i + len(run), j + len(run)
        found.append((at_i, at_j, i - at_i))
    return found


def end_indexes(ends: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The index of every common end in both lists."""
    i, j, n = np.array(ends, np.int64).reshape(-1, 3).T
    steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(i, n) + steps, np.repeat(j, n) + steps


def spelled_ids(size: int) -> list[str]:
    """Every id below ``size`` with each of the marks that can follow it in :func:`described_groups`."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def described_groups(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, spelled: list[str]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, group by group."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[in_a], last_b[in_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # An id follows all of its own list before it, and the other list's ids of earlier groups (or, in b, of its own group too).
    parts = np.empty(len(a) + len(b), np.int64)
    parts[np.arange(len(a)) + np.concatenate([[0], in_b + 1])[group_a]] = 3 * a + last_a
    parts[np.arange(len(b)) + (in_a + 1)[group_b]] = 3 * b + 2 * last_b
    return "".join(map(spelled.__getitem__, parts.tolist()))[:-1]


def _ends(ids: list[int], spelling: list[bytes]) -> tuple[bytes, list[int]]:
    parts = list(map(spelling.__getitem__, ids))
    return b"".join(parts), list(accumulate(map(len, parts)))


class TokenAligner:
    """Tokens of a text by both tokenizers, and where they end together.

    The texts are tokenised with a space in front; strings of special tokens
    inside them are plain text.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        vocabulary = json.loads(byte_level)
        special = {x["content"] for x in vocabulary["added_tokens"]}
        ranks = {spelled_bytes(x): i for x, i in vocabulary["model"]["vocab"].items() if x not in special}
        # Entries are numbered in the order of their merges, so the ids are the ranks.
        self._a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        self._bytes_a = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self._bytes_a[i] = entry
        self._bytes_b = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self.ids = max(len(self._bytes_a), len(self._bytes_b))

    def _piece_bytes(self, i: int) -> bytes:
        if self._b.is_byte(i):
            return bytes([int(self._b.id_to_piece(i)[1:-1], 16)])
        return self._b.id_to_piece(i).replace("\u2581", " ").encode()

    def align(self, text: str | None) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
        """Ids of both tokenizers, and their common ends by index.

        All are empty for null and empty texts and for those that a tokenizer
        does not give back byte by byte.
        """
        if text:
            a, b = self._a.encode_ordinary(f" {text}"), self._b.encode(text)
            (bytes_a, ends_a), (bytes_b, ends_b) = _ends(a, self._bytes_a), _ends(b, self._bytes_b)
            if bytes_a == bytes_b == f" {text}".encode():
                return a, b, common_ends(ends_a, ends_b)
        return [], [], []


_GROUPED = "row_key {key}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``documents``: tokens of both tokenizers, their groups, and its different links with how often it has each.

    ``byte_level`` is the JSON text of a byte-level tokenizer, ``pieces`` a
    sentencepiece model that puts a space in front of texts.  A link is the
    first id shifted left by 32 bits plus the second.
    """
    files = documents.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*files.value)

        spelled = spelled_ids(aligner.ids)

        def row(text: str | None) -> dict:
            *ids, ends = aligner.align(text)
            (a, b), (in_a, in_b) = (np.array(x, np.int64) for x in ids), end_indexes(ends)
            links, times = np.unique((a[in_a] << _BITS) + b[in_b], return_counts=True)
            digest = hashlib.sha256(described_groups(a, b, in_a, in_b, spelled).encode()).hexdigest() if ends else ""
            return {"n_a": len(a), "n_b": len(b), "n_groups": len(in_a), "groups_sha256": digest, "links": links, "times": times}

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [row(x.as_py()) for x in batch.column(1)]
            kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
            kinds |= {"links": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
            made = [pa.array([r[name] for r in rows], kind) for name, kind in kinds.items()]
            return pa.RecordBatch.from_arrays([batch.column(0), *made], names=["row_key", *kinds])

        yield from in_slices(each)(batches)

    rows = documents.select(F.col(key).alias("row_key"), F.col(text).alias("text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return rows.mapInArrow(align, _GROUPED.format(key=kind)).withColumnRenamed("row_key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often all rows together hold a link, and whether no other link of its second id is more frequent."""
    each = aligned.select(F.inline(F.arrays_zip("links", "times")))
    counts = settled(each.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("n")), "link-counts")
    second = F.col("link").bitwiseAND(F.lit((1 << _BITS) - 1))
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    return counts.join(highest, second == F.col("second")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``; ``n_best``, those of its links that are the most frequent of their second id; and ``count_sum``.

    Reads ``aligned`` twice: pass a stored table.
    """
    held = link_counts(aligned).sort("link").toArrow()
    table_ = aligned.sparkSession.sparkContext.broadcast([held[name].to_numpy() for name in ("link", "n", "best")])
    others = [f for f in aligned.schema.fields if f.name not in ("links", "times")]

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, n, best = table_.value
        ends = np.concatenate([[0], np.cumsum([len(x) for x in batch.column(0)])]).astype(np.int64)
        at = np.searchsorted(known, batch.column(0).flatten().to_numpy(zero_copy_only=False))
        times = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        figures = []
        for figure in (times, times * best[at] if len(at) else times, times * n[at] if len(at) else times):
            sums = np.concatenate([[0], np.cumsum(figure)])
            figures.append(pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64()))
        return pa.RecordBatch.from_arrays([*batch.columns[2:], *figures], names=[*batch.schema.names[2:], "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    names = [f"`{f.name}`" for f in others]
    return aligned.select("links", "times", *names).mapInArrow(in_slices(look_up, 1024), f"{schema}, n_links long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        pieces = file.read()
    aligned = settled(aligned_tokens(table(spark, data_dir, "documents"), byte_level, pieces), "aligned-tokens")
    return with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
