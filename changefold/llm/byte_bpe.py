"""Byte-level BPE encoding and decoding by a public rank file.

A text is cut into pre-tokens by a split pattern, and each pre-token is
merged by ranks.  A text of up to ``chunk`` characters is encoded where it
was read.  A longer one is spread over the cluster:

1. it is cut into chunks that overlap by ``overlap`` characters;
2. every chunk is pre-tokenised on its own, in parallel;
3. in each overlap, the first pre-token border that both neighbours found is
   the seam: from there on both would cut the text alike;
4. the pieces between the seams are encoded in parallel and joined in order.

Only borders after a letter or digit and before white space count as seams,
because the split pattern looks ahead over white space.  A text with an
overlap without a seam (a run of letters longer than the overlap) is encoded
whole.  Decoding concatenates the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from changefold.llm.common import in_slices, settled, table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK = 1 << 16
OVERLAP = 1 << 10
# A border this close to a chunk's cut end may be an effect of the cut.
_UNSURE = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes and decodes text columns with one rank table.

    The rank table is read where the session's driver runs and broadcast; its
    size is that of the vocabulary.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._pattern = pattern

    def _encoder(self) -> Callable[[str | None], bytes]:
        bpe = tiktoken.Encoding("ranks", pat_str=self._pattern, mergeable_ranks=self._ranks.value, special_tokens={})
        return lambda text: np.array(bpe.encode_ordinary(text or ""), "<u4").tobytes()

    def _decoder(self) -> Callable[[bytes | None], bytes]:
        token = {rank: raw for raw, rank in self._ranks.value.items()}.__getitem__
        return lambda ids: b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))

    def encode_whole(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """As :meth:`encode`, each text by one task."""
        return _replaced(rows, text, "ids", self._encoder)

    def decode(self, rows: DataFrame, ids: str = "ids", to: str = "decoded") -> DataFrame:
        """``rows`` with the ids replaced by the bytes they stand for; bytes, because ids can end inside a character."""
        return _replaced(rows, ids, to, self._decoder)

    def encode(self, rows: DataFrame, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
        """``rows`` with the text replaced by ``ids``: little-endian unsigned 32-bit integers in one binary.

        Null and empty texts give no ids.  Rows are independent: equal rows
        stay and get equal ids.  A column that is called ``ids`` already is
        replaced.
        """
        rows = rows.drop("ids") if text != "ids" else rows
        long = F.coalesce(F.char_length(F.col(text)) > chunk, F.lit(False))
        key = "__text_digest"
        keyed = rows.where(long).withColumn(key, F.sha2(F.col(text).cast("binary"), 256))
        texts = keyed.select(key, F.col(text).alias("text")).dropDuplicates([key])
        ids = self._encode_long(texts, key, chunk, overlap)
        return self.encode_whole(rows.where(~long), text).unionByName(keyed.drop(text).join(ids, key).drop(key))

    def _encode_long(self, texts: DataFrame, key: str, chunk: int, overlap: int) -> DataFrame:
        """``key, ids`` of long texts, each spread over many tasks."""
        chunks = settled(
            texts.mapInArrow(_chunker(chunk, overlap), f"{key} string, part int, start long, text string")
            .repartition(key, "part")
            .mapInArrow(
                _pretokeniser(self._pattern, chunk, overlap),
                f"{key} string, part int, start long, text string, head array<long>, tail array<long>",
            ),
            "bpe-chunks",
        )
        order = Window.partitionBy(key).orderBy("part")
        met = F.array_intersect(F.lag("tail").over(order), F.col("head"))
        seams = chunks.select(key, "part", F.when(F.col("part") > 0, F.array_min(met)).otherwise(0).alias("cut"))
        seams = seams.withColumns(
            {
                "next_cut": F.lead("cut").over(order),
                "last": F.lead("part").over(order).isNull(),
                "whole": F.count(F.when(F.col("cut").isNull(), 1)).over(Window.partitionBy(key)) > 0,
            }
        )
        first = (F.col("cut") - F.col("start") + 1).cast("int")
        length = F.when(F.col("last"), F.char_length("text")).otherwise(F.col("next_cut") - F.col("cut")).cast("int")
        pieces = chunks.join(seams.where(~F.col("whole")), [key, "part"]).select(
            key, "part", F.substring("text", first, length).alias("text")
        )
        unseamed = texts.join(seams.where("whole").select(key).distinct(), key, "left_semi")
        encoded = self.encode_whole(pieces.unionByName(unseamed.select(key, F.lit(0).alias("part"), "text")))
        parts = encoded.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("part", "ids")))["ids"].alias("parts"))
        return _replaced(parts, "parts", "ids", lambda: b"".join)


def _replaced(rows: DataFrame, source: str, target: str, worker: Callable[[], Callable]) -> DataFrame:
    """``rows`` with column ``source`` replaced by a binary ``target`` that ``worker()`` makes of each value."""
    others = [f for f in rows.schema.fields if f.name not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = worker()

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            made = pa.array([make(x.as_py()) for x in batch.column(0)], pa.binary())
            return pa.RecordBatch.from_arrays([*batch.columns[1:], made], names=[*batch.schema.names[1:], target])

        yield from in_slices(each)(batches)

    schema = StructType([*others, StructField(target, BinaryType())])
    return rows.select(source, *(f.name for f in others)).mapInArrow(run, schema)


def _chunker(chunk: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for part, start in enumerate(range(0, len(text), chunk)):
                    piece = text[start : start + chunk + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key]), pa.array([part], pa.int32()), pa.array([start]), pa.array([piece])],
                        names=[batch.schema.names[0], "part", "start", "text"],
                    )

    return cut


def seam_candidates(text: str, splitter: regex.Pattern, low: int, high: int) -> list[int]:
    """Pre-token borders in ``[low, high)`` after a letter or digit and before white space."""
    return [
        m.start()
        for m in splitter.finditer(text)
        if low <= m.start() < high and m.start() and text[m.start() - 1].isalnum() and text[m.start()].isspace()
    ]


def _pretokeniser(pattern: str, chunk: int, overlap: int):
    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                found = seam_candidates(text, splitter, 0, len(text) - _UNSURE)
                heads.append([start + x for x in found if x < overlap])
                tails.append([start + x for x in found if x >= chunk])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                names=[*batch.schema.names, "head", "tail"],
            )

    return borders


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe = ByteBpe(spark, read_ranks(os.path.join(folder, RANK_FILE)))
    ids = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"))
    described = ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    decoded = bpe.decode(described)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
