"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.sources.workspace import fresh_folder

# Byte by byte, so that offsets into the text stay valid: A-Z to a-z, ASCII that is no letter or digit to a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read of files, not a rerun
    of every earlier step.
    """
    path = fresh_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_for_broadcast(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` narrow rows.

    Beyond that it is returned as it is, and the join shuffles both sides;
    the result is the same.  Pass a stored table: it is counted first.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def id_bucket(column: str, buckets: int) -> Column:
    """``crc32`` of an id's decimal text modulo ``buckets``: a stable split into folds."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(buckets))


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.encode(F.coalesce(F.col(column), F.lit("")), "UTF-8")


def in_slices(
    work: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 256
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on a few rows of each Arrow batch at a time, which keeps a worker's memory small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield work(batch.slice(at, rows))

    return run
