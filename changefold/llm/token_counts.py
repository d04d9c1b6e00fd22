"""Counts the tokens of texts, merging only what is not one token anyway.

A BPE vocabulary of whole words holds most words of a text as single entries.
Which entries a word of the same spelling really turns into as one token is
proved once, by encoding every entry alone.  A text is then split into words
as its tokenizer splits it; each word found among the proved entries counts
one, and only the others go through the merges, each spelling once per task.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changefold.llm.common import in_slices, table
from changefold.llm.vocabularies import byte_letters, spelled_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
MAX_TOKENS = 2048
# The vocabulary's own split pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters that every version of Unicode lower-cases, composes and splits alike.
_SETTLED = regex.compile("[\0-ɏ‐-‧]*+")
_REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's words, in its own spelling, that are one token when they stand alone."""
    words = (x.removesuffix(WORD_END) for x in tokenizer.get_vocab(with_added_tokens=False) if x.endswith(WORD_END))
    return [word for word in words if word and len(tokenizer.model.tokenize(word)) == 1]


class TokenCounter:
    """Counts tokens as the tokenizer's library does, without begin, end or added special tokens."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]) -> None:
        self._tokenizer = tokenizer
        special = (regex.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values())
        self._special = regex.compile("|".join(special) or "(?!)")
        self._whole = dict.fromkeys(whole, 1)
        self._letters = byte_letters()
        self._plain: dict[str, int] = {}
        self._spelled: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Back to the proved words, so that a task's memory stays bounded."""
        self._spelled = dict(self._whole)
        self._plain = {spelled_bytes(word).decode("utf-8", "surrogateescape"): 1 for word in self._whole}

    def _merged(self, spelled: str) -> int:
        n = self._spelled.get(spelled)
        if n is None:
            n = self._spelled[spelled] = len(self._tokenizer.model.tokenize(spelled))
        return n

    def _of_plain(self, word: str) -> int:
        n = self._plain.get(word)
        if n is None:
            n = self._plain[word] = self._merged("".join(self._letters[b] for b in word.encode()))
        return n

    def count(self, text: str) -> int:
        """The number of tokens of ``text``; special tokens spelled out in it count as such."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count, parts))

    def _count(self, text: str) -> int:
        if len(self._plain) + len(self._spelled) > 2 * len(self._whole) + _REMEMBERED:
            self._forget()
        if _SETTLED.fullmatch(text):
            words, size = WORDS.findall(text.lower()), self._of_plain
        else:
            normal = self._tokenizer.normalizer.normalize_str(text)
            words, size = [x for x, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)], self._merged
        return sum(n * size(word) for word, n in Counter(words).items())


def token_counts(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row of ``documents``.

    ``vocabulary`` is the JSON text of a tokenizer whose entries at a word's
    end carry ``</w>``.  Null and empty texts have no bytes and no tokens;
    rows are independent, so repeated ids give repeated rows.
    """
    whole = whole_tokens(Tokenizer.from_str(vocabulary))
    model = documents.sparkSession.sparkContext.broadcast((vocabulary, whole))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(Tokenizer.from_str(model.value[0]), model.value[1])

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [counter.count(x.as_py()) for x in batch.column(2)]
            return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())], names=["row_key", "n_bytes", "n_tokens"])

        yield from in_slices(each)(batches)

    whole_text = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).alias("row_key"), F.octet_length(whole_text).cast("long").alias("n_bytes"), whole_text.alias("text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return rows.mapInArrow(count, f"row_key {kind}, n_bytes long, n_tokens long").withColumnRenamed("row_key", key)


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of every document, and whether they are more than a context of ``MAX_TOKENS`` holds."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        counted = token_counts(table(spark, data_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
