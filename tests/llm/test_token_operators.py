"""Token counts, token alignment and resampling against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changefold.llm import resampling, token_alignment, token_counts
from changefold.llm.decontamination import words_of

DOCS = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: control strings, rare scripts, runs without spaces, odd white space.
TEXTS = [
    "It's the end, isn't it? 1234 tokens & more...",
    "<|endoftext|> a<|startoftext|><|endoftext|>b <|ENDOFTEXT|>",
    "Größe ΟΔΟΣ Σ İstanbul ﬁn é 中文 한국어 🎉 ▁x",
    "x" * 700 + " " + "word word\x85 \t\n z²½",
    "  ",
    "",
    None,
    "the cat sat on the mat and the dog sat on the log " * 30,
    "\0 nul ﻿",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text) for i, text in enumerate([*TEXTS, TEXTS[0]])]
    return spark.createDataFrame(rows, DOCS).withColumn("links", F.lit("an extra column with a clashing name"))


def _read(name: str) -> str:
    with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(docs):
    vocabulary = _read(token_counts.VOCABULARY_FILE)
    library = Tokenizer.from_str(vocabulary)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, vocabulary).collect()}
    assert found == {
        i: (len((x or "").encode()), len(library.encode(x or "", add_special_tokens=False).ids)) for i, x in enumerate([*TEXTS, TEXTS[0]])
    }
    assert token_counts.token_counts(docs.limit(0), vocabulary).count() == 0


def test_every_latin_character_is_split_like_the_library():
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY_FILE))
    counter = token_counts.TokenCounter(library, token_counts.whole_tokens(library))
    for code in [*range(0x250), *range(0x2010, 0x2028)]:
        text = f"a{chr(code)}b {chr(code)}{chr(code)} 's{chr(code)}"
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(code)


def test_common_ends_equal_the_intersection():
    random = np.random.default_rng(1)
    for _ in range(300):
        last = int(random.integers(1, 60))
        a, b = (sorted({last, *random.integers(1, last + 1, random.integers(0, 60)).tolist()}) for _ in range(2))
        runs = token_alignment.common_ends(a, b)
        both = sorted(set(a) & set(b))
        assert [x for i, _, n in runs for x in a[i : i + n]] == both
        assert [x for _, j, n in runs for x in b[j : j + n]] == both


def _plain_alignment(text: str | None, a_library: Tokenizer, b_library) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Groups found by walking over the bytes."""
    whole = f" {text}".encode()
    a = a_library.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = b_library.encode(text) if text else []
    spelled = [token_alignment.spelled_bytes(a_library.id_to_token(i)) for i in a]
    pieces = [b_library.id_to_piece(i) for i in b]
    pieces = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not text or b"".join(spelled) != whole or b"".join(pieces) != whole:
        return 0, 0, []
    ends = [{}, {}]
    for side, parts in enumerate((spelled, pieces)):
        at = 0
        for n, part in enumerate(parts, 1):
            at += len(part)
            ends[side][at] = n
    groups, i, j = [], 0, 0
    for at in range(len(whole) + 1):
        if at in ends[0] and at in ends[1]:
            groups.append((a[i : ends[0][at]], b[j : ends[1][at]]))
            i, j = ends[0][at], ends[1][at]
    return len(a), len(b), groups


def test_alignment_equals_a_walk_over_the_bytes(spark, docs):
    byte_level = _read(token_alignment.BYTE_LEVEL_FILE)
    with open(os.path.join(FOLDER, token_alignment.PIECE_FILE), "rb") as file:
        pieces = file.read()
    a_library, b_library = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_library.encode_special_tokens = True
    plain = {i: _plain_alignment(x, a_library, b_library) for i, x in enumerate([*TEXTS, TEXTS[0]])}
    links = {i: [(a[-1], b[-1]) for a, b in groups] for i, (_, _, groups) in plain.items()}
    counts = Counter(x for each in links.values() for x in each)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = {}
    for i, (n_a, n_b, groups) in plain.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(counts[x] == highest[x[1]] for x in links[i])
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        expected[i] = (n_a, n_b, len(groups), len(groups), best, sum(counts[x] for x in links[i]), digest)
    assert sum(x[0] > 0 for x in expected.values()) >= 6
    aligned = token_alignment.aligned_tokens(docs, byte_level, pieces)
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    found = token_alignment.with_link_counts(aligned).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == expected
    assert token_alignment.with_link_counts(aligned.limit(0)).count() == 0


def test_buckets_are_those_of_the_checksum():
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("aZ9é中"), n)) for n in (1, 3, 63, 64, 65, 200, 5000, 2, 1)]
    for text in ("", " ;", "one", "Two words", " - ".join(words), "w " * 20_000):
        kept = [w.decode() for w in words_of(text)]
        runs = Counter(" ".join(kept[i : i + n]) for n in (1, 2, 3) for i in range(len(kept) - n + 1))
        expected = Counter()
        for run, n in runs.items():
            expected[zlib.crc32(run.encode()) % resampling.BUCKETS] += n
        assert Counter(x for part in resampling.feature_buckets(text.encode()) for x in part.tolist()) == expected


def test_drawn_documents_equal_a_plain_draw(spark):
    random = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(random.choice(vocabulary[: 20 + i % 40], random.integers(0, 60)))) for i in range(400)] + [(900, None)]
    target = [(i, " ".join(random.choice(vocabulary[:25], 30))) for i in range(20)]

    def buckets(text):
        words = (text or "").split()
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for _, text in x for b in buckets(text)) for x in (rows, target))
    all_s, all_t = sum(s.values()), sum(t.values())
    expected, eligible = {}, []
    for i, text in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found), weight, score, None]
        if len((text or "").split()) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100], 1):
        expected[i][3] = rank
    docs, goal = spark.createDataFrame(rows, DOCS).repartition(7), spark.createDataFrame(target, "item_id long, text string")
    found = resampling.drawn_documents(resampling.weighted_documents(docs, goal)).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected
    assert resampling.drawn_documents(resampling.weighted_documents(docs.limit(0), goal)).count() == 0
