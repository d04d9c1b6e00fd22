"""Text operators against brute-force versions and round trips, on small rows with odd ones among them."""

from __future__ import annotations

import gzip
import os

import numpy as np
from pyspark.sql import functions as F

from changefold.llm import byte_bpe, warc
from changefold.llm.binary_fuse import build
from changefold.llm.decontamination import benchmark_overlaps, uncontaminated
from changefold.llm.exact_dedup import copy_groups, stored_half, without_copies
from changefold.llm.language_id import identified_languages
from changefold.llm.near_duplicates import near_duplicate_groups, without_near_copies
from changefold.llm.quality import good_documents, judged_documents
from changefold.llm.url_filter import judged_urls

DOCS = "doc_id long, text string"


def test_fuse_filter_has_no_false_negatives():
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        assert build(keys).may_contain(keys).all()


def test_equal_texts_keep_the_largest_id(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "A"), (7, "a"), (7, "a"), (None, "b")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit("an extra column with a clashing name"))
    groups = {(r["keep_id"], r["n_rows"]) for r in copy_groups(docs, stored_half()).collect()}
    assert groups == {(7, 4), (3, 2), (5, 2)}
    kept = without_copies(docs, stored_half())
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 6, 7]
    assert without_copies(docs.limit(0), stored_half()).count() == 0


def test_near_copies_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = [random.choice(5000, 120) for _ in range(6)]
    rows = [(900, None), (901, " "), (902, "one"), (903, "ONE")]
    for i in range(90):
        words = base[i % 6].copy()
        words[random.integers(0, 120, i % 5)] = -i
        rows.append((i, " ".join(map(str, words))))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and 100 * len(x & y) >= 90 * len(x | y)]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS), words=3, percent=90).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}


def test_benchmark_windows_are_found_with_their_places(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "é, " + item.upper().replace(" ", " - ") + "!"), (2, item[:40]), (3, None), (4, "x SHORT item y")]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_overlaps(spark.createDataFrame(docs, DOCS), items).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in (1, 2, 3, 4)] == [
        (12, 11, ["7"]), (8, 0, []), (0, 0, []), (4, 2, ["8"])
    ]
    start, end = found[1]["spans"][0]
    assert docs[0][1][start:end].startswith("ONE - TWO") and docs[0][1][start:end].endswith("ELEVEN")


def test_a_benchmark_in_many_parts_gives_the_same_overlaps(spark):
    random = np.random.default_rng(9)
    items = [(i, " ".join(map(str, random.choice(50, 14)))) for i in range(12)]
    docs = [(i % 20, f"é {items[i % 12][1]} - {items[i % 7][1][:25]} x {items[i % 5][1]}") for i in range(30)] + [(40, None), (41, "none")]
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    whole, split = (sorted(map(tuple, benchmark_overlaps(*tables, **size).collect())) for size in ({}, {"part_bytes": 500}))
    assert len(whole) == 32 and sum(r[2] > 0 for r in whole) == 30
    assert split == whole


def test_chunked_encoding_equals_whole_encoding(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    bpe = byte_bpe.ByteBpe(spark, ranks)
    texts = ["it's  a\n\n test 12 é中 " * 30, "x" * 900, "", None, " " * 500, "a b " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    chunked = bpe.encode(docs, chunk=100, overlap=40)
    assert sorted(map(tuple, chunked.collect())) == sorted(map(tuple, bpe.encode_whole(docs).collect()))
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(chunked).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_archives_give_back_their_pages(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/\r\nb", "x" * 200), (2, None, "x" * 200), (3, "u", None)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, f"{scratch}/warc"), f"{scratch}/warc").collect()
    assert all(r["problem"] is None for r in rows)
    assert {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows} == {
        ("1", "response", None, 200), ("2", "revisit", "1", 200), ("3", "response", None, 0)
    }


def test_archives_are_read_in_parallel_and_damage_is_reported(spark, scratch):
    folder = f"{scratch}/warc"
    pages = spark.range(160).selectExpr("id as page_id", "concat('http://a/', id) as url", "repeat(id, 50) as html").repartition(16)
    manifest = warc.write_archives(pages, folder)
    assert manifest.count() == 16
    tasks = warc.read_archives(manifest, folder).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 160
    # Damaged on purpose for the test: one archive cut short, and one payload replaced by another of its length.
    cut, changed = [r["path"] for r in manifest.limit(2).collect()]
    with open(cut, "r+b") as file:
        file.truncate(os.path.getsize(cut) - 20)
    with open(changed, "rb") as file:
        records = list(warc.members(file))
    with open(changed, "wb") as file:
        for i, raw in enumerate(records):
            file.write(gzip.compress(raw[:-5] + b"?" + raw[-4:] if i == 0 else raw))
    problems = [r["problem"] for r in warc.read_archives(manifest, folder).where("problem is not null").collect()]
    assert sorted(p.rpartition(": ")[2] for p in problems) == ["payload digest", "the archive ends inside a record"]


def test_every_language_is_learned_however_many_there_are(spark):
    # Made-up languages for the test, each with a few words of its own.
    random = np.random.default_rng(11)
    words = {f"l{i:03}": ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(6)] for i in range(600)}
    rows = [(i, " ".join(random.permutation(words[lang])), lang) for i, lang in enumerate([*words] * 3)]
    docs = spark.createDataFrame([*rows, (5000, "123", None), (5001, None, "l001")], DOCS + ", lang string")
    learned = docs.where("doc_id < 1200")
    for block in (250, 1000):
        found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identified_languages(docs, learned, block=block).collect()}
        assert len(found) == len(rows) + 2 and found[5000] == found[5001] == ("und", 0.0)
        assert all(found[i][0] == lang for i, _, lang in rows)


def test_stages_keep_rows_without_an_id_and_columns_with_helper_names(spark):
    random = np.random.default_rng(6)
    texts = [" ".join(random.choice(["sun", "moon", "star", "sky", "cloud", "rain"], 40)) for _ in range(12)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, texts[0], "x", 0), (3, texts[3], "x", 3)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, digest long")
    for name in ("id", "text_key", "row", "component_id", "kept", "__digest"):
        docs = docs.withColumn(name, F.lit(name))
    items = spark.createDataFrame([(1, texts[5])], "item_id long, text string")
    trusted = spark.range(12).withColumnRenamed("id", "doc_id")
    stages = {
        14: good_documents(docs, trusted),
        12: without_copies(docs, stored_half()),
        13: uncontaminated(docs, items),
    }
    for n, kept in stages.items():
        assert kept.columns == docs.columns and kept.count() == n
    near = without_near_copies(docs)
    assert near.columns == docs.columns and near.where("doc_id is null").count() == 1


def test_listed_rules_decide_by_the_longest_fit(spark):
    urls = ["http://EXAMPLE.net/en/1", "http://a.net/x", "http://a.org/fr/", "badnet/", None]
    found = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r["page_id"]: r["rule"] for r in found} == {0: "example.net/en/", 1: "net/", 2: "org/fr/", 3: None, 4: None}


def test_clean_texts_of_a_language_with_few_trusted_ones_stay(spark):
    # Made-up words for the test: 300 trusted texts of one language, 8 of another.
    random = np.random.default_rng(5)
    letters = {"aa": list("abcdefghij"), "bb": list("klmnopqrst")}
    words = {lang: ["".join(random.choice(x, random.integers(2, 8))) for _ in range(80)] for lang, x in letters.items()}
    langs = ["aa"] * 300 + ["bb"] * 48
    rows = [(i, " ".join(random.choice(words[lang], 60)), lang) for i, lang in enumerate(langs)]
    junk = [(1000 + i, "".join(random.choice(list("0123456789#%&"), 300)), "bb") for i in range(5)]
    docs = spark.createDataFrame(rows + junk, DOCS + ", lang string")
    judged = judged_documents(docs, spark.range(308).withColumnRenamed("id", "doc_id")).collect()
    assert len(judged) == len(rows + junk)
    assert {r["doc_id"] for r in judged if not r["kept"] and r["lang"] == "bb"} == {i for i, _, _ in junk}


def test_every_language_has_its_own_threshold(spark):
    # Made-up language names and texts for the test: one trusted text each.
    rows = [(i, f"{i % 7} " * (1 + i % 5) + str(i), f"l{i:04}") for i in range(1100)]
    judged = judged_documents(spark.createDataFrame(rows, DOCS + ", lang string"), spark.range(1100).withColumnRenamed("id", "doc_id"))
    assert judged.where("threshold = perplexity and kept").count() == 1100
