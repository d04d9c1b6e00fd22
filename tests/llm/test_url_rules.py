"""Mined URL rules against every token combination counted in plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from changefold.llm.url_filter import UrlRule, judged_urls

RULES = (UrlRule("block", "spam.test"), UrlRule("allow", "good.test"), UrlRule("allow", "spam.test", "/help/"))


def tokens(host: str, parts: list[str]) -> list[str]:
    *names, top = host.split(".")
    return sorted({f"top:{top}", *(f"host:{x}" for x in names), *(f"path:{x}" for x in parts)})


def test_unlisted_urls_follow_the_best_mined_rule(spark):
    # Made-up hosts and paths; "help" overrides the block of its host, and good hosts hold only docs and help.
    random = np.random.default_rng(5)
    hosts = ["spam.test", "a.spam.test", "good.test", "other.example", "shop.example", "new.test"]
    words = ["casino", "docs", "help", "bonus", "news"]
    drawn = [str(h) for h in random.choice(hosts, 400)]
    urls = [(h, [str(x) for x in random.choice(words[1:3] if h == "good.test" else words, 2)]) for h in drawn]
    support, confidence = 0.05, 0.7

    def listed(host, parts):
        if host.endswith("spam.test"):
            return "allow" if parts[0] == "help" else "block"
        return "allow" if host == "good.test" else None

    examples = [(tokens(h, p), listed(h, p)) for h, p in urls if listed(h, p)]
    seen, with_verdict = Counter(), Counter()
    for held, verdict in examples:
        for size in range(1, len(held) + 1):
            for part in combinations(held, size):
                seen[part] += 1
                with_verdict[part, verdict] += 1
    mined = [
        (n / seen[part], n / len(examples), list(part), verdict)
        for (part, verdict), n in with_verdict.items()
        if n >= support * len(examples) and n / seen[part] >= confidence
    ]

    def expected(host, parts):
        fitting = [r for r in mined if set(r[2]) <= set(tokens(host, parts))]
        return listed(host, parts) or (max(fitting)[3] if fitting else "unsure")

    rows = [(i, f"https://{h}/{'/'.join(p)}") for i, (h, p) in enumerate(urls)]
    odd = [(1000, None), (1001, "no address"), (1002, ""), (1003, "https://"), rows[0]]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string")
    found = judged_urls(pages, RULES, min_support=support, min_confidence=confidence, default="unsure").collect()
    assert len(found) == len(rows) + len(odd)
    verdicts = {r["page_id"]: r["verdict"] for r in found}
    assert {i: verdicts[i] for i in range(len(urls))} == {i: expected(*url) for i, url in enumerate(urls)}
    unlisted = {expected(h, p) for h, p in urls if not listed(h, p)}
    assert {"block", "allow"} <= unlisted
    assert {verdicts[i] for i in range(1000, 1004)} == {"unsure"}
