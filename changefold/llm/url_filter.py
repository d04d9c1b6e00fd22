"""Allows or blocks URLs by a rule list, and by mined token rules where the list is silent.

The URLs that the list decides are labelled examples.  Each is a set of tokens
(parts of host, path and query) plus its verdict, and FP-growth finds the
token combinations that go with one verdict.  Combinations of enough support
and confidence become rules, indexed by their rarest token: a URL is compared
only with the rules under its own tokens.  URLs with equal token sets are
judged once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.common import settled, table


class UrlRule(NamedTuple):
    """A host with all its subdomains and a path prefix that starts with a slash."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

MAX_EXAMPLES = 500_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict="


def url_part(url: str, group: int) -> Column:
    """Host (1), path (2) or query (3) of a URL; empty where there is none or no ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _PARTS, group)


def url_host(url: str) -> Column:
    return F.translate(url_part(url, 1), _UPPER, _LOWER)


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """The distinct tokens of a URL; digits are folded, so page numbers do not make tokens of their own."""

    def tagged(tag: str, parts: Column) -> Column:
        folded = F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.regexp_replace(x, "[0-9]+", "0"))
        return F.transform(folded, lambda x: F.concat(F.lit(tag), x))

    labels = F.split(host, r"\.")
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(
        F.array_distinct(
            F.concat(
                tagged("top:", F.slice(labels, -1, 1)),
                tagged("host:", F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0)))),
                tagged("path:", F.split(path, "/")),
                tagged("query:", names),
            )
        )
    )


def mined_rules(examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations with one verdict: ``tokens, verdict, confidence, support, anchor``.

    ``examples`` has ``tokens`` and ``verdict``.  ``anchor`` is the rarest token.
    """
    items = examples.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT))).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    anchors = (
        rules.select("tokens", F.explode("tokens").alias("token"))
        .join(single, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("anchor"))
    )
    return rules.join(anchors, "tokens")


def judged_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = RULES,
    key: str = "page_id",
    url: str = "url",
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    default: str = "allow",
) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row.

    ``rule`` is the listed rule that decided, like ``example.net/en/``, or
    null.  Otherwise the mined rule with the highest confidence, then support,
    decides, and ``default`` where none fits.  Null URLs and those without
    ``://`` have an empty host and path.  At most about ``MAX_EXAMPLES``
    labelled URLs, chosen by a hash of the URL, are mined.
    """
    parsed = pages.select(
        F.col(key),
        url_host(url).alias("host"),
        url_part(url, 2).alias("path"),
        url_part(url, 3).alias("query"),
        F.xxhash64(url).alias("draw"),
    )
    host, path = F.col("host"), F.col("path")
    parsed = parsed.withColumns(
        {
            "rule": listed_rule(host, path, rules, lambda r: r.host + r.path),
            "listed": listed_rule(host, path, rules, lambda r: r.verdict),
            "tokens": url_tokens(host, path, F.col("query")),
        }
    )
    labelled = parsed.where("listed is not null")
    share = min(1.0, MAX_EXAMPLES / max(1, labelled.count()))
    drawn = labelled.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000))
    mined = settled(mined_rules(drawn.select("tokens", F.col("listed").alias("verdict")), min_support, min_confidence), "url-rules")

    kinds = parsed.where("listed is null").select("tokens").distinct()
    index = mined.select(F.col("anchor").alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    judged = (
        kinds.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "needed", "verdict"))["verdict"].alias("learned"))
    )
    # Stored, so that the join can split a token set that very many URLs have.
    return parsed.join(settled(judged, "url-verdicts"), "tokens", "left").select(
        key, "host", "path", "rule", F.coalesce("listed", "learned", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judged_urls(table(spark, data_dir, "pages"))
