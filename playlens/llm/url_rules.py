"""Allow or block URLs by given rules, and by rules mined from the URLs these decide.

A given rule names a host and the beginning of a path; it fits the host and its
subdomains, and the longest rule that fits decides.  URLs decided this way are the
examples: FP-growth finds combinations of URL tokens that nearly always go with one
verdict.  Every other URL is looked up in an inverted index from tokens to these mined
rules, and the most confident rule whose tokens it has all decides.

Tokens that no example tells apart, such as the words of one long path, are mined as one:
a rule holds for each of them alike, and their combinations need not be listed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.storage import stored
from playlens.operators.sizing import broadcast_if_small

LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.9
LEAST_EXAMPLES = 5


class Rule(NamedTuple):
    """``host/path`` and the verdict for URLs that it fits."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host, marked by a dot, and words of the path, marked by a slash."""
    of_host = F.transform(F.filter(F.split(host, r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("."), t))
    of_path = F.transform(F.filter(F.split(path, r"[^\p{L}\p{N}]+"), lambda t: t != ""),
                          lambda t: F.concat(F.lit("/"), t))
    return F.array_distinct(F.concat(of_host, of_path))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct(length, rule, verdict)``, or null."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                        F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def token_classes(examples: DataFrame) -> DataFrame:
    """``(token, class)``: tokens that occur in the same rows of ``examples(tokens)`` share a class.

    A class is named by its first token.
    """
    row = F.xxhash64(F.array_sort("tokens"))
    return (
        examples.select("tokens").distinct().select(row.alias("a"), F.hash("tokens").alias("b"), F.explode("tokens").alias("token"))
        .groupBy("token").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor(F.xxhash64("a", "b")).alias("b"))
        .groupBy("n", "a", "b").agg(F.collect_list("token").alias("tokens"))
        .select(F.explode("tokens").alias("token"), F.array_min("tokens").alias("class"))
    )


def in_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with their distinct classes in place of ``tokens``; unknown tokens are left out."""
    keys = [c for c in rows.columns if c != "tokens"]
    return (rows.withColumn("token", F.explode("tokens")).drop("tokens")
            .join(broadcast_if_small(classes, 1_000_000), "token")
            .groupBy(*keys).agg(F.collect_set("class").alias("tokens")))


def _frequent(examples: DataFrame, support: float) -> DataFrame:
    """``(tokens, verdict, own, support)``: combinations in enough of one verdict's ``own`` examples."""
    sizes = {r["verdict"]: r["count"] for r in examples.groupBy("verdict").count().collect()}
    # Fewer examples than this prove nothing, however rare their verdict is.
    least = min(LEAST_EXAMPLES, math.ceil(support * sum(sizes.values())))
    found = examples.sparkSession.createDataFrame([], "tokens ARRAY<STRING>, verdict STRING, own BIGINT, support DOUBLE")
    for verdict, size in sorted(sizes.items()):
        needed = max(least, math.ceil(support * size))
        model = FPGrowth(itemsCol="tokens", minSupport=(needed - 0.5) / size).fit(
            examples.where(F.col("verdict") == verdict))
        found = found.union(model.freqItemsets.select(
            F.array_sort("items"), F.lit(verdict), "freq", F.col("freq") / size))
    return stored(found, "url-combinations")


def _counted(combinations: DataFrame, examples: DataFrame) -> DataFrame:
    """``(tokens, total)``: how many of all examples have each combination."""
    kinds = stored(examples.groupBy(F.array_sort("tokens").alias("has")).count(), "url-kinds")
    token_counts = kinds.select(F.explode("has").alias("token"), "count").groupBy("token").agg(
        F.sum("count").alias("uses"))
    # Looked up by its rarest token alone, a combination meets the fewest examples.
    index = (combinations.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
             .join(token_counts, "token").groupBy("tokens").agg(F.min(F.struct("uses", "token")).alias("rarest"))
             .select("tokens", F.col("rarest.token").alias("token")))
    return (kinds.select("has", "count", F.explode("has").alias("token"))
            .join(broadcast_if_small(index, 100_000), "token")
            .where(F.size(F.array_except("tokens", "has")) == 0)
            .groupBy("tokens").agg(F.sum("count").alias("total")))


def mine_rules(
    examples: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` from ``examples(tokens, verdict)``.

    Mined are combinations in at least the share ``support`` of one verdict's examples,
    so a rare verdict has rules too, if at least the share ``confidence`` of all examples
    with the combination have that verdict.  A combination is left out if a part of it
    is as confident a rule for the same verdict.
    """
    frequent = _frequent(examples, support)
    rules = (frequent.join(_counted(frequent, examples), "tokens")
             .select("tokens", "verdict", (F.col("own") / F.col("total")).alias("confidence"), "support")
             .where(F.col("confidence") >= confidence))
    rules = stored(rules, "url-rules")
    # A rule is known by each combination with one token less; a chain of such steps leads to any part.
    parts = rules.select("verdict", F.col("confidence").alias("of_part"), F.col("tokens").alias("part"))
    less = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).select(
        "tokens", "verdict", "confidence", F.array_remove("tokens", F.col("token")).alias("part"))
    needless = (less.join(parts, ["verdict", "part"]).where("of_part >= confidence")
                .select("tokens", "verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
    support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rule`` is the given rule that decides, else null; then the mined rules decide,
    the most confident first, then the most frequent among
    their verdict's examples, then the verdict that comes
    last in the alphabet; and ``default``, if none fits.  Null URLs and URLs without
    ``://`` have an empty host and path and get the default.  Repeated rows get equal
    results.  An empty table gives an empty result.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("given", deciding_rule(F.col("host"), F.col("path"), rules)))
    parsed = stored(parsed, "urls")
    tokens = url_tokens(F.col("host"), F.col("path")).alias("tokens")
    decided = parsed.where("given IS NOT NULL").groupBy("host", "path", "given.verdict").count().select(
        "host", "path", "verdict", "count", tokens)
    classes = stored(token_classes(decided), "url-token-classes")
    examples = stored(in_classes(decided, classes).select(
        "tokens", "verdict", F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("col"), "url-examples")
    mined = stored(mine_rules(examples, support, confidence), "url-rules")

    index = mined.select(F.explode("tokens").alias("token"), F.col("tokens").alias("all"),
                         F.size("tokens").alias("n"), "verdict", "confidence", "support")
    open_urls = parsed.where("given IS NULL").select("host", "path").distinct().select("host", "path", tokens)
    found = (
        in_classes(open_urls, classes).select("host", "path", F.explode("tokens").alias("token"))
        .join(broadcast_if_small(index, 100_000), "token")
        .groupBy("host", "path", "all", "n", "verdict", "confidence", "support").count()
        .where("count = n")
        .groupBy("host", "path").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
        .select("host", "path", F.col("best.verdict").alias("mined"))
    )
    return (
        parsed.where("given IS NOT NULL")
        .select("page_id", "host", "path", F.col("given.rule").alias("rule"), F.col("given.verdict").alias("verdict"))
        .union(parsed.where("given IS NULL").join(found, ["host", "path"], "left")
               .select("page_id", "host", "path", F.lit(None).cast("string"),
                       F.coalesce("mined", F.lit(default))))
    )
