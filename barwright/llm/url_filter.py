"""Allow or block URLs by host and path rules, without joining the pages to the rules.

Each URL is expanded into candidate keys, one for every rule that could match it. A Bloom filter
cascade built over all candidate keys in the corpus gives an exact test of which keys are rules,
and a second cascade identifies the blocking rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import urls
from barwright.llm.bloom_cascade import MAX_BITS, build_cascade
from barwright.llm.expressions import ascii_lower, let, large_literal
from barwright.session import checkpoint

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for ``filter_urls`` from a short list of (verdict, host, path) tuples."""
    entries = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rule_array = large_literal(
        entries, "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bits: int = MAX_BITS
) -> DataFrame:
    """Match each row's ``url`` against the rules and add ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. ``rule`` is the host and path of the longest match, with
    ties going to the longer host. If nothing matches, ``rule`` is null and the verdict is
    ``default``. This includes null URLs and URLs without ``://``, whose host and path are empty.

    Rules with no host or an unknown verdict are ignored. A rule with no path matches every path,
    and a rule listed with both verdicts blocks. ``pages`` is read three times and must not change
    between reads.
    """
    valid_rules = checkpoint(_normalize_rules(rules))
    # A shape is a (host label count, path length) pair, so the number of rows collected is bounded.
    shapes = [
        row.asDict()
        for row in valid_rules.select("labels", "length").distinct().collect()
    ]
    parsed = pages.withColumns(
        {"host": urls.extract_host(F.col("url")), "path": urls.path(F.col("url"))}
    )
    candidates = _candidate_rule_keys(F.col("host"), F.col("path"), shapes)

    rule_cascade = build_cascade(
        valid_rules, parsed.select(F.explode(candidates).alias("key")), max_bits
    )
    block_cascade = build_cascade(
        valid_rules.filter(F.col("verdict") == BLOCK), valid_rules, max_bits
    )

    def get_verdict(rule: Column) -> Column:
        rule_verdict = F.when(block_cascade.contains(rule), BLOCK).otherwise(ALLOW)
        return F.when(rule.isNull(), default).otherwise(rule_verdict)

    def get_priority(key: Column) -> Column:
        host = F.substring_index(key, "/", 1)
        return F.struct(F.length(key), F.length(host), key.alias("key"))

    longest_match = F.array_max(
        F.transform(F.filter(candidates, rule_cascade.contains), get_priority)
    )["key"]
    return parsed.withColumn("rule", longest_match).withColumn(
        "verdict", let(F.col("rule"), get_verdict)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``key``, ``verdict``, host ``labels`` count and path ``length``."""
    host = ascii_lower(F.col("host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & host.rlike(r"\A[^/]+\z")
    )
    return valid_rules.select(
        F.concat(host, path).alias("key"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("length"),
    )


def _candidate_rule_keys(
    host: Column, path: Column, shapes: list[dict[str, int]]
) -> Column:
    """Return an array with the only rule key of each shape that could match the URL."""

    def build_key(shape: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return F.concat(domain, F.left(path, shape["length"]))

    return F.transform(
        large_literal(shapes, "ARRAY<STRUCT<labels: INT, length: INT>>"), build_key
    )
