"""URL allowlists and blocklists, applied through Bloom filter cascades instead of joins.

A rule is a host and a path prefix. Each URL is expanded into the few candidate keys that a matching rule could have,
and the cascade is exact over the candidate keys of all URLs. Rule evaluation is then a single Spark SQL projection, so
it is unaffected by data skew, even if one host accounts for a third of the corpus.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    left,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from wearline.functions.sql import ident
from wearline.llm.bloom import BloomFilterCascade

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    bits_per_key: float = 10,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (such as ``example.com/en/``) and its ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's; a null path matches every path. The longest rule takes precedence,
    with ties broken by the longer host, and a rule listed with both verdicts blocks. Rules without a host or a known
    verdict are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. There is no length limit, duplicate rows are each
    evaluated, and either table may be empty. Other columns are passed through, except that any with the same name as
    an output column is replaced. ``pages`` is counted, then read twice, and must return the same URLs both times.
    """
    rules_df = rules.select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
    )
    rules_df = rules_df.filter(
        col("verdict").isin(ALLOW, BLOCK)
        & expr("host != '' AND NOT contains(host, '/')")
    )
    rules_df = rules_df.filter("left(path, 1) IN ('', '/')").withColumn(
        "key", concat("host", "path")
    )
    rule_stats = rules_df.selectExpr(
        "count(*) AS rules",
        "max(size(split(host, '[.]'))) AS labels",
        "collect_set(length(path)) AS lengths",
    ).first()
    max_labels = rule_stats.labels or 1
    path_lengths = sorted(rule_stats.lengths) or [0]

    def extract_url_part(group: int) -> Column:
        return coalesce(regexp_extract(ident(url_col), HOST_AND_PATH, group), lit(""))

    # The generator keeps the optimizer from parsing the URL again inside every lambda.
    url_parts = struct(
        _lower_ascii(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    parsed_df = pages.select(struct("*").alias("row"), inline(array(url_parts)))
    keys = _candidate_rule_keys(col("host"), col("path"), max_labels, path_lengths)
    max_keys = pages.count() * max_labels * len(path_lengths)
    blocklist_df = rules_df.filter(col("verdict") == BLOCK)
    rule_filter = BloomFilterCascade.of(
        rules_df.select("key"), parsed_df.select(explode(keys)), max_keys, bits_per_key
    )
    block_filter = BloomFilterCascade.of(
        blocklist_df.select("key"),
        rules_df.select("key"),
        rule_stats.rules,
        bits_per_key,
    )

    def build_sort_key(key: Column) -> Column:
        return struct(
            F.length(key), F.length(substring_index(key, "/", 1)), key.alias("rule")
        )

    best_match = array_max(
        transform(F.filter(keys, rule_filter.contains), build_sort_key)
    )["rule"]
    verdict = (
        when(isnull("rule"), default)
        .when(block_filter.contains(col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    output_cols = ["host", "path", "rule", "verdict"]
    passthrough_cols = [
        f"row.{ident(name)}"
        for name in pages.columns
        if name.lower() not in output_cols
    ]
    return (
        parsed_df.withColumn("rule", best_match)
        .withColumn("verdict", verdict)
        .select(*passthrough_cols, *output_cols)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rule_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Combine every host suffix of up to ``max_labels`` labels with every path prefix of the given lengths."""
    hosts = array_distinct(
        array(
            *(substring_index(host, ".", -count) for count in range(1, max_labels + 1))
        )
    )
    paths = array_distinct(
        transform(lit(path_lengths), lambda length: left(path, length))
    )
    return flatten(
        transform(
            paths,
            lambda prefix: transform(hosts, lambda suffix: concat(suffix, prefix)),
        )
    )
