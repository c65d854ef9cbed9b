"""URL allow and block rules that follow redirects and canonical links, using only DataFrame operations.

A blocked page is often reachable at other URLs. Redirects and canonical links group these
aliases into connected components, and each component's verdict is propagated to the
members that match no rule.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import attach, literal_table
from tallyhouse.llm.text import ascii_lower
from tallyhouse.llm.urls import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rule table for ``with_url_verdicts`` from a small list of (verdict, host, path) tuples."""
    return literal_table(spark, rules, "verdict string, host string, path string")


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to pages that have ``url`` and ``html``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins and is recorded in ``rule``; on a tie, allow takes precedence.
    A page with no matching rule is allowed if any alias is explicitly allowed, otherwise blocked if any is
    blocked, and otherwise allowed; ``alias_rule`` records the inherited rule. Aliases come from the
    pages' canonical links and meta refreshes and from ``redirects`` (``url``, ``target``), and need not
    appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null
    or empty HTML declares no aliases; long HTML is searched in full. Rules with a null field, an empty host or
    an unknown verdict are ignored. All rows are preserved, including duplicates; empty input gives empty output;
    and the added columns overwrite any of the same name.
    """
    rules = _clean_rules(rules)
    max_host_length = rules.agg(F.max(F.length("rule_host"))).first()[0] or 0
    edges = extract_declared_aliases(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "target"))
    edges = materialize(edges, "aliases").select(
        *(normalize_url(F.col(name)).alias(name) for name in ("url", "target"))
    )
    members = connected_components(edges, "url", "target").withColumnRenamed(
        "node", "url"
    )

    precedence = F.struct(
        (F.col("verdict") == ALLOW).alias("allows"), "rule", "verdict"
    )
    matched_members = _with_matching_rule(members, rules, max_host_length).where(
        "rule IS NOT NULL"
    )
    component_verdicts = matched_members.groupBy("component").agg(
        F.max(precedence).alias("inherited")
    )
    inherited = join_lookup(
        members, component_verdicts, ["component"], "inner"
    ).selectExpr("url AS address", "inherited")

    urls = _with_matching_rule(pages.select("url"), rules, max_host_length)
    url_verdicts = attach(
        urls, materialize(inherited, "aliases"), address=normalize_url(F.col("url"))
    ).withColumns(
        {
            "verdict": F.coalesce("verdict", "inherited.verdict", F.lit(ALLOW)),
            "alias_rule": F.when(F.col("rule").isNull(), F.col("inherited.rule")),
        }
    )
    return attach(pages, url_verdicts.drop("inherited"), url=F.col("url"))


def _clean_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK)
        & (F.col("host") != "")
        & F.col("path").isNotNull()
    )
    normalized_rules = valid_rules.select(
        ascii_lower(F.col("host")).alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
    )
    return materialize(normalized_rules.distinct(), "url-rules")


def _with_matching_rule(
    df: DataFrame, rules: DataFrame, max_host_length: int
) -> DataFrame:
    """Deduplicate rows and add each ``url``'s ``host``, ``path``, and best-matching ``rule`` and ``verdict``.

    Each URL is joined on its domain suffixes, then on only those path prefixes whose length matches
    a rule for that domain. This keeps the work per URL from growing with the number of rules.
    """
    parsed = df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    host_suffix = F.right("host", F.lit(max_host_length))
    depths = parsed.withColumn(
        "depth",
        F.explode(F.sequence(F.lit(1), F.regexp_count(host_suffix, F.lit(r"\.")) + 1)),
    )
    domains = depths.withColumn(
        "rule_host", F.expr("substring_index(host, '.', -depth)")
    )

    prefix_lengths = rules.select(
        "rule_host", F.length("rule_path").alias("length")
    ).distinct()
    prefixes = join_lookup(domains, prefix_lengths, ["rule_host"]).withColumn(
        "rule_path", F.left("path", "length")
    )
    matches = prefixes.join(rules, ["rule_host", "rule_path"], "left")
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy(parsed.columns).agg(
        F.max(F.when(F.col("verdict").isNotNull(), precedence)).alias("best")
    )
    return best_matches.select(*parsed.columns, "best.rule", "best.verdict")
