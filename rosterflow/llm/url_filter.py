"""URL filtering based on allow/block rules and host reputation in the link graph. Everything runs in the JVM.

Trust propagates from trusted hosts along outgoing links (TrustRank: Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates from blocked hosts to the hosts that link to them (Anti-TrustRank: Krishnan and Raj, 2006).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.corpus import ascii_lower
from rosterflow.llm.propagation import TOLERANCE, personalised_pagerank
from rosterflow.operators.joins import lookup_join
from rosterflow.storage import Scratch, materialize

# A rule is a host followed by a path prefix. It also matches the host's subdomains.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Words that mark a host name as gambling, adult, pharmacy, advertising or link spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# A host is blocked if its distrust reaches both this fraction of trust + distrust and this multiple of the mean distrust.
BLOCKED_FRACTION_THRESHOLD = 0.8
MIN_RELATIVE_DISTRUST = 0.1

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_ANCHOR_PATTERN = r"(?i)<a\s[^<>]*"
_ABSOLUTE_HREF_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|sponsored|ugc)\b"""


def match_rules(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the longest matching ``rule`` and its ``verdict`` (null if unmatched).

    A URL that is null or has no ``://`` gets an empty host and path. Ties in rule length go to the longer host.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    url_parts = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col(
            "path"
        ).startswith(slash + path_prefix)
        return F.when(
            is_match,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )

    longest_first = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    best_match = F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return url_parts.withColumn("found", best_match).select(
        *url_parts.columns, "found.*"
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return edges from ``host`` to a different ``target`` host, with the number of linking pages as ``weight``.

    Links in comments and scripts are ignored, as are those marked ``nofollow``, ``sponsored`` or ``ugc``.
    """
    anchors = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(_ANCHOR_PATTERN),
        0,
    )
    outbound = F.filter(
        anchors, lambda tag: tag.contains("//") & ~tag.rlike(_NOFOLLOW_PATTERN)
    )
    targets = F.array_distinct(
        F.transform(
            outbound,
            lambda tag: ascii_lower(F.regexp_extract(tag, _ABSOLUTE_HREF_PATTERN, 1)),
        )
    )
    host = ascii_lower(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1))
    links = pages.select(host.alias("host"), F.explode(targets).alias("target"))
    external_links = links.where("host != '' AND target != '' AND host != target")
    return external_links.groupBy("host", "target").agg(F.count("*").alias("weight"))


def select_seed_hosts(
    rule_matches: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Select seed hosts from the output of ``match_rules``, returning ``host`` and ``trusted``.

    A host is a blocked seed if its name contains a blocked word or rules block most of its pages. Otherwise it is a
    trusted seed if rules allow more of its pages than they block.
    """
    verdict_counts = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in ("allow", "block")
    )
    hosts = (
        rule_matches.where("host != ''")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), *verdict_counts)
    )
    word_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    is_blocked = F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])") | (
        2 * F.col("block") > F.col("pages")
    )
    return hosts.where(is_blocked | (F.col("allow") > F.col("block"))).select(
        "host", (~is_blocked).alias("trusted")
    )


def score_hosts(
    links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``blocked`` for every host reached by propagation from the seeds.

    Seeds keep their label, and a seed labelled both ways is blocked. Ranks have converged when their total change in
    one iteration is less than ``tolerance`` times the minimum distrust that can block a host.
    """
    with Scratch() as scratch:
        links = scratch.keep(
            links.select("host", "target", "weight").dropna(), "host-links"
        )
        seeds = scratch.keep(
            seeds.dropna().groupBy("host").agg(F.bool_and("trusted").alias("trusted")),
            "seeds",
        )
        forward_edges = links.select(
            F.lit("trust").alias("graph"),
            F.col("host").alias("node"),
            "target",
            "weight",
        )
        edges = forward_edges.union(
            links.select(F.lit("distrust"), "target", "host", "weight")
        )
        graph = F.when(F.col("trusted"), "trust").otherwise("distrust").alias("graph")
        seed_weights = seeds.select(
            graph, F.col("host").alias("node"), F.lit(1).alias("weight")
        )
        node_count = (
            edges.select("node").union(seed_weights.select("node")).distinct().count()
        )
        # Bound the sum of all changes, since many small ones can accumulate at one host in a later iteration.
        ranks = personalised_pagerank(
            edges,
            seed_weights,
            tolerance=tolerance * MIN_RELATIVE_DISTRUST / max(node_count, 1),
        )

        hosts = (
            ranks.groupBy(F.col("node").alias("host"))
            .pivot("graph", ["trust", "distrust"])
            .sum("rank")
            .fillna(0.0)
        )
        trust = F.col("trust")
        distrust = F.col("distrust")
        meets_min_distrust = distrust * hosts.count() >= MIN_RELATIVE_DISTRUST
        should_block = meets_min_distrust & (
            distrust >= BLOCKED_FRACTION_THRESHOLD * (trust + distrust)
        )
        scored = hosts.join(seeds, "host", "left").withColumn(
            "blocked", F.coalesce(~F.col("trusted"), should_block)
        )
        return materialize(scored.drop("trusted"), "host-ratings")


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    seeds: DataFrame | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the ``match_rules`` columns with a ``verdict`` for every page, plus its host's ``trust`` and ``distrust``.

    If no rule matches, the host's score determines the verdict; unscored and empty hosts are allowed. ``seeds``
    defaults to the result of ``select_seed_hosts``. Each input row yields one output row, regardless of its id. A null
    ``html`` has no links, and other columns are ignored.
    """
    rule_matches = match_rules(pages, rules)
    seeds = (
        select_seed_hosts(rule_matches)
        if seeds is None
        else seeds.select("host", "trusted")
    )
    host_scores = score_hosts(host_links(pages), seeds, tolerance)
    scored = lookup_join(
        rule_matches, host_scores, ["host"], "left", spread_by="page_id"
    ).fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked"), "block").otherwise("allow")
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
