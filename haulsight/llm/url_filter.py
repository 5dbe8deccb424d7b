"""Judging URLs by rules and, where no rule fits, by their host's place in the link graph. Built-in functions only.

Trust flows from trusted hosts along their links, as personalised PageRank (Gyöngyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust flows from blocked hosts against their links, to those that point at them (Krishnan and
Raj, "Web Spam Detection with Anti-Trust Rank", 2006). A host cannot be harmed by who links to it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.rows import unpack_rows, left_join_lookup
from haulsight.llm.urls import extract_host, lower_ascii, extract_path
from haulsight.operators.joins import skew_join
from haulsight.session import materialize, short_lived_tables

ALLOW, BLOCK = "allow", "block"

# Comments, scripts and anchors that the page does not vouch for are matched first, with an empty group, to skip them.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)??rel\s*+=\s*+(?:["'][^"'<>]*?)?\b(?:nofollow|ugc|sponsored)\b"""
    r"""|a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class UrlRule:
    """Fits the URLs of `host` and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, got {self.verdict!r}"
            )


@dataclass(frozen=True)
class PropagationConfig:
    """A host keeps what reaches it and passes `damping` times as much on, for at most `steps` links.

    Scores are in units of one seed. A host is blocked if its distrust is at least `min_distrust` and makes up at least
    `min_distrust_share` of its trust and distrust together. Rules make a host a seed only if they give one verdict to
    more than `seed_share` of its pages, so that blocking one folder does not block the rest of a site.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.001
    min_distrust_share: float = 0.75
    seed_share: float = 0.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Every row of `pages(url, html)` with `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    The longest rule that fits gives `rule` and `verdict`; of two equal ones, the one that blocks. Other URLs get the
    verdict of their host, and hosts that no seed reaches are allowed. A host whose pages the rules mostly allow, or
    mostly block, is a seed by that share; `seeds(host, trust, distrust)` adds host lists of any length.

    A null URL, or one without `://`, has an empty host and path, takes no part in the graph and is allowed. Null html
    has no links. Repeated rows are each judged, and columns named like the new ones are replaced.
    """
    located = pages.select(
        extract_host("url").alias("host"), extract_path("url").alias("path"), "html"
    )
    ruled = _match_longest_rule(rules)["verdict"]

    def seed(verdict: str) -> Column:
        share = F.avg(ruled.eqNullSafe(verdict).cast("double"))
        return F.when(share > propagation.seed_share, share)

    all_seeds = located.groupBy("host").agg(
        seed(ALLOW).alias("trust"), seed(BLOCK).alias("distrust")
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(lower_ascii(F.col("host")), "trust", "distrust")
        )
    scores = host_reputation(
        extract_host_links(located), all_seeds.where(F.col("host") != ""), propagation
    )
    judged = left_join_lookup(pages, scores, host=extract_host("url")).withColumn(
        "path", extract_path("row.url")
    )
    judged = judged.withColumn("best", _match_longest_rule(rules)).fillna(
        0.0, ["trust", "distrust"]
    )
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_bad = (distrust >= propagation.min_distrust) & (
        distrust >= propagation.min_distrust_share * (trust + distrust)
    )
    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", F.when(is_bad, BLOCK).otherwise(ALLOW)),
        "trust": trust,
        "distrust": distrust,
    }
    return unpack_rows(judged, added)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """The distinct `(source, target)` pairs of different hosts that the anchors of `pages(host, html)` link.

    Anchors marked `nofollow`, `ugc` or `sponsored` do not count, so comment spam neither wins trust nor taints a site.
    """
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.where(
        (F.col("source") != "") & ~F.col("target").isin("", F.col("source"))
    ).distinct()


@short_lived_tables()
def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """`(host, trust, distrust)` for the hosts that `seeds(host, trust, distrust)` reach over `links(source, target)`.

    Each score is a personalised PageRank up to a constant factor, summed as a series: the seeds, then what they pass
    on, and so on. Both kinds travel in the same joins. Every step is stored, and hubs are spread over all tasks.
    """

    def both_kinds(
        names: Sequence[str], forward: Sequence[str], backward: Sequence[str]
    ) -> Column:
        rows = (
            F.struct(
                F.lit(is_trust).alias("is_trust"),
                *(F.col(of).alias(name) for name, of in zip(names, columns)),
            )
            for is_trust, columns in ((True, forward), (False, backward))
        )
        return F.inline(F.array(*rows))

    node = ["is_trust", "host"]
    arcs = materialize(
        links.select(
            both_kinds(["host", "next"], ["source", "target"], ["target", "source"])
        )
    )
    degrees = materialize(arcs.groupBy(*node).agg(F.count("*").alias("degree")))
    seeds = seeds.select(
        "host", F.col("trust").cast("double"), F.col("distrust").cast("double")
    )
    first = seeds.select(
        both_kinds(["host", "score"], ["host", "trust"], ["host", "distrust"])
    )
    waves = [
        materialize(
            first.where(F.col("score") > 0)
            .groupBy(*node)
            .agg(F.max("score").alias("score"))
        )
    ]
    while len(waves) <= propagation.steps:
        passed = (propagation.damping * F.col("score") / F.col("degree")).alias("score")
        with short_lived_tables():
            shares = materialize(waves[-1].join(degrees, node).select(*node, passed))
            if shares.isEmpty():
                break
            arrived = skew_join(arcs, shares, node).groupBy(
                "is_trust", F.col("next").alias("host")
            )
            waves.append(
                materialize(
                    arrived.agg(F.sum("score").alias("score")), outlive_block=True
                )
            )
    totals = (
        reduce(DataFrame.unionByName, waves)
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("is_trust"), F.col("score")).otherwise(0.0)).alias(
                "trust"
            ),
            F.sum(F.when(F.col("is_trust"), 0.0).otherwise(F.col("score"))).alias(
                "distrust"
            ),
        )
    )
    return materialize(totals, outlive_block=True)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """`(rule, verdict)` of the longest rule that fits the columns `host` and `path`, or null."""
    dotted = F.concat(F.lit("."), "host")
    fitting = [
        F.when(
            dotted.endswith(lower_ascii(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
