"""Filter URLs by allow/block rules, falling back to link-based host reputation when no rule matches.

Trust propagates forward from trusted hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust propagates backward from
blocked hosts, since a host controls its outlinks but not its inlinks (Krishnan and Raj, 2006). Both scores are
personalised PageRank over the host graph, computed together with iterative joins. Pages are reduced to host edges
during the scan. The edges are partitioned once and cached, so each iteration shuffles only the scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import stack_rows
from rosterlake.llm.columns import long_id
from rosterlake.llm.urls import ascii_lower, url_host, url_path
from rosterlake.operators.joins import Lookup, lookup_join
from rosterlake.session import get_shuffle_parallelism
from rosterlake.storage.scratch import write_scratch

ALLOW, BLOCK = "allow", "block"

# Trust and distrust share one edge table and are distinguished by the verdict of their seeds.
PROPAGATION_KEYS = ("verdict", "host")

# Hosts with more edges than this are salted across several tasks to limit skew. Salting does not affect scores.
EDGES_PER_SLICE = 2**16

# Captures the host of an absolute link. Also matches comments and scripts so that links inside them are skipped.
LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)

# A host whose name contains one of these words becomes a blocked seed.
BLOCKLIST_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. A host is blocked if its distrust reaches ``min_distrust`` and exceeds its trust.

    Each seed starts with unit mass, so scores don't shrink as the graph grows. A host retains ``1 - damping`` of its
    incoming mass and splits the rest evenly among its neighbours, for up to ``steps`` hops. A blocked hub's mass is
    diluted across all hosts that link to it, so a host can also reach ``min_distrust`` through its exposure, which is
    not diluted this way (see :func:`compute_host_exposure`).
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01


DEFAULT_PROPAGATION = PropagationConfig()


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = DEFAULT_PROPAGATION,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict``, ``trust`` and ``distrust`` per row.

    The longest matching rule applies, with ties broken by rule order. If none matches, the host's scores determine the
    verdict. ``seeds`` has ``host`` and ``verdict`` columns and defaults to the output of :func:`seeds_from_rules`.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null or
    empty HTML has no links. Duplicate rows are all returned regardless of their ids, but duplicate links count once.
    Empty input returns no rows, and other columns are ignored.
    """
    urls = pages.select(
        long_id("page_id"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    urls = urls.withColumn("fit", _longest_matching_rule(rules)).select(
        *urls.columns, "fit.*"
    )
    links = write_scratch(extract_host_links(pages)).rows
    seeds = write_scratch(
        (seeds_from_rules(urls) if seeds is None else seeds)
        .select(*PROPAGATION_KEYS)
        .distinct()
    ).rows
    scores = compute_host_scores(links, seeds, config).join(
        compute_host_exposure(links, seeds, config), "host", "left"
    )
    scored_urls = lookup_join(urls, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    meets_threshold = F.greatest("distrust", "exposure") >= config.min_distrust
    is_distrusted = meets_threshold & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_urls.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def seeds_from_rules(
    urls: DataFrame, blocklist_words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Derive blocked and trusted seed hosts from hostnames and rule verdicts.

    A host is blocked if its name contains a blocklisted word or the rules block most of its pages. Any other host is
    trusted if the rules allow more of its pages than they block.
    """
    allowed_count, blocked_count = (
        F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    is_blocklisted = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocklist_words)).cast("array<string>")
    )
    verdict = F.when(is_blocklisted | (2 * blocked_count > F.count("*")), BLOCK).when(
        allowed_count > blocked_count, ALLOW
    )
    return (
        urls.filter("host != ''").groupBy("host").agg(verdict.alias("verdict")).dropna()
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from a page's host (``source``) to each other host it links to (``target``)."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        url_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(F.col("target")))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = DEFAULT_PROPAGATION
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each reachable ``host``. Mass at dangling nodes is not redistributed."""
    forward_edge = (F.lit(ALLOW), "source", "target")
    reverse_edge = (F.lit(BLOCK), "target", "source")
    edges, edge_count = write_scratch(
        links.select(
            stack_rows([*PROPAGATION_KEYS, "next_host"], forward_edge, reverse_edge)
        )
    )
    seed_mass = write_scratch(
        seeds.select(*PROPAGATION_KEYS).distinct().withColumn("mass", F.lit(1.0))
    ).rows

    def sum_retained_mass(verdict: str) -> Column:
        return (1 - config.damping) * F.sum(
            F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0)
        )

    contributions = reduce(
        DataFrame.unionByName,
        _propagate_mass(edges, seed_mass, config) if edge_count else [],
        seed_mass,
    )
    return contributions.groupBy("host").agg(
        sum_retained_mass(ALLOW).alias("trust"),
        sum_retained_mass(BLOCK).alias("distrust"),
    )


def compute_host_exposure(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = DEFAULT_PROPAGATION
) -> DataFrame:
    """Compute ``exposure`` for each ``host`` from which a random walk along links can end at a blocked seed.

    Exposure is distrust normalised by the linking host's out-degree instead of the target's in-degree. A walk stops at
    the first seed, so linking to a trusted seed adds no exposure.
    """
    non_seed_links = lookup_join(
        links, seeds.select(F.col("host").alias("source")), ["source"], "left_anti"
    )
    non_seed_links = lookup_join(
        non_seed_links,
        links.groupBy("source").agg(F.count("*").alias("own_links")),
        ["source"],
        "inner",
    )
    reverse_edges = non_seed_links.select(
        F.lit(BLOCK), "target", "source", "own_links"
    ).toDF(*PROPAGATION_KEYS, "next_host", "own_links")
    edges, edge_count = write_scratch(reverse_edges)
    seed_mass = (
        seeds.filter(F.col("verdict") == BLOCK)
        .select(*PROPAGATION_KEYS)
        .distinct()
        .withColumn("mass", F.lit(1.0))
    )
    contributions = (
        _propagate_mass(edges, seed_mass, config, divisor="own_links")
        if edge_count
        else []
    )
    retained_mass = (1 - config.damping) * F.sum("mass")
    return (
        reduce(DataFrame.unionByName, contributions, seed_mass)
        .groupBy("host")
        .agg(retained_mass.alias("exposure"))
    )


def _propagate_mass(
    edges: DataFrame,
    host_mass: DataFrame,
    config: PropagationConfig,
    divisor: str = "degree",
) -> Iterator[DataFrame]:
    """Yield the ``mass`` each host receives per iteration. A hub's mass is replicated to each of its salt buckets."""
    degrees = Lookup.measure(
        edges.groupBy(*PROPAGATION_KEYS).agg(F.count("*").alias("degree"))
    )
    hubs = Lookup.measure(degrees.rows.filter(F.col("degree") > EDGES_PER_SLICE))
    salt_count = F.coalesce(F.ceil(F.col("degree") / EDGES_PER_SLICE), F.lit(1))
    join_keys = [*PROPAGATION_KEYS, "slice"]
    salted_edges = degrees.join(edges, PROPAGATION_KEYS, "inner").withColumn(
        "slice", F.pmod(F.xxhash64("next_host"), salt_count)
    )
    # Cached partitions lost with an executor are recomputed from the materialised edges and degrees.
    partitioned_edges = salted_edges.repartition(
        get_shuffle_parallelism(edges.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    try:
        # Materialise the cache first, as Spark only uses its partitioning once it is populated.
        partitioned_edges.persist(StorageLevel.DISK_ONLY).count()
        for _ in range(config.steps):
            salts = F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("slice")
            salted_mass = hubs.join(host_mass, PROPAGATION_KEYS, "left").select(
                *PROPAGATION_KEYS, "mass", salts
            )
            mass = config.damping * F.sum(F.col("mass") / F.col(divisor))
            next_mass = (
                partitioned_edges.join(salted_mass, join_keys)
                .groupBy("verdict", "next_host")
                .agg(mass)
            )
            host_mass, host_count = write_scratch(
                next_mass.toDF(*PROPAGATION_KEYS, "mass")
            )
            if not host_count:
                return
            yield host_mass
    finally:
        partitioned_edges.unpersist()


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching a row's ``host`` and ``path`` with its ``verdict``, or null if none does."""

    def match_rule(rule: UrlRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule} must be {ALLOW!r} or {BLOCK!r}.")
        matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(matches_host & F.col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
