"""URL filtering by allow and block rules, falling back to the host's reputation in the link graph.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen 2004). Distrust propagates backwards
from blocked hosts (Krishnan and Raj 2006), so a host is penalised for linking to a bad host, not for links from one.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join
from matinee.sources.tables import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]++)"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.05,
    damping: float = 0.85,
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match wins, and ``block`` wins ties.

    The seeds are the hosts where the rules allow, or block, a majority of pages. An uncrawled link target is classified
    by its root path. A page with no matching rule is blocked if its host's distrust is at least ``min_distrust`` and
    exceeds its trust. Both ``trust`` and ``distrust`` are relative to a seed's initial score of 1.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML yields no links. Every row gets a result, including rows with null or duplicate ids.
    """
    parsed = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        "html",
    )
    links = materialize(extract_host_links(parsed))
    urls = parsed.drop("html")

    crawled = urls.select("host", F.lit(True).alias("crawled"))
    hosts = (
        crawled.union(links.select("target", F.lit(False)))
        .groupBy("host")
        .agg(F.max("crawled").alias("crawled"))
    )
    hosts = materialize(_with_matching_rules(hosts.filter("host <> ''"), rules))
    root_pages = hosts.filter("NOT crawled").select(
        "host", "crawled", "rules", F.lit("/").alias("path")
    )
    with_rules = lookup_join(urls, hosts, "host", "left").unionByName(
        root_pages, allowMissingColumns=True
    )
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    with_rules = materialize(
        with_rules.withColumns(
            {"rule": best_rule["name"], "verdict": best_rule["verdict"]}
        ).drop("rules")
    )

    mostly_allowed, mostly_blocked = (
        2 * F.count_if(F.col("verdict") == verdict) > F.count("*")
        for verdict in ("allow", "block")
    )
    seeds = (
        with_rules.groupBy("host")
        .agg(
            F.when(mostly_allowed, "allow")
            .when(mostly_blocked, "block")
            .alias("verdict")
        )
        .dropna()
    )
    scored = lookup_join(
        with_rules.filter("crawled IS NOT FALSE"),
        compute_trust_scores(links, seeds, damping),
        "host",
        "left",
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow"))
    columns = [
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    ]
    return scored.select(*columns).fillna(0.0, ["trust", "distrust"])


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``host`` to ``target`` host links from the anchor tags in ``html``, excluding self-links."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN)))
    )
    links = pages.select("host", targets.alias("target")).withColumn(
        "target", _ascii_lower(F.col("target"))
    )
    return links.filter("host <> '' AND host <> target").distinct()


def compute_trust_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every host reachable from a seed, as two joint personalised PageRank runs.

    ``seeds`` has columns ``host`` and ``verdict``. Each seed starts with a mass of 1. In each iteration, a host splits
    ``damping`` times the mass it just received evenly among its neighbours. A host's score is the total mass it
    received. Normalised to sum to 1, the scores are the PageRank of a random walk that restarts at the seeds.

    Iteration stops when the residual mass could not raise a score by ``tolerance`` even if it all reached one host.
    This bounds the error of every score by ``tolerance``, however thinly a link farm spreads the mass.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and less than 1, and tolerance must be positive."
        )
    node_key = ["trusting", "host"]
    forward_edges = links.select(F.lit(True).alias("trusting"), "host", "target")
    edges = forward_edges.union(links.select(F.lit(False), "target", "host"))
    out_degrees = materialize(edges.groupBy(*node_key).count())
    deltas = [
        materialize(
            seeds.select(
                (F.col("verdict") == "allow").alias("trusting"),
                "host",
                F.lit(1.0).alias("got"),
            )
        )
    ]
    while _residual_mass(deltas[-1]) * damping / (1 - damping) >= tolerance:
        contributions = (
            deltas[-1]
            .join(out_degrees, node_key)
            .select(*node_key, (damping * F.col("got") / F.col("count")).alias("part"))
        )
        by_target = lookup_join(edges, contributions, node_key).groupBy(
            "trusting", F.col("target").alias("host")
        )
        deltas.append(materialize(by_target.agg(F.sum("part").alias("got"))))
    scores = (
        F.round(
            F.sum(F.when(F.col("trusting") == is_trust, F.col("got")).otherwise(0.0)), 9
        ).alias(name)
        for name, is_trust in (("trust", True), ("distrust", False))
    )
    return materialize(reduce(DataFrame.union, deltas).groupBy("host").agg(*scores))


def _residual_mass(delta: DataFrame) -> float:
    """Return the larger of the total trust and total distrust received in one iteration."""
    totals = (
        F.sum(F.when(F.col("trusting") == is_trust, F.col("got")))
        for is_trust in (True, False)
    )
    return delta.agg(F.greatest(*totals, F.lit(0.0))).first()[0]


def _with_matching_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` for each host and its parent domains, as structs that sort by precedence."""
    domain = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(domain, path)
    rule = F.struct(
        F.length(name).alias("length"),
        "verdict",
        name.alias("name"),
        path.alias("path"),
    )
    rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        domain.alias("domain"), rule.alias("rule")
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    matches = lookup_join(
        hosts.withColumn("domain", F.explode(domains)), rules, "domain", "left"
    )
    return matches.groupBy(*hosts.columns).agg(F.collect_set("rule").alias("rules"))


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
